"""Encoding texts into BPE token ids and back, with long texts encoded in pieces.

A long text would hold up one task.  It is cut into pieces that are encoded in
parallel: at pre-token borders where there are any, since pre-tokens are encoded
independently, and otherwise (a long run of letters, say) by halving.  The halves
of such an unsplit run are joined again as a tree.  At each join a window of tokens
around it is encoded anew, and grows until its first and last token are those that
the two sides have there.  Every pair of neighbours in the result then also stands
in an encoding made in one go, which makes the whole the encoding of the whole.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuslens.llm.pretokens import byte_symbols, cutter, library_encoder
from corpuslens.llm.text_arrays import joined, ragged_positions, slices
from corpuslens.session import stored

# Texts of more bytes than this are encoded in pieces of at most this size.
PIECE_BYTES = 32 * 1024
# Tokens on each side of a join that are encoded anew at first.
WINDOW_TOKENS = 8


class TokenBytes:
    """The bytes of every token id, for decoding."""

    def __init__(self, vocabulary: str):
        tokenizer, byte = json.loads(vocabulary), byte_symbols()
        self.letter = {b: s for s, b in byte.items()}
        self.ids = tokenizer["model"]["vocab"]
        of = {i: bytes(map(byte.__getitem__, token)) for token, i in self.ids.items()}
        of |= {t["id"]: t["content"].encode() for t in tokenizer["added_tokens"]}
        tokens = [of.get(i, b"") for i in range(max(of) + 1)]
        self.lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.begin = np.cumsum(self.lengths) - self.lengths
        self.flat = np.frombuffer(b"".join(tokens), np.uint8)

    def join(self, ids: np.ndarray) -> np.ndarray:
        return self.flat[ragged_positions(self.begin[ids], self.lengths[ids])]

    def texts(self, ids: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
        """The text of each list of ids; bytes that aren't valid UTF-8 read as U+FFFD."""
        raw, ends = self.join(ids), np.append(0, np.cumsum(self.lengths[ids]))[offsets].astype(np.int32)
        found = pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(ends), pa.py_buffer(raw))
        try:
            found.validate(full=True)
        except pa.ArrowInvalid:
            found = pa.array([raw[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(ends, ends[1:])], pa.string())
        return found

    def spell(self, ids: np.ndarray) -> str:
        """The ids' bytes in the letters of the vocabulary."""
        return "".join(map(self.letter.__getitem__, self.join(ids).tolist()))


@lru_cache(maxsize=2)
def token_bytes(vocabulary: str) -> TokenBytes:
    return TokenBytes(vocabulary)


def join_halves(left: np.ndarray, right: np.ndarray, encode: Callable[[np.ndarray], np.ndarray],
                window: int = WINDOW_TOKENS) -> np.ndarray:
    """The encoding of an unsplit run from the encodings of its two parts.

    ``encode`` gives the ids of the bytes of some ids.  The window reaches the outer
    ends at the latest, where there is nothing left to agree with.
    """
    while True:
        a, b = max(0, len(left) - window), min(len(right), window)
        middle = encode(np.concatenate([left[a:], right[:b]]))
        if ((a == 0 or middle[0] == left[a]) and (b == len(right) or middle[-1] == right[b - 1])):
            return np.concatenate([left[:a], middle, right[b:]])
        window *= 2


def join_run(parts: list[np.ndarray], encode: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Neighbouring parts of an unsplit run joined two by two until one is left."""
    while len(parts) > 1:
        parts = [join_halves(*parts[i:i + 2], encode) if i + 1 < len(parts) else parts[i]
                 for i in range(0, len(parts), 2)]
    return parts[0]


def cut_text(text: str, vocabulary: str, piece_bytes: int = PIECE_BYTES) -> Iterator[tuple[str, bool]]:
    """A long text in pieces, each with whether it continues an unsplit run."""
    found = cutter(vocabulary)(pa.array([text]))
    if not len(found.index):
        return
    tokens = found.values.take(pa.array(found.index)).to_pylist()
    held: list[bytes] = []
    size = 0
    for token in tokens:
        if len(token) > piece_bytes:
            # White space at the end of a piece would be split in another way than
            # before this run, so its pre-tokens are pieces of their own.
            end = len(held)
            while end and held[end - 1].decode().isspace():
                end -= 1
            for part in (b"".join(held[:end]), *held[end:]):
                if part:
                    yield part.decode(), False
            held, size = [], 0
            for k, half in enumerate(halves(token.decode(), piece_bytes)):
                yield half, k > 0
            continue
        # A piece ends only after a character that isn't white space: at the end of
        # a text, white space is split in another way than before a word.
        if size + len(token) > piece_bytes and held and not held[-1].decode()[-1].isspace():
            yield b"".join(held).decode(), False
            held, size = [], 0
        held.append(token)
        size += len(token)
    if held:
        yield b"".join(held).decode(), False


def halves(run: str, piece_bytes: int) -> Iterator[str]:
    if len(run.encode()) <= piece_bytes:
        yield run
    else:
        yield from halves(run[:len(run) // 2], piece_bytes)
        yield from halves(run[len(run) // 2:], piece_bytes)


def encoded(text: Column | str, vocabulary: str, and_decoded: bool = False) -> Column:
    """The token ids of each text, encoded as a whole; with ``and_decoded`` a struct of
    these ``ids`` and the ``text`` that they stand for."""
    @F.arrow_udf("struct<ids: array<int>, text: string>" if and_decoded else "array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        cut, encoder, all_ids, sizes, decoded = cutter(vocabulary), library_encoder(vocabulary), [], [[0]], []
        for part in slices(texts):
            ids, offsets = encoder(cut(part))
            all_ids.append(ids)
            sizes.append(np.diff(offsets))
            if and_decoded:
                decoded.append(token_bytes(vocabulary).texts(ids, offsets))
        ids = pa.array(joined(all_ids, np.int32))
        listed = pa.ListArray.from_arrays(np.cumsum(np.concatenate(sizes)).astype(np.int32), ids)
        if not and_decoded:
            return listed
        return pa.StructArray.from_arrays([listed, pa.concat_arrays([pa.array([], pa.string()), *decoded])], ["ids", "text"])

    return encode(text)


def encode_texts(docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "token_ids",
                 piece_bytes: int = PIECE_BYTES, decoded: str | None = None) -> DataFrame:
    """All rows of ``docs`` with the token ids of their texts in the column ``ids``.

    The ids are those of the tokenizers library without begin or end tokens; a special
    token spelled out in a text becomes its id, as is the library's default.  A null or
    empty text has an empty list.  Other columns stay, but for one named ``ids``, which
    is replaced.  Repeated rows stay repeated.  ``decoded`` names a column for the texts
    that the ids stand for, made along with them.
    """
    kept = [c for c in docs.columns if c not in (ids, decoded)]
    docs = docs.select(F.struct(*map(_quoted, kept)).alias("row"))
    is_long = F.coalesce(F.octet_length(F.col("row")[text]) > piece_bytes, F.lit(False))
    coded = encoded(F.col("row")[text], vocabulary, decoded is not None)
    short = docs.where(~is_long).select("row", coded.alias("ids"))

    @F.arrow_udf("array<struct<piece:int,part:string,continues:boolean>>")
    def cut(texts: pa.Array) -> pa.Array:
        return pa.array([[{"piece": i, "part": part, "continues": more} for i, (part, more)
                          in enumerate(cut_text(t, vocabulary, piece_bytes))]
                         for t in texts.to_pylist()],
                        pa.list_(pa.struct([("piece", pa.int32()), ("part", pa.string()),
                                            ("continues", pa.bool_())])))

    # The number stands for the row, as no column need be a key.  It depends on how rows
    # are dealt to tasks, so it is given once, in a table that both uses of it read.
    numbered = stored(docs.where(is_long).withColumn("number", F.monotonically_increasing_id()), "long-texts")
    pieces = (numbered.select("number", F.explode(cut(F.col("row")[text])).alias("p")).select("number", "p.*")
              .repartition("number", "piece")
              .select("number", "piece", "continues", encoded("part", vocabulary).alias("ids")))

    def assemble(pieces: pd.DataFrame) -> pd.DataFrame:
        table, model = token_bytes(vocabulary), library_encoder(vocabulary).tokenizer.model

        def encode(some: np.ndarray) -> np.ndarray:
            return np.array([t.id for t in model.tokenize(table.spell(some))], np.int32)

        runs: list[list[np.ndarray]] = []
        for part, continues in pieces.sort_values("piece")[["ids", "continues"]].itertuples(index=False):
            if continues:
                runs[-1].append(part)
            else:
                runs.append([part])
        whole = np.concatenate([join_run(r, encode) for r in runs])
        found = {"number": pieces["number"].iloc[:1], "ids": [whole]}
        if decoded is not None:
            found["text"] = table.texts(whole, np.array([0, len(whole)])).to_pylist()
        return pd.DataFrame(found)

    whole = pieces.groupBy("number").applyInPandas(
        assemble, "number bigint, ids array<int>" + (", text string" if decoded is not None else ""))
    whole = whole.select("number", (F.struct("ids", "text") if decoded is not None else F.col("ids")).alias("ids"))
    every = short.unionByName(numbered.join(whole, "number").select("row", "ids"))
    added = [F.col("ids").alias(ids)] if decoded is None else [F.col("ids.ids").alias(ids), F.col("ids.text").alias(decoded)]
    return every.select(*[F.col("row")[c].alias(c) for c in kept], *added)


def _quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def decode_ids(ids: Column | str, vocabulary: str) -> Column:
    """The text that token ids stand for, special tokens included.

    Bytes that aren't valid UTF-8 read as U+FFFD; null reads as no ids.
    """
    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        return token_bytes(vocabulary).texts(lists.flatten().to_numpy(zero_copy_only=False),
                                             lists.offsets.to_numpy() - lists.offsets[0].as_py())

    return decode(ids)
