"""Byte-level BPE vocabularies, and texts cut into pre-tokens as numpy arrays.

A byte-level BPE tokenizer first cuts a text into pre-tokens by the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

and encodes each by itself.  ``PretokenCutter`` finds the same cuts for a whole
batch at once from the classes of the code points (letter, number, space,
other), and numbers equal pre-tokens, so each distinct one is encoded once.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from corpuslens.llm.text_arrays import text_bytes

SPACE, LETTER, NUMBER, OTHER, UNKNOWN = range(5)
VOCABULARY = "byte_bpe_50k.json"

# Encoded pre-tokens that a task keeps for later batches; beyond that it starts anew.
KEPT_PRETOKENS = 800_000


def read_vocabulary(spark: SparkSession, tokenizer_dir: str | None = None,
                    name: str = VOCABULARY) -> str:
    """The tokenizer file's content, read once by the driver and sent with the
    tasks, as executors need not have the file; its size is that of a vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, name), encoding="utf-8") as f:
        return f.read()


@lru_cache(maxsize=1)
def byte_symbols() -> dict[str, int]:
    """The byte for which each character of a byte-level vocabulary stands: printable
    bytes stand for themselves, the others follow in order from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}


class Pretokens(NamedTuple):
    index: np.ndarray    # each pre-token's number in values
    values: pa.Array     # the distinct pre-tokens as binary
    starts: np.ndarray   # index of each text's first pre-token, and the end


def _classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    out = np.full(0x110000, OTHER, np.uint8)
    for cp, category in enumerate(map(unicodedata.category, map(chr, range(0x110000)))):
        if category == "Cn":
            out[cp] = UNKNOWN
        elif category[0] in kinds:
            out[cp] = kinds[category[0]]
    # White space of the pattern's \s
    out[[9, 10, 11, 12, 13, 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
         0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = SPACE
    return out


class PretokenCutter:
    """Cuts texts as the tokenizer of this vocabulary does; its special tokens,
    where a text spells them out, are pre-tokens of their own."""

    def __init__(self, vocabulary: str):
        added = [t["content"] for t in json.loads(vocabulary)["added_tokens"]]
        self.special = re.compile("|".join(map(re.escape, added))) if added else None
        self.classes = _classes()

    def _class_of(self, cps: np.ndarray) -> np.ndarray:
        kinds = self.classes[cps]
        if (kinds == UNKNOWN).any():
            # Unicode versions differ: ask the tokenizer's own pattern about these.
            pattern = ByteLevel(add_prefix_space=False, use_regex=True)
            for cp in np.unique(cps[kinds == UNKNOWN]):
                whole = [len(pattern.pre_tokenize_str(x + chr(cp))) == 1 for x in "a1!"]
                self.classes[cp] = [LETTER, NUMBER, OTHER][whole.index(True)] if any(whole) else SPACE
            kinds = self.classes[cps]
        return kinds

    def __call__(self, texts: pa.StringArray) -> Pretokens:
        raw, offsets = text_bytes(texts)
        if not len(raw):
            return Pretokens(np.zeros(0, np.int32), pa.array([], pa.binary()), offsets)
        text = raw.tobytes().decode("utf-8")
        cps = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        n = len(cps)
        at = np.zeros(n + 1, np.int64)  # byte offset of each code point
        np.cumsum(1 + (cps >= 0x80).view(np.int8) + (cps >= 0x800) + (cps >= 0x10000), out=at[1:])
        first = np.searchsorted(at, offsets)  # code point where each text begins
        hard = np.zeros(n + 3, bool)
        hard[first] = hard[n:] = True
        special = []
        for m in self.special.finditer(text) if self.special else ():
            if not hard[m.start() + 1:m.end()].any():
                special.append(m.span())
        for span in special:
            hard[list(span)] = True

        kinds = self._class_of(cps)
        cut = hard[:n + 1].copy()
        cut[1:n] |= kinds[1:] != kinds[:-1]
        # White space before a word gives its last character to the word if that is
        # a blank; any other last character stands alone.
        word = np.flatnonzero(cut[1:n] & ~hard[1:n] & (kinds[:-1] == SPACE)) + 1
        cut[word - 1] = True
        cut[word] = cps[word - 1] != 32
        self._cut_contractions(cps, hard, cut)
        for a, b in special:
            cut[a + 1:b] = False

        begin = np.flatnonzero(cut[:n])
        ends = at[np.append(begin, n)].astype(np.int32)
        coded = pa.Array.from_buffers(pa.binary(), len(begin), [
            None, pa.py_buffer(ends), pa.py_buffer(raw)]).dictionary_encode()
        return Pretokens(coded.indices.to_numpy(zero_copy_only=False), coded.dictionary,
                         np.searchsorted(begin, first))

    @staticmethod
    def _cut_contractions(cps: np.ndarray, hard: np.ndarray, cut: np.ndarray) -> None:
        """'s 't 'm 'd and 're 've 'll are pre-tokens where one may begin at the quote."""
        n = len(cps)
        padded = np.append(cps, np.zeros(2, np.uint32))
        quote = np.flatnonzero((cps == ord("'")) & cut[:n])
        quote = quote[~hard[quote + 1]]
        one = np.isin(padded[quote + 1], [ord(x) for x in "stmd"])
        pair = padded[quote + 1].astype(np.uint64) << np.uint64(32) | padded[quote + 2]
        two = np.isin(pair, np.array([ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")],
                                     np.uint64)) & ~hard[quote + 2]
        cut[quote[one | two] + 1] = False
        cut[quote[one] + 2] = True
        cut[quote[two] + 3] = True


class LibraryEncoder:
    """Token ids of pre-tokens from the tokenizers library, kept across batches."""

    def __init__(self, vocabulary: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids = np.zeros(1 << 16, np.int32)
        self.ends = np.zeros(1 << 16, np.int64)  # of each known pre-token's ids; 0 before the first

    def _learn(self, new: list[bytes]) -> None:
        coded = self.tokenizer.encode_batch_fast([x.decode("utf-8") for x in new],
                                                 add_special_tokens=False)
        ids = [x.ids for x in coded]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        k = len(self.known)
        end = int(self.ends[k])
        total = end + int(lengths.sum())
        while total > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while k + len(new) >= len(self.ends):
            self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
        self.ids[end:total] = np.fromiter((i for x in ids for i in x), np.int32, total - end)
        self.ends[k + 1:k + 1 + len(new)] = end + np.cumsum(lengths)
        self.known.update(zip(new, range(k, k + len(new))))

    def __call__(self, found: Pretokens) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts end to end, and the offsets where each text's begin."""
        values = found.values.to_pylist()
        if len(self.known) + len(values) > KEPT_PRETOKENS:
            self._forget()
        new = [x for x in values if x not in self.known]
        if new:
            self._learn(new)
        at = np.fromiter(map(self.known.__getitem__, values), np.int64, len(values))[found.index]
        begin = self.ends[at]
        lengths = self.ends[at + 1] - begin
        offsets = np.append(0, np.cumsum(lengths))
        shift = np.repeat(begin - offsets[:-1], lengths)
        return self.ids[np.arange(offsets[-1]) + shift], offsets[found.starts]


@lru_cache(maxsize=2)
def cutter(vocabulary: str) -> PretokenCutter:
    """One cutter per Python worker and vocabulary, kept from task to task."""
    return PretokenCutter(vocabulary)


@lru_cache(maxsize=2)
def library_encoder(vocabulary: str) -> LibraryEncoder:
    """One encoder per Python worker and vocabulary, kept from task to task."""
    return LibraryEncoder(vocabulary)
