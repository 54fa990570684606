"""Lines that stand earlier in the corpus, but for one word at most in long lines.

Two lines within one edited word of each other become equal when one word is deleted
from one or both of them.  So each line emits all its variants with one word deleted,
as hashed keys, and lines meet where keys are equal.  The place of the deleted word
tells whether they are really one edit apart.  Of lines that meet, the earliest stays.
Short lines only meet their exact repeats, by one key for the whole line.

Most lines have no such neighbour.  An edit leaves the first or the last half of a line
as it was, so only lines with an end that stands in another line, too, emit variants.
These ends are sent to the tasks as a bitmap.  It may let through more lines than need
be, and its size is bounded; the result does not depend on it.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuslens.llm.text_arrays import mixed, ragged_positions, slices, text_bytes, word_hashes, words
from corpuslens.session import new_run_dir, stored

# Shorter lines may well be within one word of each other by chance, so that only
# exact repeats of them count.
MIN_WORDS = 8
MAX_BITMAP_BITS = 1 << 30
# Up to this number of variants that lines share are sent to all tasks, 32 MB; more are
# joined by shuffling.
BROADCAST_KEYS = 1 << 22

_BASE = 0x9E3779B97F4A7C15
_WHOLE = -1
# Tells the keys of short lines from those of long ones without a word.
_SHORT = np.uint64(0xD6E8FEB86659FD93)


class Lines(NamedTuple):
    doc: np.ndarray      # the text of each line that has a word
    number: np.ndarray   # its place in the text, from 0
    begin: np.ndarray    # its first word
    end: np.ndarray      # after its last word
    hashes: np.ndarray   # of all words


def _lines(texts: pa.StringArray) -> Lines:
    raw, offsets = text_bytes(texts)
    starts = np.union1d(offsets[:-1][np.diff(offsets) > 0], np.flatnonzero(raw == 10) + 1)
    starts = starts[starts < len(raw)]
    found = words(raw, np.append(starts, len(raw)))
    doc = np.searchsorted(offsets, starts, side="right") - 1
    before = np.append(0, np.cumsum(raw == 10))
    number = before[starts] - before[offsets[doc]]
    some = np.flatnonzero(np.diff(found.starts))
    return Lines(doc[some], number[some], found.starts[some], found.starts[some + 1], word_hashes(found))


def _powers(base: int, n: int) -> np.ndarray:
    """The powers 0 to n of a 64-bit base."""
    steps = np.full(n + 1, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


class _Sums:
    """Polynomial hashes of any part of a line, and of a line without one of its words."""

    def __init__(self, lines: Lines, hashes: np.ndarray):
        n = int((lines.end - lines.begin).max(initial=1))
        inverse = pow(_BASE, -1, 1 << 64)
        self.powers, self.inverses = _powers(_BASE, n), _powers(inverse, n)
        place = np.zeros(len(hashes), np.int64)
        size = lines.end - lines.begin
        place[ragged_positions(lines.begin, size)] = ragged_positions(np.zeros_like(size), size)
        term = hashes * self.powers[place]
        self.own = np.append(np.uint64(0), np.cumsum(term, dtype=np.uint64))
        self.moved = np.append(np.uint64(0), np.cumsum(term * np.uint64(inverse), dtype=np.uint64))

    def part(self, line: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Words begin to end; line is the first word of the line in which they stand."""
        value = (self.own[end] - self.own[begin]) * self.inverses[begin - line]
        return mixed(value + (end - begin).astype(np.uint64))

    def without(self, begin: np.ndarray, end: np.ndarray, word: np.ndarray) -> np.ndarray:
        value = self.own[word] - self.own[begin] + self.moved[end] - self.moved[word + 1]
        return mixed(value + (end - begin - 1).astype(np.uint64))


def _end_size(n: np.ndarray) -> np.ndarray:
    """The largest power of two up to half of n."""
    return 1 << (np.log2(n // 2)).astype(np.int64)


def _whole(lines: Lines, sums: _Sums, min_words: int) -> np.ndarray:
    """The key of each whole line."""
    own = sums.part(lines.begin, lines.begin, lines.end)
    return np.where(lines.end - lines.begin < min_words, own ^ _SHORT, own)


def _keys(lines: Lines, sums: _Sums, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys by which a line may have a neighbour, in one column for each: itself, and its
    first and last words, as many as a line of as many words or of one less would take.
    Short lines have only the first, as the last array tells."""
    n, own = lines.end - lines.begin, _whole(lines, sums, min_words)
    keys, has = np.zeros((len(n), 5), np.uint64), np.ones((len(n), 5), bool)
    keys[:, 0] = mixed(own ^ np.uint64(1))
    has[:, 1:] = (n >= min_words)[:, None]
    long = np.flatnonzero(n >= min_words)
    n, begin, end = n[long], lines.begin[long], lines.end[long]
    for k, size in ((1, _end_size(n)), (3, _end_size(n - 1))):
        keys[long, k] = sums.part(begin, begin, begin + size) ^ np.uint64(2)
        keys[long, k + 1] = sums.part(begin, end - size, end) ^ np.uint64(3)
    return own, keys, has


def _as_long(x: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(x).astype(np.uint64, copy=False).view(np.int64))


def _lists(doc: np.ndarray, n_texts: int, columns: dict[str, pa.Array]) -> pa.Array:
    ends = np.searchsorted(doc, np.arange(n_texts + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(list(columns.values()), list(columns)))


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   min_words: int = MIN_WORDS) -> DataFrame:
    """doc_id and line of every line that stands earlier but for one word at most.

    Earlier is by doc_id, then place in the text.  A word can be replaced, added or left
    out if both lines have at least ``min_words`` words; shorter lines must have the same
    words.  Lines without a word, and those of rows without an id, are left out of
    account.  Rows that repeat an id are versions of one document, whose
    equal places don't count against each other.
    """
    if min_words < 4:
        raise ValueError("lines need at least four words")
    spark = docs.sparkSession
    docs = (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
            .where("doc_id IS NOT NULL AND text IS NOT NULL"))

    @F.arrow_udf("array<struct<own: bigint, place: bigint, keys: array<bigint>>>")
    def line_keys(ids: pa.Array, texts: pa.Array) -> pa.Array:
        out, first = [], 0
        for part in slices(texts):
            lines = _lines(part)
            own, keys, has = _keys(lines, _Sums(lines, lines.hashes), min_words)
            each = pa.ListArray.from_arrays(np.append(0, np.cumsum(has.sum(axis=1))).astype(np.int32),
                                            _as_long(keys[has]))
            out.append(_lists(lines.doc, len(part), {
                "own": _as_long(own), "place": _as_long(_places(ids, first, lines)), "keys": each}))
            first += len(part)
        return pa.concat_arrays(out) if out else pa.array([], _list_type("own", "place", keys=pa.list_(pa.int64())))

    # Keys are shared if a line stands in two places, or an end in two different lines.
    seen = (docs.select(F.explode(line_keys("doc_id", "text")).alias("l"))
            .select("l.own", "l.place", F.posexplode("l.keys").alias("i", "key"))
            .select("key", F.when(F.col("i") == 0, F.col("place")).otherwise(F.col("own")).alias("by"),
                    F.when(F.col("i") == 0, F.col("place")).alias("place")))
    root = new_run_dir(spark, "line-duplicates")
    (seen.groupBy("key").agg(F.min("by").alias("lo"), F.max("by").alias("hi"), F.min("place").alias("place"))
     .where("lo < hi OR place IS NOT NULL").selectExpr("key", "lo < hi AS shared", "place").write.parquet(f"{root}/keys"))
    seen = spark.read.parquet(f"{root}/keys")
    shared_keys = spark.sparkContext.broadcast(_bitmap(seen.where("shared").select("key")))

    @F.arrow_udf("boolean")
    def seems_shared(keys: pa.Array) -> pa.Array:
        return pa.array(_noted(shared_keys.value, keys.to_numpy(zero_copy_only=False).view(np.uint64)))

    # Of the places of a repeated line one is enough to emit its variants.  Any line that
    # seems repeated has a place here, so that none is passed over.
    places = spark.sparkContext.broadcast(_bitmap(
        seen.where(F.col("place").isNotNull() & seems_shared("key")).select(F.col("place").alias("key"))))

    @F.arrow_udf("array<struct<line: bigint, own: bigint, slot: bigint, key: bigint, check: bigint>>")
    def variants(ids: pa.Array, texts: pa.Array) -> pa.Array:
        out, first = [], 0
        for part in slices(texts):
            lines = _lines(part)
            sums = _Sums(lines, lines.hashes)
            own, keys, has = _keys(lines, sums, min_words)
            known = _noted(shared_keys.value, keys) & has
            here = ~known[:, 0] | _noted(places.value, _places(ids, first, lines))
            first += len(part)
            emits = np.flatnonzero(known.any(axis=1))
            lines = lines._replace(**{f: getattr(lines, f)[emits] for f in ("doc", "number", "begin", "end")})
            n = np.where(here[emits] & known[emits, 1:].any(axis=1), lines.end - lines.begin, 0)
            of = np.repeat(np.arange(len(emits)), n + 1)
            slot = ragged_positions(np.full(len(emits), _WHOLE), n + 1)
            word = lines.begin[of] + np.maximum(slot, 0)
            whole, columns = slot == _WHOLE, []
            for s in (sums, _Sums(lines, mixed(lines.hashes))):
                columns.append(np.where(whole, _whole(lines, s, min_words)[of],
                                        s.without(lines.begin[of], lines.end[of], word)))
            out.append(_lists(lines.doc[of], len(part), {
                "line": _as_long(lines.number[of]), "own": _as_long(own[emits][of]), "slot": pa.array(slot),
                "key": _as_long(columns[0]), "check": _as_long(columns[1])}))
        return pa.concat_arrays(out) if out else pa.array([], _list_type("line", "own", "slot", "key", "check"))

    (docs.select("doc_id", F.explode(variants("doc_id", "text")).alias("v")).select("doc_id", "v.*")
     .write.parquet(f"{root}/variants"))
    found = spark.read.parquet(f"{root}/variants")
    whole = found.where(F.col("slot") == _WHOLE).select("key", "check", F.struct("doc_id", "line").alias("at"))
    # Read from a table, it leaves adaptive execution free to split a common line.
    firsts = stored(whole.groupBy("key", "check").agg(F.min("at").alias("first")), "first-lines")
    repeated = whole.join(firsts, ["key", "check"]).where("first < at").select("at")

    # Few variants are those of two lines; only these are looked at further.
    (found.groupBy("key").agg(F.min("own").alias("lo"), F.max("own").alias("hi")).where("lo < hi").select("key")
     .write.parquet(f"{root}/shared-variants"))
    shared = spark.read.parquet(f"{root}/shared-variants")
    if shared.count() <= BROADCAST_KEYS:
        shared = F.broadcast(shared)
    (found.join(shared, "key", "left_semi").select("key", "check", "slot", "own").distinct()
     .write.parquet(f"{root}/candidates"))
    found = spark.read.parquet(f"{root}/candidates")
    lines = firsts.select(F.col("key").alias("own"), "first")
    found = found.join(lines, "own")
    # Equal but for the word at the same place.
    same = (found.where(F.col("slot") != _WHOLE).groupBy("key", "check", "slot").agg(F.min("first").alias("earliest")))
    replaced = found.join(same, ["key", "check", "slot"]).where("earliest < first")
    # A whole line that equals another one without some word.
    added = (found.groupBy("key", "check")
             .agg(F.min(F.when(F.col("slot") == _WHOLE, F.col("first"))).alias("whole"),
                  F.min(F.when(F.col("slot") != _WHOLE, F.col("first"))).alias("longer"))
             .where("whole IS NOT NULL AND longer IS NOT NULL"))
    other = F.when(F.col("slot") == _WHOLE, F.col("longer")).otherwise(F.col("whole"))
    added = found.join(added, ["key", "check"]).where(other < F.col("first"))
    return repeated.union(replaced.select("first")).union(added.select("first")).distinct().select("at.*")


def _places(ids: pa.Array, first: int, lines: Lines) -> np.ndarray:
    """A hash of the document and place of each line; the slice's first text is ids[first]."""
    doc = ids.to_numpy(zero_copy_only=False)[first + lines.doc].astype(np.int64).view(np.uint64)
    return mixed(mixed(doc) + lines.number.astype(np.uint64))


def _bitmap(keys: DataFrame) -> np.ndarray:
    """A bitmap of the keys' low bits, with about one in 16 bits set, or more if there are
    so many keys that it has its largest size."""
    bits = min(MAX_BITMAP_BITS, 1 << max(16, (16 * keys.count()).bit_length()))
    place = F.col("key").bitwiseAND(F.lit(bits - 1))
    filled = (keys.select(F.shiftright(place, 6).alias("word"), F.expr("shiftleft(1L, cast(key & 63 as int))").alias("bit"))
              .groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas())
    out = np.zeros(bits // 64, np.int64)
    out[filled["word"]] = filled["bits"]
    return out.view(np.uint64)


def _noted(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys & np.uint64(64 * len(bitmap) - 1)
    return (bitmap[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63)) & np.uint64(1)) > 0


def _list_type(*names: str, **more: pa.DataType) -> pa.DataType:
    return pa.list_(pa.struct([*((n, pa.int64()) for n in names), *more.items()]))


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                        min_words: int = MIN_WORDS, dropped: str = "dropped_lines") -> DataFrame:
    """``docs`` without the lines that repeated_lines() finds, and their numbers in the
    column ``dropped`` (empty if there are none).  All rows stay; a text of which no line
    is left is ''.  A column of that name is replaced; null texts stay null."""
    lines = (repeated_lines(docs, doc_id, text, min_words).groupBy("doc_id")
             .agg(F.sort_array(F.collect_set(F.col("line").cast("int"))).alias("lines")))
    columns = [c for c in docs.columns if c != dropped]
    rows = docs.select(F.struct(*columns).alias("row"), F.col(doc_id).cast("long").alias("doc_id"))
    rows = (rows.join(lines, "doc_id", "left")
            .withColumn("parts", F.when(F.col("lines").isNotNull(), F.split(F.col("row")[text], "\n", -1))))
    left = F.array_except(F.sequence(F.lit(0), F.size("parts") - 1), "lines")
    new = (F.when(F.col("lines").isNull(), F.col("row")[text])
           .otherwise(F.array_join(F.transform(left, lambda i: F.col("parts")[i]), "\n")))
    return rows.select(
        *[(new if c == text else F.col("row")[c]).alias(c) for c in columns],
        F.coalesce("lines", F.array().cast("array<int>")).alias(dropped))
