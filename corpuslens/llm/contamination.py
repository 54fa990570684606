"""Benchmark items inside training texts, exact or edited.

Runs of four words that are rare by the frequency of their words are the seeds at
which a text and an item meet.  Around them the item is aligned with the text by the
method of Smith and Waterman over words, so that changed, added and missing words
lower the score but do not hide a copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslens.llm.text_arrays import slices, text_bytes, window_hashes, word_hashes, words

SEED_WORDS = 4
# A seed is rare if four words drawn by their frequency form it this seldom.
RARE = 1e-9
# An item's rarest seeds serve in any case, so that items of common words are found too.
LEAST_SEEDS = 8
# Share of the best possible score from which on a text holds a copy of an item.
LEAST_SCORE = 0.5
# Items are searched for in blocks of about this many bytes, each sent to all tasks.
BLOCK_BYTES = 1 << 24

# Letters and digits in lower case; all else parts words.
_PLAIN = np.full(256, 32, np.uint8)
_PLAIN[48:58] = np.arange(48, 58)
_PLAIN[97:123] = _PLAIN[65:91] = np.arange(97, 123)
_PLAIN[128:] = np.arange(128, 256)


def plain_words(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, and the offsets of each text's."""
    raw, offsets = text_bytes(texts)
    found = words(_PLAIN[raw], offsets)
    return word_hashes(found), found.starts


def alignment(item: np.ndarray, passage: np.ndarray) -> tuple[float, int]:
    """The best local alignment's score as a share of the item's length, and the place in
    the passage after its last word.  A match counts 1, a change or gap -1."""
    row, steps = np.zeros(len(passage) + 1), np.arange(len(passage) + 1)
    best, at = 0.0, 0
    for word in item:
        new = np.zeros_like(row)
        new[1:] = np.maximum(row[:-1] + np.where(passage == word, 1, -1), row[1:] - 1)
        row = np.maximum(np.maximum.accumulate(np.maximum(new, 0) + steps) - steps, 0)
        if row.max() > best:
            best, at = float(row.max()), int(row.argmax())
    return best / max(1, len(item)), at


class Items:
    """A block of benchmark items with their seeds."""

    def __init__(self, ids: list[int | None], texts: list[str | None]):
        self.ids = ids
        self.words, self.starts = plain_words(pa.array([t or "" for t in texts], pa.string()))
        self.vocabulary = np.unique(self.words)

    def choose_seeds(self, counts: np.ndarray, total: int) -> None:
        share = np.log((counts + 1) / (total + len(counts) + 1))[np.searchsorted(self.vocabulary, self.words)]
        seeds, item, place = [], [], []
        for i, (a, b) in enumerate(zip(self.starts[:-1], self.starts[1:])):
            if b - a < SEED_WORDS:
                continue
            rarity = np.convolve(share[a:b], np.ones(SEED_WORDS), "valid")
            chosen = np.union1d(np.flatnonzero(rarity <= np.log(RARE)), np.argsort(rarity, kind="stable")[:LEAST_SEEDS])
            seeds.append(window_hashes(self.words[a:b], SEED_WORDS)[chosen])
            item.append(np.full(len(chosen), i))
            place.append(chosen)
        if not seeds:
            seeds, item, place = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        seeds, item, place = map(np.concatenate, (seeds, item, place))
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.item, self.place = seeds[order], item[order], place[order]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[(self.seeds >> np.uint64(44)).astype(np.int64)] = True

    def find(self, text: np.ndarray, seeds: np.ndarray) -> Iterator[tuple[int | None, float, int]]:
        """Item id, score and last word of each item that the text holds."""
        place = np.flatnonzero(self.maybe[(seeds >> np.uint64(44)).astype(np.int64)])
        lo, hi = (np.searchsorted(self.seeds, seeds[place], side) for side in ("left", "right"))
        if not (hi > lo).any():
            return
        hit = np.concatenate([np.arange(a, b) for a, b in zip(lo, hi) if b > a])
        place = np.repeat(place, hi - lo)
        # Where the item would begin in the text.
        begin = place - self.place[hit]
        for i in np.unique(self.item[hit]):
            item = self.words[self.starts[i]:self.starts[i + 1]]
            starts = np.sort(begin[self.item[hit] == i])
            best = (0.0, 0)
            for group in np.split(starts, np.flatnonzero(np.diff(starts) > len(item)) + 1):
                a = max(0, int(group[0]) - len(item) // 2)
                score, end = alignment(item, text[a:int(group[-1]) + len(item) + len(item) // 2])
                best = max(best, (score, a + end - 1))
            if best[0] >= LEAST_SCORE:
                yield self.ids[i], *best


def _counted(vocabulary: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts, total = np.zeros(len(vocabulary) + 1, np.int64), 0
    for batch in batches:
        for part in slices(batch.column(0)):
            found = plain_words(part)[0]
            total += len(found)
            at = np.minimum(np.searchsorted(vocabulary, found), len(vocabulary) - 1)
            counts += np.bincount(at[vocabulary[at] == found], minlength=len(counts))
    counts[-1] = total
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(counts))), pa.array(counts)], ["word", "n"])


def benchmark_copies(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """doc_id, item_id, score and last_word of every benchmark item that a text holds.

    score is 1 for an exact copy; last_word is the place, in words, where it ends.  Case and
    punctuation don't matter.  Items of fewer than four words, and null or empty texts,
    match nothing.  Repeated rows of either table give repeated rows.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    items = benchmark.select(F.col(item_id).cast("long").alias("item_id"), F.col(item_text).alias("text"))
    n_blocks = 1 + int(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES

    out = None
    for k in range(n_blocks):
        block: pd.DataFrame = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == k).toPandas()
        found = Items([None if pd.isna(i) else int(i) for i in block["item_id"]], block["text"].tolist())
        if len(found.vocabulary):
            vocabulary = spark.sparkContext.broadcast(found.vocabulary)
            counts = (docs.select("text").mapInArrow(lambda batches, v=vocabulary: _counted(v.value, batches), "word bigint, n bigint")
                      .groupBy("word").agg(F.sum("n").alias("n")).toPandas().set_index("word")["n"]
                      .reindex(range(len(found.vocabulary) + 1), fill_value=0).to_numpy())
            found.choose_seeds(counts[:-1], int(counts[-1]))
        else:
            found.choose_seeds(np.zeros(0, np.int64), 0)
        matches = _matches(docs, spark.sparkContext.broadcast(found))
        out = matches if out is None else out.union(matches)
    return out


def _matches(docs: DataFrame, items) -> DataFrame:
    @F.arrow_udf("array<struct<item_id: bigint, score: double, last_word: bigint>>")
    def search(texts: pa.Array) -> pa.Array:
        out = []
        for part in slices(texts):
            hashes, starts = plain_words(part)
            seeds = window_hashes(hashes, SEED_WORDS)
            for a, b in zip(starts[:-1], starts[1:]):
                out.append([{"item_id": i, "score": score, "last_word": last} for i, score, last
                            in items.value.find(hashes[a:b], seeds[a:max(a, b - SEED_WORDS + 1)])])
        return pa.array(out, pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64()), ("last_word", pa.int64())])))

    return docs.select("doc_id", F.explode(search("text")).alias("m")).select("doc_id", "m.*")
