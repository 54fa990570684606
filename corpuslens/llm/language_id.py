"""Language identification with one Bloom filter for all languages.

Every slot of the filter holds a bit mask with one bit for each language.  An n-gram
sets its languages' bits in a few slots; the AND of these slots then tells all
languages that have the n-gram at once.  A text's language is the one that has most
of its n-grams, after correcting for those that it seems to have by chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuslens.llm.text_arrays import mixed, slices
from corpuslens.session import shared_dir

GRAM_BYTES = 4
# An n-gram belongs to a language if it makes up this share of the language's n-grams.
# At most 1 / LEAST_SHARE n-grams of a language can, which bounds what is collected.
LEAST_SHARE = 1e-5
SLOT_BITS = 21
PROBES = 3
UNKNOWN = "und"

# Letters in lower case; all else is a blank.  Bytes over 127 belong to other letters.
_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def grams(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """The 4-byte n-grams of all texts, and the offsets of each text's.

    A text stands between blanks, and n-grams have a letter at their second place, so
    a text with a letter has at least one.
    """
    values = [x.encode() for x in texts.to_pylist()]
    raw = _LETTERS[np.frombuffer(b" " + b"   ".join(values) + b"    ", np.uint8)].astype(np.uint32)
    code = raw[:-3] | raw[1:-2] << 8 | raw[2:-1] << 16 | raw[3:] << 24
    begin = np.append(0, np.cumsum([len(x) + 3 for x in values]))
    place = np.flatnonzero(raw[1:-2] != 32)
    return code[place], np.searchsorted(place, begin)


def _slots(code: np.ndarray) -> list[np.ndarray]:
    h = mixed(code.astype(np.uint64) + np.uint64(1))
    mask = np.uint64((1 << SLOT_BITS) - 1)
    return [(h >> np.uint64(SLOT_BITS * k) & mask).astype(np.int64) for k in range(PROBES)]


class LanguageFilter:
    """Which languages have an n-gram: masks of one 64-bit word for 64 languages each."""

    def __init__(self, languages: list[str | None], owner: np.ndarray, code: np.ndarray):
        self.languages = languages or [None]
        n_words = -(-len(self.languages) // 64)
        self.masks = np.zeros((n_words, 1 << SLOT_BITS), np.uint64)
        for slots in _slots(code):
            np.bitwise_or.at(self.masks, (owner // 64, slots), np.uint64(1) << (owner % 64).astype(np.uint64))
        filled = np.array([(self.masks[i // 64] >> np.uint64(i % 64) & np.uint64(1)).mean()
                           for i in range(len(self.languages))])
        self.by_chance = filled ** PROBES

    def shares(self, texts: pa.StringArray) -> np.ndarray:
        """For each text and language, the share of the text's n-grams that it has."""
        code, starts = grams(texts)
        slots, n = _slots(code), np.diff(starts)
        out = np.zeros((len(texts), len(self.languages)))
        for word, masks in enumerate(self.masks):
            found = masks[slots[0]]
            for s in slots[1:]:
                found &= masks[s]
            for i in range(64 * word, min(64 * word + 64, len(self.languages))):
                has = np.append(0, np.cumsum(found >> np.uint64(i % 64) & np.uint64(1), dtype=np.int64))
                hits = np.diff(has[starts]) / np.maximum(n, 1)
                out[:, i] = np.clip((hits - self.by_chance[i]) / (1 - self.by_chance[i]), 0, 1)
        return out


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, code, n) of each batch's slices; texts of a batch have any language."""
    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        number, first = langs.indices.to_numpy(zero_copy_only=False), 0
        for part in slices(batch.column("text")):
            code, starts = grams(part)
            owner = np.repeat(number[first:first + len(part)], np.diff(starts)).astype(np.uint64)
            key, n = np.unique(owner << np.uint64(32) | code, return_counts=True)
            first += len(part)
            yield pa.RecordBatch.from_arrays([
                langs.dictionary.take(pa.array((key >> np.uint64(32)).astype(np.int64))),
                pa.array((key & np.uint64(0xFFFFFFFF)).astype(np.int64)), pa.array(n)], ["lang", "code", "n"])


def fit_language_filter(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageFilter:
    """Learn which n-grams each language has from all labelled texts.

    Rows without a text or label teach nothing.  Without any labelled text the filter
    knows no language.
    """
    labelled = (docs.select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang"))
                .where("text IS NOT NULL AND lang IS NOT NULL"))
    counts = (labelled.mapInArrow(_count_grams, "lang string, code bigint, n bigint")
              .groupBy("lang", "code").agg(F.sum("n").alias("n")))
    shared_dir(docs.sparkSession)
    counts = counts.checkpoint()
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    own = (counts.join(F.broadcast(totals), "lang")  # a row for each language
           .where(F.col("n") >= LEAST_SHARE * F.col("total")).select("lang", "code").toPandas())
    languages = sorted(own["lang"].unique())
    owner = own["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(np.int64)
    return LanguageFilter(languages, owner, own["code"].to_numpy(np.int64))


def language(text: Column | str, model: LanguageFilter, docs: DataFrame) -> Column:
    """A text's language as a struct of lang_pred, score and known.

    known is the share of the text's n-grams that the language has, score its share
    among all languages' (0 to 1).  A text that is null or has no letter is ``und`` with
    score 0; ties go to the language that comes first in the alphabet.  If the filter
    knows no language, lang_pred is null for texts with letters.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # of fixed size

    @F.arrow_udf("struct<lang_pred: string, score: double, known: double>")
    def predict(texts: pa.Array) -> pa.Array:
        model, names, scores, known = shared.value, [], [], []
        for part in slices(texts):
            shares = model.shares(part)
            best, total = shares.argmax(axis=1), shares.sum(axis=1)
            top = shares[np.arange(len(part)), best]
            letters = np.array([any(map(str.isalpha, t)) for t in part.to_pylist()], bool)
            names += [model.languages[i] if ok else UNKNOWN for i, ok in zip(best, letters)]
            scores.append(np.where(letters & (total > 0), top / np.maximum(total, 1e-12), 0.0))
            known.append(np.where(letters, top, 0.0))
        flat = [np.concatenate(x) if x else np.zeros(0) for x in (scores, known)]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), *map(pa.array, flat)],
                                          ["lang_pred", "score", "known"])

    return predict(text)
