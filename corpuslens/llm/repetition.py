"""Repetition inside texts, found with suffix arrays over words.

The suffixes of all texts of a batch are sorted by doubling: windows of 1, 2, 4, ...
words are numbered, and only suffixes that still share their window go on.  Between
neighbours in that order, the common prefix gives the deepest interval of repeated
text to which a suffix belongs, and so the longest repeated passage that begins at
each word.  Passages that overlap are counted once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from corpuslens.llm.text_arrays import slices, text_bytes, words

REPEAT_WORDS = 5
SYMBOLS = b"#*$%&|<>"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat")


def longest_repeats(ids: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest passage from it on that also begins
    at another word of the same text.  ``text`` numbers the texts in order."""
    n = len(ids)
    out = np.zeros(n, np.int64)
    if n < 2:
        return out
    ends = np.searchsorted(text, text, side="right")
    # A suffix's rank is its group's first place in the sorted order, so a rank stays
    # as it is once the suffix is alone.
    active = np.arange(n)
    key = text.astype(np.int64) << 32 | ids.astype(np.int64)
    rank, levels, width = np.full(n, -1, np.int64), [], 1
    base = np.zeros(n, np.int64)
    while True:
        order = np.lexsort((key, base))
        sorted_base, sorted_key = base[order], key[order]
        new = np.ones(len(order), bool)
        new[1:] = (sorted_base[1:] != sorted_base[:-1]) | (sorted_key[1:] != sorted_key[:-1])
        group = np.flatnonzero(new)
        size = np.diff(np.append(group, len(order)))
        fresh = np.ones(len(order), bool)
        fresh[1:] = sorted_base[1:] != sorted_base[:-1]
        origin = np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))
        place = sorted_base + group[np.cumsum(new) - 1] - origin
        rank = rank.copy()
        rank[active[order]] = place
        levels.append(rank)
        shared = np.repeat(size, size) > 1
        active, base = active[order][shared], place[shared]
        if not len(active):
            break
        ahead = active + width
        key = np.where(ahead < ends[active], rank[np.minimum(ahead, n - 1)], -1)
        width *= 2
    suffixes = np.argsort(rank)
    a, b = suffixes[:-1].copy(), suffixes[1:].copy()
    common = np.zeros(n - 1, np.int64)
    going = text[a] == text[b]
    for k in range(len(levels) - 1, -1, -1):
        same = np.flatnonzero(going & (a < n) & (b < n))
        same = same[levels[k][a[same]] == levels[k][b[same]]]
        common[same] += 1 << k
        a[same] += 1 << k
        b[same] += 1 << k
    out[suffixes[:-1]] = common
    out[suffixes[1:]] = np.maximum(out[suffixes[1:]], common)
    return out


def covered(lengths: np.ndarray, least: int) -> np.ndarray:
    """Whether each word lies in a repeated passage of at least ``least`` words."""
    begin = np.flatnonzero(lengths >= least)
    steps = np.bincount(begin, minlength=len(lengths) + 1)
    steps -= np.bincount(begin + lengths[begin], minlength=len(lengths) + 1)
    return np.cumsum(steps[:-1]) > 0


def _per_text(flags: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(flags, dtype=np.int64))[starts])


def _repeated_lines(text: str) -> int:
    lines = [x for x in text.split("\n") if x.strip(" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def repetition(text: Column | str) -> Column:
    """Counts over a text's words as a struct: n_words, word_chars (characters in words),
    n_symbols (of #*$%&|<>), n_dup_lines (lines with a word that equal an earlier one),
    n_repeat_words (words in passages of five or more words that occur twice or more)
    and longest_repeat (words of the longest of these passages, 0 if there is none).

    A null text counts as empty, and all counts of an empty text are 0.
    """
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))

    @F.arrow_udf("struct<" + ", ".join(f"{c}: bigint" for c in COUNTS) + ">")
    def count(texts: pa.Array) -> pa.Array:
        out = [[np.zeros(0, np.int64)] for _ in COUNTS]
        for part in slices(texts):
            raw, offsets = text_bytes(part)
            found = words(raw, offsets)
            n_words = np.diff(found.starts)
            repeats = longest_repeats(found.ids, np.repeat(np.arange(len(part)), n_words))
            longest = np.zeros(len(part), np.int64)
            filled = np.flatnonzero(n_words)
            if len(filled):
                longest[filled] = np.maximum.reduceat(repeats, found.starts[filled])
            blank = (raw == 32) | ((raw >= 9) & (raw <= 13))
            counts = (n_words, _per_text(~blank & (raw & 0xC0 != 0x80), offsets),
                      _per_text(is_symbol[raw], offsets),
                      np.array([_repeated_lines(t) for t in part.to_pylist()], np.int64),
                      _per_text(covered(repeats, REPEAT_WORDS), found.starts),
                      np.where(longest >= REPEAT_WORDS, longest, 0))
            for column, values in zip(out, counts):
                column.append(values)
        return pa.StructArray.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in out], COUNTS)

    return count(text)
