"""Texts of an Arrow batch as numpy arrays: slices, words, and their hashes.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return.  Words are numbered exactly (by value, not by hash)
within a slice, so work inside one text needs no hashing.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in slices of about this many bytes, which bounds a
# task's memory whatever the batch size; one longer text is a slice of its own.
SLICE_BYTES = 1 << 20


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.StringArray]:
    """Consecutive parts of a column of texts; null reads as ''."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < len(texts):
        base = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, base + max_bytes, side="right")))
        yield texts.slice(first, last - first)
        first = last


def text_bytes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes end to end, and the offsets where each begins."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4)
    data = texts.buffers()[2]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    raw = np.frombuffer(data, np.uint8, offsets[-1] - offsets[0], offsets[0])
    return raw, offsets.astype(np.int64) - offsets[0]


def lower_ascii(raw: np.ndarray) -> np.ndarray:
    """A-Z in lower case, all other bytes as they are."""
    return np.where((raw >= 65) & (raw <= 90), raw | 32, raw)


class Words(NamedTuple):
    ids: np.ndarray       # each word's number; equal words have equal numbers
    values: pa.Array      # the distinct words as binary, by number
    starts: np.ndarray    # index into ids of each text's first word, and the end
    begin: np.ndarray     # byte offset of each word in the slice


def words(raw: np.ndarray, offsets: np.ndarray) -> Words:
    gap = (raw == 32) | ((raw >= 9) & (raw <= 13))
    first = ~gap
    first[1:] &= gap[:-1]
    inner = offsets[:-1][offsets[:-1] < len(raw)]
    first[inner] = ~gap[inner]
    begin = np.flatnonzero(first)
    packed = raw[~gap]
    before = np.cumsum(~gap, dtype=np.int64)
    ends = np.append(before[begin] - 1, len(packed)).astype(np.int32)
    found = pa.Array.from_buffers(pa.binary(), len(begin),
                                  [None, pa.py_buffer(ends), pa.py_buffer(packed)])
    coded = found.dictionary_encode()
    return Words(coded.indices.to_numpy(zero_copy_only=False), coded.dictionary,
                 np.searchsorted(begin, offsets), begin)


def word_hashes(found: Words) -> np.ndarray:
    """A 64-bit hash of every word, the same in every task."""
    if not len(found.values):
        return np.zeros(0, np.uint64)
    distinct = np.array(found.values.to_pylist(), dtype=object)
    return pd.util.hash_array(distinct, categorize=False)[found.ids]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (the finalizer of SplitMix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """The hash of every window of ``width`` consecutive words, in order."""
    n = max(0, len(hashes) - width + 1)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = mixed(out * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + n])
    return out


def ragged_positions(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each (start, length), end to end."""
    total = int(lengths.sum())
    shift = np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
    return np.arange(total, dtype=np.int64) + shift


def joined(parts: list[np.ndarray], kind: type) -> np.ndarray:
    """The arrays end to end.  ``parts`` is emptied on the way, so that they and the result
    don't take memory at the same time."""
    out, at = np.empty(sum(map(len, parts)), kind), 0
    for i, part in enumerate(parts):
        out[at:at + len(part)] = part
        at += len(part)
        parts[i] = part[:0].copy()
    return out
