"""Canonical length-limited Huffman codes over token ids, on numpy arrays."""

from __future__ import annotations

from functools import cached_property

import numpy as np

from corpuslens.llm.text_arrays import ragged_positions


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Bits of each symbol's code, 0 for a symbol that never occurs.

    Package-merge: the lengths are the best possible with none above ``max_bits``.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) <= 1:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} symbols need codes of more than {max_bits} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[order].astype(np.float64)
    packages, is_leaf = np.zeros(0), []
    for _ in range(max_bits):
        merged = np.concatenate([leaves, packages])
        by_weight = np.argsort(merged, kind="stable")
        is_leaf.append(by_weight < len(leaves))
        merged = merged[by_weight]
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    wanted = 2 * len(used) - 2
    for level in reversed(is_leaf):
        n_leaves = int(level[:wanted].sum())
        lengths[order[:n_leaves]] += 1
        wanted = 2 * (wanted - n_leaves)
    return lengths


class HuffmanCode:
    """Canonical codes: by length, then by symbol.  The lengths define them fully."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = np.asarray(lengths, np.uint8)
        self.bits = int(self.lengths.max(initial=1))
        symbols = np.flatnonzero(self.lengths)
        self.order = symbols[np.argsort(self.lengths[symbols], kind="stable")]
        span = np.uint64(1) << (self.bits - self.lengths[self.order]).astype(np.uint64)
        first = np.cumsum(span) - span
        self.codes = np.zeros(len(self.lengths), np.uint64)
        self.codes[self.order] = first >> (self.bits - self.lengths[self.order]).astype(np.uint64)
        self.span = span

    @cached_property
    def table(self) -> np.ndarray:
        """32 times the symbol plus the code length, for every possible next ``bits`` bits."""
        symbols = np.zeros(1 << self.bits, np.int32)
        found = np.repeat(self.order, self.span.astype(np.int64))
        symbols[:len(found)] = found
        return symbols << 5 | self.lengths[symbols]

    def encode(self, ids: np.ndarray, sizes: np.ndarray, every: int) -> tuple[bytes, np.ndarray, np.ndarray]:
        """The codes of several lists of ids, each from a whole byte on.

        ``sizes`` has the number of ids of each list.  Returns all codes, the bytes that each
        list takes, and the bit of its list at which every ``every``-th id of it begins.
        """
        if not len(ids):
            return b"", np.zeros(len(sizes), np.int64), np.zeros(0, np.int64)
        lengths = self.lengths[ids].astype(np.int64)
        ends = np.cumsum(lengths)
        last = np.cumsum(sizes)
        until = np.append(0, ends)[last]
        n_bytes = (np.diff(until, prepend=0) + 7) // 8
        first_bit = 8 * (np.cumsum(n_bytes) - n_bytes)
        begin = ends - lengths + np.repeat(first_bit - np.append(0, until[:-1]), sizes)
        word = begin >> 5
        # Each code lies in the 64 bits from the 32-bit word in which it begins.
        shifted = self.codes[ids] << (64 - lengths - (begin & 31)).astype(np.uint64)
        first = np.flatnonzero(np.diff(word, prepend=-1))
        both = np.bitwise_or.reduceat(shifted, first)
        out = np.zeros(int(begin[-1] >> 5) + 2, np.uint32)
        out[word[first]] |= (both >> np.uint64(32)).astype(np.uint32)
        out[word[first] + 1] |= both.astype(np.uint32)
        n_marks = -(-np.asarray(sizes) // every)
        marks = np.repeat(last - sizes, n_marks) + every * ragged_positions(np.zeros_like(n_marks), n_marks)
        return out.astype(">u4").tobytes()[:int(n_bytes.sum())], n_bytes, begin[marks] - np.repeat(first_bit, n_marks)

    def decode(self, payload: bytes, checkpoints: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The ids that begin at each checkpoint, a bit of the payload: so many as ``sizes``
        has for it.  All checkpoints are decoded at once."""
        if not len(checkpoints):
            return np.zeros(0, np.int32)
        table = self.table
        raw = np.frombuffer(payload + bytes(8), np.uint8).astype(np.uint32)
        windows = raw[:-3] << 24 | raw[1:-2] << 16 | raw[2:-1] << 8 | raw[3:]
        # Longest first, so that those still being decoded are the first ones.
        order = np.argsort(-sizes, kind="stable")
        at, left = checkpoints[order], np.searchsorted(-sizes[order], -np.arange(sizes.max()))
        place = (np.cumsum(sizes) - sizes)[order]
        out = np.zeros(int(sizes.sum()), np.int32)
        for step, n in enumerate(left):
            now = at[:n]
            ahead = (windows[now >> 3] << (now & 7).astype(np.uint32)) >> np.uint32(32 - self.bits)
            found = table[ahead]
            out[place[:n] + step] = found >> 5
            now += found & 31
        return out
