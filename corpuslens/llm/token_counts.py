"""Token counts of texts by rank-synchronous merging of symbol arrays.

All distinct pre-tokens of a batch lie end to end in one array of symbols.  In
every step each pre-token merges its own lowest-ranked pair, at all places where
it occurs, at the same time as all others.  What is left when no pair can merge
is the number of tokens.  No token id is ever looked up in a text.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from corpuslens.llm.pretokens import KEPT_PRETOKENS, byte_symbols, cutter
from corpuslens.llm.text_arrays import slices

NO_PAIR = np.iinfo(np.int32).max


class SymbolMerger:
    """Counts the symbols that remain of each pre-token under a vocabulary's merges."""

    def __init__(self, vocabulary: str):
        tokenizer = json.loads(vocabulary)
        ids = tokenizer["model"]["vocab"]
        self.added = {t["content"].encode() for t in tokenizer["added_tokens"]}
        self.size = len(ids)
        self.of_byte = np.zeros(256, np.int64)
        for symbol, byte in byte_symbols().items():
            self.of_byte[byte] = ids[symbol]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in tokenizer["model"]["merges"]]
        keys = np.array([ids[a] * self.size + ids[b] for a, b in pairs], np.int64)
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)
        self.rank_of_key = np.argsort(keys, kind="stable").astype(np.int32)
        self.keys = keys[self.rank_of_key]
        self.known: dict[bytes, int] = {}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.rank_of_key[at], NO_PAIR)

    def remaining(self, raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Symbols left of each non-empty byte sequence raw[offsets[i]:offsets[i + 1]]."""
        symbols, lengths = self.of_byte[raw], np.diff(offsets)
        out, open_ = lengths.copy(), np.arange(len(lengths))
        ranks = np.full(len(symbols), NO_PAIR, np.int32)  # of each symbol with the next
        ranks[:-1] = self._ranks(symbols[:-1], symbols[1:])
        ranks[offsets[1:] - 1] = NO_PAIR
        while len(open_):
            starts = np.cumsum(lengths) - lengths
            lowest = np.minimum.reduceat(ranks, starts)
            going = lowest != NO_PAIR
            if not going.all():
                out[open_[~going]] = lengths[~going]
                keep = np.repeat(going, lengths)
                symbols, ranks = symbols[keep], ranks[keep]
                open_, lengths, lowest = open_[going], lengths[going], lowest[going]
                if not len(open_):
                    break
            hit = np.flatnonzero(ranks == np.repeat(lowest, lengths))
            # In a run such as "aaa" the pairs overlap: every second one merges.
            run = np.maximum.accumulate(np.where(np.diff(hit, prepend=-2) > 1, np.arange(len(hit)), 0))
            hit = hit[(np.arange(len(hit)) - run) % 2 == 0]
            symbols[hit] = self.merged[ranks[hit]]
            keep = np.ones(len(symbols), bool)
            keep[hit + 1] = False
            sequence = np.searchsorted(np.cumsum(lengths), hit, side="right")
            lengths = lengths - np.bincount(sequence, minlength=len(lengths))
            ends = np.cumsum(lengths) - 1
            symbols, ranks = symbols[keep], ranks[keep]
            changed = hit - np.arange(len(hit))
            changed = np.unique(np.concatenate([changed, changed[changed > 0] - 1]))
            changed = changed[changed < len(symbols) - 1]
            ranks[changed] = self._ranks(symbols[changed], symbols[changed + 1])
            ranks[ends] = NO_PAIR
        return out

    def counts(self, values: pa.Array) -> np.ndarray:
        """Tokens of each distinct pre-token; counts are kept for later batches."""
        pieces = values.to_pylist()
        if len(self.known) + len(pieces) > KEPT_PRETOKENS:
            self.known = {}
        new = [x for x in pieces if x not in self.known]
        if new:
            raw = np.frombuffer(b"".join(new), np.uint8)
            offsets = np.append(0, np.cumsum(np.fromiter(map(len, new), np.int64, len(new))))
            self.known.update(zip(new, self.remaining(raw, offsets).tolist()))
            self.known.update((x, 1) for x in self.added.intersection(new))
        return np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))


@lru_cache(maxsize=2)
def _merger(vocabulary: str) -> SymbolMerger:
    return SymbolMerger(vocabulary)


def token_count(text: Column | str, vocabulary: str) -> Column:
    """The number of tokens of a text under a byte-level BPE vocabulary (the content
    of its tokenizer file), without begin or end tokens.

    A null or empty text has 0.  A special token spelled out in a text counts as one,
    as the tokenizers library has it by default.  Texts are counted whole.
    """
    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        cut, merger, out = cutter(vocabulary), _merger(vocabulary), []
        for part in slices(texts):
            found = cut(part)
            total = np.append(0, np.cumsum(merger.counts(found.values)[found.index]))
            out.append(np.diff(total[found.starts]))
        return pa.array(np.concatenate(out) if out else [], pa.int64())

    return count(text)
