"""Periodic runs: stretches of a text in which a sequence of words repeats itself.

A run is a stretch with smallest period q, three or more periods and a least number of
words long, that neither neighbouring word continues.  It is found by the place where
each suffix of the text read so far stood last:

1. The suffixes are the path of a suffix automaton's links from the state of the text
   read so far up to the root.  Neighbouring states whose strings stood last at the same
   place are one segment of that path.
2. A word that is appended turns its whole path into one segment, which ends there now.
   This is the access step of a link-cut tree, and it visits each older segment once.
3. A segment whose longest string is L words long and ended d words ago means that the
   last L + d words have period d.  Where the next word breaks that period, the stretch
   is a run: no earlier word continues it, since L is the longest such string.

Only passages in which every window of a few words stands elsewhere in the text, too,
can hold a run, so the automaton is built for those passages alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from corpuslens.llm.text_arrays import mixed, ragged_positions, slices, text_bytes, window_hashes, words

LEAST_WORDS, LEAST_PERIODS = 24, 3
# A run is covered by windows of so many words that all stand in it twice: it has room for
# two periods of them, since 3 q >= 2 q + 7 from a period of 7 on, and 24 words below that.
WINDOW_WORDS = 8

RUNS_TYPE = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, text: string>"


def suffix_links(sequence: list[int]) -> tuple[list[int], list[int], list[int]]:
    """The suffix automaton of a sequence: each state's link and longest string, and the
    state of every prefix.  State 1 is the root, and 0 stands for none."""
    following: list[dict[int, int]] = [{}, {}]
    link, longest, prefixes = [0, 0], [0, 0], []
    last = 1
    for word in sequence:
        state = len(link)
        following.append({})
        longest.append(longest[last] + 1)
        link.append(1)
        at, last = last, state
        while at and word not in following[at]:
            following[at][word] = state
            at = link[at]
        if at:
            target = following[at][word]
            if longest[target] != longest[at] + 1:
                copy = len(link)
                following.append(following[target].copy())
                longest.append(longest[at] + 1)
                link.append(link[target])
                link[target] = copy
                while at and following[at].get(word) == target:
                    following[at][word] = copy
                    at = link[at]
                target = copy
            link[state] = target
        prefixes.append(state)
    return link, longest, prefixes


class LastEnds:
    """Where the strings of each state ended last, kept for whole segments of link paths.

    Every segment is a splay tree, ordered by length, whose top holds the place.  ``up``
    leads from the top of one to the state above the segment."""

    def __init__(self, link: list[int], longest: list[int]):
        self.up, self.longest = link[:], longest
        self.shorter, self.longer = [0] * len(link), [0] * len(link)
        self.ended = [-1] * len(link)

    def _rotate(self, x: int) -> None:
        up, shorter, longer = self.up, self.shorter, self.longer
        parent = up[x]
        above = up[parent]
        if shorter[above] == parent:
            shorter[above] = x
        elif longer[above] == parent:
            longer[above] = x
        near, far = (shorter, longer) if shorter[parent] == x else (longer, shorter)
        inner = far[x]
        near[parent], far[x] = inner, parent
        if inner:
            up[inner] = parent
        up[x], up[parent] = above, x

    def _to_top(self, x: int) -> None:
        up, shorter, longer = self.up, self.shorter, self.longer
        while True:
            parent = up[x]
            if not parent or (shorter[parent] != x and longer[parent] != x):
                return
            above = up[parent]
            if above and (shorter[above] == parent or longer[above] == parent):
                self.ended[x] = self.ended[above]
                self._rotate(parent if (shorter[above] == parent) == (shorter[parent] == x) else x)
            else:
                self.ended[x] = self.ended[parent]
            self._rotate(x)

    def append(self, state: int, place: int) -> list[tuple[int, int]]:
        """Let all suffixes end at ``place``; the older segments of their path, each as
        its longest string and where that ended."""
        found, below, x = [], 0, state
        while x:
            self._to_top(x)
            ended = self.ended[x]
            if ended >= 0:
                found.append((self.longest[x], ended))
            if self.longer[x]:
                self.ended[self.longer[x]] = ended
            self.longer[x] = below
            below, x = x, self.up[x]
        self._to_top(state)
        self.ended[state] = place
        return found


def runs_of(sequence: list[int]) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of a sequence, by start, then period."""
    link, longest, prefixes = suffix_links(sequence)
    last_ends, runs, n = LastEnds(link, longest), [], len(sequence)
    # The root's string is empty, so its segment says nothing.
    for i, state in enumerate(prefixes):
        for length, ended in last_ends.append(state, i):
            period = i - ended
            whole = length + period
            if (whole >= LEAST_WORDS and whole >= LEAST_PERIODS * period
                    and (i + 1 == n or sequence[i + 1] != sequence[i + 1 - period])):
                runs.append((i + 1 - whole, whole, period))
    return sorted(runs, key=lambda r: (r[0], r[2]))


def repeated_passages(ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of the passages, long enough for a run, whose windows all stand
    in the same text again.  ``starts`` has the first word of each text, and the end."""
    text = np.repeat(np.arange(len(starts) - 1, dtype=np.uint64), np.diff(starts))
    keys = window_hashes(mixed(ids.astype(np.uint64)), WINDOW_WORDS)
    inside = np.arange(len(keys)) + WINDOW_WORDS <= starts[1:][text[:len(keys)].astype(np.int64)]
    keys = mixed(keys ^ mixed(text[:len(keys)]))
    order = np.argsort(keys)
    equal = keys[order[1:]] == keys[order[:-1]]
    again = np.zeros(len(keys), bool)
    again[order[1:][equal]] = True
    again[order[:-1][equal]] = True
    again &= inside
    edges = np.flatnonzero(np.diff(np.concatenate([[False], again, [False]]).astype(np.int8)))
    begin, end = edges[::2], edges[1::2] + WINDOW_WORDS - 1
    enough = end - begin >= LEAST_WORDS
    return begin[enough], end[enough]


def _joined(raw: np.ndarray, begin: np.ndarray, ends: np.ndarray, starts: np.ndarray, kept: np.ndarray) -> pa.StringArray:
    """The kept words of each text with one space between neighbours."""
    lengths = (ends - begin + 1)[kept]
    spaced = np.append(raw, np.uint8(32))[ragged_positions(begin[kept], lengths)]
    word_ends = np.append(0, np.cumsum(lengths))
    spaced[word_ends[1:] - 1] = 32
    edges = word_ends[np.append(0, np.cumsum(kept))[starts]]
    # The space after the last word of each text goes.
    filled = np.diff(edges) > 0
    spaced = np.delete(spaced, edges[1:][filled] - 1)
    offsets = edges - np.append(0, np.cumsum(filled))
    return pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(spaced))


def periodic_runs(text: Column | str) -> Column:
    """The runs of each text, and the text with each run cut down to its first period.

    ``runs`` has the first word's number, the length and the period of every run in words,
    by start, then period.  In ``text`` the words left are joined by single spaces.  Words
    are numbered from 0 and compared as they are written.  A null, empty or blank text has
    no runs and an empty text.  Long texts are read whole; memory grows with their length.
    """
    @F.arrow_udf(RUNS_TYPE)
    def find(texts: pa.Array) -> pa.Array:
        out = []
        for part in slices(texts):
            raw, offsets = text_bytes(part)
            found = words(raw, offsets)
            gap = np.flatnonzero((raw == 32) | ((raw >= 9) & (raw <= 13)))
            bounds = np.union1d(gap, offsets[1:])
            ends = bounds[np.searchsorted(bounds, found.begin, side="right")] if len(found.begin) else found.begin
            runs, again = [], np.zeros(len(found.ids) + 1, np.int64)
            for begin, end in zip(*repeated_passages(found.ids, found.starts)):
                for start, length, period in runs_of(found.ids[begin:end].tolist()):
                    runs.append((begin + start, length, period))
                    again[begin + start + period] += 1
                    again[begin + start + length] -= 1
            kept = np.cumsum(again[:-1]) == 0
            table = np.array(runs, np.int64).reshape(-1, 3)
            text = np.searchsorted(found.starts, table[:, 0], side="right") - 1
            listed = pa.StructArray.from_arrays(
                [pa.array(table[:, 0] - found.starts[text]), pa.array(table[:, 1]), pa.array(table[:, 2])],
                ["start", "length", "period"])
            per_text = np.searchsorted(text, np.arange(len(part) + 1)).astype(np.int32)
            out.append(pa.StructArray.from_arrays(
                [pa.ListArray.from_arrays(per_text, listed), _joined(raw, found.begin, ends, found.starts, kept)],
                ["runs", "text"]))
        return pa.concat_arrays(out) if out else pa.array([], pa.struct([
            ("runs", pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))), ("text", pa.string())]))

    return find(text)
