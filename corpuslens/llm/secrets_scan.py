"""Secrets in texts: by their context or prefix, and by a format learned from those.

What the patterns find are labelled credentials.  From a sample of each kind an
automaton is inferred, and one more from a sample of all other runs of credential
characters, most of which are long words.  Every such run in any text is then scored: it is
a secret if its format is likely under the automaton of a kind, and less likely as an
ordinary run.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from heapq import nsmallest
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuslens.llm.format_grammar import FormatAutomaton
from corpuslens.session import new_run_dir

# Kinds in the order in which spans that begin together are listed, with the group that
# holds the credential and its least length.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?((?-i:[A-Za-z0-9+/_.=-]+))""",
                          re.ASCII | re.IGNORECASE), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
LEARNED = "format"
ORDINARY = "ordinary"
# Runs of the characters that credentials consist of, as long as the shortest known kind.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % min(least for _, _, least in PATTERNS.values()))
# Examples of each kind from which its automaton is inferred, and how few are too few.
MAX_EXAMPLES, LEAST_EXAMPLES = 400, 20

SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"


def known_spans(text: str) -> list[tuple[int, int, str, str]]:
    """(start, order of the kind, end, kind, credential) of what the patterns find."""
    out = []
    for order, (kind, (pattern, group, least)) in enumerate(PATTERNS.items()):
        out += [(m.start(), order, m.end(), kind, m[group]) for m in pattern.finditer(text) if len(m[group]) >= least]
    return sorted(out)


def other_runs(text: str, found: list[tuple[int, int, str, str]]) -> Iterator[re.Match]:
    """Candidates that overlap nothing of what the patterns found."""
    taken = sorted((start, end) for start, _, end, _, _ in found)
    k = last = 0
    for m in CANDIDATE.finditer(text):
        while k < len(taken) and taken[k][0] < m.end():
            last = max(last, taken[k][1])
            k += 1
        if m.start() >= last:
            yield m


def all_spans(text: str, formats: dict[str, FormatAutomaton]) -> list[dict]:
    """Known spans, and runs that look like one of the formats and not like an ordinary run."""
    found = known_spans(text)
    ordinary = formats.get(ORDINARY)
    secret = [f for kind, f in formats.items() if kind != ORDINARY]
    learned = [(m.start(), len(PATTERNS), m.end(), LEARNED, m[0]) for m in (other_runs(text, found) if secret else ())
               if any(f.accepts(m[0], ordinary) for f in secret)]
    return [{"kind": kind, "start": start, "end": end} for start, _, end, kind, _ in sorted(found + learned)]


def _picked(values: set[str]) -> list[str]:
    return nsmallest(MAX_EXAMPLES, values, key=lambda v: (crc32(v.encode()), v))


def learn_formats(docs: DataFrame, text: str = "text") -> dict[str, FormatAutomaton]:
    """An automaton for each kind of credential that the texts have enough examples of, and
    one for ordinary runs.

    The examples are at most MAX_EXAMPLES different ones of each kind, picked by hash from
    all texts.
    """
    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The smallest hashes of all texts are among the smallest of each task.
        best: dict[str, set[str]] = {}
        for batch in batches:
            for t in batch.column(0).to_pylist():
                found = known_spans(t or "")
                for *_, kind, value in found:
                    best.setdefault(kind, set()).add(value)
                best.setdefault(ORDINARY, set()).update(m[0] for m in other_runs(t or "", found))
                for kind, values in best.items():
                    if len(values) > 20 * MAX_EXAMPLES:
                        best[kind] = set(_picked(values))
        rows = [(kind, value) for kind, values in best.items() for value in _picked(values)]
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.string()) for k in (0, 1)], ["kind", "value"])

    path = f"{new_run_dir(docs.sparkSession, 'credentials')}/examples"
    docs.select(text).mapInArrow(examples, "kind string, value string").distinct().write.parquet(path)
    found, out = docs.sparkSession.read.parquet(path), {}
    for kind in (*PATTERNS, ORDINARY):
        picked = (found.where(F.col("kind") == kind).select("value")
                  .orderBy(F.crc32(F.col("value").cast("binary")), "value").limit(MAX_EXAMPLES).toPandas()["value"].tolist())
        if len(picked) >= LEAST_EXAMPLES:
            out[kind] = FormatAutomaton(picked)
    return out


def secret_spans(text: Column | str, formats: dict[str, FormatAutomaton]) -> Column:
    """All secrets of a text, by start: their kind, and start and end in code points.

    What the patterns find is always listed, also where kinds overlap; a span of kind
    ``format`` overlaps none of these.  A null or empty text has no spans.
    """
    @F.arrow_udf(SPANS_TYPE)
    def find(texts: pa.Array) -> pa.Array:
        return pa.array([all_spans(t or "", formats) for t in texts.to_pylist()],
                        pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))

    return find(text)
