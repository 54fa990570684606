"""Set phrases and the search index of books against plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from corpuslens.operators import segment as SG
from corpuslens.operators.collocations import collocations, word_pairs
from corpuslens.operators.search import search
from corpuslens.sources.tables import current_lines
from tests.helpers import files_frame, lines_frame

WORD = re.compile(r"[^\W_]+(?:'[^\W\d_]+)*")


def pairs_of(text):
    found = list(WORD.finditer(text))
    return [(a[0].lower(), b[0].lower()) for a, b in zip(found, found[1:]) if not text[a.end():b.start()].strip(" \t\n\v\f\r")]


def scored(pairs, least):
    first, second, total = Counter(), Counter(), sum(pairs.values())
    for (a, b), n in pairs.items():
        first[a] += n
        second[b] += n
    return {(a, b): (n, pytest.approx(math.log2(n * total / (first[a] * second[b])), abs=1e-9))
            for (a, b), n in pairs.items() if n >= least}


def test_pairs_span_lines_and_chunks_but_no_marks(spark):
    rng = random.Random(3)
    some = ["", " \t", "No no no", "the, end", "don't 'stop", "...", "the end", "end.", "(The", "isbn", "a'5 x'y5", "\r"]
    files = {f: [rng.choice(some) for _ in range(200)] for f in (1, 5)}
    want = Counter()
    for lines in files.values():
        for book in re.split(r"\n(?=isbn)", "\n".join(lines)):
            want.update(pairs_of(book))
    cur = SG.with_start_line(current_lines(lines_frame(spark, files), files_frame(spark, files), chunk_lines=3))
    assert {(r[0], r[1]): r[2] for r in word_pairs(cur).collect()} == want
    assert {(r[0], r[1]): (r[2], r[3]) for r in collocations(cur, 7).collect()} == scored(want, 7)


def test_pairs_of_nothing(spark):
    cur = SG.with_start_line(current_lines(lines_frame(spark, {1: ["", "one"]}), files_frame(spark, [1])))
    assert collocations(cur).count() == 0
