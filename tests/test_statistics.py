"""Statistics of sentences, words and fragments, by hand and against brute force."""

from __future__ import annotations

import random
import re
from statistics import median_low

import pytest
from corpuslens.operators import stats as ST

BOOKS = [(1, 0, "a b. c"), (1, 5, "a"), (2, 0, "b b b. a  c."), (3, 0, None)]


def _books(spark, rows):
    return spark.createDataFrame(rows, "file_id long, start_line long, text string").repartition(3)


def brute_statistics(texts):
    sentences = [re.split(r"[ \t\n\x0b\f\r]+", s) for t in texts for s in t.split(".")]
    sizes = [len(s) for s in sentences]
    return (len(sizes), sum(sizes), len({w for s in sentences for w in s}),
            pytest.approx(sum(sizes) / len(sizes)), median_low(sizes))


def test_words_per_sentence(spark):
    # The space after a full stop leaves an empty field before the first word.
    got = ST.words_per_sentence(ST.explode_sentences(_books(spark, [(1, 0, "a b. c"), (2, 3, "x")])))
    assert sorted(tuple(r) for r in got.collect()) == [(1, 0, 0, 2), (1, 0, 1, 2), (2, 3, 0, 1)]


def test_statistics_match_brute_force(spark):
    rng = random.Random(3)
    texts = [".".join(" ".join(rng.choices("abcdefgh", k=rng.randint(1, 9))) for _ in range(rng.randint(1, 8)))
             for _ in range(30)]
    books = _books(spark, [(i, 0, t) for i, t in enumerate(texts)])
    assert tuple(ST.corpus_statistics(books).first()) == (30, *brute_statistics(texts))
    got = {r.file_id: tuple(r)[2:] for r in ST.per_book_statistics(books).collect()}
    assert got == {i: brute_statistics([t]) for i, t in enumerate(texts)}


def test_statistics_of_blank_and_missing_text(spark):
    dropped = ST.corpus_statistics(_books(spark, [(1, 0, "a  b. . c"), (2, 0, None), (3, 0, " ")]), drop_empty=True)
    assert tuple(dropped.first()) == (3, 2, 3, 3, 1.5, 1.0)
    assert tuple(ST.corpus_statistics(_books(spark, [])).first()) == (0, 0, 0, 0, None, None)


def test_statistics_plan_has_no_median_by_word(spark):
    plan = ST.corpus_statistics(_books(spark, BOOKS))._jdf.queryExecution().executedPlan().toString()
    assert "percentile" not in plan
