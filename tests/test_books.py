"""Length histograms against a brute-force count, including edge cases."""

from __future__ import annotations

import random

from corpuslens.operators import books as B


def _brute(values, k):
    vals = [v for v in values if v is not None]
    if not vals:
        return []
    m, big = min(vals), max(vals)
    if m == big:
        return [(0, float(m), float(big), len(vals))]
    counts = [0] * k
    for v in vals:
        counts[min(k - 1, (v - m) * k // (big - m))] += 1
    return [(b, m + b * (big - m) / k, float(big) if b == k - 1 else m + (b + 1) * (big - m) / k,
             counts[b]) for b in range(k)]


def _hist(spark, values, bins):
    df = spark.createDataFrame([(v,) for v in values], "num_words long").repartition(3)
    return sorted(tuple(r) for r in B.length_histogram(df, bins=bins).collect())


def test_histogram_matches_brute_force(spark):
    rng = random.Random(7)
    values = [rng.randint(0, 5000) for _ in range(400)] + [None, 0, 5000, 5000]
    got = _hist(spark, values, 9)
    want = _brute(values, 9)
    assert [(b, n) for b, _, _, n in got] == [(b, n) for b, _, _, n in want]
    for (_, lo, hi, _), (_, wlo, whi, _) in zip(got, want):
        assert abs(lo - wlo) < 1e-9 and abs(hi - whi) < 1e-9
    assert sum(n for *_, n in got) == len(values) - 1


def test_histogram_edge_cases(spark):
    assert _hist(spark, [3, 3, 7, 10, None], 3) == _brute([3, 3, 7, 10], 3)
    assert [(b, n) for b, _, _, n in _hist(spark, [3, 3, 7, 10], 3)] == [(0, 2), (1, 1), (2, 1)]
    assert _hist(spark, [5, 5], 4) == [(0, 5.0, 5.0, 2)]
    assert _hist(spark, [None], 4) == []
    assert _hist(spark, [], 4) == []


def test_histogram_plan_has_no_keyless_window(spark):
    df = spark.createDataFrame([(v,) for v in range(50)], "num_words long")
    plan = B.length_histogram(df, bins=5)._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan
