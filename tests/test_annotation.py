"""Hand-worked cases for tokens, sentences, spelling, stems, tags and sentiment.

All words and texts below are made up for the tests.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from corpuslens.functions.nlp import sentence_array, token_array
from corpuslens.operators import vocab as V

from .helpers import text_frame

SENTENCE_CASES = [
    ("Mr. Dale paid 3.5 each. Why?!", ["Mr. Dale paid 3.5 each.", "Why?!"]),
    ("...", []),
    ("We met at 5 p.m. and left. Then A.M. came", ["We met at 5 p.m. and left.", "Then A.M. came"]),
    ("see e.g. this. And etc. too", ["see e.g. this.", "And etc. too"]),
    ("piano. no. 5 vol. 2", ["piano.", "no. 5 vol. 2"]),
    ("  lead  ", ["lead"]),
    ("a.m", ["a.", "m"]),
    ("3.5.6 ok", ["3.5.6 ok"]),
    ("end 3. 5 x", ["end 3.", "5 x"]),
    ("Hi!!! there? ", ["Hi!!!", "there?"]),
    ("xmr. y", ["xmr.", "y"]),
    ("\xa0 a b", ["a b"]),
]


def test_sentences(spark):
    df = text_frame(spark, [c[0] for c in SENTENCE_CASES])
    got = [r[0] for r in df.orderBy("id").select(sentence_array(F.col("text"))).collect()]
    assert got == [c[1] for c in SENTENCE_CASES]


def test_tokens_keep_apostrophes_and_cover_the_line(spark):
    lines = ["Don't stop, O'Neil!", "a\xa0b\tc", "3.5 ©x", "Ελα ΟΣ", ""]
    got = [r[0] for r in text_frame(spark, lines).orderBy("id")
           .select(token_array(F.col("text"))).collect()]
    assert got[0] == ["Don't", "stop", ",", "O'Neil", "!"]
    assert got[1] == ["a", "b", "c"]
    assert got[2] == ["3", ".", "5", "©", "x"]
    for line, toks in zip(lines, got):
        assert "".join(toks) == "".join(ch for ch in line if not ch.isspace())


def _brute_force_correction(t, known):
    def one_edit(a, b):
        if abs(len(a) - len(b)) > 1 or a == b:
            return False
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        s, l = (a, b) if len(a) < len(b) else (b, a)
        return any(l[:i] + l[i + 1:] == s for i in range(len(l)))
    cands = [(-n, w) for w, n in known.items() if one_edit(t, w)]
    return min(cands)[1] if cands else t


def test_private_use_characters_stay_in_sentences(spark):
    df = spark.createDataFrame([("Mr. X has 3.5 \ue000 dots. End.",)], "text string")
    assert df.select(sentence_array(F.col("text")).alias("s")).first().s == ["Mr. X has 3.5 \ue000 dots.", "End."]


def _nb_brute_force(rows):
    import re
    word = re.compile(r"[^\W_]+(?:'[^\W\d_]+)*")
    counts = {"positive": {}, "negative": {}}
    for text, label in rows:
        for w in word.findall(text.lower()):
            counts[label][w] = counts[label].get(w, 0) + 1
    vocab = set(counts["positive"]) | set(counts["negative"])
    tp, tn = sum(counts["positive"].values()), sum(counts["negative"].values())
    weights = {w: math.log((counts["positive"].get(w, 0) + 1) / (tp + len(vocab)))
               - math.log((counts["negative"].get(w, 0) + 1) / (tn + len(vocab))) for w in vocab}
    n_pos = sum(1 for _, l in rows if l == "positive")
    return weights, math.log(n_pos / (len(rows) - n_pos))


def test_approx_top_words_bound(spark):
    words = ["a"] * 500 + ["b"] * 300 + [f"w{i}" for i in range(2000)]
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(4)
    got = {r.word: r.n_est for r in V.approx_top_words(df, k=3, counters=100).collect()}
    bound = 3.5 * len(words) / 100
    assert set(got) >= {"a", "b"}
    assert abs(got["a"] - 500) <= bound and abs(got["b"] - 300) <= bound
