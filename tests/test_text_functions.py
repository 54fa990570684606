"""Hand-worked cases for trims, whitespace, phrases, word counts and fragments."""

from __future__ import annotations

import pytest

from corpuslens.functions import text as T
from corpuslens.operators import stats as ST

from .helpers import text_frame

COUNT_CASES = [
    ("", 1, 1, 0), ("   ", 2, 0, 0), ("a b", 2, 2, 2), (" a b", 3, 3, 2), ("a b ", 3, 2, 2),
    ("a\tb\nc", 3, 3, 3), ("a\xa0b", 1, 1, 1), (None, None, None, None),
]


def test_word_count_modes(spark):
    df = text_frame(spark, [c[0] for c in COUNT_CASES])
    got = df.orderBy("id").select(T.count_words("text", "fields"), T.count_words("text", "jvm"),
                                  T.count_words("text", "tokens")).collect()
    assert [tuple(r) for r in got] == [c[1:] for c in COUNT_CASES]


CLEAN_CASES = [
    ("  isbn : 123  copyright 2013 ", " : 123  2013"),
    ("\ta b\n", " a b "),
    ("isbn-13 : 978", "-13 : 978"),
    ("ISBN Copyright", "ISBN Copyright"),
    ("isbn13 copyrighted", "isbn13 copyrighted"),
    ("all  rights\nreserved.", "."),
    ("printed in the u.s.a. today", ". today"),
    ("all rights isbn reserved", "all rights  reserved"),
    ("éisbn isbné", "éisbn isbné"),
]


def test_clean_books_cases(spark):
    df = text_frame(spark, [c[0] for c in CLEAN_CASES])
    got = [r[0] for r in df.orderBy("id").select(T.clean_text("text")).collect()]
    assert got == [c[1] for c in CLEAN_CASES]


def test_control_trim_and_lowercase(spark):
    df = text_frame(spark, ["\ta b\n", "ISBN Copyright x", "\x01 \x1fz\x00"])
    got = [tuple(r) for r in df.orderBy("id").select(
        T.clean_text("text", trim="control"), T.clean_text("text", lowercase=True)).collect()]
    assert got[0] == ("a b", " a b ")
    assert got[1][1] == "  x"
    assert got[2][0] == "z"


def test_trim_and_normalize_are_idempotent(spark):
    df = text_frame(spark, ["  a \t b  ", "\t a\n", " \xa0 x \xa0 ", "", None])
    once = df.select("id", T.trim_spaces("text").alias("t"), T.normalize_whitespace("text").alias("n"))
    twice = once.select("id", T.trim_spaces("t").alias("t"), T.normalize_whitespace("n").alias("n"))
    assert sorted(once.collect()) == sorted(twice.collect())
    got = {r.id: r.n for r in once.collect()}
    assert got[1] == " a "


FRAGMENT_CASES = [
    ("a isbn-13 b", ["a", "b"]), ("isbn-13 b", ["", "b"]), ("a isbn-13", ["a"]),
    ("a isbn-13 ", ["a", ""]), ("isbn-13", []), ("", [""]), ("aisbn-13isbn-13b", ["a", "", "b"]),
]


def _book(spark, text):
    return spark.createDataFrame([(0, 0, text)], "file_id long, start_line long, text string")


def test_statistics_example(spark):
    row = ST.corpus_statistics(_book(spark, "the cat sat. the dog ran.")).collect()[0]
    assert tuple(row)[:4] == (1, 3, 8, 6)
    assert row[4] == pytest.approx(8 / 3) and row[5] == 3.0


def test_statistics_drop_empty_example(spark):
    row = ST.corpus_statistics(_book(spark, "the cat sat. the dog ran."), drop_empty=True).collect()[0]
    assert tuple(row) == (1, 2, 6, 5, 3.0, 3.0)


def test_statistics_of_no_books(spark):
    empty = spark.createDataFrame([], "file_id long, start_line long, text string")
    assert tuple(ST.corpus_statistics(empty).collect()[0]) == (0, 0, 0, 0, None, None)


def test_statistics_count_words_rows(spark):
    books = _book(spark, " a b.  c..d e f. ")
    stats = ST.corpus_statistics(books).collect()[0]
    words = ST.explode_words(ST.explode_sentences(books))
    assert stats.num_words == words.count()
    assert stats.num_unique_words == words.select("word").distinct().count()
