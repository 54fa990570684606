"""Segmentation cases and partition invariance of the ordered computations."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from corpuslens.operators import segment as SG
from corpuslens.plans import corpus
from corpuslens.sources.tables import current_lines

from .helpers import files_frame, lines_frame

SEGMENT_CASES = [
    (["pre", "isbn 1", "a", "isbn 2", "b"], ["pre", "isbn 1\na", "isbn 2\nb"]),
    (["isbn 1", "isbn 2"], ["isbn 1", "isbn 2"]),
    (["a", "ISBN 1", "lisbnx"], ["a\nISBN 1", "lisbnx"]),
    (["", "isbn 1"], ["isbn 1"]),
    (["", "", "isbn 1"], ["\n", "isbn 1"]),
]


def _cur(spark, files_lines, chunk_lines):
    return current_lines(lines_frame(spark, files_lines), files_frame(spark, files_lines),
                         chunk_lines=chunk_lines)


@pytest.mark.parametrize("chunk_lines", [1, 2, 3, 1 << 16])
@pytest.mark.parametrize("lines,books", SEGMENT_CASES)
def test_books_of_one_file(spark, lines, books, chunk_lines):
    got = SG.assemble_books(_cur(spark, {7: lines}, chunk_lines)).orderBy("start_line")
    assert [r.text for r in got.collect()] == books


def test_no_lines_no_books(spark):
    assert SG.assemble_books(_cur(spark, {}, 4)).count() == 0


@pytest.mark.parametrize("chunk_lines", [1, 2, 1 << 16])
def test_file_boundary_starts_a_book(spark, chunk_lines):
    cur = _cur(spark, {1: ["isbn 1", "a"], 2: ["b"]}, chunk_lines)
    books = SG.assemble_books(cur).orderBy("file_id", "start_line").collect()
    assert [r.text for r in books] == ["isbn 1\na", "b"]
    ids = SG.with_book_numbers(cur).orderBy("file_id", "line_no").select("book_no").collect()
    assert [r.book_no for r in ids] == [1, 1, 2]


@pytest.mark.parametrize("chunk_lines", [1, 3, 1 << 16])
def test_book_numbers_without_file_breaks(spark, chunk_lines):
    cur = _cur(spark, {1: ["pre", "isbn 1", "a"], 2: ["b", "isbn 2"], 3: ["c"]}, chunk_lines)
    ids = SG.with_book_numbers(cur, break_on_file=False).orderBy("file_id", "line_no")
    assert [r.book_no for r in ids.collect()] == [0, 1, 1, 1, 2, 2]
    ids = SG.with_book_numbers(cur, break_on_file=True).orderBy("file_id", "line_no")
    assert [r.book_no for r in ids.collect()] == [0, 1, 1, 2, 3, 4]


def _corpus(n_files=9, n_lines=23):
    out = {}
    for f in range(n_files):
        out[f * 3 + 1] = [("isbn %d" % i) if (i * 7 + f) % 5 == 0 else f"line {f} {i}"
                          for i in range(n_lines + f)]
    return out


@pytest.mark.parametrize("chunk_lines,file_block", [(1, 1), (4, 2), (1 << 16, 1024)])
def test_global_position_is_partition_invariant(spark, chunk_lines, file_block, monkeypatch):
    monkeypatch.setattr(SG, "FILE_BLOCK", file_block)
    corpus = _corpus()
    cur = _cur(spark, corpus, chunk_lines)
    got = [(r.file_id, r.line_no, r.seq)
           for r in SG.with_global_position(cur).orderBy("seq").collect()]
    want = [(f, i) for f in sorted(corpus) for i in range(len(corpus[f]))]
    assert [(a, b) for a, b, _ in got] == want
    assert [s for _, _, s in got] == list(range(len(want)))


@pytest.mark.parametrize("chunk_lines", [1, 5, 1 << 16])
def test_books_restore_lines(spark, chunk_lines):
    corpus = _corpus()
    books = SG.assemble_books(_cur(spark, corpus, chunk_lines), drop_empty=False)
    rebuilt = {}
    for r in books.collect():
        rebuilt.setdefault(r.file_id, []).append((r.start_line, r.text.split("\n")))
    for f, lines in corpus.items():
        joined = [line for _, part in sorted(rebuilt[f]) for line in part]
        assert joined == lines


def test_head_lines_and_first_file(spark):
    corpus = _corpus(4, 6)
    cur = _cur(spark, corpus, 2)
    head = SG.head_lines(cur, 10).orderBy("file_id", "line_no").collect()
    want = [(f, i) for f in sorted(corpus) for i in range(len(corpus[f]))][:10]
    assert [(r.file_id, r.line_no) for r in head] == want
    chunks = SG.head_chunks(cur, 10).collect()
    assert sorted((r.file_id, r.chunk) for r in chunks) == [(1, 0), (1, 1), (1, 2), (4, 0), (4, 1)]
    first = SG.first_file_lines(cur, files_frame(spark, corpus), 4).collect()
    assert sorted((r.file_id, r.line_no) for r in first) == [(1, i) for i in range(4)]


def test_latest_copy_wins_and_unlisted_files_drop(spark):
    import datetime as dt
    rows = [(1, 0, "old", dt.datetime(2026, 3, 2)), (1, 0, "new", dt.datetime(2026, 3, 9)),
            (1, 0, "new", dt.datetime(2026, 3, 9)), (1, 1, None, dt.datetime(2026, 3, 3)),
            (99, 0, "unlisted", dt.datetime(2026, 3, 3))]
    lines = spark.createDataFrame(rows, "file_id long, line_no long, line string, loaded_at timestamp")
    cur = current_lines(lines, files_frame(spark, [1]), chunk_lines=1)
    assert sorted((r.file_id, r.line_no, r.line) for r in cur.collect()) == [(1, 0, "new"), (1, 1, "")]


def test_rank_by_blocks(spark):
    df = spark.createDataFrame([(k,) for k in [5, 900, 3, 17, 2048, 4096, 1]], "k long")
    got = SG.with_rank(df, "k", "r", block=4).orderBy("k").collect()
    assert [r.r for r in got] == list(range(7))


def test_segmentation_plan_has_no_unpartitioned_window(spark):
    def gathered(df):
        """Whether a plan brings all rows into one partition."""
        return "SinglePartition" in df._jdf.queryExecution().executedPlan().toString()

    cur = _cur(spark, _corpus(), 4)
    assert gathered(cur.withColumn("n", F.row_number().over(Window.orderBy("line_no"))))
    assert not gathered(SG.assemble_books(cur))


def test_union_keeps_order_and_duplicates(spark):
    from corpuslens.sources.text_files import union_inputs
    a = spark.createDataFrame([(1, 0, "x"), (1, 1, "x")], "file_id long, line_no long, line string")
    b = spark.createDataFrame([(2, 0, "x")], "file_id long, line_no long, line string")
    got = union_inputs([a, b]).orderBy("input_no", "file_id", "line_no").collect()
    assert [(r.input_no, r.file_id, r.line) for r in got] == [(0, 1, "x"), (0, 1, "x"), (1, 2, "x")]


def test_read_text_files_in_order(spark, tmp_path):
    from corpuslens.sources.text_files import read_lines
    (tmp_path / "a.txt").write_text("isbn 1\nfirst\n\nthird\n")
    (tmp_path / "b.txt").write_text("b0\nb1")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8")
    try:
        got = read_lines(spark, [str(tmp_path / "a.txt"), str(tmp_path / "b.txt")])
        rows = [(r.file_id, r.line_no, r.line) for r in got.orderBy("file_id", "line_no").collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert rows == [(0, 0, "isbn 1"), (0, 1, "first"), (0, 2, ""), (0, 3, "third"),
                    (1, 0, "b0"), (1, 1, "b1")]


def test_books_shuffle_the_line_text_once(spark, sf0001):
    books = corpus.assemble_books(spark, sf0001)
    books.collect()
    plan = books._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    scans = [x for x in plan.splitlines() if "FileScan parquet" in x and "line_no" in x]
    assert len(scans) == 1
