"""Whole report jobs against plain Python over the same lines."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import pytest

from corpuslens.plans import corpus_sql as Q
from corpuslens.plans import ingest, report

from .conftest import duck
from .test_statistics import brute_statistics


def test_report_of_sampled_books(spark, sf0001, tmp_path):
    books = duck(sf0001).execute(f"WITH {Q.CLEANED_CTE} SELECT file_id, start_line, text FROM cleaned").fetchall()
    sampled = [text for file_id, start, text in books
               if int(hashlib.md5(f"42:{file_id}:{start}".encode()).hexdigest()[:8], 16) < 0.5 * 2 ** 32]
    got = report.corpus_report(spark, sf0001, str(tmp_path / "report"), fraction=0.5, seed=42).first()
    assert 0 < len(sampled) < len(books)
    assert tuple(got) == (len(sampled), *brute_statistics(sampled))


def test_exported_tables_read_back_equal(spark, sf0001, tmp_path):
    got = ingest.export_report_tables(spark, sf0001, str(tmp_path / "export")).collect()
    assert {r.name: r.ok for r in got} == {"statistics": True, "histogram": True, "top_books": True}
    assert {r.name: r.n_rows for r in got}["statistics"] == 1


@pytest.mark.parametrize("n", [300, 2000])
def test_long_books_of_first_lines(spark, sf0001, tmp_path, n):
    lines = duck(sf0001).execute(
        f"WITH {Q.CURRENT_LINES_CTE} SELECT line FROM cur WHERE file_id = (SELECT min(file_id) FROM corpus_files) "
        f"ORDER BY line_no LIMIT {n}").fetchall()
    books = [[]]
    for (line,) in lines:
        if "isbn" in line:
            books.append([])
        books[-1].append(line)
    sizes = []
    for text in (" ".join(b) for b in books if b):
        # Empty fields count at the start of a text, not at its end.
        fields = re.split(r"[ \t\n\x0b\f\r]+", text)
        while len(fields) > 1 and not fields[-1]:
            fields.pop()
        sizes.append(len(fields))
    got = report.long_book_length_frequencies(spark, sf0001, str(tmp_path / "lengths"), n=n, min_words=20).collect()
    assert {r.num_words: r.n_books for r in got} == Counter(s for s in sizes if s >= 20)
