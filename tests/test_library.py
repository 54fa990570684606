"""Catalogue, sentiment arcs, keywords and topics of books against plain Python."""

from __future__ import annotations

import math
import os
import random
import re

import numpy as np
import pytest
from corpuslens.operators import segment as SG
from corpuslens.operators.catalogue import catalogue
from corpuslens.sources.tables import current_lines, read_table
from tests.helpers import files_frame, lines_frame


def book_lines(spark, files_lines, chunk_lines=3):
    """Chunks of three lines, so that books go on in other chunks."""
    cur = current_lines(lines_frame(spark, files_lines), files_frame(spark, files_lines), chunk_lines=chunk_lines)
    return SG.with_start_line(cur)


def words_of(text):
    return [w.lower() for w in re.findall(r"[^\W_]+", text)]


# Made-up first lines and copyright notices.
@pytest.mark.parametrize("opening, found", [
    ("isbn-13 : 979-1-234567-89-0", ["9791234567890"]), ("isbn 0-8044-2957-x isbn 080442957X", ["080442957X"]),
    ("isbn 123456789", []), ("isbn 123456789x 1234567890 123456789X", ["123456789X", "1234567890"]), ("ISBN isbn", [])])
def test_isbns(spark, opening, found):
    rows = catalogue(book_lines(spark, {1: ["0123456789 preamble", opening, "isn 9876543210"]}), files_frame(spark, [1])).collect()
    assert {r.start_line: r.isbns for r in rows} == {0: [], 1: found}


@pytest.mark.parametrize("lines, year", [
    (["copyright 1999"], 1999), (["(C)2001 x", "copyright 1990"], 2001), (["copyright 19999 © 2004"], 2004),
    (["copyright (c)   2010"], 2010), (["copyright by 1999"], None), (["copyright", "1999"], None), (["Copyright\t1999"], None)])
def test_copyright_year(spark, lines, year):
    (row,) = catalogue(book_lines(spark, {4: ["isbn", *lines]}), files_frame(spark, [4, 5])).collect()
    assert (row.copyright_year, row.n_lines, row.lang, row.collection) == (year, len(lines) + 1, "en", "fiction")


def log_likelihood(counts, topics, steps=200):
    """Mean log probability of a word when each book (a row) has its best mixture of topics."""
    total = 0.0
    for row in counts:
        used = np.flatnonzero(row)
        p, mix = topics[:, used], np.full(len(topics), 1 / len(topics))
        for _ in range(steps):
            joint = mix[:, None] * p
            mix = (joint / joint.sum(0) * row[used]).sum(1) / row[used].sum()
        total += (row[used] * np.log(mix @ p)).sum()
    return total / counts.sum()
