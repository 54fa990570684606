"""Small tables built inside the tests."""

from __future__ import annotations

import datetime as dt

from corpuslens.sources.tables import CORPUS_FILES_SCHEMA, CORPUS_LINES_SCHEMA

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def lines_frame(spark, files_lines, loaded_at=T0):
    """files_lines: {file_id: [line, ...]} -> a corpus_lines table, one delivery each."""
    rows = [(fid, i, line, loaded_at) for fid, ls in files_lines.items() for i, line in enumerate(ls)]
    return spark.createDataFrame(rows, CORPUS_LINES_SCHEMA)


def files_frame(spark, file_ids):
    rows = [(f, f"shelf/f{f}.txt", "fiction", "en", T0) for f in file_ids]
    return spark.createDataFrame(rows, CORPUS_FILES_SCHEMA)


def text_frame(spark, texts, col="text"):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], f"id long, {col} string")
