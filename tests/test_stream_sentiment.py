"""Sentence labels kept current over a restarted stream."""

from __future__ import annotations

import datetime as dt

from corpuslens.sources.tables import CORPUS_LINES_SCHEMA
from corpuslens.streaming import jobs as J
from tests.helpers import T0, files_frame


def test_labels_after_a_restart_and_late_copies(spark, tmp_path):
    later = T0 + dt.timedelta(hours=1)
    days = [  # made-up deliveries
        [(1, 0, "good. bad!", T0), (1, 1, "bad", later), (1, 2, None, T0), (9, 0, "good", T0)],
        [(1, 0, "so. bad", later), (1, 1, "good", T0), (1, 3, "good good", T0), (1, 3, "good good", T0)]]
    lexicon = spark.createDataFrame([("good", 1.0), ("bad", -1.0)], "word string, weight double")
    for number, rows in enumerate(days):
        spark.createDataFrame(rows, CORPUS_LINES_SCHEMA).coalesce(1).write.parquet(str(tmp_path / f"in/d{number}"))
        # A new run with the same root goes on where the last one ended.
        got = J.stream_sentence_sentiment(spark, J.line_stream(spark, str(tmp_path / "in/d*")), files_frame(spark, [1]),
                                          lexicon, str(tmp_path / "out"))
    assert {(r.file_id, r.line_no): r.labels for r in got.collect()} == {
        (1, 0): ["negative"], (1, 1): ["negative"], (1, 2): [], (1, 3): ["positive"]}
    assert len(list((tmp_path / "out/state/labels").iterdir())) == 2
