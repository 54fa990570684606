"""Lines written as text files in several parts and read back."""

from __future__ import annotations

from corpuslens.sources.text_files import read_written_lines, write_lines


def test_a_long_file_is_written_in_parts_and_read_in_order(spark, tmp_path):
    rows = [(7, i, f" line {i}\r" if i % 3 else "") for i in range(3000)] + [(8, 0, "é"), (12, 0, ""), (12, 1, "")]
    lines = spark.createDataFrame(rows, "file_id long, line_no long, line string").repartition(5)
    write_lines(lines, str(tmp_path / "out"), parts=6)
    assert len(list((tmp_path / "out/file_id=7").glob("part-*"))) > 1
    assert sorted(map(tuple, read_written_lines(spark, str(tmp_path / "out")).collect())) == rows
    # Splits within a file are put in order, too.
    setting, before = "spark.sql.files.maxPartitionBytes", spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set(setting, "2k")
    try:
        assert sorted(map(tuple, read_written_lines(spark, str(tmp_path / "out")).collect())) == rows
    finally:
        spark.conf.set(setting, before)
