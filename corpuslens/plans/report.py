"""The three whole jobs: the corpus report, the long-book length job and the
fragment annotation job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslens.functions.text import count_words_jvm
from corpuslens.operators import books as B
from corpuslens.operators import segment as SG
from corpuslens.plans.ingest import REPORT_SCHEMAS, report_tables
from corpuslens.session import new_run_dir
from corpuslens.sources.tables import load_current_lines, read_table
from corpuslens.sources.versioned import VersionedTable

# Lines of the first file the length job reads.
HEAD_LINES = 100_000


def corpus_report(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                  fraction: float = B.SAMPLE_FRACTION, seed: int = B.SAMPLE_SEED) -> DataFrame:
    """Read lines in order, cut books, keep the seeded sample, clean, and write
    the statistics row, the length histogram and the top ten under out_dir.

    The sampled cleaned books are checkpointed once and feed all three tables.
    Returns the statistics row read back.
    """
    out_dir = out_dir or new_run_dir(spark, "corpus_report")
    from corpuslens.plans.corpus import books
    sampled = B.sample_books(books(spark, data_dir).drop("n_lines"), fraction, seed)
    cleaned = B.clean_books(sampled).checkpoint()
    tables = report_tables(cleaned, bins=None)
    for name, df in tables.items():
        VersionedTable(os.path.join(out_dir, name)).write(df)
    return VersionedTable(os.path.join(out_dir, "statistics")).read(
        spark, REPORT_SCHEMAS["statistics"])


def long_book_length_frequencies(spark: SparkSession, data_dir: str,
                                 out_dir: str | None = None, n: int = HEAD_LINES,
                                 min_words: int = B.MIN_WORDS) -> DataFrame:
    """First n lines of the first listed file, numbered by markers, joined by
    spaces; books of at least min_words words counted per length.
    Writes the frequency table under out_dir and returns it read back."""
    out_dir = out_dir or new_run_dir(spark, "long_book_length_frequencies")
    cur = load_current_lines(spark, data_dir)
    head = SG.first_file_lines(cur, read_table(spark, data_dir, "corpus_files"), n)
    numbered = SG.with_book_numbers(head, break_on_file=False)
    joined = SG.concat_by_key(numbered, "book_no", ["file_id", "line_no"], sep=" ")
    lens = joined.select(count_words_jvm("text").alias("num_words"))
    freq = B.length_frequencies(B.filter_min_words(lens, min_words))
    t = VersionedTable(os.path.join(out_dir, "length_frequencies"))
    t.write(freq)
    return t.read(spark, "num_words bigint, n_books bigint")
