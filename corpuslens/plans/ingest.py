"""Loading jobs: validate and reduce delivered lines, register the manifest,
and write the current-lines, quarantine, files and books tables.

Every job writes into a folder given by the caller and returns what it wrote,
read back from the files.  Tables are versioned (see ``VersionedTable``), so
reruns and merges add a new version instead of deleting the old one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslens.operators import books as B
from corpuslens.operators import segment as SG
from corpuslens.operators import stats as ST
from corpuslens.sources.tables import (CORPUS_FILES_SCHEMA, CORPUS_LINES_SCHEMA, latest_copies,
                                       listed_file_ids, read_table)
from corpuslens.sources.versioned import VersionedTable

QUARANTINE_SCHEMA = CORPUS_LINES_SCHEMA + ", reason string"
FILES_TABLE_SCHEMA = CORPUS_FILES_SCHEMA + ", read_order bigint"
BOOKS_SCHEMA = "file_id bigint, start_line bigint, text string, n_lines bigint"


def flag_line_rows(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Adds ``reason``: 'unknown_file' for unlisted files, else 'null_line', else null."""
    listed = listed_file_ids(files).withColumn("_listed", F.lit(True))
    return (lines.join(listed, "file_id", "left")
            .withColumn("reason", F.when(F.col("_listed").isNull(), F.lit("unknown_file"))
                        .when(F.col("line").isNull(), F.lit("null_line")))
            .drop("_listed"))


def quarantine_rows(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Delivered rows a load must reject, repeats kept, with the reason."""
    return (flag_line_rows(lines, files).where(F.col("reason").isNotNull())
            .select("file_id", "line_no", "line", "loaded_at", "reason"))


def valid_current_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """The latest valid copy of each (file_id, line_no)."""
    valid = flag_line_rows(lines, files).where(F.col("reason").isNull()).drop("reason")
    return latest_copies(valid)


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    from corpuslens.session import new_run_dir
    return out_dir or new_run_dir(spark, name)


def quarantine_bad_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None):
    """Write the ``quarantine`` table of rejected rows and return it read back."""
    out_dir = _out(spark, out_dir, "quarantine_bad_lines")
    t = VersionedTable(os.path.join(out_dir, "quarantine"))
    t.write(quarantine_rows(read_table(spark, data_dir, "corpus_lines"),
                            read_table(spark, data_dir, "corpus_files")))
    return t.read(spark, QUARANTINE_SCHEMA)


def load_corpus_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write ``current_lines`` and ``quarantine`` under out_dir; return the lines read back.

    Loading twice into the same folder writes a new version with the same rows.
    """
    out_dir = _out(spark, out_dir, "load_corpus_lines")
    lines = read_table(spark, data_dir, "corpus_lines")
    files = read_table(spark, data_dir, "corpus_files")
    cur_t = VersionedTable(os.path.join(out_dir, "current_lines"))
    quar_t = VersionedTable(os.path.join(out_dir, "quarantine"))
    quar_t.write(quarantine_rows(lines, files))
    cur_t.write(valid_current_lines(lines, files).select("file_id", "line_no", "line", "loaded_at"))
    return cur_t.read(spark, CORPUS_LINES_SCHEMA)


def merge_lines(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert: per (file_id, line_no) the row with the greatest loaded_at of either."""
    cols = ["file_id", "line_no", "line", "loaded_at"]
    return latest_copies(current.select(*cols).unionByName(batch.select(*cols))).select(*cols)


def merge_into(spark: SparkSession, table_root: str, batch: DataFrame) -> DataFrame:
    """Merge a batch into a versioned current-lines table and return the new version."""
    t = VersionedTable(table_root)
    t.write(merge_lines(t.read(spark, CORPUS_LINES_SCHEMA), batch))
    return t.read(spark, CORPUS_LINES_SCHEMA)


def register_files(files: DataFrame) -> DataFrame:
    """One row per file_id with path trimmed, lang lower-cased and read_order."""
    one = (files.groupBy("file_id")
           .agg(F.min(F.struct("path", "collection", "lang", "added_at")).alias("_r")))
    cleaned = one.select("file_id", F.trim("_r.path").alias("path"), F.col("_r.collection")
                         .alias("collection"), F.lower(F.trim("_r.lang")).alias("lang"),
                         F.col("_r.added_at").alias("added_at"))
    return SG.with_rank(cleaned, "file_id", "read_order")


def register_corpus_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the ``files`` table under out_dir and return it read back."""
    out_dir = _out(spark, out_dir, "register_corpus_files")
    t = VersionedTable(os.path.join(out_dir, "files"))
    t.write(register_files(read_table(spark, data_dir, "corpus_files")))
    return t.read(spark, FILES_TABLE_SCHEMA)


def build_books_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the ``books`` table (file_id, start_line, text, n_lines); return it read back."""
    out_dir = _out(spark, out_dir, "build_books_table")
    from corpuslens.plans.corpus import books
    t = VersionedTable(os.path.join(out_dir, "books"))
    t.write(books(spark, data_dir))
    return t.read(spark, BOOKS_SCHEMA)


def clean_labelled_texts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write ``quarantine`` and ``training`` tables of labelled texts; return training."""
    out_dir = _out(spark, out_dir, "clean_labelled_texts")
    from corpuslens.operators import sentiment as S
    texts = read_table(spark, data_dir, "labelled_texts")
    VersionedTable(os.path.join(out_dir, "quarantine")).write(S.invalid_labelled(texts))
    train_t = VersionedTable(os.path.join(out_dir, "training"))
    train_t.write(S.label_conflicts(S.valid_labelled(texts))
                  .select("text_id", "text", "label", "conflict"))
    return train_t.read(spark, "text_id bigint, text string, label string, conflict boolean")


REPORT_SCHEMAS = {
    "statistics": ("num_books bigint, num_sentences bigint, num_words bigint, "
                   "num_unique_words bigint, mean_words_per_sentence double, "
                   "median_words_per_sentence double"),
    "histogram": "bin int, lo double, hi double, n_books bigint",
    "top_books": "rank int, file_id bigint, start_line bigint, num_words bigint",
}


def report_tables(cleaned: DataFrame, bins: int | None = B.FIXED_BINS, k: int = B.TOP_K) -> dict:
    lengths = B.book_lengths(cleaned, mode="fields")
    return {"statistics": ST.corpus_statistics(cleaned),
            "histogram": B.length_histogram(lengths, bins=bins),
            "top_books": B.top_books(lengths, k)}


def export_report_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the statistics, histogram and top-ten tables and confirm them by reading back.

    The cleaned books are checkpointed once, so the three tables and their
    comparisons reuse one computation of the corpus.  Returns name, n_rows
    (read back) and ok (read-back rows equal the computed rows).
    """
    out_dir = _out(spark, out_dir, "export_report_tables")
    from corpuslens.plans.corpus import cleaned_books
    cleaned = cleaned_books(spark, data_dir).checkpoint()
    out = None
    for name, df in report_tables(cleaned).items():
        t = VersionedTable(os.path.join(out_dir, name))
        t.write(df)
        back = t.read(spark, REPORT_SCHEMAS[name])
        diff = df.exceptAll(back).unionByName(back.exceptAll(df))
        row = back.agg(F.lit(name).alias("name"), F.count(F.lit(1)).cast("long").alias("n_rows"),
                       (diff.select(F.count(F.lit(1))).scalar() == 0).alias("ok"))
        out = row if out is None else out.unionByName(row)
    return out
