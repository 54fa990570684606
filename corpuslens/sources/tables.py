"""Typed readers for the corpus tables and the current-lines view.

Each table is read with a declared schema, never inferred, so a changed file
cannot silently change the types downstream.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CORPUS_LINES_SCHEMA = "file_id bigint, line_no bigint, line string, loaded_at timestamp"
CORPUS_FILES_SCHEMA = ("file_id bigint, path string, collection string, lang string, "
                       "added_at timestamp")
TAGGED_TOKENS_SCHEMA = "sentence_id bigint, token_no int, word string, tag string"
LABELLED_TEXTS_SCHEMA = "text_id bigint, text string, label string, labelled_at timestamp"
DICTIONARY_WORDS_SCHEMA = "word string, n bigint"
LEMMA_FORMS_SCHEMA = "form string, lemma string"
POLARITY_WORDS_SCHEMA = "word string, weight double"

SCHEMAS = {
    "corpus_lines": CORPUS_LINES_SCHEMA,
    "corpus_files": CORPUS_FILES_SCHEMA,
    "tagged_tokens": TAGGED_TOKENS_SCHEMA,
    "labelled_texts": LABELLED_TEXTS_SCHEMA,
    "dictionary_words": DICTIONARY_WORDS_SCHEMA,
    "lemma_forms": LEMMA_FORMS_SCHEMA,
    "polarity_words": POLARITY_WORDS_SCHEMA,
}

# Lines are grouped into chunks of consecutive line numbers within a file.  A
# chunk is the unit of parallel work for every ordered computation, so one
# long file never lands in a single task.
DEFAULT_CHUNK_LINES = 1 << 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    path = os.path.join(data_dir, f"{name}.parquet")
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def listed_file_ids(files: DataFrame) -> DataFrame:
    """Distinct file ids of the manifest."""
    return files.select("file_id").where(F.col("file_id").isNotNull()).distinct()


def latest_copies(lines: DataFrame, keys=("file_id", "line_no")) -> DataFrame:
    """One row per key: the copy with the greatest loaded_at.

    Rows equal in key and loaded_at are identical, so the maximum of the
    struct (loaded_at, line) picks a single well-defined copy.
    """
    keys = list(keys)
    latest = F.max(F.struct("loaded_at", "line")).alias("_latest")
    return (lines.groupBy(*keys).agg(latest)
            .select(*keys, F.col("_latest.line").alias("line"),
                    F.col("_latest.loaded_at").alias("loaded_at")))


def chunk_of(line_no: str = "line_no", chunk_lines: int = DEFAULT_CHUNK_LINES) -> Column:
    """The chunk of a line.  Never null, so that no branch of a plan filters on it below
    the shuffle and all branches share one."""
    return F.coalesce(F.expr(f"{line_no} div {int(chunk_lines)}"), F.lit(0))


def current_lines(lines: DataFrame, files: DataFrame | None,
                  chunk_lines: int = DEFAULT_CHUNK_LINES,
                  null_as_empty: bool = True) -> DataFrame:
    """The current line of every (file_id, line_no) of listed files, with its chunk.

    Output: file_id, chunk, line_no, line, loaded_at.  The frame is hash
    partitioned on (file_id, chunk); every later per-chunk window and every
    grouping that includes both columns reuses that partitioning without
    another shuffle.  A null line reads as '' unless ``null_as_empty`` is off.
    Pass ``files=None`` to keep lines of unlisted files too.
    """
    x = lines
    if files is not None:
        x = x.join(listed_file_ids(files), "file_id", "left_semi")
    x = x.withColumn("chunk", chunk_of("line_no", chunk_lines))
    x = x.repartition("file_id", "chunk")
    latest = F.max(F.struct("loaded_at", "line")).alias("_latest")
    x = (x.groupBy("file_id", "chunk", "line_no").agg(latest)
         .select("file_id", "chunk", "line_no",
                 F.col("_latest.line").alias("line"),
                 F.col("_latest.loaded_at").alias("loaded_at")))
    if null_as_empty:
        x = x.withColumn("line", F.coalesce("line", F.lit("")))
    return x


def load_current_lines(spark: SparkSession, data_dir: str,
                       chunk_lines: int = DEFAULT_CHUNK_LINES,
                       null_as_empty: bool = True) -> DataFrame:
    """current_lines() over the corpus tables of a data folder."""
    return current_lines(read_table(spark, data_dir, "corpus_lines"),
                         read_table(spark, data_dir, "corpus_files"),
                         chunk_lines=chunk_lines, null_as_empty=null_as_empty)
