"""Structured Streaming jobs over a stream of delivered lines.

Each job runs ``foreachBatch`` with the stream's own checkpoint, so a
restarted query resumes from its offsets; a replayed batch reuses its batch
id as the table version it writes (see ``corpuslens.streaming``).  Jobs run
with an ``availableNow`` trigger, which processes everything available and
stops, and return the maintained table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslens.operators import sentiment as S
from corpuslens.sources.tables import CORPUS_LINES_SCHEMA, latest_copies, listed_file_ids
from corpuslens.sources.versioned import VersionedTable
from corpuslens.streaming import incremental as I


def line_stream(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """Delivered lines arriving as Parquet files under ``path``, oldest file first."""
    return (spark.readStream.schema(CORPUS_LINES_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch).parquet(path))


def run_stream(stream: DataFrame, handler, checkpoint: str) -> None:
    q = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def stream_book_assembly(spark: SparkSession, stream: DataFrame, files: DataFrame,
                         root: str) -> DataFrame:
    """Keep the books table current; returns file_id, start_line, text, n_lines."""
    state = I.CorpusState(os.path.join(root, "state"))

    def handle(batch, batch_id):
        I.update_books(spark, state, files, batch, batch_id)

    run_stream(stream, handle, os.path.join(root, "checkpoint"))
    return I.current_books(spark, state.root)


def stream_corpus_statistics(spark: SparkSession, stream: DataFrame, files: DataFrame,
                             root: str) -> DataFrame:
    """Keep the six corpus statistics current; writes the row after each batch."""
    state = I.CorpusState(os.path.join(root, "state"))

    def handle(batch, batch_id):
        old_b, new_b = I.update_books(spark, state, files, batch, batch_id)
        I.update_statistics(spark, state, old_b, new_b, batch_id)

    run_stream(stream, handle, os.path.join(root, "checkpoint"))
    schema = ("num_books bigint, num_sentences bigint, num_words bigint, num_unique_words bigint, "
              "mean_words_per_sentence double, median_words_per_sentence double")
    return state.result.read(spark, schema)


def stream_word_frequencies(spark: SparkSession, stream: DataFrame, files: DataFrame,
                            root: str) -> DataFrame:
    """Keep word counts of the current lines; returns word, n."""
    state = I.CorpusState(os.path.join(root, "state"))

    def handle(batch, batch_id):
        I.update_word_counts(spark, state, files, batch, batch_id)

    run_stream(stream, handle, os.path.join(root, "checkpoint"))
    return I.summed(state.words.read_all(spark, I.WORD_COUNTS_SCHEMA), "word")


FILE_COUNTS_SCHEMA = ("file_id bigint, n_rows bigint, n_lines bigint, n_null bigint, "
                      "last_loaded_at timestamp")


def stream_file_line_counts(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    """Per file seen: delivered rows, distinct lines, lines whose latest copy is
    null, and the last delivery time.  A batch adds what it changes in each count.  Of a line's
    text the log only keeps whether there is one."""
    state = I.CorpusState(os.path.join(root, "state"))

    def handle(batch, batch_id):
        bare = batch.withColumn("line", F.when(F.col("line").isNotNull(), ""))
        changed = I.changed_lines(I.add_lines(spark, state, bare, batch_id), batch_id)
        none, never = F.lit(0), F.lit(None).cast("timestamp")
        counts = (batch.select("file_id", F.lit(1).alias("n_rows"), none.alias("n_lines"), none.alias("n_null"), "loaded_at")
                  .unionByName(changed.select("file_id", none.alias("n_rows"), F.col("n").alias("n_lines"),
                                              F.when(F.col("line").isNull(), F.col("n")).otherwise(0).alias("n_null"),
                                              never.alias("loaded_at"))))
        state.result.write(_file_counts(counts.withColumnRenamed("loaded_at", "last_loaded_at")), batch_id)

    run_stream(stream, handle, os.path.join(root, "checkpoint"))
    return _file_counts(state.result.read_all(spark, FILE_COUNTS_SCHEMA))


def _file_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("file_id").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("n_rows", "n_lines", "n_null")],
        F.max("last_loaded_at").alias("last_loaded_at"))


HOURLY_SCHEMA = "hour_start timestamp, file_id bigint, n bigint"


def stream_hourly_deliveries(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    """Deliveries per UTC hour: hour_start, n_rows, n_files.  No watermark is
    set, so every hour stays open and late rows are counted in full."""
    t = VersionedTable(os.path.join(root, "state", "hour_file"))

    def handle(batch, batch_id):
        hour = F.expr("timestamp_seconds(unix_seconds(loaded_at) div 3600 * 3600)").alias("hour_start")
        t.write(batch.groupBy(hour, "file_id").agg(F.count(F.lit(1)).alias("n")), batch_id)

    run_stream(stream, handle, os.path.join(root, "checkpoint"))
    return (t.read_all(spark, HOURLY_SCHEMA).groupBy("hour_start", "file_id").agg(F.sum("n").alias("n"))
            .groupBy("hour_start")
            .agg(F.sum("n").cast("long").alias("n_rows"),
                 F.count(F.lit(1)).cast("long").alias("n_files")))


LABELS_SCHEMA = "file_id bigint, line_no bigint, loaded_at timestamp, labels array<string>"


def stream_sentence_sentiment(spark: SparkSession, stream: DataFrame, files: DataFrame, lexicon: DataFrame,
                              root: str) -> DataFrame:
    """Keep the sentence labels of every current line; returns file_id, line_no, labels.

    A batch labels its own lines and adds them to the table with their delivery time, so
    its cost doesn't grow with what came before.  Of a line that was delivered again, the
    labels of the latest copy count, whichever arrived first.
    """
    table = VersionedTable(os.path.join(root, "state", "labels"))
    keys = ["file_id", "line_no", "loaded_at"]

    def handle(batch, batch_id):
        lines = latest_copies(batch.join(listed_file_ids(files), "file_id", "left_semi"))
        table.write(S.sentence_labels(lines, lexicon, keys=keys), batch_id)

    run_stream(stream, handle, os.path.join(root, "checkpoint"))
    latest = F.max(F.struct("loaded_at", "labels")).alias("latest")
    return (table.read_all(spark, LABELS_SCHEMA).groupBy("file_id", "line_no").agg(latest)
            .select("file_id", "line_no", "latest.labels"))
