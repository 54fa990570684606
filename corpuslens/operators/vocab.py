"""Vocabulary: word occurrences over lines, exact and approximate rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpuslens.functions.nlp import word_array

TOP_WORDS = 100
# Words that the frequent-items sketch keeps track of.
COUNTERS = 10_000


def line_words(cur: DataFrame, keys=("file_id", "chunk", "line_no"),
               text_col: str = "line") -> DataFrame:
    """keys + word: one row per lower-cased word occurrence; null lines hold none."""
    return cur.select(*keys, F.explode(word_array(F.col(text_col))).alias("word"))


def word_counts(words: DataFrame) -> DataFrame:
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_frequencies(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """word, n, n_lines, n_files of current lines.

    A line's words are sorted, so that the last of equal ones counts the line, and no
    table of the words of each line is needed.  Counted per file and then per word, so that no
    frequent word gathers its raw occurrences in one task.
    """
    words = lines.select("file_id", F.sort_array(word_array(F.col(text_col))).alias("words"))
    pairs = F.arrays_zip(F.col("words").alias("word"), F.slice("words", 2, F.size("words")).alias("next"))
    last = F.when(F.col("word") == F.col("next"), 0).otherwise(1)
    per_file = (words.select("file_id", F.inline(pairs).alias("word", "next")).groupBy("word", "file_id")
                .agg(F.count(F.lit(1)).alias("n"), F.sum(last).alias("n_lines")))
    return per_file.groupBy("word").agg(F.sum("n").cast("long").alias("n"),
                                        F.sum("n_lines").cast("long").alias("n_lines"),
                                        F.count(F.lit(1)).cast("long").alias("n_files"))


def top_words(counts: DataFrame, k: int = TOP_WORDS) -> DataFrame:
    """rank (1-based), word, n: by n descending, ties by word."""
    order = [F.col("n").desc(), F.col("word")]
    return (counts.orderBy(*order).limit(k)
            .select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                    "word", F.col("n").cast("long").alias("n")))


def approx_top_words(words: DataFrame, k: int = TOP_WORDS, counters: int = COUNTERS) -> DataFrame:
    """word, n_est for at most k frequent words, in memory bounded by ``counters``.

    Spark's frequent-items sketch is merged over all tasks.  Its estimates are off by at
    most 3.5 / counters of all word occurrences.
    """
    top = F.expr(f"approx_top_k(word, {int(k)}, {int(counters)})")
    return words.agg(top.alias("top")).select(F.inline("top").alias("word", "n_est"))
