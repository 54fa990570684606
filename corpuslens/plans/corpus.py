"""Line, book and statistics jobs over the corpus tables of a data folder.

Lines are the current copy of each (file_id, line_no) of listed files; books
are cut in each file at every line containing ``isbn`` and keyed by
(file_id, start_line); cleaned books have their edges trimmed, whitespace
collapsed and publishing phrases deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslens.functions import text as T
from corpuslens.operators import books as B
from corpuslens.operators import fragments as FR
from corpuslens.operators import segment as SG
from corpuslens.operators import stats as ST
from corpuslens.sources.tables import chunk_of, current_lines, load_current_lines, read_table

LINE_KEYS = ["file_id", "line_no"]


def lines(spark: SparkSession, data_dir: str, null_as_empty: bool = True) -> DataFrame:
    return load_current_lines(spark, data_dir, null_as_empty=null_as_empty)


def books(spark: SparkSession, data_dir: str) -> DataFrame:
    """file_id, start_line, text, n_lines: uncleaned books, empty texts dropped."""
    return SG.assemble_books(lines(spark, data_dir))


def cleaned_books(spark: SparkSession, data_dir: str, trim: str = "spaces",
                  lowercase: bool = False) -> DataFrame:
    return B.clean_books(books(spark, data_dir).drop("n_lines"), trim=trim, lowercase=lowercase)


def cleaned_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.book_lengths(cleaned_books(spark, data_dir), mode="fields")


# Lines -----------------------------------------------------------------------

def read_lines_in_order(spark, data_dir):
    """file_id, line_no, seq, line: every current line with its global position."""
    cur = lines(spark, data_dir)
    return SG.with_global_position(cur).select("file_id", "line_no", "seq", "line")


def flag_book_starts(spark, data_dir):
    """file_id, line_no, is_start: the line contains 'isbn'."""
    cur = lines(spark, data_dir, null_as_empty=False)
    return SG.flag_book_starts(cur).select("file_id", "line_no", "is_start")


def assign_book_ids(spark, data_dir):
    """file_id, line_no, book_no: opening lines so far, a new file opening a new number."""
    cur = lines(spark, data_dir)
    return SG.with_book_numbers(cur, break_on_file=True).select("file_id", "line_no", "book_no")


def concat_lines_by_book(spark, data_dir):
    """book_no, text, n_lines: lines sharing a global book number joined by spaces."""
    cur = lines(spark, data_dir)
    numbered = SG.with_book_numbers(cur, break_on_file=False)
    return SG.concat_by_key(numbered, "book_no", ["file_id", "line_no"], sep=" ")


def head_lines(spark, data_dir, n: int = 100_000):
    """file_id, line_no, line: the first n lines of the ordered corpus.

    The chunks that hold them are found by their keys; the text of others is not shuffled."""
    wanted = SG.head_chunks(lines(spark, data_dir), n)
    rows = read_table(spark, data_dir, "corpus_lines").withColumn("chunk", chunk_of())
    rows = rows.join(wanted, ["file_id", "chunk"], "left_semi").drop("chunk")
    head = SG.head_lines(current_lines(rows, read_table(spark, data_dir, "corpus_files")), n)
    return head.select("file_id", "line_no", "line")


def _line_text(spark, data_dir, expr):
    cur = lines(spark, data_dir, null_as_empty=False)
    return cur.select(*LINE_KEYS, expr(F.col("line")).alias("text"))


def trim_text(spark, data_dir):
    """file_id, line_no, text: the line without edge U+0020."""
    return _line_text(spark, data_dir, T.trim_spaces)


def normalize_whitespace(spark, data_dir):
    """file_id, line_no, text: every whitespace run replaced by one space."""
    return _line_text(spark, data_dir, T.normalize_whitespace)


def strip_metadata(spark, data_dir):
    """file_id, line_no, text: whole-word publishing phrases deleted."""
    return _line_text(spark, data_dir, T.strip_metadata)


def _line_counts(spark, data_dir, mode):
    cur = lines(spark, data_dir, null_as_empty=False)
    return cur.select(*LINE_KEYS, T.count_words("line", mode).alias("num_words"))


def word_count_fields(spark, data_dir):
    return _line_counts(spark, data_dir, "fields")


def word_count_jvm(spark, data_dir):
    return _line_counts(spark, data_dir, "jvm")


def word_count_tokens(spark, data_dir):
    return _line_counts(spark, data_dir, "tokens")


# Books -----------------------------------------------------------------------

def assemble_books(spark, data_dir):
    """file_id, start_line, text: each book's lines joined by newlines."""
    return books(spark, data_dir).select("file_id", "start_line", "text")


def build_books_frame(spark, data_dir):
    """file_id, start_line, text, n_lines."""
    return books(spark, data_dir)


def clean_books(spark, data_dir):
    return cleaned_books(spark, data_dir)


def clean_books_control_trim(spark, data_dir):
    return cleaned_books(spark, data_dir, trim="control")


def clean_books_lowercase(spark, data_dir):
    return cleaned_books(spark, data_dir, lowercase=True)


def sample_books(spark, data_dir, fraction: float = B.SAMPLE_FRACTION, seed: int = B.SAMPLE_SEED):
    """file_id, start_line, text of the hashed sample of uncleaned books."""
    return B.sample_books(books(spark, data_dir).drop("n_lines"), fraction, seed)


def sample_books_bernoulli(spark, data_dir, fraction: float = B.SAMPLE_FRACTION,
                           seed: int = B.SAMPLE_SEED):
    return B.sample_books_bernoulli(books(spark, data_dir).drop("n_lines"), fraction, seed)


def _uncleaned_jvm_lengths(spark, data_dir):
    return B.book_lengths(books(spark, data_dir), mode="jvm")


def filter_min_words(spark, data_dir, min_words: int = B.MIN_WORDS):
    """file_id, start_line, num_words of uncleaned books with num_words >= min_words."""
    return B.filter_min_words(_uncleaned_jvm_lengths(spark, data_dir), min_words)


def length_frequencies(spark, data_dir, min_words: int = B.MIN_WORDS):
    """num_words, n_books among books of at least min_words words."""
    return B.length_frequencies(filter_min_words(spark, data_dir, min_words))


def length_histogram(spark, data_dir):
    """bin, lo, hi, n_books of cleaned book lengths, Sturges' bin count."""
    return B.length_histogram(cleaned_lengths(spark, data_dir))


def length_histogram_fixed(spark, data_dir, bins: int = B.FIXED_BINS):
    return B.length_histogram(cleaned_lengths(spark, data_dir), bins=bins)


def top_books(spark, data_dir, k: int = B.TOP_K):
    """rank, file_id, start_line, num_words of the k longest cleaned books."""
    return B.top_books(cleaned_lengths(spark, data_dir), k)


def duplicate_books(spark, data_dir):
    return B.duplicate_books(cleaned_books(spark, data_dir))


# Statistics ------------------------------------------------------------------

def corpus_statistics(spark, data_dir):
    return ST.corpus_statistics(cleaned_books(spark, data_dir))


def corpus_statistics_drop_empty(spark, data_dir):
    return ST.corpus_statistics(cleaned_books(spark, data_dir), drop_empty=True)


def explode_sentences(spark, data_dir):
    return ST.explode_sentences(cleaned_books(spark, data_dir))


def explode_words(spark, data_dir):
    return ST.explode_words(ST.explode_sentences(cleaned_books(spark, data_dir)))


def words_per_sentence(spark, data_dir):
    return ST.words_per_sentence(ST.explode_sentences(cleaned_books(spark, data_dir)))


def sentence_length_frequencies(spark, data_dir):
    return ST.sentence_length_frequencies(cleaned_books(spark, data_dir))


def per_book_statistics(spark, data_dir):
    return ST.per_book_statistics(cleaned_books(spark, data_dir))


def per_file_statistics(spark, data_dir):
    """file_id, n_lines, n_blank, n_books, n_words for every listed file."""
    cur = lines(spark, data_dir)
    line_stats = cur.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("line").rlike(r"\A[ \t\r]*\z"), 1)).alias("n_blank"))
    book_stats = (cleaned_lengths(spark, data_dir).groupBy("file_id")
                  .agg(F.count(F.lit(1)).alias("n_books"), F.sum("num_words").alias("n_words")))
    files = read_table(spark, data_dir, "corpus_files").select("file_id").distinct()
    return (files.join(line_stats, "file_id", "left").join(book_stats, "file_id", "left")
            .select("file_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                 for c in ("n_lines", "n_blank", "n_books", "n_words")]))


def books_by_collection_language(spark, data_dir):
    """collection, lang, n_books, n_words: cleaned books under each declared language.

    Language codes are trimmed and lower-cased; files without one are a group of their own."""
    files = (read_table(spark, data_dir, "corpus_files").where("file_id IS NOT NULL").groupBy("file_id")
             .agg(F.min("collection").alias("collection"), F.min(F.lower(F.trim("lang"))).alias("lang")))
    found = (cleaned_lengths(spark, data_dir).groupBy("file_id")
             .agg(F.count(F.lit(1)).alias("n_books"), F.sum("num_words").alias("n_words")))
    return (files.join(found, "file_id", "left").groupBy("collection", "lang")
            .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("n_books", "n_words")]))


def collection_length_summary(spark, data_dir):
    """collection, n_files, n_books, total_words, mean_words, max_words."""
    files = (read_table(spark, data_dir, "corpus_files")
             .groupBy("file_id").agg(F.min("collection").alias("collection")))
    lens = (B.book_lengths(books(spark, data_dir), mode="fields")
            .groupBy("file_id").agg(F.count(F.lit(1)).alias("nb"), F.sum("num_words").alias("tw"),
                                    F.max("num_words").alias("mw")))
    j = files.join(lens, "file_id", "left")
    nb = F.coalesce(F.sum("nb"), F.lit(0))
    return j.groupBy("collection").agg(
        F.count(F.lit(1)).cast("long").alias("n_files"),
        nb.cast("long").alias("n_books"),
        F.coalesce(F.sum("tw"), F.lit(0)).cast("long").alias("total_words"),
        F.when(nb > 0, F.sum("tw") / nb).cast("double").alias("mean_words"),
        F.max("mw").cast("long").alias("max_words"))


# Fragments -------------------------------------------------------------------

def _fragments(spark, data_dir):
    return FR.split_fragments(lines(spark, data_dir))


def split_fragments(spark, data_dir):
    return _fragments(spark, data_dir)


def fragment_word_counts(spark, data_dir):
    return FR.fragment_word_counts(_fragments(spark, data_dir))


def fragment_length_summary(spark, data_dir):
    return FR.fragment_length_summary(FR.fragment_word_counts(_fragments(spark, data_dir)))


def fragment_length_median(spark, data_dir):
    return FR.fragment_length_median(FR.fragment_word_counts(_fragments(spark, data_dir)))


# Estimates -------------------------------------------------------------------

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
UNIQUE_WORDS_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_unique_words(spark, data_dir):
    """num_unique_words_est: distinct words of the cleaned corpus from a sketch."""
    words = ST.explode_words(ST.explode_sentences(cleaned_books(spark, data_dir)))
    return words.agg(F.approx_count_distinct("word", UNIQUE_WORDS_RSD).cast("long")
                     .alias("num_unique_words_est"))


def approx_median_words_per_sentence(spark, data_dir):
    """median_est: a sketch median of words per sentence."""
    lens = ST.words_per_sentence(ST.explode_sentences(cleaned_books(spark, data_dir)))
    return lens.agg(F.percentile_approx("num_words", 0.5, QUANTILE_ACCURACY).cast("double")
                    .alias("median_est"))


DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def approx_book_length_quantiles(spark, data_dir):
    """q, value_est: sketch deciles of cleaned book lengths; no rows without books."""
    lens = cleaned_lengths(spark, data_dir)
    est = lens.agg(F.percentile_approx("num_words", DECILES, QUANTILE_ACCURACY).alias("_v"),
                   F.count(F.lit(1)).alias("_n"))
    qs = F.array(*[F.lit(q) for q in DECILES])
    return (est.where(F.col("_n") > 0)
            .select(F.explode(F.arrays_zip(qs.alias("q"), F.col("_v").alias("v"))).alias("_z"))
            .select(F.col("_z.q").cast("double").alias("q"),
                    F.col("_z.v").cast("double").alias("value_est")))
