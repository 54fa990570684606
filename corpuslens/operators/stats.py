"""Corpus statistics: sentences and words of cleaned books.

Sentences are the pieces between full stops; words are the whitespace fields
of a sentence.  The six statistics come from one table of counts, of words and
of sentence lengths, which is much smaller than the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslens.functions.text import WS_CLASS, split_fields

BOOK_KEYS = ("file_id", "start_line")


def _sentence_array(text: F.Column, drop_empty: bool) -> F.Column:
    pieces = F.split(text, r"\.", -1)
    if drop_empty:
        pieces = F.filter(pieces, lambda s: s.rlike(r"[^ \t\n\x0B\f\r]"))
    return pieces


def _word_array(sentence: F.Column, drop_empty: bool) -> F.Column:
    if drop_empty:
        return F.regexp_extract_all(sentence, F.lit(f"[^{WS_CLASS[1:-1]}]+"), 0)
    return split_fields(sentence)


def explode_sentences(books: DataFrame, keys=BOOK_KEYS, drop_empty: bool = False) -> DataFrame:
    """One row per sentence piece: keys, sentence_no (0-based), sentence (untrimmed)."""
    return books.select(*keys, F.posexplode(_sentence_array(F.col("text"), drop_empty))
                        .alias("sentence_no", "sentence"))


def explode_words(sentences: DataFrame, keys=BOOK_KEYS, drop_empty: bool = False) -> DataFrame:
    """One row per field of each sentence: keys, sentence_no, word_no, word."""
    return sentences.select(*keys, "sentence_no",
                            F.posexplode(_word_array(F.col("sentence"), drop_empty))
                            .alias("word_no", "word"))


def words_per_sentence(sentences: DataFrame, keys=BOOK_KEYS) -> DataFrame:
    """keys, sentence_no, num_words (the field count, at least 1)."""
    return sentences.select(*keys, "sentence_no",
                            F.size(split_fields("sentence")).cast("long").alias("num_words"))


def sentence_length_frequencies(books: DataFrame) -> DataFrame:
    """Number of sentence pieces at each words-per-sentence value."""
    lens = words_per_sentence(explode_sentences(books))
    return lens.groupBy("num_words").agg(F.count(F.lit(1)).alias("n_sentences"))


def _counts(books: DataFrame, keys, drop_empty: bool, by=()) -> DataFrame:
    """by, word, num_words, n: how often each word stands in the books, how many sentences
    have each length, and, where both are null, how many books there are."""
    def entry(word=None, num_words=None):
        return F.struct(F.lit(word).cast("string").alias("word") if word is None else word.alias("word"),
                        F.lit(num_words).cast("int").alias("num_words") if num_words is None
                        else num_words.alias("num_words"))

    words = (books.select(*keys, F.posexplode_outer(_sentence_array(F.col("text"), drop_empty))
                          .alias("sentence_no", "sentence"))
             .select(*by, "sentence_no", _word_array(F.col("sentence"), drop_empty).alias("_words")))
    book = F.when(F.coalesce("sentence_no", F.lit(0)) == 0, F.array(entry())).otherwise(F.array())
    sentence = F.when(F.col("sentence_no").isNotNull(), F.array(entry(num_words=F.size("_words")))).otherwise(F.array())
    each = F.coalesce(F.transform("_words", lambda w: entry(word=w)), F.array())
    return (words.select(*by, F.inline(F.concat(book, sentence, each)))
            .groupBy(*by, "word", "num_words").agg(F.count(F.lit(1)).alias("n")))


def _statistics(counts: DataFrame, by=()) -> DataFrame:
    """The statistics from _counts().  The median is read off the sentence lengths' counts,
    so no row carries a buffer for it before the last step."""
    lengths = F.sort_array(F.collect_list(F.when(F.col("num_words").isNotNull(), F.struct("num_words", "n"))))
    found = counts.groupBy(*by).agg(
        F.coalesce(F.sum(F.when(F.col("word").isNull() & F.col("num_words").isNull(), F.col("n"))), F.lit(0)).alias("num_books"),
        F.coalesce(F.sum(F.when(F.col("num_words").isNotNull(), F.col("n"))), F.lit(0)).alias("num_sentences"),
        F.coalesce(F.sum(F.col("num_words") * F.col("n")), F.lit(0)).alias("num_words"),
        F.count("word").alias("num_unique_words"), lengths.alias("_lengths"))
    start = F.struct(F.lit(0).cast("long").alias("seen"), F.lit(None).cast("int").alias("median"))
    median = F.aggregate("_lengths", start, lambda at, x: F.struct(
        (at["seen"] + x["n"]).alias("seen"),
        F.coalesce(at["median"], F.when(2 * (at["seen"] + x["n"]) >= F.col("num_sentences"), x["num_words"])).alias("median")))
    return found.select(
        *by, "num_books", "num_sentences", "num_words", "num_unique_words",
        F.when(F.col("num_sentences") > 0, F.col("num_words") / F.col("num_sentences")).alias("mean_words_per_sentence"),
        median["median"].cast("double").alias("median_words_per_sentence"))


def corpus_statistics(books: DataFrame, drop_empty: bool = False, keys=BOOK_KEYS) -> DataFrame:
    """One row: num_books, num_sentences, num_words, num_unique_words,
    mean_words_per_sentence, median_words_per_sentence (lower median).

    ``drop_empty`` leaves out blank sentence pieces and empty fields.
    With no books the counts are 0 and the mean and median null.
    """
    return _statistics(_counts(books, keys, drop_empty))


def per_book_statistics(books: DataFrame, keys=BOOK_KEYS) -> DataFrame:
    """The corpus statistics of each book separately (without num_books)."""
    return _statistics(_counts(books, keys, False, by=keys), by=keys).drop("num_books")
