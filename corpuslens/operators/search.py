"""A search index of books: for each word the books that hold it, weighted by relevance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslens.functions.nlp import word_array
from corpuslens.operators.book_words import BOOK
from corpuslens.session import stored

# BM25: how soon repeats of a word stop counting, and how much long books are held back.
SATURATION, LENGTH_SHARE = 1.2, 0.75


def search_index(counts: DataFrame, n_books: int) -> DataFrame:
    """word, file_id, start_line, n, weight (BM25) from the counts of words in books.

    ``n_books`` includes books without words.  Rows are sorted by word over all tasks, and a
    frequent word may fill several, so that a table of them can be searched by reading little.
    """
    counts = stored(counts, "book-words")
    books = stored(counts.groupBy(*BOOK).agg(F.sum("n").alias("length")), "book-lengths")
    words = stored(counts.groupBy("word").agg(F.count(F.lit(1)).alias("d")), "words-in-books")
    mean = counts.agg(F.sum("n")).scalar() / F.lit(float(n_books))
    rarity = F.log1p((n_books - F.col("d") + 0.5) / (F.col("d") + 0.5))
    held_back = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / mean)
    weight = rarity * (SATURATION + 1) * F.col("n") / (F.col("n") + held_back)
    return (counts.join(words, "word").join(books, BOOK)
            .select("word", *BOOK, "n", weight.alias("weight"))
            .repartitionByRange("word", *BOOK).sortWithinPartitions("word", *BOOK))


def search(index: DataFrame, text: str, k: int = 10) -> DataFrame:
    """file_id, start_line, relevance of the ``k`` books that suit the words of ``text`` best.

    The words are pushed down to the table, whose files and pages without them aren't read.
    Ties go to the smaller file and line.  A text without words finds nothing.
    """
    words = index.sparkSession.range(1).select(F.array_distinct(word_array(F.lit(text)))).first()[0]
    return (index.where(F.col("word").isin(words)).groupBy(*BOOK).agg(F.sum("weight").alias("relevance"))
            .orderBy(F.col("relevance").desc(), *BOOK).limit(k))
