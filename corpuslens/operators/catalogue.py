"""The catalogue of books: numbers and years that stand in their text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuslens.functions.text import is_book_start
from corpuslens.operators.book_words import BOOK

# Digits of an ISBN, and what may come before the year of a copyright notice.
ISBN_DIGITS = 10
COPYRIGHT_YEAR = r"(?i)(?:copyright|\(c\)|©) *([0-9]{4})(?![0-9])"


def isbns(line: Column | str) -> Column:
    """The ISBNs of a line, without hyphens, in order and each once; check digits aren't tested."""
    runs = F.regexp_extract_all(line, F.lit(r"[0-9-]+[xX]?"), F.lit(0))
    plain = F.transform(runs, lambda r: F.upper(F.replace(r, F.lit("-"))))
    return F.array_distinct(F.filter(plain, lambda r: F.length(r) >= ISBN_DIGITS))


def catalogue(lines: DataFrame, files: DataFrame) -> DataFrame:
    """file_id, start_line, isbns, copyright_year, collection, lang, n_lines of every book.

    ``lines`` carry the first line of their book as ``start_line``.  ISBNs are those of the
    line that opens the book; a preamble has none.  The year is that of the first copyright
    notice with one.  Books whose text is '' are left out.
    """
    year = F.regexp_extract("line", COPYRIGHT_YEAR, 1)
    opening = (F.col("line_no") == F.col("start_line")) & is_book_start("line")
    books = (lines.groupBy(*BOOK).agg(
        F.max(F.when(opening, isbns("line"))).alias("isbns"),
        F.min(F.when(year != "", F.struct("line_no", year.cast("int").alias("year")))).alias("notice"),
        F.count(F.lit(1)).alias("n_lines"), F.max(F.length("line")).alias("longest"))
        .where("n_lines > 1 OR longest > 0"))
    shelves = (files.where("file_id IS NOT NULL").groupBy("file_id")
               .agg(F.min(F.struct("collection", "lang")).alias("shelf")))
    return books.join(shelves, "file_id", "left").select(
        *BOOK, F.coalesce("isbns", F.array().cast("array<string>")).alias("isbns"),
        F.col("notice.year").alias("copyright_year"), F.col("shelf.collection").alias("collection"),
        F.lower(F.trim("shelf.lang")).alias("lang"), "n_lines")
