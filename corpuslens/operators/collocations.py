"""Set phrases: neighbouring words that meet more often than chance would have it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpuslens.functions.nlp import WORD
from corpuslens.operators.book_words import BOOK
from corpuslens.session import stored

# Pairs that occur less often say nothing of a phrase.
LEAST_PAIRS = 5
# A word, or what keeps two words apart: anything but letters, digits and ASCII white space.
PIECE = rf"({WORD})|[^\p{{L}}\p{{N}}\x09-\x0D\x20]+"


def _pieces(line: Column | str) -> Column:
    """The lower-cased words of a line, with '' for what stands between two of them."""
    return F.transform(F.regexp_extract_all(line, F.lit(PIECE), F.lit(1)), lambda w: F.lower(w))


def _neighbours(pieces: Column | str) -> Column:
    """(first_word, second_word) of every two words that follow each other in ``pieces``."""
    both = F.zip_with(pieces, F.slice(pieces, 2, F.greatest(F.size(pieces), F.lit(1))),
                      lambda a, b: F.struct(a.alias("first_word"), b.alias("second_word")))
    return F.filter(both, lambda x: (x["first_word"] != "") & (x["second_word"] != ""))


def word_pairs(lines: DataFrame) -> DataFrame:
    """first_word, second_word, n: how often two words follow each other in a book.

    ``lines`` carry the first line of their book as ``start_line``.  A pair may span the
    ends of lines, blank ones included.  Each line takes the last piece before it from its
    chunk; only where a book goes on in another chunk are the two lines at the border joined
    by themselves, so that no book is gathered in one task.
    """
    in_chunk = Window.partitionBy("file_id", "chunk", "start_line").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    cut = lines.select("file_id", "chunk", "start_line", "line_no", _pieces("line").alias("here"))
    before = F.last(F.try_element_at("here", F.lit(-1)), ignorenulls=True).over(in_chunk)
    inside = (cut.withColumn("before", before)
              .select(F.concat(F.array_compact(F.array("before")), "here").alias("pieces"), F.size("here").alias("n"))
              .where("n > 0"))

    edges = (lines.where(F.col("line").rlike(r"[^\x09-\x0D\x20]")).groupBy(*BOOK, "chunk")
             .agg(F.min(F.struct("line_no", "line")).alias("first"), F.max(F.struct("line_no", "line")).alias("last")))
    earlier = F.lag("last.line").over(Window.partitionBy(*BOOK).orderBy("chunk"))
    across = (edges.withColumn("earlier", earlier).where("earlier IS NOT NULL")
              .select(F.array(F.element_at(_pieces("earlier"), -1), F.element_at(_pieces("first.line"), 1)).alias("pieces")))
    pairs = inside.select("pieces").unionByName(across).select(F.inline(_neighbours(F.col("pieces"))))
    return pairs.groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("n"))


def collocations(lines: DataFrame, least: int = LEAST_PAIRS) -> DataFrame:
    """first_word, second_word, n, score of the pairs that occur at least ``least`` times.

    The score is the binary logarithm of how much more often the two words meet than they
    would if second words were dealt to first words at random.
    """
    pairs = stored(word_pairs(lines), "word-pairs")
    total = pairs.agg(F.sum("n")).scalar()
    firsts = stored(pairs.groupBy("first_word").agg(F.sum("n").alias("n_first")), "first-words")
    seconds = stored(pairs.groupBy("second_word").agg(F.sum("n").alias("n_second")), "second-words")
    score = F.log2(F.col("n").cast("double") / F.col("n_first") * total / F.col("n_second"))
    return (pairs.where(F.col("n") >= least).join(firsts, "first_word").join(seconds, "second_word")
            .select("first_word", "second_word", "n", score.alias("score")))
