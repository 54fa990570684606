"""Book-level operators: cleaning, sampling, lengths, top-k, histograms, copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpuslens.functions.text import clean_text, count_words

# The report job's defaults: a 1% sample with seed 42, books of 5000 words or
# more for the length job, the ten longest books, and 50 fixed bins.
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 42
MIN_WORDS = 5000
TOP_K = 10
FIXED_BINS = 50


def clean_books(books: DataFrame, trim: str = "spaces", lowercase: bool = False,
                text_col: str = "text") -> DataFrame:
    """Replace the text column by its cleaned form (trim, whitespace, phrases)."""
    return books.withColumn(text_col, clean_text(text_col, trim=trim, lowercase=lowercase))


def sample_key(seed: int, *cols) -> F.Column:
    """First 8 hex digits of md5('seed:c1:c2...') as an unsigned 32-bit integer."""
    key = F.concat_ws(":", F.lit(str(seed)), *[F.col(c).cast("string") for c in cols])
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("long")


def sample_books(books: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED,
                 id_cols=("file_id", "start_line")) -> DataFrame:
    """Keep a repeatable pseudo-random share of books, the same under any partitioning.

    A book is kept when its hashed id falls below ``fraction * 2**32``, so a
    larger fraction keeps a superset and fraction 1 keeps every book.
    """
    threshold = float(fraction) * 4294967296.0
    return books.where(sample_key(seed, *id_cols) < F.lit(threshold))


def sample_books_bernoulli(books: DataFrame, fraction: float = SAMPLE_FRACTION,
                           seed: int = SAMPLE_SEED) -> DataFrame:
    """Spark's own Bernoulli sampler: which books are kept may vary with partitioning."""
    return books.sample(withReplacement=False, fraction=float(fraction), seed=int(seed))


def book_lengths(books: DataFrame, mode: str = "fields",
                 keys=("file_id", "start_line")) -> DataFrame:
    """keys + num_words, counted by the given word-count mode."""
    return books.select(*keys, count_words("text", mode).alias("num_words"))


def filter_min_words(lengths: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    return lengths.where(F.col("num_words") >= min_words)


def length_frequencies(lengths: DataFrame) -> DataFrame:
    """Number of books at each exact length: num_words, n_books."""
    return lengths.groupBy("num_words").agg(F.count(F.lit(1)).alias("n_books"))


def sturges_bins(n: F.Column) -> F.Column:
    """ceil(log2(n)) + 1 bins (Sturges 1926)."""
    return (F.ceil(F.log2(n.cast("double"))) + 1).cast("int")


def length_histogram(lengths: DataFrame, bins: int | None = None,
                     value: str = "num_words") -> DataFrame:
    """Equal-width histogram from the shortest to the longest value.

    Output: bin, lo, hi, n_books, empty bins included.  Bin b covers
    [lo, hi) and the longest value falls in the last bin; with a single
    distinct value there is one bin with lo = hi.  Values are first counted
    per distinct value; bounds, bin numbers and bin counts all come from that
    small table, so the books behind it are aggregated once.  The bounds are
    a one-row aggregate (partially aggregated in every task), broadcast to
    the distinct values, which stay spread over their tasks.
    """
    v = F.col(value)
    freq = lengths.where(v.isNotNull()).groupBy(v.alias("v")).agg(F.count(F.lit(1)).alias("c"))
    bounds = freq.agg(F.min("v").alias("m"), F.max("v").alias("big_m"), F.sum("c").alias("n"))
    one = F.lit(0).alias("_one")
    fs = (freq.select("*", one)
          .join(F.broadcast(bounds.where(F.col("n").isNotNull()).select("*", one)), "_one")
          .drop("_one"))
    m, big_m, n = F.col("m"), F.col("big_m"), F.col("n")
    k = sturges_bins(n) if bins is None else F.lit(int(bins))
    fs = fs.withColumn("k", F.when(big_m == m, F.lit(1)).otherwise(k))
    k = F.col("k")
    num = ((F.col("v") - m) * k).cast("long")
    den = (big_m - m).cast("long")
    fs = fs.withColumn("bin", F.when(big_m == m, F.lit(0)).otherwise(
        F.least(k - 1, ((num - F.pmod(num, den)) / den).cast("long"))).cast("int"))
    counts = fs.groupBy("bin").agg(F.sum("c").alias("n_books"))
    shape = fs.select("m", "big_m", "k").distinct()
    width = (big_m - m).cast("double") / k
    all_bins = shape.select("m", "big_m", "k", F.explode(F.sequence(F.lit(0), k - 1)).alias("bin"))
    return (all_bins.join(counts, "bin", "left")
            .select("bin",
                    (m + F.col("bin") * width).cast("double").alias("lo"),
                    F.when(F.col("bin") == k - 1, big_m.cast("double"))
                    .otherwise(m + (F.col("bin") + 1) * width).cast("double").alias("hi"),
                    F.coalesce("n_books", F.lit(0)).cast("long").alias("n_books")))


def top_books(lengths: DataFrame, k: int = TOP_K, keys=("file_id", "start_line")) -> DataFrame:
    """The k longest books, ranked 0 upward; ties broken by the book keys."""
    order = [F.col("num_words").desc(), *[F.col(c) for c in keys]]
    top = lengths.orderBy(*order).limit(k)
    return top.select((F.row_number().over(Window.orderBy(*order)) - 1).cast("int").alias("rank"),
                      *keys, "num_words")


def duplicate_books(books: DataFrame, keys=("file_id", "start_line")) -> DataFrame:
    """Books whose text equals another book's, with the first copy and the copy count.

    Copies are first found by a 256-bit digest, which moves only 32 bytes per
    book through the shuffle; only candidate books are then grouped on their
    full text, so equality is exact.
    """
    keys = list(keys)
    hashed = books.select(*keys, "text", F.sha2("text", 256).alias("_h"))
    candidates = (hashed.groupBy("_h").agg(F.count(F.lit(1)).alias("_c"))
                  .where(F.col("_c") > 1).select("_h"))
    cand = hashed.join(candidates, "_h", "left_semi")
    groups = (cand.groupBy("_h", "text")
              .agg(F.count(F.lit(1)).alias("n_copies"),
                   F.min(F.struct(*keys)).alias("_first"))
              .where(F.col("n_copies") > 1))
    return (cand.join(groups, ["_h", "text"])
            .select(*keys,
                    F.col("_first")[keys[0]].alias("first_" + keys[0]),
                    F.col("_first")[keys[1]].alias("first_" + keys[1]),
                    F.col("n_copies").cast("long").alias("n_copies")))
