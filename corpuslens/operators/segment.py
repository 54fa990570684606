"""Ordered segmentation: number lines, find book starts, assemble books.

A DataFrame has no order, so order comes from (file_id, line_no).  Running
counts over that order are computed without one global partition: lines are
cut into chunks of consecutive line numbers, each chunk runs its own window,
and a small per-chunk summary carries counts across chunk and file edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpuslens.functions.text import BOOK_MARKER, is_book_start

_UNB = Window.unboundedPreceding

# Files per block when offsets are summed across files; the per-block table
# is the only part summed in one task, and it has (max file_id / 1024) rows.
FILE_BLOCK = 1024


def flag_book_starts(cur: DataFrame, marker: str = BOOK_MARKER,
                     line_col: str = "line") -> DataFrame:
    """Add ``is_start``: the line contains the marker (case-sensitive substring)."""
    return cur.withColumn("is_start", is_book_start(line_col, marker))


def _chunk_window():
    return Window.partitionBy("file_id", "chunk").orderBy("line_no")


def with_start_line(cur: DataFrame, marker: str = BOOK_MARKER) -> DataFrame:
    """Add ``start_line``: the line_no of the line that opens each line's book.

    In each file a book opens at every marker line; lines before the first
    marker belong to a preamble book that opens at the file's first line.
    Input must carry file_id, chunk, line_no, line.
    """
    return with_last_start(flag_book_starts(cur, marker))


def with_last_start(x: DataFrame) -> DataFrame:
    """Add ``start_line``: the last line up to each line that has ``is_start``, or else
    the file's first line."""
    run = Window.partitionBy("file_id", "chunk").orderBy("line_no").rowsBetween(_UNB, 0)
    x = x.withColumn("_local", F.max(F.when(F.col("is_start"), F.col("line_no"))).over(run))
    summary = x.groupBy("file_id", "chunk").agg(
        F.max(F.when(F.col("is_start"), F.col("line_no"))).alias("_last"),
        F.min("line_no").alias("_first"))
    before = Window.partitionBy("file_id").orderBy("chunk").rowsBetween(_UNB, -1)
    carry = summary.select(
        "file_id", "chunk",
        F.max("_last").over(before).alias("_carry"),
        F.min("_first").over(Window.partitionBy("file_id")).alias("_file_first"))
    return (x.join(carry, ["file_id", "chunk"])
            .withColumn("start_line", F.coalesce("_local", "_carry", "_file_first"))
            .drop("_local", "_carry", "_file_first"))


def assemble_books(cur: DataFrame, marker: str = BOOK_MARKER, sep: str = "\n",
                   drop_empty: bool = True) -> DataFrame:
    """Join each book's lines, in line order, into one text.

    Output: file_id, start_line, text, n_lines.  Books are keyed by their file
    and first line, so a file boundary always starts a new book.  Books whose
    joined text is '' are dropped unless ``drop_empty`` is off.
    """
    return join_lines(with_start_line(cur, marker), sep, drop_empty)


def join_lines(lines: DataFrame, sep: str = "\n", drop_empty: bool = True) -> DataFrame:
    """``assemble_books`` for lines that have the ``start_line`` of their book."""
    books = (lines.groupBy("file_id", "start_line")
             .agg(F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("_ls"))
             .select("file_id", "start_line",
                     F.array_join(F.transform("_ls", lambda s: s["line"]), sep).alias("text"),
                     F.size("_ls").cast("long").alias("n_lines")))
    if drop_empty:
        books = books.where(F.col("text") != "")
    return books


def exclusive_offsets(summary: DataFrame, measures: list[str],
                      file_block: int | None = None) -> DataFrame:
    """For a per-(file_id, chunk) summary, add ``<m>_before`` for each measure:
    the sum of m over every (file_id, chunk) earlier in the global order.

    The sum is taken in three levels (blocks of files, files within a block,
    chunks within a file), each a window over a table much smaller than the
    lines, so no level gathers the whole corpus in one task.
    """
    per_file = (summary.groupBy("file_id")
                .agg(*[F.sum(m).alias(m) for m in measures])
                .withColumn("_blk", F.expr(f"file_id div {int(file_block or FILE_BLOCK)}")))
    blocks = per_file.groupBy("_blk").agg(*[F.sum(m).alias(m) for m in measures])
    w_blk = Window.orderBy("_blk").rowsBetween(_UNB, -1)
    blocks = blocks.select("_blk", *[F.coalesce(F.sum(m).over(w_blk), F.lit(0)).alias(f"_b_{m}")
                                     for m in measures])
    w_file = Window.partitionBy("_blk").orderBy("file_id").rowsBetween(_UNB, -1)
    files = (per_file.select("file_id", "_blk",
                             *[F.coalesce(F.sum(m).over(w_file), F.lit(0)).alias(f"_f_{m}")
                               for m in measures])
             .join(blocks, "_blk")
             .select("file_id", *[(F.col(f"_b_{m}") + F.col(f"_f_{m}")).alias(f"_ff_{m}")
                                  for m in measures]))
    w_chunk = Window.partitionBy("file_id").orderBy("chunk").rowsBetween(_UNB, -1)
    chunks = summary.select("file_id", "chunk",
                            *[F.coalesce(F.sum(m).over(w_chunk), F.lit(0)).alias(f"_c_{m}")
                              for m in measures])
    return (chunks.join(files, "file_id")
            .select("file_id", "chunk",
                    *[(F.col(f"_ff_{m}") + F.col(f"_c_{m}")).cast("long").alias(f"{m}_before")
                      for m in measures]))


def with_global_position(cur: DataFrame) -> DataFrame:
    """Add ``seq``: the 0-based position of each line in (file_id, line_no) order."""
    summary = cur.groupBy("file_id", "chunk").agg(F.count(F.lit(1)).alias("n_lines"))
    offsets = exclusive_offsets(summary, ["n_lines"])
    return (cur.withColumn("_rn", F.row_number().over(_chunk_window()))
            .join(offsets, ["file_id", "chunk"])
            .withColumn("seq", (F.col("n_lines_before") + F.col("_rn") - 1).cast("long"))
            .drop("_rn", "n_lines_before"))


def with_book_numbers(cur: DataFrame, marker: str = BOOK_MARKER,
                      break_on_file: bool = True) -> DataFrame:
    """Add ``book_no``: marker lines so far in global order, the line included.

    With ``break_on_file`` the first line of every file after the first also
    opens a number when it is not a marker line, so books never span files.
    Lines before the first opening get 0.
    """
    x = flag_book_starts(cur, marker)
    x = x.withColumn("_run", F.sum(F.col("is_start").cast("long")).over(
        _chunk_window().rowsBetween(_UNB, 0)))
    summary = x.groupBy("file_id", "chunk").agg(
        F.sum(F.col("is_start").cast("long")).alias("n_starts"),
        F.min(F.struct("line_no", "is_start")).alias("_first"))
    measures = ["n_starts"]
    if break_on_file:
        first_of_file = F.min(F.struct("chunk", "_first")).over(Window.partitionBy("file_id"))
        first_file = summary.select(F.min("file_id")).scalar()
        summary = summary.withColumn(
            "n_forced",
            F.when((F.col("chunk") == first_of_file["chunk"])
                   & ~first_of_file["_first"]["is_start"]
                   & (F.col("file_id") != first_file), 1).otherwise(0).cast("long"))
        measures.append("n_forced")
    offsets = exclusive_offsets(summary.drop("_first"), measures)
    x = x.join(offsets, ["file_id", "chunk"])
    book_no = F.col("n_starts_before") + F.col("_run")
    if break_on_file:
        own = summary.select("file_id", "chunk", F.col("n_forced").alias("_own"))
        x = x.join(own, ["file_id", "chunk"])
        book_no = book_no + F.col("n_forced_before") + F.col("_own")
        x = x.withColumn("book_no", book_no.cast("long")).drop("n_forced_before", "_own")
    else:
        x = x.withColumn("book_no", book_no.cast("long"))
    return x.drop("_run", "n_starts_before")


def concat_by_key(df: DataFrame, key: str, order_cols: list[str], value: str = "line",
                  sep: str = " ") -> DataFrame:
    """Join the values sharing a key, in the order of ``order_cols``.

    Output: key, text, n_lines.  Nothing is trimmed; blank texts are kept.
    """
    arr = F.sort_array(F.collect_list(F.struct(*order_cols, value)))
    return (df.groupBy(key).agg(arr.alias("_ls"))
            .select(key, F.array_join(F.transform("_ls", lambda s: s[value]), sep).alias("text"),
                    F.size("_ls").cast("long").alias("n_lines")))


def head_chunks(cur: DataFrame, n: int) -> DataFrame:
    """file_id, chunk of the chunks that hold the first n lines: n rows at most.

    Only the keys of ``cur`` are used, so its text is not read for this.
    """
    summary = cur.groupBy("file_id", "chunk").agg(F.count(F.lit(1)).alias("n_lines"))
    return exclusive_offsets(summary, ["n_lines"]).where(F.col("n_lines_before") < n).select("file_id", "chunk")


def head_lines(cur: DataFrame, n: int = 100_000) -> DataFrame:
    """The first n lines in (file_id, line_no) order, computed by global position.

    Ranking by position instead of a sort-and-limit keeps the work spread over
    all tasks however large n is.
    """
    return with_global_position(cur).where(F.col("seq") < n).drop("seq")


def offsets_within_file(summary: DataFrame, measure: str) -> DataFrame:
    """For a per-(file_id, chunk) summary, ``<measure>_before``: the sum over the
    earlier chunks of the same file."""
    before = Window.partitionBy("file_id").orderBy("chunk").rowsBetween(_UNB, -1)
    return summary.select("file_id", "chunk",
                          F.coalesce(F.sum(measure).over(before), F.lit(0)).cast("long")
                          .alias(f"{measure}_before"))


def first_file_lines(cur: DataFrame, files: DataFrame, n: int | None = None) -> DataFrame:
    """Lines of the listed file with the smallest file_id, optionally its first n."""
    first = files.select(F.min("file_id")).scalar()
    x = cur.where(F.col("file_id") == first)
    if n is None:
        return x
    summary = x.groupBy("file_id", "chunk").agg(F.count(F.lit(1)).alias("n_lines"))
    offsets = offsets_within_file(summary, "n_lines")
    return (x.withColumn("_rn", F.row_number().over(_chunk_window()))
            .join(offsets, ["file_id", "chunk"])
            .where(F.col("n_lines_before") + F.col("_rn") <= n)
            .drop("_rn", "n_lines_before"))


def with_rank(df: DataFrame, key: str, out: str = "rank", block: int = 1 << 20) -> DataFrame:
    """Add ``out``: the 0-based position of each row in ascending ``key`` order.

    Rows are numbered within blocks of the key range and offset by the sizes
    of earlier blocks, so only the table of block sizes is ranked in one task.
    Keys must be distinct.
    """
    x = df.withColumn("_blk", F.expr(f"{key} div {int(block)}"))
    sizes = x.groupBy("_blk").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_blk", F.coalesce(F.sum("_n").over(
        Window.orderBy("_blk").rowsBetween(_UNB, -1)), F.lit(0)).alias("_off"))
    rn = F.row_number().over(Window.partitionBy("_blk").orderBy(key))
    return (x.withColumn("_rn", rn).join(offsets, "_blk")
            .withColumn(out, (F.col("_off") + F.col("_rn") - 1).cast("long"))
            .drop("_blk", "_rn", "_off"))
