"""Plain text files as ordered line tables, and appending line inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslens.sources import fs


def expand_paths(paths, spark: SparkSession | None = None) -> list[str]:
    """Expand directories and globs to a sorted list of files, keeping caller
    order.  Any path the session's Hadoop file systems can list is accepted."""
    if isinstance(paths, str):
        paths = [paths]
    out: list[str] = []
    for p in paths:
        if any(ch in p for ch in "*?["):
            out += fs.glob(p, spark)
        elif fs.is_dir(p, spark):
            out += sorted(full for name, full, is_dir, _ in fs.list_dir(p, spark)
                          if not is_dir and not name.startswith((".", "_")))
        else:
            out.append(p)
    return out


def read_lines(spark: SparkSession, paths, line_sep: str | None = None) -> DataFrame:
    """Read text files, one row per line, numbered in file order.

    Output: file_id (index of the file in the expanded path list), line_no,
    line.  Spark splits large files across tasks; each split is identified by
    its byte offset, rows keep their order inside a split, and per-split line
    counts summed over earlier splits give every line its number.  No file is
    ever read by a single task as a whole.  ``line_sep`` fixes the line
    separator; by default "\\n", "\\r\\n" and "\\r" all end a line.
    """
    from corpuslens.operators.segment import offsets_within_file

    files = expand_paths(paths, spark)
    if not files:
        return spark.createDataFrame([], "file_id bigint, line_no bigint, line string")
    # Local URIs come as file:/x or file:///x; both sides drop that prefix.
    local = r"^file:(//)?"
    index = spark.createDataFrame(
        [(i, fs.qualify(p, spark)) for i, p in enumerate(files)], "file_id bigint, _path string"
    ).withColumn("_path", F.regexp_replace("_path", local, ""))
    reader = spark.read if line_sep is None else spark.read.option("lineSep", line_sep)
    raw = (reader.text(files)
           .select(F.regexp_replace(F.col("_metadata.file_path"), local, "").alias("_path"),
                   F.col("_metadata.file_block_start").alias("chunk"),
                   F.monotonically_increasing_id().alias("_mid"),
                   F.col("value").alias("line")))
    raw = raw.join(index, "_path").drop("_path")
    summary = raw.groupBy("file_id", "chunk").agg(F.count(F.lit(1)).alias("n_lines"))
    offsets = offsets_within_file(summary, "n_lines")
    from pyspark.sql import Window
    rn = F.row_number().over(Window.partitionBy("file_id", "chunk").orderBy("_mid"))
    return (raw.withColumn("_rn", rn).join(offsets, ["file_id", "chunk"])
            .select("file_id", (F.col("n_lines_before") + F.col("_rn") - 1).cast("long")
                    .alias("line_no"), "line"))


def write_lines(lines: DataFrame, path: str, parts: int | None = None) -> None:
    """Write file_id, line_no, line as text, a folder for each file under ``path``.

    Lines are dealt to tasks by their order, so a long file is written in several parts,
    whose names sort in the order of its lines.
    """
    order = ["file_id", "line_no"]
    dealt = lines.repartitionByRange(*([parts] if parts else []), *order)
    (dealt.sortWithinPartitions(*order).select("file_id", "line")
     .write.partitionBy("file_id").option("lineSep", "\n").text(path))


def read_written_lines(spark: SparkSession, path: str) -> DataFrame:
    """file_id, line_no, line of files that write_lines() wrote, numbered from 0 in each file.

    Lines are numbered within each split and moved by the lines of the splits before it,
    so neither a file nor the list of files has to fit in one task.
    """
    from pyspark.sql import Window

    split = ["file_id", "part", "start"]
    raw = (spark.read.option("lineSep", "\n").text(path)
           .select(F.col("file_id").cast("long").alias("file_id"), F.col("_metadata.file_name").alias("part"),
                   F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("at"),
                   F.col("value").alias("line")))
    sizes = raw.groupBy(*split).agg(F.count(F.lit(1)).alias("n"))
    so_far = Window.partitionBy("file_id").orderBy("part", "start")
    before = sizes.select(*split, (F.sum("n").over(so_far) - F.col("n")).alias("before"))
    number = F.row_number().over(Window.partitionBy(*split).orderBy("at"))
    return (raw.withColumn("number", number).join(before, split)
            .select("file_id", (F.col("before") + F.col("number") - 1).cast("long").alias("line_no"), "line"))


def union_inputs(inputs: list[DataFrame]) -> DataFrame:
    """Append line inputs in order, duplicates kept, tagging each with input_no."""
    out = None
    for i, df in enumerate(inputs):
        tagged = df.select(F.lit(i).cast("int").alias("input_no"), *df.columns)
        out = tagged if out is None else out.unionByName(tagged)
    return out
