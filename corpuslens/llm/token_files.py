"""Token ids of a corpus in compressed binary files, in order of document id.

A folder of token files holds

* ``codes``: the code length of every id, from the counts of the whole corpus;
* ``blocks``: one row per block, files and rows in order of document id.  A block
  holds whole documents, their ids in canonical Huffman codes, and the bit offset
  of every 128th id of each document, from which decoding can begin.  No block needs
  another.

Documents are coded before they are sorted, so that codes and not ids are shuffled.

Both are Parquet, so Spark commits them whole or not at all when executors are lost,
and they can lie in any store that Spark reaches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslens.llm.huffman import HuffmanCode, code_lengths
from corpuslens.llm.pretokens import cutter, library_encoder
from corpuslens.llm.text_arrays import SLICE_BYTES, joined, slices
from corpuslens.session import new_run_dir

MAX_BITS = 18
CHECKPOINT_IDS = 128
BLOCK_IDS = 1 << 18

CODED_TYPE = "struct<n: bigint, checkpoints: array<int>, codes: binary>"
BLOCK_SCHEMA = ("part int, block int, first_id bigint, doc_ids array<bigint>, doc_lengths array<bigint>, "
                "checkpoints array<bigint>, payload binary")


def packed_ids(text: Column | str, vocabulary: str, end_id: int) -> Column:
    """A text's token ids, then ``end_id``, as little-endian unsigned 32-bit integers;
    of a null or empty text just ``end_id``."""
    @F.arrow_udf("binary")
    def pack(texts: pa.Array) -> pa.Array:
        cut, encoder, all_ids, sizes = cutter(vocabulary), library_encoder(vocabulary), [], [[0]]
        for part in slices(texts):
            ids, offsets = encoder(cut(part))
            all_ids.append(np.insert(ids, offsets[1:], end_id))
            sizes.append(np.diff(offsets) + 1)
        ends = 4 * np.cumsum(np.concatenate(sizes))
        return pa.Array.from_buffers(pa.binary(), len(texts), [
            None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(joined(all_ids, "<u4"))])

    return pack(text)


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        lists = batch.column(0)
        offsets = np.frombuffer(lists.buffers()[1], np.int32, len(lists) + 1, lists.offset * 4)
        for begin in range(offsets[0], offsets[-1], SLICE_BYTES):
            size = min(SLICE_BYTES, offsets[-1] - begin) // 4
            counts = np.bincount(np.frombuffer(lists.buffers()[2], "<u4", size, begin), minlength=len(total))
            counts[:len(total)] += total
            total = counts
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])


def write_token_files(docs: DataFrame, vocabulary: str, path: str, doc_id: str = "doc_id",
                      text: str = "text", end_id: int = 0) -> None:
    """Encode ``docs`` and write them as token files to the new folder ``path``.

    Documents lie in ascending order of id, null first; rows that repeat an id are all
    written, shorter ones first.  An empty table gives files without documents.
    """
    spark = docs.sparkSession
    root = new_run_dir(spark, "token-ids")
    staged = f"{root}/ids"
    (docs.select(F.col(doc_id).cast("long").alias("doc_id"), packed_ids(text, vocabulary, end_id).alias("ids"))
     .write.option("compression", "zstd").parquet(staged))
    ids = spark.read.parquet(staged)
    counts = (ids.select("ids").mapInArrow(_count_ids, "id bigint, n bigint")
              .groupBy("id").agg(F.sum("n").alias("n")).toPandas())  # a row for each id of the vocabulary at most
    total = np.zeros(int(counts["id"].max()) + 1 if len(counts) else 1, np.int64)
    total[counts["id"]] = counts["n"]
    lengths = code_lengths(total, MAX_BITS)
    (spark.createDataFrame([(lengths.tobytes(),)], "lengths binary").coalesce(1)
     .write.parquet(f"{path}/codes"))

    @F.arrow_udf(CODED_TYPE)
    def coded(lists: pa.Array) -> pa.Array:
        """Number of ids, checkpoints after the first, and codes of each document."""
        lists = lists.cast(pa.binary())
        offsets = np.frombuffer(lists.buffers()[1], np.int32, len(lists) + 1, lists.offset * 4)
        out, first, code = [], 0, _code(lengths.tobytes())
        while first < len(lists):
            # Some documents at a time, as the work takes many times the memory of their ids.
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1)
            begin, end = offsets[first], offsets[last]
            ids = np.frombuffer(lists.buffers()[2], "<u4", (end - begin) // 4, begin)
            sizes = np.diff(offsets[first:last + 1]).astype(np.int64) // 4
            payload, n_bytes, checkpoints = code.encode(ids, sizes, CHECKPOINT_IDS)
            marks = np.append(0, np.cumsum(-(-sizes // CHECKPOINT_IDS)))
            later = pa.array(np.delete(checkpoints, marks[:-1]), pa.int32())
            out.append(pa.StructArray.from_arrays([
                pa.array(sizes), pa.ListArray.from_arrays((marks - np.arange(len(marks))).astype(np.int32), later),
                pa.Array.from_buffers(pa.binary(), last - first, [
                    None, pa.py_buffer(np.append(0, np.cumsum(n_bytes)).astype(np.int32)), pa.py_buffer(payload)])],
                ["n", "checkpoints", "codes"]))
            first = last
        return pa.concat_arrays(out) if out else pa.array([], pa.struct([
            ("n", pa.int64()), ("checkpoints", pa.list_(pa.int32())), ("codes", pa.binary())]))

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        held: list[tuple[int | None, int, np.ndarray, bytes]] = []
        size = done = number = 0

        def block() -> pa.RecordBatch:
            first_bit = 8 * np.append(0, np.cumsum([len(codes) for *_, codes in held]))
            row = {"part": part, "block": number, "first_id": done, "doc_ids": [x[0] for x in held],
                   "doc_lengths": [x[1] for x in held], "payload": b"".join(codes for *_, codes in held),
                   "checkpoints": np.concatenate([np.append(0, x[2]) + bit for x, bit in zip(held, first_bit)])}
            return pa.RecordBatch.from_pylist([row], schema=_BLOCK_ARROW)

        for batch in batches:
            for key, n, marks, codes in zip(*(batch.column(c) for c in ("doc_id", "n", "checkpoints", "codes"))):
                held.append((key.as_py(), n.as_py(), marks.values.to_numpy(), codes.as_py()))
                size += held[-1][1]
                if size >= BLOCK_IDS:
                    yield block()
                    done, number, size = done + size, number + 1, 0
                    held = []
        if held:
            yield block()

    # Sorting by range reads its input twice, so the codes are a table, too.
    ready = f"{root}/codes"
    (ids.select("doc_id", coded("ids").alias("c")).select("doc_id", "c.*").write.option("compression", "none").parquet(ready))
    _remove(spark, staged)
    (spark.read.parquet(ready).withColumn("tie", F.xxhash64("codes"))
     .repartitionByRange("doc_id", "n", "tie").sortWithinPartitions("doc_id", "n", "tie")
     .select("doc_id", "n", "checkpoints", "codes").mapInArrow(to_blocks, BLOCK_SCHEMA)
     .write.parquet(f"{path}/blocks"))
    _remove(spark, ready)


_BLOCK_ARROW = pa.schema([
    ("part", pa.int32()), ("block", pa.int32()), ("first_id", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("doc_lengths", pa.list_(pa.int64())),
    ("checkpoints", pa.list_(pa.int64())), ("payload", pa.binary())])


def _remove(spark: SparkSession, staged: str) -> None:
    """Remove the folder that this run staged its ids in."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(staged)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


@lru_cache(maxsize=2)
def _code(lengths: bytes) -> HuffmanCode:
    return HuffmanCode(np.frombuffer(lengths, np.uint8))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of token files: doc_id, start (ids of all documents before it),
    n_tokens, and ids as little-endian unsigned 32-bit integers."""
    lengths = bytes(spark.read.parquet(f"{path}/codes").first()["lengths"])
    blocks = spark.read.parquet(f"{path}/blocks")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = _code(lengths)
        for batch in batches:
            for row in batch.to_pylist():
                sizes = np.array(row["doc_lengths"], np.int64)
                # Every checkpoint but a document's last has CHECKPOINT_IDS ids after it.
                marks = -(-sizes // CHECKPOINT_IDS)
                after = np.full(int(marks.sum()), CHECKPOINT_IDS)
                after[np.cumsum(marks) - 1] = sizes - (marks - 1) * CHECKPOINT_IDS
                ids = code.decode(row["payload"], np.array(row["checkpoints"], np.int64), after)
                ends = np.append(0, np.cumsum(sizes))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(sizes), row["part"], np.int32)), pa.array(row["doc_ids"], pa.int64()),
                    pa.array(row["first_id"] + ends[:-1]), pa.array(sizes),
                    pa.Array.from_buffers(pa.binary(), len(sizes), [
                        None, pa.py_buffer((4 * ends).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))]),
                ], ["part", "doc_id", "start", "n_tokens", "ids"])

    # The ids in all files before each file.  A row per file is as much as Spark's own
    # listing of them, so it is sent to all tasks and the ids stay where they are.
    parts = (blocks.select("part", F.aggregate("doc_lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
             .groupBy("part").agg(F.sum("n").alias("n"))
             .selectExpr("part", "sum(n) OVER (ORDER BY part) - n AS before"))
    return (blocks.mapInArrow(decode, "part int, doc_id bigint, start bigint, n_tokens bigint, ids binary")
            .join(F.broadcast(parts), "part")
            .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids"))
