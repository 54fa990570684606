"""The trie of conversation openings: who shares a beginning, and what that saves.

Conversations that begin with the same turns can share the work done on them, such as
cached model states.  Every distinct sequence of first turns is a node.

1. Conversations are sorted by the hashes of their turns and stored in blocks, so those
   that share a beginning are neighbours.
2. The trie of a block is a string of balanced parentheses.  A tree of the least excess in
   each part of that string finds the closing parenthesis of every node and so its
   subtree, whose counts are differences of running totals.
3. Only nodes on the edges of a block can go on in the next one.  Their counts are made
   such that they add up, and are merged by the hash of their turns.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpuslens.llm.text_arrays import ragged_positions
from corpuslens.session import new_run_dir

# Parentheses in a part of the string that has one entry in the tree of excesses.
PART = 64

BLOCK_SCHEMA = ("part int, block int, conv_ids array<bigint>, depths array<int>, keys array<bigint>, words array<int>, "
                "first array<bigint>, last array<bigint>")
NODE_SCHEMA = ("part int, block int, node binary, parent binary, depth bigint, conv_id bigint, parent_conv_id bigint, "
               "n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends array<bigint>")
_NODE_ARROW = pa.schema([
    ("part", pa.int32()), ("block", pa.int32()), ("node", pa.binary()), ("parent", pa.binary()),
    *[(c, pa.int64()) for c in ("depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")],
    ("ends", pa.list_(pa.int64()))])


class Excess:
    """Closing parentheses by the least excess of each part of the string."""

    def __init__(self, opens: np.ndarray, length: int):
        steps = np.full(-(-length // PART) * PART, -1, np.int64)
        steps[opens] = 1
        self.excess = np.cumsum(steps)
        self.excess[length:] = length
        least = self.excess.reshape(-1, PART).min(axis=1)
        self.levels = [least]
        while len(least) > 1:
            least = np.append(least, least[-1:])[:-(-len(least) // 2) * 2].reshape(-1, 2).min(axis=1)
            self.levels.append(least)

    def _first_below(self, at: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """The first place from ``at`` to the end of its part with less than ``bound``, or -1."""
        found, ends = np.full(len(at), -1), (at // PART + 1) * PART
        left = np.flatnonzero(at < ends)
        at = at.copy()
        while len(left):
            hit = self.excess[at[left]] < bound[left]
            found[left[hit]] = at[left[hit]]
            left = left[~hit]
            at[left] += 1
            left = left[at[left] < ends[left]]
        return found

    def close(self, opens: np.ndarray) -> np.ndarray:
        """The closing parenthesis of each opening one."""
        bound = self.excess[opens]
        found = self._first_below(opens, bound)
        far = np.flatnonzero(found < 0)
        # Up the tree until a right neighbour goes below, then down to its first part that does.
        node, level = opens[far] // PART, np.full(len(far), -1)
        for height, least in enumerate(self.levels):
            up = level < 0
            sibling = np.minimum(node + 1, len(least) - 1)
            hit = up & (node % 2 == 0) & (sibling > node) & (least[sibling] < bound[far])
            node = np.where(hit, sibling, np.where(up, node // 2, node))
            level[hit] = height
        for height in range(len(self.levels) - 1, 0, -1):
            down, least = level == height, self.levels[height - 1]
            child = np.minimum(2 * node, len(least) - 1)
            node = np.where(down, child + (least[child] >= bound[far]), node)
            level[down] = height - 1
        found[far] = self._first_below(node * PART, bound[far])
        return found


def range_min(values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The least value in each non-empty range."""
    table = [values]
    while len(table[-1]) > 1 << (len(table) - 1):
        step = 1 << (len(table) - 1)
        table.append(np.minimum(table[-1][:-step], table[-1][step:]))
    size = np.frexp(end - begin)[1] - 1
    out = np.zeros(len(begin), values.dtype)
    for k, least in enumerate(table):
        own = size == k
        out[own] = np.minimum(least[begin[own]], least[end[own] - (1 << k)])
    return out


def shared_turns(depths: np.ndarray, starts: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """How many first turns each conversation shares with the one before it; -1 for the first."""
    shared = np.minimum(depths, np.append(0, depths[:-1]))
    here, before = ragged_positions(starts, shared), ragged_positions(np.append(0, starts[:-1]), shared)
    differ = np.flatnonzero((keys[here] != keys[before]).any(axis=1))[::-1]
    conversation = np.repeat(np.arange(len(depths)), shared)[differ]
    # Written from the last to the first, so the first difference stays.
    shared[conversation] = differ - (np.cumsum(shared) - shared)[conversation] if len(differ) else 0
    shared[:1] = -1
    return shared


def _path_hashes(keys: np.ndarray, depth: int) -> list[bytes]:
    """A hash of the first 0, 1, ... ``depth`` turns."""
    running, out = blake2b(digest_size=16), []
    for turn in range(depth + 1):
        out.append(running.copy().digest())
        if turn < depth:
            running.update(keys[turn].tobytes())
    return out


def block_nodes(conv_ids: np.ndarray, depths: np.ndarray, keys: np.ndarray, words: np.ndarray,
                with_before: int, with_next: int) -> dict[str, pa.Array]:
    """The nodes of a block's trie.

    ``depths`` has the number of turns of each conversation, ``keys`` two hashes and
    ``words`` a count for each turn.  The first conversation shares ``with_before`` turns
    with the block before, and the last one ``with_next`` with the next; -1: no such block.
    """
    n, starts = len(conv_ids), np.cumsum(depths) - depths
    shared = shared_turns(depths, starts, keys)
    opened, closed = depths - shared, np.append(-1, depths[:-1]) - shared
    opener = np.repeat(np.arange(n), opened)
    size, rank = len(opener), np.arange(len(opener))
    depth = shared[opener] + 1 + rank - (np.cumsum(opened) - opened)[opener]
    opens = rank + np.cumsum(closed)[opener]
    close = Excess(opens, 2 * size).close(opens)
    after = rank + (close - opens + 1) // 2
    # A conversation stands right after the parentheses that it opens.
    last = np.searchsorted(np.cumsum(closed) + np.cumsum(opened), close, side="right")
    members = last - opener

    by_depth = depth * size + rank
    ordered = np.sort(by_depth)
    parent = ordered[np.searchsorted(ordered, by_depth - size) - 1] % size
    parent[0] = 0
    # What counts once for a node counts in the first block that has it, and leaves in the last.
    counted = rank > with_before
    children = np.bincount(parent[1:], counted[1:], size).astype(np.int64)
    leaf = after - rank == 1
    leaf[-1] &= with_next < depths[-1]
    own_words = np.where(depth > 0, np.append(words, 0)[starts[opener] + depth - 1], 0)
    saved = (members - counted) * own_words
    total_saved, total_leaves = np.append(0, np.cumsum(saved)), np.append(0, np.cumsum(leaf))

    # Nodes that other blocks have too, by the hash of their path.
    on_left, on_right = rank <= with_before, (last == n) & (depth <= with_next)
    edge = np.flatnonzero(on_left | on_right)
    first_path, last_path = (_path_hashes(keys[starts[i]:], d) for i, d in ((0, max(0, with_before)), (n - 1, max(0, with_next))))
    hashes = pa.array([(first_path if on_left[r] else last_path)[depth[r]] for r in edge], pa.binary())
    place = np.full(size, -1)
    place[edge] = np.arange(len(edge))
    parent_place = place[parent]
    parent_place[0] = -1

    least = range_min(conv_ids, opener, last)
    ends = np.searchsorted(np.cumsum(opened) - 1, np.arange(size + 1)).astype(np.int32)
    return {
        "node": hashes.take(pa.array(place, mask=place < 0)), "parent": hashes.take(pa.array(parent_place, mask=parent_place < 0)),
        "depth": pa.array(depth), "conv_id": pa.array(least),
        "parent_conv_id": pa.array(least[parent], mask=(rank == 0) | (parent_place >= 0)),
        "n_convs": pa.array(members), "n_children": pa.array(children),
        "n_leaves": pa.array(total_leaves[after] - total_leaves[rank]),
        "saved_tokens": pa.array(total_saved[after] - total_saved[rank]),
        "ends": pa.ListArray.from_arrays(ends, pa.array(conv_ids))}


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each batch of sorted conversations."""
    part, number = TaskContext.get().partitionId(), 0
    for batch in batches:
        if not batch.num_rows:
            continue
        conv_ids, keys, words = batch.columns
        depths = np.diff(words.offsets.to_numpy())
        yield pa.RecordBatch.from_arrays([
            pa.array([part], pa.int32()), pa.array([number], pa.int32()),
            *[pa.ListArray.from_arrays([0, len(c)], c) for c in (
                conv_ids, pa.array(depths, pa.int32()), keys.flatten(), words.flatten())],
            keys.slice(0, 1), keys.slice(len(keys) - 1)],
            ["part", "block", "conv_ids", "depths", "keys", "words", "first", "last"])
        number += 1


def _to_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        column = dict(zip(batch.schema.names, batch.columns))
        for i in range(batch.num_rows):
            conv_ids, depths, keys, words = (column[c][i].values.to_numpy(zero_copy_only=False).astype(np.int64)
                                             for c in ("conv_ids", "depths", "keys", "words"))
            nodes = block_nodes(conv_ids, depths, keys.reshape(-1, 2), words,
                                column["with_before"][i].as_py(), column["with_next"][i].as_py())
            size = len(nodes["depth"])
            nodes |= {c: pa.array(np.full(size, column[c][i].as_py(), np.int32)) for c in ("part", "block")}
            yield pa.RecordBatch.from_arrays([nodes[c] for c in _NODE_ARROW.names], schema=_NODE_ARROW)


def _common_turns(x: str, y: str) -> str:
    """SQL for the number of first turns (pairs of hashes) that two lists share, -1 for no list."""
    differ = f"array_position(zip_with({x}, {y}, (a, b) -> a <=> b), false)"
    return (f"CASE WHEN {x} IS NULL OR {y} IS NULL THEN -1 WHEN {differ} = 0 THEN size({x}) DIV 2 "
            f"ELSE (CAST({differ} AS INT) - 1) DIV 2 END")


def prefix_trie(conversations: DataFrame, conv_id: str = "conv_id", turns: str = "turns") -> DataFrame:
    """One row for every distinct sequence of first turns, the empty one included.

    ``turns`` holds the structs (role, text) of a conversation in order; null reads as no
    turns, and a null role or text as ''.  Columns: ``conv_id``, the smallest id of those
    that begin so; ``depth``, the number of turns; ``parent_conv_id``, the conv_id of the
    node one turn shorter; ``n_convs``; ``n_children``, the different next turns;
    ``n_leaves``, the nodes below, or this one, that nothing goes on from;
    ``saved_tokens``, the words that need not be read again when every node of the subtree
    is read once; and ``ends``, the ids of those that end here, ascending.

    Rows that repeat an id are conversations of their own.  Those without an id are left
    out, as they can't be named.  An empty table has no nodes.  A node's list of ``ends`` is one
    value, put together from one piece for each block.
    """
    spark, root = conversations.sparkSession, new_run_dir(conversations.sparkSession, "prefix-trie")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    spoken = conversations.where(F.col(conv_id).isNotNull()).select(
        F.col(conv_id).cast("long").alias("conv_id"),
        F.transform(F.coalesce(turns, F.array()), lambda t: F.struct(
            F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text"))).alias("turns"))
    hashed = spoken.select(
        "conv_id",
        F.flatten(F.transform("turns", lambda t: F.array(
            F.xxhash64(t["role"], t["text"]), F.xxhash64(F.lit(1), t["text"], t["role"])))).alias("keys"),
        F.transform("turns", lambda t: F.regexp_count(t["text"], F.lit(r"[^\x20\x09-\x0D]+"))).alias("words"))
    blocks = stored(hashed.repartitionByRange("keys", "conv_id").sortWithinPartitions("keys", "conv_id")
                    .mapInArrow(_to_blocks, BLOCK_SCHEMA), "blocks")

    # One row for each block, with no more than its first and last conversation.
    order = Window.orderBy("part", "block")
    borders = (blocks.select("part", "block", "first", "last")
               .withColumns({"before": F.lag("last").over(order), "next": F.lead("first").over(order)})
               .selectExpr("part", "block", f"{_common_turns('first', 'before')} AS with_before",
                           f"{_common_turns('last', 'next')} AS with_next"))
    nodes = stored(blocks.drop("first", "last").join(stored(borders, "borders"), ["part", "block"])
                   .mapInArrow(_to_nodes, NODE_SCHEMA), "nodes")

    pieces = F.collect_list(F.when(F.size("ends") > 0, F.struct("part", "block", "ends")))
    merged = stored(
        nodes.where("node IS NOT NULL").groupBy("node", "parent", "depth").agg(
            F.min("conv_id").alias("conv_id"),
            *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
            F.flatten(F.transform(F.sort_array(pieces), lambda p: p["ends"])).alias("ends")), "merged")
    counts = ["n_convs", "n_children", "n_leaves", "saved_tokens", "ends"]
    inner = nodes.where("node IS NULL AND parent IS NULL").select("conv_id", "depth", "parent_conv_id", *counts)
    below = nodes.where("node IS NULL AND parent IS NOT NULL").select("parent", "depth", "conv_id", *counts)
    above = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return inner.unionByName(below.unionByName(merged.drop("node")).join(above, "parent", "left")
                             .select("conv_id", "depth", "parent_conv_id", *counts))
