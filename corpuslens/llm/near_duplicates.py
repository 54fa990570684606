"""Near-duplicate documents by MinHash, and the groups that they form.

1. Each text becomes its set of 5-word shingles, and that a signature of many minima
   under universal hash functions.  Documents with equal sets are one node.
2. Bands of minima are the buckets in which similar nodes meet.  In each bucket every
   node is paired with the smallest one only, never all with all.
3. Pairs whose signatures agree well are confirmed on their full sets, best pair of
   each node first, and connected components join what is linked.
4. Buckets that still hold nodes of different components are searched again for links
   between those components, so that no candidate pair goes untested.  Nodes of large
   buckets, such as pages from one template, meet at their rarest shingles instead: two
   sets that are similar enough share one of those, too.  Pages that have only the template
   in common don't, or share none before so many others that too few are left.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpuslens.llm.text_arrays import lower_ascii, mixed, slices, text_bytes, window_hashes, word_hashes, words
from corpuslens.session import new_run_dir, stored

SHINGLE_WORDS = 5
# At a similarity of 0.85 a pair shares none of 30 bands of 6 minima in one of 10^6
# cases; at 0.3 it shares one in 50.
BANDS, ROWS = 30, 6
# A signature is the lowest bit of each minimum.  A pair with more different bits than
# this is given up before its full sets are read; a similarity of 0.85 gives 13.5, and so
# many only at seven standard deviations.
MOST_DIFFERENT = 38
# Shingles are dealt to so many bins, and a node keeps whether each holds an odd number.
# Two nodes differ in no more bins than they have shingles that the other lacks.
BINS = 512
# Nodes of a bucket with more than this many are paired by their rare shingles.
LARGE_BUCKET = 20
# So many of the most frequent shingles are told from rare ones, 16 MB in every task.
FREQUENT_SHINGLES = 1 << 20
# Ids up to this number are sent to all tasks, 32 MB; more are joined by shuffling.
BROADCAST_IDS = 1 << 22

SIGNATURE_TYPE = "struct<n: bigint, set_a: bigint, set_b: bigint, bands: array<bigint>, bits: array<bigint>, odd: array<bigint>>"


def shingle_sets(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, sorted, and the offsets of each text's.

    A text of one to four words has its whole sequence as its one shingle.
    """
    raw, offsets = text_bytes(texts)
    found = words(lower_ascii(raw), offsets)
    hashes, n_words = word_hashes(found), np.diff(found.starts)
    doc = np.repeat(np.arange(len(texts)), n_words)
    whole = np.flatnonzero(np.arange(len(doc)) + SHINGLE_WORDS <= found.starts[1:][doc])
    keys, owner = [window_hashes(hashes, SHINGLE_WORDS)[whole]], [doc[whole]]
    for width in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(n_words == width)
        keys.append(window_hashes(hashes, width)[found.starts[short]])
        owner.append(short)
    key, doc = np.concatenate(keys), np.concatenate(owner)
    order = np.lexsort((key, doc))
    key, doc = key[order], doc[order]
    first = np.ones(len(key), bool)
    first[1:] = (key[1:] != key[:-1]) | (doc[1:] != doc[:-1])
    return key[first], np.searchsorted(doc[first], np.arange(len(texts) + 1))


def _hash_functions() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(20)
    n = BANDS * ROWS
    return (rng.integers(0, 1 << 31, n, np.uint32) * np.uint32(2) + np.uint32(1),
            rng.integers(0, 1 << 32, n, np.uint32))


def signature(text: Column | str) -> Column:
    """Size of a text's shingle set, two 64-bit sums that stand for the set, its band
    keys, the low bits of its minima, and which bins hold an odd number of shingles.
    Without words: 0, 0, 0 and three times none."""
    a, b = _hash_functions()

    @F.arrow_udf(SIGNATURE_TYPE)
    def sign(texts: pa.Array) -> pa.Array:
        out = []
        for part in slices(texts):
            key, starts = shingle_sets(part)
            n = np.diff(starts)
            filled = np.flatnonzero(n)
            sums = np.zeros((2, len(part)), np.uint64)
            minima = np.zeros((len(filled), len(a)), np.uint32)
            if len(filled):
                sums[0, filled] = np.add.reduceat(mixed(key), starts[filled])
                sums[1, filled] = np.add.reduceat(mixed(key ^ np.uint64(0x5851F42D4C957F2D)), starts[filled])
                short = (key >> np.uint64(32)).astype(np.uint32)
                for k in range(len(a)):
                    minima[:, k] = np.minimum.reduceat(short * a[k] + b[k], starts[filled])
            bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(filled), BANDS))
            for k in range(ROWS):
                bands = mixed(bands * np.uint64(0x9E3779B97F4A7C15) + minima[:, k::ROWS])
            low = np.zeros((len(filled), -(-len(a) // 64) * 64), np.uint8)
            low[:, :len(a)] = minima & 1
            low = np.packbits(low, axis=1).reshape(-1).view(np.int64)
            odd = np.zeros(len(filled) * BINS // 64, np.uint64)
            bins = np.repeat(np.arange(len(filled)) * BINS, n[filled]) + (key % np.uint64(BINS)).astype(np.int64)
            np.bitwise_xor.at(odd, bins // 64, np.uint64(1) << (bins % 64).astype(np.uint64))
            has = np.append(0, np.cumsum(n > 0)).astype(np.int32)
            out.append(pa.StructArray.from_arrays([
                pa.array(n.astype(np.int64)), pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)),
                pa.ListArray.from_arrays(has * BANDS, np.ascontiguousarray(bands).reshape(-1).view(np.int64)),
                pa.ListArray.from_arrays(has * (len(low) // max(1, len(filled))), low),
                pa.ListArray.from_arrays(has * (BINS // 64), odd.view(np.int64)),
            ], ["n", "set_a", "set_b", "bands", "bits", "odd"]))
        return pa.concat_arrays(out) if out else pa.array([], pa.struct([
            ("n", pa.int64()), ("set_a", pa.int64()), ("set_b", pa.int64()),
            ("bands", pa.list_(pa.int64())), ("bits", pa.list_(pa.int64())), ("odd", pa.list_(pa.int64()))]))

    return sign(text)


@F.arrow_udf(T.ArrayType(T.LongType()))
def shingles(texts: pa.Array) -> pa.Array:
    """The hashes of a text's distinct shingles."""
    out = []
    for part in slices(texts):
        key, starts = shingle_sets(part)
        out.append(pa.ListArray.from_arrays(starts.astype(np.int32), key.view(np.int64)))
    return pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.int64()))


def frequent_shingles(texts: DataFrame, text: str = "text") -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles of several texts, sorted by hash, and in how many texts each is."""
    counts = (texts.select(F.explode(shingles(text)).alias("shingle")).groupBy("shingle").count().where("count > 1")
              .orderBy(F.desc("count"), "shingle").limit(FREQUENT_SHINGLES).toPandas())
    keys = counts["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    return keys[order], counts["count"].to_numpy(np.int64)[order]


def rare_shingles(text: Column | str, frequent: tuple[np.ndarray, np.ndarray], percent: int) -> Column:
    """So many of a text's rarest shingles, the rarest first, that any text at least this similar
    has one of them among its own.

    That holds for every fixed order of shingles: sets of n and m shingles have at least
    percent/100 * max(n, m) in common, so they can't miss each other by more than the rest.
    How well ``frequent`` covers the texts changes only how many texts meet.
    """
    return _sized_rare_shingles(text, frequent, percent)["rare"]


def meeting_places(texts: DataFrame, frequent: tuple[np.ndarray, np.ndarray], percent: int, text: str = "text") -> DataFrame:
    """The rows of ``texts``, without the text, once for each of their rare shingles: adds bucket, n, most.

    ``n`` is the size of the row's set.  Two sets whose rarest common shingle is this one have
    at most the shingles from here on in common, so the other set can't be similar enough if it
    has more than ``most``.
    """
    kept = [c for c in texts.columns if c != text]
    placed = (texts.select(*kept, _sized_rare_shingles(text, frequent, percent).alias("s"))
              .select(*kept, "s.n", F.posexplode("s.rare").alias("i", "bucket")))
    most = F.expr(f"({100 + percent} * (n - i)) div {percent} - n")
    return placed.select(*kept, "bucket", "n", most.alias("most"))


def _sized_rare_shingles(text: Column | str, frequent: tuple[np.ndarray, np.ndarray], percent: int) -> Column:
    known, counts = frequent

    @F.arrow_udf("struct<n: bigint, rare: array<bigint>>")
    def rare(texts: pa.Array) -> pa.Array:
        out = []
        for part in slices(texts):
            key, starts = shingle_sets(part)
            n = np.diff(starts)
            count = np.zeros(len(key), np.int64)
            if len(known):
                place = np.minimum(np.searchsorted(known, key), len(known) - 1)
                count = np.where(known[place] == key, counts[place], 0)
            doc = np.repeat(np.arange(len(part)), n)
            key = key[np.lexsort((key, count, doc))]
            taken = np.where(n > 0, n + (-percent * n) // 100 + 1, 0)
            picked = np.arange(len(key)) - starts[:-1][doc] < taken[doc]
            rarest = pa.ListArray.from_arrays(np.append(0, np.cumsum(taken)).astype(np.int32), key[picked].view(np.int64))
            out.append(pa.StructArray.from_arrays([pa.array(n.astype(np.int64)), rarest], ["n", "rare"]))
        return pa.concat_arrays(out) if out else pa.array([], pa.struct([("n", pa.int64()), ("rare", pa.list_(pa.int64()))]))

    return rare(text)


def different_bits(left: str, right: str, n_bits: int) -> Column:
    """In how many of their bits two arrays of 64-bit words differ."""
    words = [F.bit_count(F.col(left)[k].bitwiseXOR(F.col(right)[k])) for k in range(-(-n_bits // 64))]
    return reduce(add, words)


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of the edges (u, v) can reach: u, v.

    Alternating large-star and small-star: every step points neighbours of a node at
    the smallest one among them, until only stars are left.  Neighbours are never gathered.
    """
    spark, root, step = edges.sparkSession, new_run_dir(edges.sparkSession, "components"), 0

    def written(pairs: DataFrame) -> DataFrame:
        pairs.where("u <> v").distinct().write.parquet(f"{root}/{step}")
        return spark.read.parquet(f"{root}/{step}")

    def pointed(pairs: DataFrame) -> DataFrame:
        """(u, v) as (v, smallest neighbour of u, or u itself).

        Read from a table, the latter leaves adaptive execution free to split a node of
        many neighbours."""
        return pairs.join(stored(pairs.groupBy("u").agg(F.least("u", F.min("v")).alias("m")), "least-neighbours"), "u")

    edges = written(edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")))
    while not _only_stars(edges):
        step += 1
        both = edges.union(edges.select("v", "u"))
        large = pointed(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        small = pointed(large)
        edges = written(small.select(F.col("v").alias("u"), F.col("m").alias("v"))
                        .union(small.select("u", F.col("m").alias("v"))))
    return edges


def _only_stars(edges: DataFrame) -> bool:
    """Whether every node with a smaller neighbour has just one, which has none itself."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        edges.select("v", F.lit(0), F.lit(1)))
    return (ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
            .where("up > 1 OR (up = 1 AND down = 1)").isEmpty())


def near_duplicates(docs: DataFrame, similarity: float = 0.85, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """For every row of ``docs``: doc_id, n_shingles, component_id and kept.

    Documents are linked when their shingle sets have at least this Jaccard similarity
    (0.8 or more, in whole percent).  component_id is the smallest id that links lead to,
    and kept marks the document that has it.  Texts that are null or have no word are
    linked with nothing.  Rows that repeat an id are versions of one document: a link of one
    is a link of that id.  A row without an id can't be named in a link: it has no component_id
    and is kept.
    """
    if similarity < 0.8:
        raise ValueError("the bands are laid out for similarities of 0.8 or more")
    spark, percent = docs.sparkSession, round(100 * similarity)
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    root = new_run_dir(spark, "near-duplicates")

    def kept(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    signed = kept(docs.select("doc_id", signature("text").alias("s")).select("doc_id", "s.*"), "signed")
    linkable = signed.where("n > 0 AND doc_id IS NOT NULL")
    # One node for each set: the smallest id that has it.  An id may have several sets.
    nodes = linkable.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("node"))
    sketches = kept(
        linkable.join(nodes.withColumnRenamed("node", "doc_id"), ["doc_id", "set_a", "set_b"], "left_semi")
        .dropDuplicates(["doc_id", "set_a", "set_b"]).select(F.col("doc_id").alias("node"), "n", "bands", "bits", "odd"), "nodes")

    members = sketches.select("node", F.explode("bands").alias("bucket"))
    shared = kept(members.groupBy("bucket").agg(F.min("node").alias("first"), F.count("*").alias("n")).where("n > 1"), "shared-buckets")
    members = kept(members.join(shared.drop("n"), "bucket"), "buckets")

    def similar(x: str, y: str) -> Column:
        """Whether sizes, signatures and bins let two nodes be near copies."""
        n, m = F.col(f"{x}.n"), F.col(f"{y}.n")
        return ((100 * F.least(n, m) >= percent * F.greatest(n, m))
                & (different_bits(f"{x}.bits", f"{y}.bits", BANDS * ROWS) <= MOST_DIFFERENT)
                & ((100 + percent) * different_bits(f"{x}.odd", f"{y}.odd", BINS) <= (100 - percent) * (n + m)))

    def confirmed(pairs: DataFrame, name: str) -> DataFrame:
        """Those pairs (a, b) whose full sets are similar enough, as edges."""
        wanted = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
        if wanted.count() <= BROADCAST_IDS:
            wanted = F.broadcast(wanted)
        sets = kept(docs.join(wanted, "doc_id", "left_semi")
                      .select(F.col("doc_id").alias("node"), shingles("text").alias("set")), f"{name}-sets")
        common = F.size(F.array_intersect("set_a", "set_b"))
        return kept(
            pairs.join(sets.select(F.col("node").alias("b"), F.col("set").alias("set_b")), "b")
            .join(sets.select(F.col("node").alias("a"), F.col("set").alias("set_a")), "a")
            .select("a", "b", common.alias("i"), (F.size("set_a") + F.size("set_b") - common).alias("u"))
            .where(100 * F.col("i") >= percent * F.col("u"))
            .select(F.col("a").alias("u"), F.col("b").alias("v")), name)

    known = sketches.select("node", "n", "bits", "odd")
    stars = members.where("node <> first").select(F.col("first").alias("a"), F.col("node").alias("b")).distinct()
    stars = (stars.alias("p").join(known.alias("x"), F.col("p.a") == F.col("x.node"))
             .join(known.alias("y"), F.col("p.b") == F.col("y.node")).where(similar("x", "y"))
             .select("a", "b", different_bits("x.bits", "y.bits", BANDS * ROWS).alias("different")))
    best = stars.groupBy("b").agg(F.min(F.struct("different", "a")).alias("best")).select("best.a", "b")
    links = confirmed(kept(best, "first-pairs"), "first-links")
    # Different texts of one id belong together, too.
    versions = linkable.groupBy("doc_id").agg(F.min("set_a").alias("lo"), F.max("set_a").alias("hi")).where("lo < hi")
    versions = (linkable.join(versions.select("doc_id"), "doc_id", "left_semi").join(nodes, ["set_a", "set_b"])
                .select(F.col("doc_id").alias("u"), F.col("node").alias("v")))
    component = connected_components(links.union(versions))

    # What is left: links between nodes that meet in a bucket but not in a component.
    placed = (members.select("bucket", "node")
              .join(component.select(F.col("u").alias("node"), F.col("v").alias("part")), "node", "left")
              .withColumn("part", F.coalesce("part", "node")))
    mixed_up = (placed.groupBy("bucket").agg(F.min("part").alias("lo"), F.max("part").alias("hi"), F.count("*").alias("size"))
                .where("lo < hi").select("bucket", "size"))
    placed = kept(placed.join(mixed_up, "bucket"), "mixed-buckets")
    anywhere = [F.lit(0).cast("long").alias(c) for c in ("n", "most")]  # such nodes meet whatever their size
    meetings = placed.where(F.col("size") <= LARGE_BUCKET).select("bucket", "node", "part", *anywhere)
    crowd = kept(placed.where(F.col("size") > LARGE_BUCKET).select("node", "part").distinct(), "crowd")
    if not crowd.isEmpty():
        texts = docs.join(crowd.withColumnRenamed("node", "doc_id"), "doc_id")
        places = meeting_places(texts.select(F.col("doc_id").alias("node"), "part", "text"), frequent_shingles(texts), percent)
        meetings = meetings.unionByName(places.distinct())
    meetings = kept(meetings, "meetings")
    # Components are paired before their nodes, so that nodes of one component never are.  The
    # smaller set of a pair comes first, and a place where not even its equal would do is left out.
    group = ["part", "n", "most"]
    groups = meetings.select("bucket", *group).distinct()

    def side(frame: DataFrame, end: str) -> DataFrame:
        return frame.withColumnsRenamed({c: f"{c}_{end}" for c in group} | {"node": end})

    pairs = kept(side(groups.where("n <= most"), "a").join(side(groups, "b"), "bucket").where(
        "part_a <> part_b AND (n_a < n_b OR n_a = n_b AND part_a < part_b) AND n_b <= most_a AND n_a <= most_b"), "part-pairs")
    met = (pairs.join(side(meetings, "a"), ["bucket", *(f"{c}_a" for c in group)])
           .join(side(meetings, "b"), ["bucket", *(f"{c}_b" for c in group)])
           .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    across = (met.alias("p").join(known.alias("x"), F.col("p.a") == F.col("x.node"))
              .join(known.alias("y"), F.col("p.b") == F.col("y.node")).where(similar("x", "y")).select("a", "b").distinct())
    more = confirmed(kept(across, "second-pairs"), "second-links")
    if not more.isEmpty():
        component = connected_components(component.union(more))

    # Only sets that several documents have or that links reach need a row here.
    several = linkable.groupBy("set_a", "set_b").agg(F.count("*").alias("k"), F.min("doc_id").alias("node"))
    moved = (several.join(component.select(F.col("u").alias("node"), "v"), "node", "left")
             .where("k > 1 OR v IS NOT NULL")
             .select("set_a", "set_b", F.coalesce("v", "node").alias("v")))
    # Read from a table, it leaves adaptive execution free to split a large group of copies.
    moved = kept(moved, "moved")
    return (signed.join(moved, ["set_a", "set_b"], "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("v", "doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
