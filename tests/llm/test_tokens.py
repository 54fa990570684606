"""Token counts, ids and files against the tokenizers library and exact round trips."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpuslens.llm.bpe_codec import decode_ids, encode_texts
from corpuslens.llm.huffman import HuffmanCode, code_lengths
from corpuslens.llm.pretokens import PretokenCutter, read_vocabulary
from corpuslens.llm.token_counts import token_count
from corpuslens.llm.token_files import read_token_files, write_token_files
from corpuslens.session import new_run_dir

PARTS = ["'", "s", "re", "'ll", " ", "  ", "\n", "\t1", "a", "é", "漢", "!", "<|endoftext|>", "<|endof", "text|>",
         "　", "😀", "Ƛ", "\r\n", "\x1c", "​", "́"]


@pytest.fixture(scope="module")
def vocabulary(spark):
    return read_vocabulary(spark)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    mixed = ["".join(rng.choices(PARTS, k=rng.randint(0, 14))) for _ in range(300)]
    runs = ["".join(rng.choices("abcdefghijétion漢", k=n)) for n in (500, 5000)]
    return [None, "", *mixed, *runs, *runs, "a" * 3000, " \n" * 2000 + "x", "word " * 2000 + "<|endoftext|>" * 30]


@pytest.fixture(scope="module")
def library_ids(vocabulary, texts):
    tokenizer = Tokenizer.from_str(vocabulary)
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, token_ids string")


def test_counts_equal_the_library(docs, vocabulary, library_ids):
    got = {r.doc_id: r.n for r in docs.select("doc_id", token_count("text", vocabulary).alias("n")).collect()}
    assert got == {i: len(ids) for i, ids in enumerate(library_ids)}


def test_ids_equal_the_library_when_long_texts_are_cut(docs, vocabulary, library_ids, texts):
    coded = encode_texts(docs, vocabulary, piece_bytes=100)
    assert coded.columns == ["doc_id", "text", "token_ids"]
    rows = coded.withColumn("back", decode_ids("token_ids", vocabulary)).collect()
    assert {r.doc_id: r.token_ids for r in rows} == dict(enumerate(library_ids))
    assert all(r.back == (texts[r.doc_id] or "") for r in rows)


def test_ids_of_long_texts_after_a_shuffle(spark, vocabulary):
    """A grouping deals rows to tasks in another way each time that it runs."""
    docs = spark.range(1500).select(F.col("id").alias("doc_id"), F.concat_ws(" ", *[F.lit(f"word {i}") for i in range(20)], "id").alias("text"),
                                    F.repeat(F.col("id").cast("string"), 200).alias("wide"))
    shuffled = docs.repartition(40).groupBy("doc_id").agg(F.first("text").alias("text"), F.first("wide").alias("wide"))
    rows = encode_texts(shuffled, vocabulary, piece_bytes=100, decoded="back").collect()
    assert len(rows) == 1500
    tokenizer = Tokenizer.from_str(vocabulary)
    for r in rows:
        assert r.text.endswith(f" {r.doc_id}") and r.wide == str(r.doc_id) * 200 and r.back == r.text
        assert r.token_ids == tokenizer.encode(r.text, add_special_tokens=False).ids


def test_white_space_before_a_long_run(spark, vocabulary):
    texts = [f"abc{space}{'word' * 50} end" for space in ("\n\n", "\n", "  ", " \n\t", "!\n\n", "\u3000\u3000")] + ["\n\n" + "é" * 80]
    coded = encode_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), vocabulary, piece_bytes=100)
    tokenizer = Tokenizer.from_str(vocabulary)
    assert {r.doc_id: r.token_ids for r in coded.collect()} == {
        i: tokenizer.encode(t, add_special_tokens=False).ids for i, t in enumerate(texts)}


def test_pretokens_cover_the_texts(vocabulary, texts):
    known = [t or "" for t in texts]
    found = PretokenCutter(vocabulary)(pa.array(known))
    values = found.values.to_pylist()
    for i, text in enumerate(known):
        assert b"".join(values[k] for k in found.index[found.starts[i]:found.starts[i + 1]]).decode() == text


@pytest.mark.parametrize("n, bits", [(1, 4), (2, 4), (300, 9), (5000, 18)])
def test_huffman_round_trip(n, bits):
    rng = np.random.default_rng(n)
    counts = (3 * rng.pareto(0.6, n)).astype(np.int64) + 1
    lengths = code_lengths(counts, bits)
    assert lengths.max() <= bits and (0.5 ** lengths.astype(float)).sum() <= 1
    code, ids = HuffmanCode(lengths), rng.integers(0, n, 1000)
    for sizes in ([1000], [1, 64, 65, 128, 742], [7], []):
        sizes = np.array(sizes, np.int64)
        some = ids[:sizes.sum()]
        payload, n_bytes, checkpoints = code.encode(some, sizes, 64)
        assert len(payload) == n_bytes.sum()
        first_bit = 8 * (np.cumsum(n_bytes) - n_bytes)
        at = checkpoints + np.repeat(first_bit, -(-sizes // 64))
        after = np.array([min(64, n - k) for n in sizes for k in range(0, n, 64)], np.int64)
        assert code.decode(payload, at, after).tolist() == some.tolist()


def test_files_hold_all_documents_in_order(spark, docs, vocabulary, library_ids):
    path = new_run_dir(spark, "token-file-test")
    write_token_files(docs.repartition(5), vocabulary, path)
    start = 0
    for i, row in enumerate(read_token_files(spark, path).orderBy("doc_id").collect()):
        ids = library_ids[i] + [0]
        assert (row.doc_id, row.start, row.n_tokens) == (i, start, len(ids))
        assert zlib.crc32(row.ids) == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_files_of_no_or_odd_documents(spark, docs, vocabulary):
    path = new_run_dir(spark, "token-file-test")
    write_token_files(docs.limit(0), vocabulary, path)
    assert read_token_files(spark, path).count() == 0
    odd = spark.createDataFrame([(None, "a"), (3, None), (3, "a b"), (3, "a b")], "doc_id bigint, text string")
    path = new_run_dir(spark, "token-file-test")
    write_token_files(odd, vocabulary, path)
    rows = sorted(read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [(r.doc_id, r.start, r.n_tokens) for r in rows] == [(None, 0, 2), (3, 2, 1), (3, 3, 3), (3, 6, 3)]


def test_empty_tables(docs, vocabulary):
    assert encode_texts(docs.limit(0), vocabulary).count() == 0
    assert docs.limit(0).select(token_count("text", vocabulary)).count() == 0
