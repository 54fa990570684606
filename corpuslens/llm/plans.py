"""The operators applied to whole tables: jobs taking (spark, data_dir).

``documents`` has doc_id, text, lang, source, n_chars; ``benchmark`` has item_id
and text.  Tokenizer files are read from the folder named by TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslens.llm import (bpe_codec, chat_format, contamination, language_id, line_duplicates, near_duplicates,
                            periodic_runs, prefix_trie, repetition, secrets_scan, token_counts, token_files, url_filter)
from corpuslens.llm.pretokens import read_vocabulary
from corpuslens.session import new_run_dir

# The context length above which a document has to be split for training.
TOKEN_LIMIT = 1024
# Words of the longest passage that may stand twice in one document.
LONGEST_REPEAT = 50
# Which pages are wanted, by host and beginning of the path.
URL_RULES = (
    url_filter.Rule("allow", "org/"),
    url_filter.Rule("block", "example.org/es/"),
    url_filter.Rule("block", "example.org/en/1"),
    url_filter.Rule("allow", "com/fr/"),
    url_filter.Rule("block", "com/de/"),
)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, "documents.parquet"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size in bytes and tokens of every document, and whether it exceeds the limit."""
    n_tokens = token_counts.token_count("text", read_vocabulary(spark))
    return (documents(spark, data_dir)
            .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                    n_tokens.alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT))


def document_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again, as digests of ids and text."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    coded = bpe_codec.encode_texts(docs, read_vocabulary(spark), decoded="back")
    return coded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("back").cast("binary"), 256).alias("decoded_sha256"))


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written as token files and read back: place, size and checksum."""
    path = new_run_dir(spark, "token-files")
    token_files.write_token_files(documents(spark, data_dir), read_vocabulary(spark), path)
    return (token_files.read_token_files(spark, path)
            .select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")))


def document_repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word and repetition counts of every document, and whether it is fit for training.

    Too short or too repetitive documents fail; so do those with one long passage that
    stands in them twice, though it may be a small part of a long text.
    """
    counts = (documents(spark, data_dir).select("doc_id", repetition.repetition("text").alias("r"))
              .select("doc_id", "r.*"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return counts.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (F.col("longest_repeat") <= LONGEST_REPEAT)).alias("kept"), "longest_repeat")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies of every document, and which one of it is kept."""
    return near_duplicates.near_duplicates(documents(spark, data_dir), similarity=0.85)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = documents(spark, data_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = language_id.fit_language_filter(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language_id.language("text", model, docs).alias("l"))
            .select("doc_id", "held_out", "l.*"))


def document_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that stand earlier in the corpus."""
    return line_duplicates.drop_repeated_lines(documents(spark, data_dir).select("doc_id", "text"))


def document_benchmark_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds an item of the benchmark, with the item."""
    benchmark = spark.read.parquet(os.path.join(data_dir, "benchmark.parquet"))
    return contamination.benchmark_copies(documents(spark, data_dir), benchmark)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of every document: how many of each kind, and where they stand."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    found = docs.select("doc_id", secrets_scan.secret_spans("text", secrets_scan.learn_formats(docs)).alias("found"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")

    by_pattern = F.filter("found", lambda s: s["kind"] != secrets_scan.LEARNED)
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in secrets_scan.PATTERNS],
        F.sha2(listed(by_pattern).cast("binary"), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"),
        count(secrets_scan.LEARNED).alias("n_format"))


def conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, "conversations.parquet"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Conversations (conv_id, turn, role, text) formatted for training and read back:
    size and digests of their turns and of the text that is learned from."""
    formatted = chat_format.format_trees(chat_format.turns_as_messages(turns))
    back = formatted.select(F.col("tree").alias("conv_id"), "formatted", chat_format.read_turns("formatted").alias("turns"),
                            chat_format.read_learned("formatted", "loss_mask").alias("learned"))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(whole.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def conversation_prefixes(turn_lists: DataFrame) -> DataFrame:
    """Every distinct opening of conversations (conv_id, turns), with a digest of who ends there."""
    return prefix_trie.prefix_trie(turn_lists).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.sha2(F.array_join("ends", ",").cast("binary"), 256).alias("ends_sha256"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep each page, by its URL.

    Pages that a rule fits are the labelled examples for all others."""
    pages = spark.read.parquet(os.path.join(data_dir, "pages.parquet")).select("page_id", "url")
    parts = pages.select(url_filter.url_host("url").alias("host"), url_filter.url_path("url").alias("path"))
    rule = url_filter.matching_rule("host", "path", URL_RULES)
    model = url_filter.fit_url_model(parts.withColumn("blocked", rule["verdict"] == "block"))
    return url_filter.judge_urls(pages, URL_RULES, model)


def collapsed_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of documents (doc_id, text): how many, the one that repeats most
    often, and digests of all of them and of the text without their repeats."""
    found = docs.select("doc_id", periodic_runs.periodic_runs("text").alias("r")).select("doc_id", "r.*")
    listed = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    # Runs are in order of start and period, so the first one wins a tie.
    most = F.reduce("runs", F.col("runs")[0], lambda best, r: F.when(
        r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best))
    return (found.withColumn("most", F.when(F.size("runs") > 0, most)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length DIV most.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(listed, lambda x: F.concat(x, F.lit("\n"))), "").cast("binary"), 256)
        .alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256")))
