"""Which pages to fetch or keep, judged by their URL alone.

Hand-written rules name hosts and paths to allow or block.  URLs without a rule are
judged by a logistic regression on hashed character n-grams of host and path, fitted
from a small table of labelled URLs.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuslens.llm.text_arrays import mixed, slices, window_hashes

# Characters of an n-gram, and hash buckets for those of the host and as many for the path's.
GRAM_CHARS = 4
BUCKETS = 1 << 16
# Labelled URLs that a model is fitted from at most; beyond it, those with the lowest hash.
MOST_LABELLED = 20_000
# Passes over the labelled URLs, size of a step, and pull of all weights towards 0.
PASSES, STEP, DECAY = 200, 0.5, 1e-5
# A URL is blocked when that is at least as likely as not.
BLOCK_FROM = 0.5


class Rule(NamedTuple):
    """``where`` is a host and the beginning of a path, such as ``example.org/ads/``.

    A rule holds for its host and all hosts below it."""
    verdict: str
    where: str


def url_host(url: Column | str) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, A-Z in lower
    case; '' without ``://`` or for null."""
    host = F.regexp_extract(url, "://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit(""))


def url_path(url: Column | str) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: str, path: str, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct (verdict, where), or null.

    Every rule is an expression of its own, which suits lists kept by hand."""
    found = F.lit(None).cast("struct<verdict: string, where: string>")
    for rule in sorted(rules, key=lambda r: len(r.where)):
        name, slash, begin = rule.where.partition("/")
        fits = ((F.col(host) == name) | F.col(host).endswith(f".{name}")) & F.col(path).startswith(slash + begin)
        found = F.when(fits, F.struct(F.lit(rule.verdict).alias("verdict"), F.lit(rule.where).alias("where"))).otherwise(found)
    return found


def gram_buckets(parts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every character n-gram of each text, blanks marking its two ends, and
    the number of the text that each belongs to."""
    padded = pc.binary_join_element_wise(" ", parts, " ", "")
    characters = np.frombuffer("".join(padded.to_pylist()).encode("utf-32-le"), "<u4")
    lengths = pc.utf8_length(padded).to_numpy(zero_copy_only=False).astype(np.int64)
    text = np.repeat(np.arange(len(parts)), lengths)
    grams = window_hashes(mixed(characters.astype(np.uint64)), GRAM_CHARS)
    whole = np.flatnonzero(np.arange(len(grams)) + GRAM_CHARS <= np.cumsum(lengths)[text[:len(grams)]])
    return (grams[whole] % np.uint64(BUCKETS)).astype(np.int64), text[whole]


class UrlModel(NamedTuple):
    weights: np.ndarray  # one for each bucket of the host, then of the path
    bias: float

    def block_score(self, host: pa.StringArray, path: pa.StringArray) -> np.ndarray:
        """The probability of each URL to be one to block."""
        return _probability(self.weights, self.bias, *_features(host, path), len(host))


def _features(host: pa.StringArray, path: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket, URL and value of every feature; the squares of a URL's values add up to 1."""
    (of_host, host_row), (of_path, path_row) = gram_buckets(host), gram_buckets(path)
    row = np.concatenate([host_row, path_row])
    value = 1 / np.sqrt(np.maximum(1, np.bincount(row, minlength=len(host))))
    return np.concatenate([of_host, BUCKETS + of_path]), row, value[row]


def _probability(weights: np.ndarray, bias: float, bucket: np.ndarray, row: np.ndarray, value: np.ndarray, n: int) -> np.ndarray:
    return 1 / (1 + np.exp(-(np.bincount(row, weights[bucket] * value, n) + bias)))


def fit_url_model(labelled: DataFrame, most: int = MOST_LABELLED) -> UrlModel | None:
    """A model of blocked URLs from a table of host, path and the boolean ``blocked``.

    Repeated rows count once, and rows with a null don't count.  Of more than ``most``
    rows, those with the lowest hash are used, so the fit takes the same time at any
    size of the table.  Without rows there is no model.
    """
    rows = (labelled.select("host", "path", "blocked").dropna().distinct()
            .orderBy(F.xxhash64("host", "path", "blocked"), "host", "path").limit(most).toArrow())
    if not rows.num_rows:
        return None
    host, path, blocked = (c.combine_chunks() for c in rows.columns)
    bucket, row, value = _features(host.cast(pa.string()), path.cast(pa.string()))
    target = blocked.to_numpy(zero_copy_only=False).astype(float)
    weights, bias, squares = np.zeros(2 * BUCKETS), 0.0, np.full(2 * BUCKETS + 1, 1e-12)
    for _ in range(PASSES):
        error = (_probability(weights, bias, bucket, row, value, len(target)) - target) / len(target)
        slope = np.append(np.bincount(bucket, error[row] * value, 2 * BUCKETS) + DECAY * weights, error.sum())
        # Each weight has a step of its own, which shrinks with the slopes that it has seen.
        squares += slope ** 2
        change = STEP * slope / np.sqrt(squares)
        weights, bias = weights - change[:-1], bias - change[-1]
    return UrlModel(weights, float(bias))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], model: UrlModel | None, url: str = "url",
               key: str = "page_id") -> DataFrame:
    """key, host, path, rule, verdict and block_score of every row of ``pages``.

    ``rule`` is the longest rule that fits, or null, and then ``verdict`` is the model's:
    ``block`` or ``allow``.  ``block_score`` is the model's probability for blocking.  A
    URL that is null or has no ``://`` is judged as one without host and path.  Without
    a model, all that no rule blocks is allowed and the score is null.
    """
    parts = pages.select(F.col(key).alias("key"), url_host(url).alias("host"), url_path(url).alias("path"))

    @F.arrow_udf("double")
    def score(host: pa.Array, path: pa.Array) -> pa.Array:
        # Both columns are cut where the paths, the longer ones, fill a slice.
        out, at = [pa.array([], pa.float64())], 0
        for part in slices(path):
            out.append(pa.array(model.block_score(host.slice(at, len(part)).cast(pa.string()), part)))
            at += len(part)
        return pa.concat_arrays(out)

    scored = parts.withColumn("score", F.lit(None).cast("double") if model is None else score("host", "path"))
    judged = F.when(F.col("score") >= BLOCK_FROM, F.lit("block")).otherwise(F.lit("allow"))
    return (scored.select("key", "host", "path", "score", matching_rule("host", "path", rules).alias("r"))
            .select(F.col("key").alias(key), "host", "path", F.col("r.where").alias("rule"),
                    F.coalesce("r.verdict", judged).alias("verdict"), F.col("score").alias("block_score")))
