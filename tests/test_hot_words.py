"""A frequent word is split over several tasks when the word table isn't sent to all."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from corpuslens.operators import vocab as V

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k", "spark.sql.shuffle.partitions": "16"}


@pytest.fixture
def without_broadcasts(spark):
    before = {k: spark.conf.get(k, None) for k in SETTINGS}
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def lexicons(spark):
    return (spark.createDataFrame([("the", 9), ("books", 3)], "word string, n long"),
            spark.createDataFrame([("books", "book")], "form string, lemma string"),
            spark.createDataFrame([("word", "the", "DT")], "kind string, key string, tag string"))


def split_joins(frame):
    """Run the frame and count the joins in which Spark split a partition."""
    frame.write.format("noop").mode("overwrite").save()
    frame.collect()
    return frame._jdf.queryExecution().executedPlan().toString().count("skew=true")


def hot_texts(spark, n=40_000):
    """Two of three words are the same one."""
    return (spark.range(0, n, 1, 8).select(
        F.col("id").alias("text_id"), F.concat(F.lit("the the "), F.lit("w"), (F.col("id") % 997).cast("string")).alias("text"))
        .repartition(8, "text_id"))


def test_word_frequencies_keep_no_table_of_each_lines_words(spark):
    lines = spark.createDataFrame([(1, "b a b c b"), (1, "a"), (2, "A, b"), (2, None), (3, "")], "file_id long, line string")
    counted = V.word_frequencies(lines)
    assert {tuple(r) for r in counted.collect()} == {("a", 3, 3, 2), ("b", 4, 2, 2), ("c", 1, 1, 1)}
