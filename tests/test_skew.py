"""Splitting of keys that a large share of the rows have."""

from __future__ import annotations

from pyspark.sql import functions as F

from hr_metrics.operators.skew import PARTS, deal_rows, hot_keys, repeat_rows


def test_a_hot_key_is_split_and_joins_as_before(spark):
    # A third of the rows have key 0, a third have none, the others 400 further keys.
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id") % 400 + 1)
    rows = spark.range(30_000).select("id", key.cast("long").alias("key"))
    names = spark.range(300).select(F.col("id").alias("key"), F.concat(F.lit("n"), "id").alias("name"))
    hot = hot_keys(rows.groupBy("key").agg(F.count(F.lit(1)).alias("n")), "key")
    assert hot.where("key = 0").count() == 1 and hot.count() <= PARTS

    dealt = deal_rows(rows, hot, F.col("id"))
    sizes = [r["count"] for r in dealt.groupBy("key", "part").count().collect()]
    assert sum(sizes) == 30_000 and max(sizes) < 4 * 30_000 / PARTS
    joined = dealt.join(repeat_rows(names, hot), ["key", "part"], "left").drop("part")
    assert joined.exceptAll(rows.join(names, "key", "left")).isEmpty() and joined.count() == 30_000
