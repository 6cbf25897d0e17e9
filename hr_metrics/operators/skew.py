"""Joins on a key that a large share of the rows can have.

A key that holds more than one in PARTS of the rows is split into parts: its rows are dealt over
them, and the other side has its few matching rows once per part. There can be at most PARTS such
keys and twice as many parts, whatever the size of the data, so every task can hold the list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = 500


def hot_keys(counts: DataFrame, key: str, parts: int = PARTS) -> DataFrame:
    """The keys that hold too many rows for one part, and the `parts` of each, from the number of
    rows `n` per key. Keys that are missing are left out, as they join nothing. The list is computed
    here, once for all joins that use it."""
    total = counts.agg(F.sum("n").alias("total"))
    hot = (
        counts.join(F.broadcast(total)).where(F.col(key).isNotNull() & (F.col("n") * parts > F.col("total")))
        .select(key, F.ceil(F.col("n") * parts / F.col("total")).cast("int").alias("parts"))
    )
    return counts.sparkSession.createDataFrame(hot.toArrow())


def deal_rows(rows: DataFrame, hot: DataFrame, by: Column, parts: int = PARTS) -> DataFrame:
    """`rows` with the `part` that each belongs to, dealt by a column that differs from row to row.
    Rows without a key are dealt over all parts."""
    key = hot.columns[0]
    size = F.when(F.col(key).isNull(), parts).otherwise(F.coalesce("parts", F.lit(1)))
    return rows.join(F.broadcast(hot), key, "left").withColumn("part", F.pmod(F.xxhash64(by), size).cast("int")).drop("parts")


def repeat_rows(rows: DataFrame, hot: DataFrame) -> DataFrame:
    """`rows` once for each `part` of their key."""
    key = hot.columns[0]
    every = F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)
    return rows.join(F.broadcast(hot), key, "left").withColumn("part", F.explode(every)).drop("parts")
