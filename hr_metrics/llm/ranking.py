"""Places in a global order, without one task that sees all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def numbered(rows: DataFrame, order: list[str], path: str, within: str | None = None) -> DataFrame:
    """`rows` with `position`, a row's place from 0 in ascending order of the columns `order`, and
    `total`, the number of rows; with `within`, both among the rows that share its value.

    Spark deals the rows out by ranges and sorts each range; the ranges' sizes then tell where each
    one starts. Nulls come first and count as one value of `within`. Rows that are equal in all
    columns of the order follow each other in any order. The sorted rows are written to `path`.
    """
    keys = [within] if within else []
    sorted_rows = rows.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    sorted_rows.withColumns({"range_id": F.spark_partition_id(), "row_id": F.monotonically_increasing_id()}).write.parquet(path)
    stored = rows.sparkSession.read.parquet(path)
    # A row for each range, and one more where a range holds the end of one group and the next.
    group = F.col(within) if within else F.lit(0)
    sizes = stored.groupBy(group.alias("range_group"), F.col("range_id").alias("range")).agg(
        F.min("row_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
    in_group = Window.partitionBy("range_group")
    starts = sizes.select(
        "range_group", "range", (F.coalesce(F.sum("n").over(
            in_group.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) - F.col("first_id")).alias("shift"),
        F.sum("n").over(in_group).alias("total"))
    same = (F.col("range_id") == F.col("range")) & group.eqNullSafe(F.col("range_group"))
    return stored.join(starts, same).select(
        *rows.columns, (F.col("row_id") + F.col("shift")).alias("position"), "total")
