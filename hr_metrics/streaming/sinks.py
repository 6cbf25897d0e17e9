"""Idempotent foreachBatch sinks that keep the newest row per key in Parquet tables.

Spark replays a batch after a failure with the same id and the same rows. Both sinks name what they
write by the batch id and keep the same winners, so a restart from the checkpoint leaves the same
table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from hr_metrics.operators.store import newest_per_key
from hr_metrics.plans.upsert import upsert_partitions
from hr_metrics.plans.workspace import join
from hr_metrics.sources.tables import SCHEMAS
from hr_metrics.streaming.headcount_state import changed_totals

TOTALS = StructType(
    [
        StructField("department", StringType()),
        StructField("date", SCHEMAS["headcount_daily"]["date"].dataType),
        StructField("headcount", LongType()),
        StructField("month", StringType()),
    ]
)
TOTALS_STORED = StructType(TOTALS.fields[:3] + [StructField("batch", LongType()), TOTALS.fields[3]])


class HeadcountTotalsSink:
    """Upserts the absolute (department, date) totals of the dates that a micro-batch of headcount rows
    touches into a totals table partitioned by month (see plans.upsert). The newest batch wins per
    key; the table has one row per department and date, so rewriting the touched months stays small."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.totals = join(base_dir, "totals")
        self.state = join(base_dir, "state")
        self.log = join(base_dir, "log")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # The upsert reads the totals more than once; keep them (one row per department and date)
        # instead of adding them up again for each read.
        totals = changed_totals(self.spark, self.log, batch, batch_id).persist()
        try:
            updates = totals.withColumn("batch", F.lit(batch_id).cast("bigint")).withColumn(
                "month", F.date_format("date", "yyyy-MM")
            )
            upsert_partitions(self.spark, self.totals, join(self.state, "staging", f"batch={batch_id}"), updates,
                              TOTALS_STORED, ["department", "date", "month"], ["batch"], "month")
        finally:
            totals.unpersist()

    def result(self) -> DataFrame:
        return self.spark.read.schema(TOTALS_STORED).parquet(self.totals).select("department", "date", "headcount")


class LatestWriteSink:
    """Keeps the current result store: the newest write per cache_key. Each batch adds its own
    newest writes, whatever the size of the store, and readers take the newest of all batches."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.store = join(base_dir, "store")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # A replayed batch has the same id and rows, so it writes its own folder anew.
        newest_per_key(batch).write.mode("overwrite").parquet(join(self.store, f"batch={batch_id}"))

    def result(self) -> DataFrame:
        return newest_per_key(self.spark.read.schema(SCHEMAS["cache_puts"]).parquet(self.store))
