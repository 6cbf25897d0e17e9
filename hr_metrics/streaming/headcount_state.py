"""Department totals per date over a stream of headcount loads.

The state is the log of all valid rows seen so far, to which each micro-batch adds its own. From it
the conformed mart of the dates that a batch touches is taken: for every grain the row with the
latest loaded_at, ties by largest headcount. So a restatement replaces its grain's row, never adds
to it, and a late row counts on its own date.

A batch reads the rows of its own dates only. Files hold the rows of one batch, and loads are mostly
of recent dates, so the files' statistics rule out most of the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hr_metrics.operators.conformance import conformed_headcount, valid_headcount
from hr_metrics.plans.workspace import join
from hr_metrics.sources.tables import SCHEMAS


def changed_totals(spark: SparkSession, log_dir: str, batch: DataFrame, batch_id: int) -> DataFrame:
    """Add a micro-batch of headcount rows to the log and return department, date and headcount for
    all dates that it touches. A batch that comes again replaces what it added before."""
    schema = SCHEMAS["headcount_daily"]
    path = join(log_dir, f"batch={batch_id}")
    valid_headcount(batch)[0].write.mode("overwrite").parquet(path)
    dates = spark.read.schema(schema).parquet(path).select("date").distinct()
    first, last = dates.agg(F.min("date"), F.max("date")).first()
    seen = spark.read.schema(schema).parquet(log_dir).select(*schema.fieldNames())
    touched = seen.where(F.col("date").between(F.lit(first), F.lit(last))).join(F.broadcast(dates), "date", "left_semi")
    return conformed_headcount(touched).groupBy("department", "date").agg(F.sum("headcount").alias("headcount"))
