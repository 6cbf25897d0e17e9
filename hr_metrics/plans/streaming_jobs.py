"""Streaming jobs, run over a stored table replayed in arrival order.

Each job lands the table slice by slice in a new run folder, runs its streaming query with a
checkpoint there (stopping and restarting it once midway, from the checkpoint), and returns the
final result read from its sink.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hr_metrics.plans.sql_helpers import CONFORMED_HEADCOUNT_CTE
from hr_metrics.plans.workspace import join, new_run_dir
from hr_metrics.sources.replay import replay
from hr_metrics.sources.tables import SCHEMAS, read_table
from hr_metrics.streaming.request_counts import request_counts_batch, request_counts_stream
from hr_metrics.streaming.sinks import HeadcountTotalsSink, LatestWriteSink

SLICES = 6


def _stream(spark: SparkSession, name: str, landing: str):
    return spark.readStream.schema(SCHEMAS[name]).parquet(landing)


def run_request_stream_counts(spark: SparkSession, tables_dir: str, lateness_hours: int = 24,
                              slices: int = SLICES, out_dir: str | None = None) -> DataFrame:
    """Requests per page and hour window, counted by a streaming query with a lateness bound."""
    base = out_dir or new_run_dir(spark, "request_stream_counts")
    landing, sink, ckpt = join(base, "landing"), join(base, "windows"), join(base, "checkpoint")

    def start():
        counts = request_counts_stream(_stream(spark, "page_requests", landing), lateness_hours)
        return (counts.writeStream.format("parquet").outputMode("append")
                .option("checkpointLocation", ckpt).start(sink))

    table = read_table(spark, tables_dir, "page_requests")
    query = replay(table, "received_at", landing, slices, start, restart_after=slices // 2)
    watermark = None
    if query is not None:
        progress = query.lastProgress or {}
        watermark = (progress.get("eventTime") or {}).get("watermark")
        query.stop()
    emitted = spark.read.schema("page string, window_start timestamp, requests bigint").parquet(sink) \
        if query is not None else None
    # Input has ended: the windows the watermark has not passed yet are final now. They are
    # counted from the landed rows with the same rule.
    landed = spark.read.schema(SCHEMAS["page_requests"]).parquet(landing)
    if watermark:
        cut = dt.datetime.fromisoformat(watermark.replace("Z", "+00:00"))
        # Only windows ending after the cut are still open; their rows start at most an hour
        # before it, and that bound reaches the scan as a pushed filter.
        recent = landed.where(F.col("requested_at") >= F.lit(cut - dt.timedelta(hours=1)))
        tail = request_counts_batch(recent, lateness_hours)
        tail = tail.where(F.timestamp_seconds(F.unix_seconds("window_start") + 3600) > F.lit(cut))
        return emitted.unionByName(tail)
    return request_counts_batch(landed, lateness_hours)


def run_headcount_stream_totals(spark: SparkSession, tables_dir: str, slices: int = SLICES,
                                out_dir: str | None = None) -> DataFrame:
    """Department totals per date over the conformed mart, maintained by a stream of loads."""
    base = out_dir or new_run_dir(spark, "headcount_stream_totals")
    landing, ckpt = join(base, "landing"), join(base, "checkpoint")
    sink = HeadcountTotalsSink(spark, join(base, "sink"))

    def start():
        return (_stream(spark, "headcount_daily", landing).writeStream.foreachBatch(sink)
                .option("checkpointLocation", ckpt).start())

    query = replay(read_table(spark, tables_dir, "headcount_daily"), "loaded_at", landing, slices, start,
                   restart_after=slices // 2)
    if query is not None:
        query.stop()
    return sink.result()


def run_cache_stream_latest(spark: SparkSession, tables_dir: str, slices: int = SLICES,
                            out_dir: str | None = None) -> DataFrame:
    """The current result store maintained by a stream of cache writes."""
    base = out_dir or new_run_dir(spark, "cache_stream_latest")
    landing, ckpt = join(base, "landing"), join(base, "checkpoint")
    sink = LatestWriteSink(spark, join(base, "sink"))

    def start():
        return (_stream(spark, "cache_puts", landing).writeStream.foreachBatch(sink)
                .option("checkpointLocation", ckpt).start())

    query = replay(read_table(spark, tables_dir, "cache_puts"), "computed_at", landing, slices, start,
                   restart_after=slices // 2)
    if query is not None:
        query.stop()
    return sink.result()


# Final results of the three streams stated as batch SQL (DuckDB) over the whole stored tables.
REQUEST_STREAM_COUNTS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM page_requests
           WHERE received_at <= time_bucket(INTERVAL 1 HOUR, requested_at) + INTERVAL 25 HOUR)
SELECT page, time_bucket(INTERVAL 1 HOUR, requested_at) AS window_start, count(*) AS requests
FROM r GROUP BY page, time_bucket(INTERVAL 1 HOUR, requested_at)
"""

HEADCOUNT_STREAM_TOTALS_SQL = f"""
WITH {CONFORMED_HEADCOUNT_CTE}
SELECT department, date, CAST(sum(headcount) AS BIGINT) AS headcount FROM hc_conformed GROUP BY department, date
"""

CACHE_STREAM_LATEST_SQL = """
SELECT DISTINCT ON (cache_key) cache_key, data_json, row_count, computed_at, expires_at
FROM cache_puts ORDER BY cache_key, computed_at DESC
"""
