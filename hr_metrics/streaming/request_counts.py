"""Streaming count of page requests per page and UTC hour of event time.

A request counts once per request_id, in the hour window of its requested_at, unless it arrived
(received_at) more than `lateness_hours` after that window's end. That rule depends only on the
row, so it is a stateless filter and gives the same answer however the stream is batched.

The event-time watermark trails the newest requested_at by lateness + 1 hour. A request that
passes the filter arrives at most `lateness_hours` after its window ends, and the stream is in
arrival order, so when it arrives the watermark has not yet passed its window start: its window
is still open. Windows are emitted once, in append mode, when the watermark passes their end.
Deduplication state and window state are bounded by the watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hr_metrics.functions.expressions import utc_hour_start


def on_time(df: DataFrame, lateness_hours: int) -> DataFrame:
    """Requests that arrived no later than `lateness_hours` after the end of their hour window."""
    window_end = F.timestamp_seconds(F.unix_seconds(utc_hour_start(F.col("requested_at"))) + 3600)
    limit = F.timestamp_seconds(F.unix_seconds(window_end) + lateness_hours * 3600)
    return df.where(F.col("received_at") <= limit)


def request_counts_stream(requests: DataFrame, lateness_hours: int = 24) -> DataFrame:
    """The streaming query: final (page, window_start, requests) rows in append mode."""
    rows = on_time(requests, lateness_hours).withWatermark("requested_at", f"{lateness_hours + 1} hours")
    rows = rows.dropDuplicatesWithinWatermark(["request_id"])
    counts = rows.groupBy("page", F.window("requested_at", "1 hour")).agg(F.count(F.lit(1)).alias("requests"))
    return counts.select("page", F.col("window.start").alias("window_start"), "requests")


def request_counts_batch(requests: DataFrame, lateness_hours: int = 24) -> DataFrame:
    """The same counts over a finished table: used to close the windows still open when the
    input ends, and as the batch statement of the result."""
    rows = on_time(requests, lateness_hours).dropDuplicates(["request_id"])
    return rows.groupBy("page", utc_hour_start(F.col("requested_at")).alias("window_start")).agg(
        F.count(F.lit(1)).alias("requests")
    )
