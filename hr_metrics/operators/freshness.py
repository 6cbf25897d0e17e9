"""How old the stored result was that each page request met."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hr_metrics.functions.expressions import utc_date


def view_result_freshness(requests: DataFrame, views: DataFrame, refreshes: DataFrame) -> DataFrame:
    """One row per request for a saved view: when the view's newest result was stored, its age in
    whole seconds, and whether it was still valid. Without a result, date and age are null.

    A result is the newest one until the view's next result is stored. These intervals are spread
    over the days that they cover and joined on view and day, so that a view with very many
    requests is dealt out by day and each request meets only the results of its own day.
    """
    asked = requests.dropDuplicates(["request_id"]).join(views.select("view_id"), "view_id", "left_semi").select(
        "request_id", "view_id", "requested_at", utc_date(F.col("requested_at")).alias("day"))
    stored = refreshes.where("stored_at is not null").dropDuplicates(["refresh_id"])
    next_at = F.lead("stored_at").over(Window.partitionBy("view_id").orderBy("stored_at", "refresh_id"))
    last_request = requests.select(F.max("requested_at")).scalar()
    newest = (
        stored.select("view_id", "stored_at", "expires_at", next_at.alias("next_at"))
        .withColumn("until", F.least("next_at", last_request)).where("stored_at <= until")
        .withColumn("day", F.explode(F.sequence(utc_date(F.col("stored_at")), utc_date(F.col("until")))))
    )
    met = asked.alias("a").join(
        newest.alias("n"),
        (F.col("a.view_id") == F.col("n.view_id")) & (F.col("a.day") == F.col("n.day"))
        & (F.col("n.stored_at") <= F.col("a.requested_at"))
        & (F.col("n.next_at").isNull() | (F.col("n.next_at") > F.col("a.requested_at"))),
        "left",
    )
    age = F.unix_micros("requested_at") - F.unix_micros("stored_at")
    live = F.col("stored_at").isNotNull() & (F.col("expires_at").isNull() | (F.col("expires_at") > F.col("requested_at")))
    return met.select(
        "request_id", "a.view_id", "requested_at", F.col("stored_at").alias("last_refreshed"),
        F.floor(age / 1_000_000).alias("age_seconds"), live.alias("live"))
