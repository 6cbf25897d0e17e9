"""Usage of the reporting pages, from the page request log.

Requests can be delivered twice; each request counts once per request_id. View ids are heavily
skewed (a few saved views take most requests). Grouping by view relies on partial aggregation,
which collapses a hot view to one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hr_metrics.functions.expressions import utc_date
from hr_metrics.operators.masking import masked_roles


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id (repeats are exact copies)."""
    return requests.dropDuplicates(["request_id"])


def view_usage(requests: DataFrame) -> DataFrame:
    """Requests and distinct non-null roles per saved view and UTC day; null views excluded."""
    rows = distinct_requests(requests).where(F.col("view_id").isNotNull())
    rows = rows.withColumn("day", utc_date(F.col("requested_at")))
    return rows.groupBy("view_id", "day").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("role").alias("roles"),
    )


def role_access_summary(requests: DataFrame, policies: DataFrame) -> DataFrame:
    """Requests per role (null is a group) and page, and whether the role has masked columns.

    Requests are counted before the join, so both of its sides are small.
    """
    counts = distinct_requests(requests).groupBy("role", "page").agg(F.count(F.lit(1)).alias("requests"))
    roles = masked_roles(policies)
    out = counts.join(roles, counts["role"].eqNullSafe(roles["role"]), "left")
    return out.select(counts["role"], "page", "requests", F.coalesce(F.col("masked"), F.lit(False)).alias("masked"))


def request_heavy_views(requests: DataFrame, k: int = 20) -> DataFrame:
    """The k saved views with the most requests, with their request counts.

    Counts are exact (partial aggregation handles the skew), which satisfies any error bound on
    an estimate; ties go to the smaller view id.
    """
    if k < 0:
        raise ValueError("k must be >= 0")
    rows = distinct_requests(requests).where(F.col("view_id").isNotNull())
    counts = rows.groupBy("view_id").agg(F.count(F.lit(1)).cast("double").alias("requests_estimate"))
    return counts.orderBy(F.col("requests_estimate").desc(), F.col("view_id").asc()).limit(k)
