"""Workforce analytics that combine the conformed marts: team lifecycles, monthly averages,
department scorecards, headcount reconciliation, forecasts, distinct-count and quantile
estimates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hr_metrics.functions.expressions import (
    RATE6,
    DateLike,
    half_up_ratio,
    month_index,
    to_date_value,
    year_month_of_index,
)
from hr_metrics.operators.attrition import monthly_bases
from hr_metrics.operators.conformance import conformed_attrition, conformed_headcount, conformed_recruiting

# Month index of 2019-01, the origin of the forecast's time axis.
FORECAST_EPOCH = 2019 * 12


def headcount_monthly_average(headcount: DataFrame, conformed: bool = False) -> DataFrame:
    """Per department and month of the conformed mart: days reported, average daily headcount
    (half-up to 6 decimals) and the total on the month's latest reported date."""
    b = monthly_bases(headcount, conformed)
    return b.select(
        "department",
        "year_month",
        F.col("days_reported").cast("bigint").alias("days_reported"),
        half_up_ratio(F.col("day_sum"), F.col("days_reported"), 6).cast(RATE6).alias("avg_headcount"),
        "month_end_headcount",
    )


def team_lifecycle(headcount: DataFrame, conformed: bool = False) -> DataFrame:
    """Per department and team of the conformed mart: first and last date, days reported, peak
    daily total and the earliest date reaching it."""
    # One shuffle by team serves the choice of rows, the daily totals and the result.
    rows = conformed_headcount(headcount.where(F.col("team").isNotNull()), conformed, ("department", "team"))
    daily = rows.groupBy("department", "team", "date").agg(F.sum("headcount").alias("total"))
    out = daily.groupBy("department", "team").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("days_reported"),
        F.max("total").alias("peak_headcount"),
        F.min_by("date", F.struct(-F.col("total"), F.col("date"))).alias("peak_date"),
    )
    return out.withColumn("days_reported", F.col("days_reported").cast("bigint"))


def department_scorecard(headcount: DataFrame, attrition: DataFrame, funnel: DataFrame, month: str,
                         conformed: bool = False) -> DataFrame:
    """One row per department present in any mart for `month`: month-end headcount, stored
    terminations and rolling rate, hires and active requisitions."""
    first = to_date_value(f"{month}-01")
    # A range of dates reaches the scan; the text of a month would not.
    of_month = headcount.where(F.col("date").between(first, F.last_day(first)))
    hc = headcount_monthly_average(of_month, conformed).select("department", "month_end_headcount")
    att = conformed_attrition(attrition).where(F.col("year_month") == month).select(
        "department",
        F.col("total_terminations").alias("terminations"),
        F.col("rolling_12m_attrition_rate_pct").alias("rolling_rate"),
    )
    rec = conformed_recruiting(funnel).where(F.col("year_month") == month).groupBy("department").agg(
        F.sum("hired_count").alias("hires"),
        F.count_distinct("requisition_id").alias("active_requisitions"),
    )
    out = hc.join(att, "department", "full").join(rec, "department", "full")
    return out.select(
        "department",
        "month_end_headcount",
        "terminations",
        "rolling_rate",
        F.coalesce(F.col("hires"), F.lit(0)).cast("bigint").alias("hires"),
        F.coalesce(F.col("active_requisitions"), F.lit(0)).cast("bigint").alias("active_requisitions"),
    )


def net_headcount_change(headcount: DataFrame, attrition: DataFrame, funnel: DataFrame,
                         conformed: bool = False) -> DataFrame:
    """Per department and month with a month-end headcount in it and in the previous calendar
    month: hires, terminations, headcount change and the gap change - (hires - terminations)."""
    ends = headcount_monthly_average(headcount, conformed).select("department", "year_month", "month_end_headcount")
    ends = ends.withColumn("m", month_index(F.col("year_month")))
    w = Window.partitionBy("department").orderBy("m").rangeBetween(-1, -1)
    ends = ends.withColumn("prev_end", F.max("month_end_headcount").over(w)).withColumn(
        "has_prev", F.count(F.lit(1)).over(w) > 0
    )
    ends = ends.where(F.col("has_prev"))
    hires = conformed_recruiting(funnel).groupBy("department", "year_month").agg(F.sum("hired_count").alias("hires"))
    terms = conformed_attrition(attrition).select(
        "department", "year_month", F.col("total_terminations").alias("terminations")
    )
    out = ends.join(hires, ["department", "year_month"], "left").join(terms, ["department", "year_month"], "left")
    out = out.select(
        "department",
        "year_month",
        F.coalesce(F.col("hires"), F.lit(0)).cast("bigint").alias("hires"),
        F.coalesce(F.col("terminations"), F.lit(0)).cast("bigint").alias("terminations"),
        (F.col("month_end_headcount") - F.col("prev_end")).alias("headcount_change"),
    )
    return out.withColumn("gap", F.col("headcount_change") - (F.col("hires") - F.col("terminations")))


def headcount_forecast(headcount: DataFrame, horizon: int = 3, conformed: bool = False) -> DataFrame:
    """Least-squares linear trend of each department's monthly average headcount, projected over
    the `horizon` calendar months after its last month. The fit is closed-form from five sums,
    so it is one aggregation per department."""
    if horizon < 1:
        raise ValueError("horizon must be >= 1")
    avg = headcount_monthly_average(headcount, conformed).select(
        "department",
        (month_index(F.col("year_month")) - F.lit(FORECAST_EPOCH)).cast("double").alias("t"),
        F.col("avg_headcount").cast("double").alias("y"),
    )
    s = avg.groupBy("department").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("t").alias("st"),
        F.sum("y").alias("sy"),
        F.sum(F.col("t") * F.col("t")).alias("stt"),
        F.sum(F.col("t") * F.col("y")).alias("sty"),
        F.max("t").alias("last_t"),
    ).where(F.col("n") >= 3)
    slope = (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / (F.col("n") * F.col("stt") - F.col("st") ** 2)
    s = s.withColumn("slope", slope).withColumn("intercept", (F.col("sy") - F.col("slope") * F.col("st")) / F.col("n"))
    steps = s.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    t = F.col("last_t") + F.col("k")
    return steps.select(
        "department",
        year_month_of_index(t.cast("int") + F.lit(FORECAST_EPOCH)).alias("year_month"),
        (F.col("intercept") + F.col("slope") * t).alias("forecast"),
        "slope",
    )


def approx_team_count(headcount: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null teams per department (HyperLogLog++, relative standard
    deviation `rsd`)."""
    rows = headcount.where(F.col("team").isNotNull())
    return rows.groupBy("department").agg(F.approx_count_distinct("team", rsd).cast("double").alias("teams_estimate"))


def _quantiles(df: DataFrame, key: str, value: str, accuracy: int) -> DataFrame:
    q = F.percentile_approx(F.col(value).cast("double"), [0.5, 0.9], accuracy)
    out = df.where(F.col(value).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select(key, F.col("n").cast("bigint").alias("n"), F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def time_to_hire_quantiles(funnel: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of stored days-to-hire averages per department;
    rank error at most n / accuracy."""
    return _quantiles(funnel, "department", "application_to_hire_days_avg", accuracy)


def team_size_quantiles(headcount: DataFrame, as_of: DateLike, accuracy: int = 10000,
                        conformed: bool = False) -> DataFrame:
    """Approximate median and 90th percentile of team sizes per department on one date, over the
    conformed mart."""
    day_rows = headcount.where(F.col("date") == to_date_value(as_of))
    rows = conformed_headcount(day_rows.where(F.col("team").isNotNull()), conformed, ("department", "team"))
    sizes = rows.groupBy("department", "team").agg(F.sum("headcount").alias("size"))
    return _quantiles(sizes, "department", "size", accuracy)
