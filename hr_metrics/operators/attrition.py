"""Attrition reports over the monthly attrition mart, the tenure split and the headcount mart.

Stored months are text; the reports compare them as text unless they say they use only valid
yyyy-MM months. Per-department windows see at most one row per month, so their partitions are
bounded by the calendar, not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hr_metrics.functions.expressions import (
    PCT2,
    RATE6,
    half_up_ratio,
    match_any,
    mean6,
    month_bound,
    month_index,
    valid_year_month,
    where_all,
    year_month_of_index,
)
from hr_metrics.operators.conformance import conformed_attrition, conformed_headcount

RATE_COLUMNS = ["attrition_rate_pct", "rolling_12m_attrition_rate_pct"]
COUNT_COLUMNS = ["voluntary_terminations", "involuntary_terminations", "total_terminations"]


def filter_months(df: DataFrame, department=None, start_month=None, end_month=None) -> DataFrame:
    """Optional exact department filter and inclusive month bounds compared as text; a bound
    given as a date is cut to yyyy-MM."""
    lo = month_bound(start_month)
    hi = month_bound(end_month)
    return where_all(
        df,
        [
            match_any(F.col("department"), department),
            None if lo is None else F.col("year_month") >= F.lit(lo),
            None if hi is None else F.col("year_month") <= F.lit(hi),
        ],
    )


def attrition_trend(df: DataFrame, department=None, start_month=None, end_month=None,
                    ordered: bool = True) -> DataFrame:
    """Stored monthly and rolling rates for the matching rows, as stored, by month."""
    rows = filter_months(df, department, start_month, end_month)
    out = rows.select("year_month", "department", *RATE_COLUMNS)
    if not ordered:
        return out
    return out.orderBy(
        F.col("year_month").asc_nulls_last(), F.col("department").asc_nulls_last()
    )


def attrition_by_department(df: DataFrame, year_month: str | None = None) -> DataFrame:
    """Voluntary, involuntary and total terminations per department, each summed on its own,
    for one month (exact text) or all history."""
    rows = df if year_month in (None, "") else df.where(F.col("year_month") == F.lit(year_month))
    return (
        rows.groupBy("department")
        .agg(*[F.sum(c).alias(c) for c in COUNT_COLUMNS])
        .orderBy(F.col("total_terminations").desc_nulls_last(), F.col("department").asc_nulls_last())
    )


def _mean_rolling(df: DataFrame) -> DataFrame:
    return df.groupBy("department").agg(
        mean6(F.col("rolling_12m_attrition_rate_pct")).alias("rolling_12m_attrition_rate_pct")
    )


def top_attrition_departments(df: DataFrame, n: int = 5) -> DataFrame:
    """The n departments with the highest mean stored rolling rate over all months; ties by
    department, nulls last."""
    if n < 0:
        raise ValueError("n must be >= 0")
    return (
        _mean_rolling(df)
        .orderBy(F.col("rolling_12m_attrition_rate_pct").desc_nulls_last(), F.col("department").asc_nulls_last())
        .limit(n)
    )


def current_attrition(df: DataFrame, department=None) -> DataFrame:
    """Each department's stored rates at its greatest month (text order); among rows of that
    month the latest load wins."""
    rows = where_all(df, [match_any(F.col("department"), department)])
    latest = F.max_by(
        F.struct("year_month", *RATE_COLUMNS), F.struct("year_month", "loaded_at")
    ).alias("latest")
    return rows.groupBy("department").agg(latest).select(
        "department", "latest.year_month", *[F.col(f"latest.{c}").alias(c) for c in RATE_COLUMNS]
    )


def attrition_density(df: DataFrame, width: int = 5, source: str = "monthly") -> DataFrame:
    """Heat-map cells: rows per department and bin of total terminations of width `width`.
    `source` is 'monthly' (stored rows) or 'by_department' (one row per department)."""
    if width <= 0:
        raise ValueError("width must be > 0")
    if source == "by_department":
        rows = attrition_by_department(df)
    elif source == "monthly":
        rows = df
    else:
        raise ValueError("source must be 'monthly' or 'by_department'")
    bin_start = (F.floor(F.col("total_terminations") / F.lit(width)) * F.lit(width)).cast("bigint")
    return rows.groupBy("department", bin_start.alias("bin_start")).agg(F.count(F.lit(1)).alias("cells"))


def _latest_valid_months(df: DataFrame) -> DataFrame:
    """Rows with a valid yyyy-MM month, one per department and month (latest load)."""
    rows = df.where(valid_year_month(F.col("year_month")))
    best = F.max_by(F.struct(*RATE_COLUMNS), F.col("loaded_at")).alias("best")
    return rows.groupBy("department", "year_month").agg(best).select(
        "department", "year_month", *[F.col(f"best.{c}").alias(c) for c in RATE_COLUMNS]
    )


def attrition_yoy(df: DataFrame, department=None) -> DataFrame:
    """Percentage-point change of both stored rates against the same month a year earlier.

    A range frame of exactly 12 months back finds the prior month by calendar position, so a
    missing month gives null instead of borrowing the previous row.
    """
    rows = _latest_valid_months(where_all(df, [match_any(F.col("department"), department)]))
    rows = rows.withColumn("m", month_index(F.col("year_month")))
    w = Window.partitionBy("department").orderBy("m").rangeBetween(-12, -12)
    prior_rate = F.max("attrition_rate_pct").over(w)
    prior_rolling = F.max("rolling_12m_attrition_rate_pct").over(w)
    return rows.select(
        "department",
        "year_month",
        year_month_of_index(F.col("m") - 12).alias("prior_month"),
        (F.col("attrition_rate_pct") - prior_rate).cast(RATE6).alias("rate_change_pp"),
        (F.col("rolling_12m_attrition_rate_pct") - prior_rolling).cast(RATE6).alias("rolling_change_pp"),
    )


def attrition_trend_indicator(df: DataFrame, n: int = 5) -> DataFrame:
    """top_attrition_departments(n), each marked up, down or flat by its latest stored rolling
    rate against the previous stored month's (text order)."""
    top = top_attrition_departments(df, n)
    rows = df.where(F.col("rolling_12m_attrition_rate_pct").isNotNull())
    per_month = rows.groupBy("department", "year_month").agg(
        F.max_by("rolling_12m_attrition_rate_pct", "loaded_at").alias("rate")
    )
    w = Window.partitionBy("department").orderBy(F.col("year_month").desc())
    ranked = per_month.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= 2)
    last_two = ranked.groupBy("department").agg(
        F.max(F.when(F.col("rn") == 1, F.col("rate"))).alias("latest"),
        F.max(F.when(F.col("rn") == 2, F.col("rate"))).alias("previous"),
        F.count(F.lit(1)).alias("months"),
    )
    direction = (
        F.when(F.coalesce("months", F.lit(0)) < 2, F.lit(None).cast("string"))
        .when(F.col("latest") > F.col("previous"), "up")
        .when(F.col("latest") < F.col("previous"), "down")
        .otherwise("flat")
    )
    out = top.join(last_two, top["department"].eqNullSafe(last_two["department"]), "left").select(
        top["department"], top["rolling_12m_attrition_rate_pct"], direction.alias("direction")
    )
    return out.orderBy(F.col("rolling_12m_attrition_rate_pct").desc_nulls_last(), F.col("department").asc_nulls_last())


def attrition_matrix(df: DataFrame, year: int) -> DataFrame:
    """Department-by-month grid of mean stored monthly rates for one calendar year; columns
    m01-m12. The pivot values are given, so Spark needs no extra pass to find them."""
    months = [f"{year:04d}-{m:02d}" for m in range(1, 13)]
    rows = df.where(F.col("year_month").isin(months))
    grid = rows.groupBy("department").pivot("year_month", months).agg(mean6(F.col("attrition_rate_pct")))
    return grid.select("department", *[F.col(m).alias(f"m{m[5:]}") for m in months])


def attrition_by_tenure(df: DataFrame, department=None, start_month=None, end_month=None) -> DataFrame:
    """Terminations per department and tenure band over an optional month range."""
    rows = filter_months(df, department, start_month, end_month)
    return rows.groupBy("department", "tenure_band").agg(*[F.sum(c).alias(c) for c in COUNT_COLUMNS])


# Least common multiple of 1..31: every month's day count divides it, so mean bases over a
# rolling window can be summed as exact integers.
_DAYS_LCM = 72201776446800


def monthly_bases(headcount: DataFrame, conformed: bool = False) -> DataFrame:
    """Per department and month of the conformed headcount mart: the sum of daily totals and the
    number of dates with a row (the average daily headcount is their ratio), plus month-end.
    `conformed` says `headcount` is already the conformed mart."""
    rows = conformed_headcount(headcount, conformed)
    daily = rows.groupBy("department", "date").agg(F.sum("headcount").alias("daily_total"))
    return daily.groupBy("department", F.date_format("date", "yyyy-MM").alias("year_month")).agg(
        F.sum("daily_total").alias("day_sum"),
        F.count(F.lit(1)).alias("days_reported"),
        F.max_by("daily_total", "date").alias("month_end_headcount"),
    )


def attrition_rates(attrition: DataFrame, headcount: DataFrame, months: int = 12,
                    conformed: bool = False) -> DataFrame:
    """Recompute monthly and rolling attrition rates from conformed counts and the average daily
    headcount. Rates use exact fractions and round half-up once to 2 decimals.

    The rolling window is a calendar range frame over month positions, so missing months are not
    bridged. Alongside the declared columns the stored monthly rate is kept as `stored_rate`.
    """
    att = conformed_attrition(attrition)
    bases = monthly_bases(headcount, conformed).select("department", "year_month", "day_sum", "days_reported")
    rows = att.join(bases, ["department", "year_month"], "left")
    has_base = F.col("day_sum").isNotNull() & (F.col("days_reported") > 0)
    rows = rows.withColumn("m", month_index(F.col("year_month"))).withColumn(
        # base x LCM as an exact integer: day_sum x (LCM / days)
        "scaled_base",
        F.when(has_base, F.col("day_sum").cast("decimal(38,0)") * (F.lit(_DAYS_LCM) / F.col("days_reported")).cast("decimal(38,0)")),
    )
    w = Window.partitionBy("department").orderBy("m").rangeBetween(-(months - 1), 0)
    counted = F.when(F.col("scaled_base").isNotNull(), F.col("total_terminations"))
    sum_terms = F.sum(counted).over(w)
    n_months = F.count(F.col("scaled_base")).over(w)
    sum_scaled = F.sum("scaled_base").over(w)
    rolling_num = sum_terms.cast("decimal(38,0)") * F.lit(100) * n_months * F.lit(_DAYS_LCM)
    return rows.select(
        "department",
        "year_month",
        "total_terminations",
        half_up_ratio(F.col("day_sum"), F.when(has_base, F.col("days_reported")), 6).alias("base_headcount"),
        half_up_ratio(
            F.col("total_terminations").cast("decimal(38,0)") * F.lit(100) * F.col("days_reported"),
            F.when(has_base, F.col("day_sum")),
            2,
        ).cast(PCT2).alias("attrition_rate_pct"),
        F.when(n_months > 0, half_up_ratio(rolling_num, sum_scaled, 2)).cast(PCT2).alias("rolling_12m_attrition_rate_pct"),
        F.col("attrition_rate_pct").alias("stored_rate"),
    )


def attrition_rate_audit(attrition: DataFrame, headcount: DataFrame, threshold: float = 0.5,
                         conformed: bool = False) -> DataFrame:
    """Stored monthly rates against recomputed ones; flag differences above `threshold` points."""
    rates = attrition_rates(attrition, headcount, conformed=conformed)
    diff = (F.col("stored_rate") - F.col("attrition_rate_pct")).cast(RATE6)
    return rates.select(
        "department",
        "year_month",
        F.col("stored_rate").alias("stored"),
        F.col("attrition_rate_pct").alias("recomputed"),
        diff.alias("diff"),
        F.coalesce(F.abs(diff) > F.lit(threshold).cast("decimal(38,6)"), F.lit(False)).alias("flagged"),
    )


def attrition_hotspots(attrition: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Department-months whose conformed monthly rate lies more than `threshold` population
    standard deviations above the department's mean rate."""
    rows = conformed_attrition(attrition).where(F.col("attrition_rate_pct").isNotNull())
    x = F.col("attrition_rate_pct")
    w = Window.partitionBy("department")
    # Sums run on the exact integers rate x 10^6, so the mean and deviation do not depend on the
    # order in which partitions are added up; each is converted to double once at the end.
    xi = (x * F.lit(1000000)).cast("decimal(38,0)")
    n = F.count(F.lit(1)).over(w).cast("decimal(38,0)")
    s1 = F.sum(xi).over(w)
    s2 = F.sum(xi * xi).over(w)
    scale = n.cast("double") * F.lit(1e6)
    out = rows.select(
        "department",
        "year_month",
        x.cast("double").alias("rate"),
        (s1.cast("double") / scale).alias("mean"),
        (F.sqrt((n * s2 - s1 * s1).cast("double")) / scale).alias("sd"),
    )
    z = F.when(F.col("sd") != 0, (F.col("rate") - F.col("mean")) / F.col("sd"))
    out = out.withColumn("z", z)
    return out.withColumn("hotspot", F.coalesce(F.col("z") > F.lit(threshold), F.lit(False)))


def attrition_tenure_mix(tenure: DataFrame) -> DataFrame:
    """Share of each tenure band in a department's terminations per calendar year (valid yyyy-MM
    months only; a null band is its own group). terminations = summed total_terminations,
    share_pct = 100 x band / department-year total, half-up to 1 decimal, null when the total is
    0. The year total is a window over one row per band."""
    rows = tenure.where(valid_year_month(F.col("year_month"))).withColumn("year", F.substring("year_month", 1, 4))
    bands = rows.groupBy("department", "year", "tenure_band").agg(F.sum("total_terminations").alias("terminations"))
    total = F.sum("terminations").over(Window.partitionBy("department", "year"))
    return bands.withColumn("share_pct", half_up_ratio(F.col("terminations") * F.lit(100), total, 1).cast("decimal(38,1)"))
