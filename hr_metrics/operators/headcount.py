"""Headcount reports over the daily headcount mart.

Headcount is a stock: it adds across departments, teams, levels and types, never across dates.
Every operator takes the mart as a DataFrame and returns a lazy DataFrame; none collects.
Rows count as stored (repeats and restatements included) unless an operator says it reads the
conformed mart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hr_metrics.functions.expressions import (
    IC_LEVELS,
    MANAGER_LEVELS,
    DateLike,
    half_up_ratio,
    match_any,
    percent,
    to_date_value,
    utc_date,
    where_all,
)


def filter_headcount(
    df: DataFrame,
    department=None,
    level=None,
    employment_type=None,
    start_date: DateLike = None,
    end_date: DateLike = None,
) -> DataFrame:
    """Optional exact filters on department, level and employment type (a value or a list; None,
    '' or [] mean all) and an inclusive date range. Values are bound as literals, never as text.
    """
    start = to_date_value(start_date)
    end = to_date_value(end_date)
    return where_all(
        df,
        [
            match_any(F.col("department"), department),
            match_any(F.col("level"), level),
            match_any(F.col("employment_type"), employment_type),
            None if start is None else F.col("date") >= start,
            None if end is None else F.col("date") <= end,
        ],
    )


def default_window(df: DataFrame, as_of: DateLike, days: int = 365) -> DataFrame:
    """The default view's rows: dates from `as_of` minus `days` to `as_of`, inclusive (366 dates
    by default, not twelve calendar months). `as_of` is explicit; nothing reads the clock."""
    day = to_date_value(as_of)
    return df.where(F.col("date").between(F.date_sub(day, days), day))


def headcount_trend(df: DataFrame, department=None, level=None, employment_type=None,
                    start_date: DateLike = None, end_date: DateLike = None, ordered: bool = True) -> DataFrame:
    """Daily headcount per department and level after the optional filters, by date.

    ordered=False skips the final sort for consumers that store or aggregate the rows.
    """
    rows = filter_headcount(df, department, level, employment_type, start_date, end_date)
    out = rows.groupBy("date", "department", "level").agg(F.sum("headcount").alias("headcount"))
    if not ordered:
        return out
    return out.orderBy(F.col("date").asc(), F.col("department").asc_nulls_last(), F.col("level").asc_nulls_last())


def _shares(grouped: DataFrame) -> DataFrame:
    """Add pct_of_total: each group's share of the sum over all groups, 100 x part / total
    half-up to 1 decimal. The total is a scalar subquery, so no single-partition window is
    needed however many groups there are."""
    total = grouped.agg(F.sum("headcount")).scalar()
    with_total = grouped.withColumn("_total", total)
    return with_total.withColumn("pct_of_total", percent(F.col("headcount"), F.col("_total"), 1)).drop("_total")


def headcount_snapshot(df: DataFrame, as_of_date: DateLike) -> DataFrame:
    """Headcount per department on exactly one date, with shares of that day's total.

    `as_of_date` may be a Column, such as a scalar subquery. An absent date gives no rows.
    """
    day = to_date_value(as_of_date)
    grouped = df.where(F.col("date") == day).groupBy("department").agg(F.sum("headcount").alias("headcount"))
    return _shares(grouped).orderBy(
        F.col("headcount").desc_nulls_last(), F.col("department").asc_nulls_last()
    )


def latest_date(df: DataFrame) -> Column:
    """Scalar subquery: the latest date of the whole table."""
    return df.select(F.max("date")).scalar()


def headcount_by_level(df: DataFrame, department=None, latest: DateLike = None) -> DataFrame:
    """Headcount per level on the table's latest date (taken before the department filter),
    optionally for one department, with shares of the filtered total. A caller that knows the
    latest date already saves the scan for it."""
    rows = df.where(F.col("date") == (latest_date(df) if latest is None else to_date_value(latest)))
    rows = where_all(rows, [match_any(F.col("department"), department)])
    grouped = rows.groupBy("level").agg(F.sum("headcount").alias("headcount"))
    return _shares(grouped).orderBy(F.col("level").asc_nulls_last())


def headcount_kpis(df: DataFrame, department=None, level=None, employment_type=None,
                   start_date: DateLike = None, end_date: DateLike = None) -> DataFrame:
    """One row: data_as_of, the latest matching date, and total_headcount on it over all
    matching rows; 0 when nothing matches, null when that date's headcounts are all null.

    One scan: per-date totals (one row per date) then max_by over them.
    """
    rows = filter_headcount(df, department, level, employment_type, start_date, end_date)
    per_day = rows.groupBy("date").agg(F.sum("headcount").alias("total"))
    out = per_day.agg(F.max("date").alias("data_as_of"), F.max_by("total", "date").alias("total"))
    return out.select(
        F.when(F.col("data_as_of").isNull(), F.lit(0).cast("bigint")).otherwise(F.col("total")).alias("total_headcount"),
        "data_as_of",
    )


def snapshot_at_range_end(df: DataFrame, department=None, level=None, employment_type=None,
                          start_date: DateLike = None, end_date: DateLike = None) -> DataFrame:
    """headcount_snapshot of the unfiltered table on the latest date of the filtered trend."""
    rows = filter_headcount(df, department, level, employment_type, start_date, end_date)
    return headcount_snapshot(df, rows.select(F.max("date")).scalar())


def headcount_series(df: DataFrame, by: str = "department", department=None, level=None,
                     employment_type=None, start_date: DateLike = None, end_date: DateLike = None) -> DataFrame:
    """Chart series: filtered headcount per date and value of `by` ('department' or 'level'),
    the other dimensions summed away."""
    if by not in ("department", "level"):
        raise ValueError("by must be 'department' or 'level'")
    rows = filter_headcount(df, department, level, employment_type, start_date, end_date)
    return (
        rows.groupBy("date", F.col(by).alias("series"))
        .agg(F.sum("headcount").alias("headcount"))
        .orderBy("date", F.col("series").asc_nulls_last())
    )


def _group_column(by: str | None) -> Column:
    if by in (None, "", "none"):
        return F.lit(None).cast("string")
    if by not in ("department", "level"):
        raise ValueError("by must be None, 'department' or 'level'")
    return F.col(by)


def headcount_change(df: DataFrame, as_of: DateLike, months: int, by: str | None = None) -> DataFrame:
    """Headcount on `as_of` against the same day `months` calendar months earlier (clamped to
    month end), per group. One scan over the two dates; no self-join."""
    day = to_date_value(as_of)
    prior = F.add_months(day, -months)
    rows = df.where((F.col("date") == day) | (F.col("date") == prior)).withColumn("grp", _group_column(by))
    on_day = F.col("date") == day
    on_prior = F.col("date") == prior
    agg = rows.groupBy("grp").agg(
        F.max(on_day.cast("int")).alias("present"),
        F.max(on_prior.cast("int")).alias("prior_present"),
        F.sum(F.when(on_day, F.col("headcount"))).alias("headcount"),
        F.sum(F.when(on_prior, F.col("headcount"))).alias("prior_headcount"),
    )
    change = F.col("headcount") - F.col("prior_headcount")
    return (
        agg.where(F.col("present") == 1)
        .select(
            "grp",
            day.alias("as_of"),
            prior.alias("prior_date"),
            "headcount",
            F.when(F.col("prior_present") == 1, F.col("prior_headcount")).alias("prior_headcount"),
        )
        .withColumn("change", change)
        .withColumn("change_pct", half_up_ratio(F.col("change") * F.lit(100), F.col("prior_headcount"), 1))
        .orderBy(F.col("grp").asc_nulls_last())
    )


def headcount_mom(df: DataFrame, as_of: DateLike, by: str | None = None) -> DataFrame:
    """Month-over-month headcount change per group."""
    return headcount_change(df, as_of, 1, by)


def headcount_yoy(df: DataFrame, as_of: DateLike, by: str | None = None) -> DataFrame:
    """Year-over-year headcount change per group."""
    return headcount_change(df, as_of, 12, by)


def level_mix_trend(df: DataFrame, department=None) -> DataFrame:
    """Share of each level in the date's total headcount, optionally for one department."""
    rows = where_all(df, [match_any(F.col("department"), department)])
    grouped = rows.groupBy("date", "level").agg(F.sum("headcount").alias("headcount"))
    w = Window.partitionBy("date")
    return grouped.withColumn("pct_of_date", percent(F.col("headcount"), F.sum("headcount").over(w), 1))


def manager_ratio(df: DataFrame, as_of: DateLike) -> DataFrame:
    """Individual contributors per manager per department on one date, half-up to 2 decimals."""
    rows = df.where(F.col("date") == to_date_value(as_of))
    hc = F.coalesce(F.col("headcount"), F.lit(0))
    out = rows.groupBy("department").agg(
        F.sum(F.when(F.col("level").isin(MANAGER_LEVELS), hc).otherwise(0)).alias("managers"),
        F.sum(F.when(F.col("level").isin(IC_LEVELS), hc).otherwise(0)).alias("contributors"),
    )
    return out.withColumn("ratio", half_up_ratio(F.col("contributors"), F.col("managers"), 2))


def employment_mix_trend(df: DataFrame) -> DataFrame:
    """Contractor and part-time share of headcount per department and date."""
    hc = F.coalesce(F.col("headcount"), F.lit(0))
    out = df.groupBy("department", "date").agg(
        F.sum("headcount").alias("total"),
        F.sum(F.when(F.col("employment_type") == "contractor", hc).otherwise(0)).alias("contractors"),
        F.sum(F.when(F.col("employment_type") == "part_time", hc).otherwise(0)).alias("part_timers"),
    )
    return out.select(
        "department",
        "date",
        "total",
        percent(F.col("contractors"), F.col("total"), 1).alias("contractor_pct"),
        percent(F.col("part_timers"), F.col("total"), 1).alias("part_time_pct"),
    )


def headcount_rollup(df: DataFrame, as_of: DateLike) -> DataFrame:
    """Headcount on one date at four grouping levels: 0 = department, level, type; 1 =
    department, level; 2 = department; 3 = grand total, which is always present."""
    rows = df.where(F.col("date") == to_date_value(as_of))
    detail = (
        rows.rollup("department", "level", "employment_type")
        .agg(F.sum("headcount").alias("headcount"), F.grouping_id().alias("gid"))
        .where(F.col("gid") != 7)
    )
    level_of = {0: 0, 1: 1, 3: 2}
    grouping_level = F.lit(None).cast("int")
    for gid, lvl in level_of.items():
        grouping_level = F.when(F.col("gid") == gid, F.lit(lvl)).otherwise(grouping_level)
    detail = detail.select(
        grouping_level.alias("grouping_level"), "department", "level", "employment_type", "headcount"
    )
    # The grand total comes from a global aggregate so an empty date still yields its row.
    total = rows.agg(F.sum("headcount").alias("headcount")).select(
        F.lit(3).alias("grouping_level"),
        F.lit(None).cast("string").alias("department"),
        F.lit(None).cast("string").alias("level"),
        F.lit(None).cast("string").alias("employment_type"),
        "headcount",
    )
    return detail.unionByName(total)


def headcount_growth_ranking(df: DataFrame, start_date: DateLike, end_date: DateLike, n: int) -> DataFrame:
    """Top n departments by headcount growth between two dates; both dates must have rows."""
    if n < 0:
        raise ValueError("n must be >= 0")
    start = to_date_value(start_date)
    end = to_date_value(end_date)
    rows = df.where((F.col("date") == start) | (F.col("date") == end))
    agg = rows.groupBy("department").agg(
        F.max((F.col("date") == start).cast("int")).alias("has_start"),
        F.max((F.col("date") == end).cast("int")).alias("has_end"),
        F.sum(F.when(F.col("date") == start, F.col("headcount"))).alias("start_headcount"),
        F.sum(F.when(F.col("date") == end, F.col("headcount"))).alias("end_headcount"),
    ).where((F.col("has_start") == 1) & (F.col("has_end") == 1))
    agg = agg.withColumn("growth", F.col("end_headcount") - F.col("start_headcount"))
    order = [F.col("growth").desc_nulls_last(), F.col("department").asc_nulls_last()]
    # Top-n first (a partial sort per task), so the ranking window sees at most n rows.
    top = agg.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(
        "rank",
        "department",
        "start_headcount",
        "end_headcount",
        "growth",
        half_up_ratio(F.col("growth") * F.lit(100), F.col("start_headcount"), 1).alias("growth_pct"),
    ).orderBy("rank")


def load_latency_report(df: DataFrame) -> DataFrame:
    """Per UTC load day: rows loaded, rows more than one day late, and the largest lag in days."""
    rows = df.select(utc_date(F.col("loaded_at")).alias("load_day"), "date")
    rows = rows.withColumn("lag_days", F.datediff("load_day", "date").cast("bigint"))
    return rows.groupBy("load_day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("lag_days") > 1, 1)).alias("late_rows"),
        F.max("lag_days").alias("max_lag_days"),
    )


def headcount_gaps(df: DataFrame) -> DataFrame:
    """Maximal runs of dates with no row inside each department's first-to-last reported span.

    The window runs over distinct (department, date) pairs, so each partition holds at most one
    row per calendar day however skewed the raw rows are.
    """
    days = df.select("department", "date").distinct()
    w = Window.partitionBy("department").orderBy("date")
    nxt = days.withColumn("next_date", F.lead("date").over(w))
    gaps = nxt.where(F.datediff("next_date", "date") > 1)
    return gaps.select(
        "department",
        F.date_add("date", 1).alias("gap_start"),
        F.date_sub("next_date", 1).alias("gap_end"),
        (F.datediff("next_date", "date") - 1).cast("bigint").alias("days"),
    )
