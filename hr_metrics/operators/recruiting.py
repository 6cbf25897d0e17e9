"""Recruiting reports over the funnel mart (one row per requisition and month of activity).

Funnels are aggregated first and unpivoted after, so the five-row shape costs nothing: the
unpivot runs on one row per group, and the largest stage is a `greatest` over that row rather
than a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hr_metrics.functions.expressions import (
    FUNNEL_STAGES,
    half_up_ratio,
    match_any,
    mean6,
    month_index,
    percent,
    where_all,
)
from hr_metrics.operators.attrition import filter_months
from hr_metrics.operators.conformance import conformed_recruiting

STAGE_COUNTS = [c for _, c in FUNNEL_STAGES]


def stage_order() -> list[str]:
    """The five funnel stages in order."""
    return [s for s, _ in FUNNEL_STAGES]


def stage_sums(df: DataFrame, keys: list[str]) -> DataFrame:
    """Sum of each stage count per `keys` (no keys: one row, even for empty input)."""
    sums = [F.sum(c).alias(c) for c in STAGE_COUNTS]
    return df.groupBy(*keys).agg(*sums) if keys else df.agg(*sums)


def unpivot_funnel(sums: DataFrame, keys: list[str]) -> DataFrame:
    """Five rows per input row: stage, ordinal, count and conversion_rate_pct against the
    largest of the five counts (null when that maximum is 0 or null)."""
    largest = F.greatest(*[F.col(c) for c in STAGE_COUNTS])
    stages = F.array(
        *[
            F.struct(
                F.lit(stage).alias("stage"),
                F.lit(i + 1).alias("ordinal"),
                F.col(c).alias("count"),
                percent(F.col(c), largest, 1).alias("conversion_rate_pct"),
            )
            for i, (stage, c) in enumerate(FUNNEL_STAGES)
        ]
    )
    return sums.select(*keys, F.inline(stages))


def funnel_summary(df: DataFrame, department=None, start_month=None, end_month=None,
                   ordered: bool = True) -> DataFrame:
    """Candidates at each of the five stages over the matching rows, with conversion to the
    largest stage. Always five rows; no matching rows gives null counts and rates."""
    rows = filter_months(df, department, start_month, end_month)
    out = unpivot_funnel(stage_sums(rows, []), [])
    return out.orderBy("ordinal") if ordered else out


def funnel_by_department(df: DataFrame, start_month=None, end_month=None) -> DataFrame:
    """The five-stage funnel for every department at once over a month range."""
    rows = filter_months(df, None, start_month, end_month)
    return unpivot_funnel(stage_sums(rows, ["department"]), ["department"]).orderBy(
        F.col("department").asc_nulls_last(), "ordinal"
    )


def funnel_step_conversion(df: DataFrame, department=None, start_month=None, end_month=None) -> DataFrame:
    """Each stage as a percent of the previous stage and the number lost between them."""
    rows = filter_months(df, department, start_month, end_month)
    sums = stage_sums(rows, [])
    structs = []
    for i, (stage, c) in enumerate(FUNNEL_STAGES):
        prev: Column | None = F.col(FUNNEL_STAGES[i - 1][1]) if i > 0 else None
        structs.append(
            F.struct(
                F.lit(stage).alias("stage"),
                F.lit(i + 1).alias("ordinal"),
                F.col(c).alias("count"),
                (percent(F.col(c), prev, 1) if prev is not None else F.lit(None).cast("decimal(38,1)")).alias(
                    "step_rate_pct"
                ),
                ((prev - F.col(c)) if prev is not None else F.lit(None).cast("bigint")).alias("drop_off"),
            )
        )
    return sums.select(F.inline(F.array(*structs))).orderBy("ordinal")


def time_to_hire_by_role(df: DataFrame, department=None) -> DataFrame:
    """Unweighted mean of stored days-to-hire averages and total hires per job title and
    department, slowest first."""
    rows = where_all(df, [match_any(F.col("department"), department)])
    return (
        rows.groupBy("job_title", "department")
        .agg(
            mean6(F.col("application_to_hire_days_avg")).alias("application_to_hire_days_avg"),
            F.sum("hired_count").alias("hired_count"),
        )
        .orderBy(
            F.col("application_to_hire_days_avg").desc_nulls_last(),
            F.col("job_title").asc_nulls_last(),
            F.col("department").asc_nulls_last(),
        )
    )


def offer_acceptance_rate(df: DataFrame, department=None) -> DataFrame:
    """Unweighted mean of stored offer acceptance rates per department, highest first."""
    rows = where_all(df, [match_any(F.col("department"), department)])
    return (
        rows.groupBy("department")
        .agg(mean6(F.col("offer_acceptance_rate_pct")).alias("offer_acceptance_rate_pct"))
        .orderBy(F.col("offer_acceptance_rate_pct").desc_nulls_last(), F.col("department").asc_nulls_last())
    )


def recruiting_kpis(df: DataFrame, department=None) -> DataFrame:
    """One row: open_roles (distinct non-null titles), avg_time_to_hire (mean over
    time_to_hire_by_role) and avg_offer_acceptance (mean over offer_acceptance_rate).

    One scan feeds all three through a cube over (job_title, department); a second aggregate
    reads each grouping set. Means are 0 with no input rows and null when all values are null.
    """
    rows = where_all(df, [match_any(F.col("department"), department)])
    cube = rows.cube("job_title", "department").agg(
        F.grouping_id().alias("gid"),
        mean6(F.col("application_to_hire_days_avg")).alias("days"),
        mean6(F.col("offer_acceptance_rate_pct")).alias("rate"),
    )
    role = F.col("gid") == 0  # job_title and department
    dept = F.col("gid") == 2  # department only
    title = F.col("gid") == 1  # job_title only
    out = cube.agg(
        F.count(F.when(title & F.col("job_title").isNotNull(), 1)).alias("open_roles"),
        F.count(F.when(role, 1)).alias("roles"),
        F.avg(F.when(role, F.col("days"))).cast("double").alias("days_mean"),
        F.count(F.when(dept, 1)).alias("departments"),
        F.avg(F.when(dept, F.col("rate"))).cast("double").alias("rate_mean"),
    )
    return out.select(
        F.col("open_roles").cast("bigint").alias("open_roles"),
        F.when(F.col("roles") == 0, F.lit(0.0)).otherwise(F.col("days_mean")).alias("avg_time_to_hire"),
        F.when(F.col("departments") == 0, F.lit(0.0)).otherwise(F.col("rate_mean")).alias("avg_offer_acceptance"),
    )


def applications_trend(df: DataFrame, department=None) -> DataFrame:
    """Applications per stored month text, optionally for one department."""
    rows = where_all(df, [match_any(F.col("department"), department)])
    return rows.groupBy("year_month").agg(F.sum("applied_count").alias("applications")).orderBy(
        F.col("year_month").asc_nulls_last()
    )


def hires_by_title_top_k(df: DataFrame, k: int, start_month=None, end_month=None) -> DataFrame:
    """The k job titles (exact text, nulls excluded) with the most hires over a month range."""
    if k < 0:
        raise ValueError("k must be >= 0")
    rows = filter_months(df, None, start_month, end_month).where(F.col("job_title").isNotNull())
    hires = rows.groupBy("job_title").agg(F.sum("hired_count").alias("hires"))
    order = [F.col("hires").desc_nulls_last(), F.col("job_title").asc()]
    top = hires.orderBy(*order).limit(k)
    # The ranking window runs over at most k rows.
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "job_title", "hires").orderBy("rank")


def requisition_lifecycle(df: DataFrame) -> DataFrame:
    """Per requisition of the conformed mart: department of its earliest month (least text if
    several), first and last month, months active, applicants, hires and whether it was filled."""
    rows = conformed_recruiting(df)
    out = rows.groupBy("requisition_id").agg(
        F.min(F.struct("year_month", "department")).alias("first"),
        F.min("year_month").alias("first_month"),
        F.max("year_month").alias("last_month"),
        F.count_distinct("year_month").alias("months_active"),
        F.sum("applied_count").alias("applied"),
        F.sum("hired_count").alias("hired"),
    )
    return out.select(
        "requisition_id",
        F.col("first.department").alias("department"),
        "first_month",
        "last_month",
        F.col("months_active").cast("bigint").alias("months_active"),
        "applied",
        "hired",
        (F.col("hired") > 0).alias("filled"),
    )


def open_requisitions_by_month(df: DataFrame) -> DataFrame:
    """Active and hiring requisitions per department and month of the conformed mart."""
    rows = conformed_recruiting(df)
    return rows.groupBy("department", "year_month").agg(
        F.count_distinct("requisition_id").alias("active"),
        F.count_distinct(F.when(F.col("hired_count") > 0, F.col("requisition_id"))).alias("hiring"),
    )


def funnel_consistency_check(df: DataFrame) -> DataFrame:
    """Stored rows whose stage counts or stored ratios contradict each other, with the sorted
    list of issues: null_stage, stage_increase, rate_mismatch, days_without_hire."""
    stages = [F.col(c) for c in STAGE_COUNTS]
    null_stage = F.lit(False)
    for s in stages:
        null_stage = null_stage | s.isNull()
    increase = F.lit(False)
    for i in range(1, len(stages)):
        nearest_earlier = F.coalesce(*reversed(stages[:i]))
        increase = increase | F.coalesce(stages[i] > nearest_earlier, F.lit(False))
    expected_rate = percent(F.col("hired_count"), F.col("offer_count"), 1)
    rate_mismatch = F.coalesce(F.col("offer_count") > 0, F.lit(False)) & (
        F.col("offer_acceptance_rate_pct").isNull()
        | F.coalesce(F.col("offer_acceptance_rate_pct") != expected_rate, F.lit(False))
    )
    days_without_hire = F.col("application_to_hire_days_avg").isNotNull() & F.coalesce(
        F.col("hired_count") == 0, F.lit(False)
    )
    issues = F.array_sort(
        F.array_compact(
            F.array(
                F.when(null_stage, F.lit("null_stage")),
                F.when(increase, F.lit("stage_increase")),
                F.when(rate_mismatch, F.lit("rate_mismatch")),
                F.when(days_without_hire, F.lit("days_without_hire")),
            )
        )
    )
    out = df.select("requisition_id", "year_month", issues.alias("issues"))
    return out.where(F.size("issues") > 0)


def time_to_fill_by_department(df: DataFrame) -> DataFrame:
    """Per department of the conformed mart: requisitions, how many were filled, and the mean
    number of calendar months from a requisition's first month to its first month with a hire
    (0 when it hired in its first month), half-up to 2 decimals. A requisition belongs to the
    department of its earliest month (least text if several)."""
    rows = conformed_recruiting(df).withColumn("m", month_index(F.col("year_month")))
    per_req = rows.groupBy("requisition_id").agg(
        F.min(F.struct("year_month", "department")).alias("first"),
        F.min("m").alias("first_m"),
        F.min(F.when(F.col("hired_count") > 0, F.col("m"))).alias("hire_m"),
    )
    per_req = per_req.select(
        F.col("first.department").alias("department"),
        (F.col("hire_m") - F.col("first_m")).alias("months_to_fill"),
    )
    out = per_req.groupBy("department").agg(
        F.count(F.lit(1)).alias("requisitions"),
        F.count("months_to_fill").alias("filled"),
        F.sum("months_to_fill").alias("fill_months"),
    )
    return out.select(
        "department",
        "requisitions",
        "filled",
        half_up_ratio(F.col("fill_months"), F.col("filled"), 2).alias("avg_months_to_fill"),
    )
