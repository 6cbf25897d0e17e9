"""Data-quality reports over the raw marts and the saved views."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hr_metrics.functions.expressions import EMPLOYMENT_CODES, EMPLOYMENT_TYPES, LEVELS, parse_iso_date
from hr_metrics.operators.conformance import HEADCOUNT_GRAIN
from hr_metrics.operators.views import PAGE_REPORTS

# Checks of the raw headcount table, in report order.
HEADCOUNT_CHECKS = [
    "null_team",
    "null_level",
    "null_employment_type",
    "null_headcount",
    "unknown_level",
    "unknown_employment_type",
    "exact_repeat",
    "restated",
    "late",
]


def headcount_quality_report(df: DataFrame) -> DataFrame:
    """Offending stored rows per check, always all nine checks.

    The rows are dealt out once by grain. Distinct rows, each with its number of copies, and then
    grains are counted where they are, before one global sum.
    """
    distinct_rows = df.repartition(*HEADCOUNT_GRAIN).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    n = F.col("n")

    def rows_where(cond):
        return F.sum(F.when(cond, n).otherwise(0))

    late = F.unix_micros(F.col("loaded_at")) > (F.unix_date(F.col("date")).cast("bigint") + 2) * 86_400_000_000
    versions = F.count(F.lit(1))
    by_grain = distinct_rows.groupBy(*[F.col(c).alias(f"grain_{c}") for c in HEADCOUNT_GRAIN]).agg(
        rows_where(F.col("team").isNull()).alias("null_team"),
        rows_where(F.col("level").isNull()).alias("null_level"),
        rows_where(F.col("employment_type").isNull()).alias("null_employment_type"),
        rows_where(F.col("headcount").isNull()).alias("null_headcount"),
        rows_where(F.col("level").isNotNull() & ~F.col("level").isin(LEVELS)).alias("unknown_level"),
        rows_where(F.col("employment_type").isNotNull() & ~F.col("employment_type").isin(EMPLOYMENT_TYPES)).alias(
            "unknown_employment_type"
        ),
        F.sum(n - 1).alias("exact_repeat"),
        F.when(versions > 1, versions).otherwise(0).alias("restated"),
        rows_where(late).alias("late"),
    )
    agg = by_grain.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in HEADCOUNT_CHECKS])
    checks = F.array(*[F.struct(F.lit(c).alias("check_name"), F.col(c).alias("offending")) for c in HEADCOUNT_CHECKS])
    return agg.select(F.inline(checks))


def normal_department(c):
    """Trim, collapse inner white space to one space, lower-case."""
    return F.lower(F.regexp_replace(F.regexp_replace(c, r"^\s+|\s+$", ""), r"\s+", " "))


def department_name_variants(*tables: DataFrame) -> DataFrame:
    """Department spellings that share a normal form with another spelling, with row counts and
    the usual (most frequent, then least) spelling. Each table is counted per spelling first."""
    counts = None
    for t in tables:
        c = t.groupBy("department").agg(F.count(F.lit(1)).alias("rows"))
        counts = c if counts is None else counts.unionByName(c)
    spellings = counts.where(F.col("department").isNotNull()).groupBy(F.col("department").alias("spelling")).agg(
        F.sum("rows").alias("rows")
    )
    spellings = spellings.withColumn("normal_form", normal_department(F.col("spelling")))
    w = Window.partitionBy("normal_form")
    ranked = spellings.withColumn("variants", F.count(F.lit(1)).over(w)).withColumn(
        "canonical", F.first("spelling").over(w.orderBy(F.col("rows").desc(), F.col("spelling").asc()).rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing))
    )
    return ranked.where(F.col("variants") >= 2).select("normal_form", "spelling", "rows", "canonical")


def saved_views_validate(views: DataFrame, headcount: DataFrame) -> DataFrame:
    """Per view, the sorted list of reasons it is invalid, and valid = no reasons.

    Unknown departments are found by exploding listed items and anti-joining them with the
    departments present in the headcount mart (a distinct set, aggregated partially).
    """
    start = parse_iso_date(F.col("start_date"))
    end = parse_iso_date(F.col("end_date"))

    def bad_date(c, parsed):
        return F.col(c).isNotNull() & (F.col(c) != "") & parsed.isNull()

    labels = ["All", *EMPLOYMENT_CODES.keys()]
    level_ok = ["", "All", *LEVELS]
    unknown_level = F.exists(
        F.coalesce(F.col("levels"), F.array().cast("array<string>")),
        lambda x: x.isNotNull() & ~x.isin(level_ok),
    )
    base = views.select(
        "view_id",
        "departments",
        F.array(
            F.when(~F.coalesce(F.col("page").isin(list(PAGE_REPORTS)), F.lit(False)), F.lit("unknown_page")),
            F.when(bad_date("start_date", start), F.lit("bad_start_date")),
            F.when(bad_date("end_date", end), F.lit("bad_end_date")),
            F.when(start.isNotNull() & end.isNotNull() & (start > end), F.lit("reversed_range")),
            F.when(F.col("employment_type").isNotNull() & ~F.col("employment_type").isin(labels),
                   F.lit("unknown_employment_type")),
            F.when(unknown_level, F.lit("unknown_level")),
        ).alias("r"),
    )
    known = headcount.select("department").where(F.col("department").isNotNull()).distinct()
    items = views.select("view_id", F.explode("departments").alias("department")).where(
        F.col("department").isNotNull() & (F.col("department") != "") & (F.col("department") != "All")
    )
    unknown = items.join(known, "department", "left_anti").select("view_id").distinct().withColumn("unknown_dept", F.lit(True))
    out = base.join(unknown, "view_id", "left")
    reasons = F.array_sort(
        F.array_compact(F.concat(F.col("r"), F.array(F.when(F.col("unknown_dept"), F.lit("unknown_department")))))
    )
    return out.select("view_id", (F.size(reasons) == 0).alias("valid"), reasons.alias("reasons"))
