"""Conformance rules for the raw marts: which rows are valid, why the others are quarantined,
and which row survives per grain.

Each `split_*` returns (kept, quarantined). `kept` is the conformed mart: one row per grain.
`quarantined` holds the invalid rows with a `reason`. Survivor choice is an aggregate (max_by
over an ordering struct), so it runs as a partial plus final aggregation and never sorts a
whole grain group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hr_metrics.functions.expressions import EMPLOYMENT_TYPES, LEVELS, valid_year_month

HEADCOUNT_GRAIN = ["date", "department", "team", "level", "employment_type"]
ATTRITION_GRAIN = ["year_month", "department"]
EVENT_TYPES = ["hire", "change", "termination"]
FUNNEL_COUNTS = ["applied_count", "phone_screen_count", "interview_count", "offer_count", "hired_count"]


def _first_reason(checks: list[tuple[Column, str]]) -> Column:
    """The first failing check's name, or null for a valid row."""
    out = F.lit(None).cast("string")
    for cond, name in reversed(checks):
        out = F.when(F.coalesce(cond, F.lit(False)), F.lit(name)).otherwise(out)
    return out


def _split(df: DataFrame, checks: list[tuple[Column, str]], route_by: list[str] | None = None,
           in_order: bool = False) -> tuple[DataFrame, DataFrame]:
    """Tag each row with its first failing check. With `route_by`, the tagged rows are
    hash-partitioned on those columns first, so valid and quarantined rows come out of one
    exchange (one scan when both are written by the same job). With `in_order`, each partition gets
    a range of these columns' values instead."""
    tagged = df.withColumn("reason", _first_reason(checks))
    if route_by:
        tagged = tagged.repartitionByRange(*route_by) if in_order else tagged.repartition(*route_by)
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull())
    return valid, bad


def headcount_checks() -> list[tuple[Column, str]]:
    return [
        (F.col("headcount").isNull(), "null_headcount"),
        (F.col("headcount") < 0, "negative_headcount"),
        (~F.coalesce(F.col("level").isin(LEVELS), F.lit(False)), "unknown_level"),
        (~F.coalesce(F.col("employment_type").isin(EMPLOYMENT_TYPES), F.lit(False)), "unknown_employment_type"),
    ]


def latest_per_grain(valid: DataFrame, grain: list[str], order: list[str]) -> DataFrame:
    """One row per grain (nulls equal to nulls): the row greatest by the `order` columns."""
    others = [c for c in valid.columns if c not in grain]
    best = F.max_by(F.struct(*[F.col(c) for c in others]), F.struct(*[F.col(c) for c in order]))
    return valid.groupBy(*grain).agg(best.alias("_best")).select(
        *grain, *[F.col(f"_best.{c}").alias(c) for c in others]
    ).select(*valid.columns)


def valid_headcount(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows that a conformed headcount mart accepts, repeats and restatements included, and the
    quarantined ones."""
    return _split(df, headcount_checks())


def split_headcount(df: DataFrame, route_by: list[str] | None = None,
                    in_order: bool = False) -> tuple[DataFrame, DataFrame]:
    """Conform headcount: drop invalid rows to quarantine; per grain keep the latest load, ties
    by largest headcount. Exact repeats collapse in the same aggregate."""
    valid, bad = _split(df, headcount_checks(), route_by, in_order)
    return latest_per_grain(valid, HEADCOUNT_GRAIN, ["loaded_at", "headcount"]), bad


def conformed_headcount(df: DataFrame, already: bool = False,
                        route_by: tuple[str, ...] = ("department", "date")) -> DataFrame:
    """The conformed headcount mart (valid rows, one per grain). With `already`, `df` is a mart
    a load has written (e.g. `plans.loads.load_headcount`) and is used as it is, so reports
    that run after the load skip the shuffle on the grain.

    Hardly any rows share a grain, so merging them before the shuffle would only sort them all once
    more. They are dealt out by `route_by`, columns of the grain, instead: what a report then sums
    by these columns needs no further shuffle."""
    return df if already else split_headcount(df, list(route_by))[0]


def attrition_checks() -> list[tuple[Column, str]]:
    counts = ["voluntary_terminations", "involuntary_terminations", "total_terminations"]
    checks: list[tuple[Column, str]] = [(~valid_year_month(F.col("year_month")), "bad_year_month")]
    checks += [(F.col(c).isNull(), f"null_{c}") for c in counts]
    checks += [(F.col(c) < 0, f"negative_{c}") for c in counts]
    checks.append(
        (
            F.col("total_terminations") != F.col("voluntary_terminations") + F.col("involuntary_terminations"),
            "inconsistent_total",
        )
    )
    return checks


def split_attrition(df: DataFrame, route_by: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Conform attrition: valid months and consistent counts; per month and department the
    latest load, ties by largest total."""
    valid, bad = _split(df, attrition_checks(), route_by)
    return latest_per_grain(valid, ATTRITION_GRAIN, ["loaded_at", "total_terminations"]), bad


def conformed_attrition(df: DataFrame) -> DataFrame:
    return split_attrition(df)[0]


def trim_whitespace(c: Column) -> Column:
    """Remove leading and trailing white space, keeping case and inner spacing."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def recruiting_checks() -> list[tuple[Column, str]]:
    checks: list[tuple[Column, str]] = [
        (~valid_year_month(F.col("year_month")), "bad_year_month"),
        (F.col("job_title").isNull(), "null_job_title"),
    ]
    checks += [(F.col(c).isNull(), f"null_{c}") for c in FUNNEL_COUNTS]
    checks += [(F.col(c) < 0, f"negative_{c}") for c in FUNNEL_COUNTS]
    return checks


def split_recruiting(df: DataFrame, route_by: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Conform recruiting rows: valid months, titles trimmed, repeats dropped, stage counts
    present; rows whose stages rise are kept with monotone = false."""
    valid, bad = _split(df, recruiting_checks(), route_by)
    trimmed = valid.withColumn("job_title", trim_whitespace(F.col("job_title"))).dropDuplicates()
    monotone = F.lit(True)
    for a, b in zip(FUNNEL_COUNTS, FUNNEL_COUNTS[1:]):
        monotone = monotone & (F.col(a) >= F.col(b))
    return trimmed.withColumn("monotone", monotone), bad


def conformed_recruiting(df: DataFrame) -> DataFrame:
    return split_recruiting(df)[0]


def split_events(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Conform personnel events: the version of each event recorded last; those whose type is
    unknown then go to quarantine."""
    latest = latest_per_grain(df, ["event_id"], ["recorded_at"])
    known = F.coalesce(F.col("event_type").isin(EVENT_TYPES), F.lit(False))
    return _split(latest, [(~known, "unknown_event_type")])
