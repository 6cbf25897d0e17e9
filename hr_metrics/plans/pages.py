"""Page jobs: everything one reporting page shows for one selection, computed in Spark and
written as typed results beside a CSV export.

Each page returns its main rows and writes its side results under `out_dir/<name>/`. The main
rows are written once and read back, so every side result reuses them instead of recomputing
the filtered trend.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hr_metrics.operators import attrition as at
from hr_metrics.operators import headcount as hc
from hr_metrics.operators import recruiting as rc
from hr_metrics.operators.masking import mask_columns, mask_restricted
from hr_metrics.plans.workspace import join
from hr_metrics.sources.csv_files import read_csv, write_csv


@dataclass
class PageResult:
    rows: DataFrame
    side: dict[str, DataFrame] = field(default_factory=dict)


def _materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def headcount_page(spark: SparkSession, headcount: DataFrame, out_dir: str, departments=None, levels=None,
                   employment_type=None, start_date=None, end_date=None) -> PageResult:
    """Trend for the selection, its headline numbers, the end-of-range snapshot, the level split
    for the first chosen department and the CSV export of the trend."""
    sel = dict(department=departments, level=levels, employment_type=employment_type,
               start_date=start_date, end_date=end_date)
    trend = _materialize(spark, hc.headcount_trend(headcount, **sel), join(out_dir, "trend"))
    first_dept = departments[0] if isinstance(departments, (list, tuple)) and departments else departments or None
    # The headline numbers and the end-of-range date come from the written trend (the filtered
    # rows already summed per date, department and level); only the snapshot and the level split
    # read the mart again, each for a single date.
    side = {
        "kpis": hc.headcount_kpis(trend),
        "snapshot": hc.headcount_snapshot(headcount, trend.select(F.max("date")).scalar()),
        "by_level": hc.headcount_by_level(headcount, first_dept),
    }
    written = {name: _materialize(spark, df, join(out_dir, name)) for name, df in side.items()}
    csv_path = write_csv(trend, join(out_dir, "trend_csv"))
    written["csv"] = read_csv(spark, csv_path, trend.schema)
    return PageResult(trend, written)


def attrition_page(spark: SparkSession, attrition: DataFrame, policies: DataFrame, out_dir: str,
                   department=None, role=None) -> PageResult:
    """Stored rates for a department, current rates, masked per-department counts, density cells
    and the top five departments."""
    rows = _materialize(spark, at.attrition_trend(attrition, department), join(out_dir, "trend"))
    side = {
        "current": at.current_attrition(attrition, department),
        "by_department": mask_restricted(at.attrition_by_department(attrition), policies, role),
        "density": at.attrition_density(attrition),
        "top_departments": at.top_attrition_departments(attrition, 5),
    }
    written = {name: _materialize(spark, df, join(out_dir, name)) for name, df in side.items()}
    return PageResult(rows, written)


def recruiting_page(spark: SparkSession, funnel: DataFrame, out_dir: str, department=None) -> PageResult:
    """Funnel for a department, time to hire by role, offer acceptance by department and the
    page's headline numbers."""
    rows = _materialize(spark, rc.funnel_summary(funnel, department).select("stage", "count", "conversion_rate_pct"),
                        join(out_dir, "funnel"))
    side = {
        "time_to_hire": rc.time_to_hire_by_role(funnel, department),
        "offer_acceptance": rc.offer_acceptance_rate(funnel, department),
        "kpis": rc.recruiting_kpis(funnel, department),
    }
    written = {name: _materialize(spark, df, join(out_dir, name)) for name, df in side.items()}
    return PageResult(rows, written)


def _export(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    return read_csv(spark, write_csv(rows, path), rows.schema)


def _stacked(sections: dict[str, DataFrame]) -> DataFrame:
    """The rows of all sections under each other; columns that a section lacks are null."""
    named = [rows.select(F.lit(name).alias("section"), "*") for name, rows in sections.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), named)


def attrition_page_export(spark: SparkSession, attrition: DataFrame, policies: DataFrame, out_dir: str,
                          department=None, role=None) -> DataFrame:
    """The attrition page's trend, termination counts and top departments, each as a CSV in which
    the columns hidden from the role are empty; returns the files read back."""
    results = {
        "trend": at.attrition_trend(attrition, department, ordered=False),
        "by_department": at.attrition_by_department(attrition),
        "top": at.top_attrition_departments(attrition, 5),
    }
    sections = {}
    for name, rows in results.items():
        hidden = mask_columns(rows, policies, role, "attrition_monthly").drop("restricted")
        # Masking what was read back changes no value; it tells whether the file lacks any.
        sections[name] = mask_columns(_export(spark, hidden, join(out_dir, name)), policies, role, "attrition_monthly")
    return _stacked(sections).select(
        "section", "year_month", "department", *at.RATE_COLUMNS, *at.COUNT_COLUMNS, "restricted")


def recruiting_page_export(spark: SparkSession, funnel: DataFrame, out_dir: str, department=None) -> DataFrame:
    """The recruiting page's funnel, time to hire and offer acceptance, each as a CSV; returns the
    files read back."""
    results = {
        "funnel": rc.funnel_summary(funnel, department),
        "time_to_hire": rc.time_to_hire_by_role(funnel, department),
        "offer_acceptance": rc.offer_acceptance_rate(funnel, department),
    }
    return _stacked({name: _export(spark, rows, join(out_dir, name)) for name, rows in results.items()}).select(
        "section", "stage", "ordinal", "count", "conversion_rate_pct", "job_title", "department",
        "application_to_hire_days_avg", "hired_count", "offer_acceptance_rate_pct")
