"""Single promises of the jobs, each on a few hand-written rows."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from hr_metrics.operators import employment
from hr_metrics.operators.attrition import attrition_trend_indicator
from hr_metrics.operators.masking import mask_columns
from hr_metrics.operators.quality import headcount_quality_report
from hr_metrics.operators.recruiting import time_to_hire_by_role
from hr_metrics.plans import pages
from hr_metrics.plans.workspace import join, new_run_dir
from hr_metrics.sources.tables import SCHEMAS, read_table

NOON = dt.datetime(2024, 6, 30, 12, tzinfo=dt.timezone.utc)
ROWS = StructType([StructField("id", LongType()), StructField("v", LongType()), StructField("part", StringType())])


def test_missing_column_fails_the_read(spark):
    base = new_run_dir(spark, "test_read")
    spark.createDataFrame([("x",)], "role string").write.parquet(join(base, "column_policies.parquet"))
    with pytest.raises(ValueError, match="action"):
        read_table(spark, base, "column_policies")


def test_any_column_can_be_masked(spark):
    policies = spark.createDataFrame([("viewer", "t", "department", "mask")], SCHEMAS["column_policies"])
    row = mask_columns(spark.createDataFrame([("A", 1)], "department string, n int"), policies, "viewer", "t").first()
    assert tuple(row) == (None, 1, True)


def test_half_a_second_late_is_late(spark):
    def row(loaded_at):
        values = {"date": dt.date(2024, 1, 1), "loaded_at": loaded_at, "headcount": 1}
        return tuple(values.get(f.name, "x") for f in SCHEMAS["headcount_daily"].fields)

    due = dt.datetime(2024, 1, 3, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([row(due), row(due + dt.timedelta(seconds=0.5))], SCHEMAS["headcount_daily"])
    report = {r[0]: r[1] for r in headcount_quality_report(df).collect()}
    assert report["late"] == 1


def test_no_direction_without_two_rated_months(spark):
    schema = SCHEMAS["attrition_monthly"]
    values = {"year_month": "2024-01", "department": "A", "loaded_at": NOON}
    df = spark.createDataFrame([tuple(values.get(f.name) for f in schema.fields)], schema)
    assert [r.direction for r in attrition_trend_indicator(df).collect()] in ([None], [])


def test_page_exports_hold_what_the_pages_show(spark, odd):
    funnel, attrition = read_table(spark, odd, "recruiting_funnel"), read_table(spark, odd, "attrition_monthly")
    out = new_run_dir(spark, "test_exports")
    rows = pages.recruiting_page_export(spark, funnel, join(out, "all"))
    roles = rows.where("section = 'time_to_hire'").select("job_title", "department", "application_to_hire_days_avg", "hired_count")
    assert sorted(map(str, roles.collect())) == sorted(map(str, time_to_hire_by_role(funnel).collect()))
    none = pages.recruiting_page_export(spark, funnel, join(out, "none"), "no such department").collect()
    assert [r.section for r in none] == ["funnel"] * 5
    header = [open(os.path.join(out, "none", "offer_acceptance", f)).read()
              for f in os.listdir(join(out, "none", "offer_acceptance")) if f.endswith(".csv")]
    assert header == ["department,offer_acceptance_rate_pct\n"]

    policies = spark.createDataFrame([("viewer", "attrition_monthly", "total_terminations", "mask")], SCHEMAS["column_policies"])
    for role, hidden in ((None, False), ("viewer", True)):
        rows = pages.attrition_page_export(spark, attrition, policies, join(out, f"role-{role}"), role=role)
        assert rows.where("section = 'trend'").count() == attrition.count()
        counts = rows.where("section = 'by_department'")
        assert counts.where("total_terminations is null").count() >= counts.count() * hidden
        assert {r.section for r in rows.where("restricted").select("section").distinct().collect()} == ({"by_department"} if hidden else set())


def test_tenure_starts_again_after_a_day_not_employed(spark):
    """People made up for the test: one hired on 29 February, and one who left, came back and left."""
    events = spark.createDataFrame([
        (1, "hire", "2020-02-29", 1, None), (2, "change", "2020-06-01", 1, None),
        (3, "hire", "2015-01-01", 2, None), (4, "termination", "2021-01-01", 2, "voluntary"),
        (5, "hire", "2021-02-01", 2, None), (6, "termination", "2021-03-01", 2, None),
    ], "event_id long, event_type string, effective_date string, employee_id long, termination_type string").selectExpr(
        "*", "'Sales' as department", "'IC' as level", "'F' as employment_type").withColumn(
        "effective_date", F.col("effective_date").cast("date"))
    bands = {(r.employee_id, str(r.date)): r.now and r.now.tenure_band for r in employment.tenured_standings(events).collect()}
    assert bands == {
        (1, "2020-02-29"): "<1y", (1, "2020-06-01"): "<1y", (1, "2021-02-28"): "1-3y", (1, "2023-02-28"): "3-5y", (1, "2025-02-28"): "5y+",
        (2, "2015-01-01"): "<1y", (2, "2016-01-01"): "1-3y", (2, "2018-01-01"): "3-5y", (2, "2020-01-01"): "5y+",
        (2, "2021-01-01"): None, (2, "2021-02-01"): "<1y", (2, "2021-03-01"): None}
    months = employment.attrition_by_month(events, "2021-01", "2021-03", by_tenure=True)
    exits = {(r.year_month, r.tenure_band): (r.total_terminations, r.voluntary_terminations) for r in months.collect() if r.total_terminations}
    assert exits == {("2021-01", "5y+"): (1, 1), ("2021-03", "<1y"): (1, 0)}
    # One department alone explains all of its exits.
    assert employment.attrition_mix_adjusted(events, "2021-01-01", "2021-12-31").first().ratio == pytest.approx(1)
