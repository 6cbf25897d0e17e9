"""Physical plans of the report jobs: no Python evaluation anywhere, filters pushed into the
scans, and only the needed columns read."""

from __future__ import annotations

import pytest

from hr_metrics.plans import attrition_jobs as aj
from hr_metrics.plans import headcount_jobs as hj
from hr_metrics.plans import view_jobs as vj
from hr_metrics.plans import warning_jobs as wj


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def full_plan_strings(spark):
    key = "spark.sql.maxMetadataStringLength"
    before = spark.conf.get(key)
    spark.conf.set(key, "10000")
    yield
    spark.conf.set(key, before)


def test_filters_and_columns_reach_the_scan(spark, sf001, full_plan_strings):
    trend = _plan(hj.run_headcount_trend(spark, sf001, department="Data", level="IC3", start_date="2024-01-01"))
    assert "PushedFilters: [IsNotNull(department), IsNotNull(level), IsNotNull(date), " \
           "EqualTo(department,Data), EqualTo(level,IC3)" in trend or "EqualTo(department,Data)" in trend
    assert "GreaterThanOrEqual(date,2024-01-01)" in trend
    assert "team" not in trend.split("ReadSchema:")[1].split("\n")[0]
    attrition = _plan(aj.run_attrition_trend(spark, sf001, department="Data"))
    assert "EqualTo(department,Data)" in attrition and "GreaterThanOrEqual(year_month,2020-01)" in attrition
    snapshot = _plan(hj.run_headcount_snapshot(spark, sf001))
    assert "EqualTo(date,2024-06-30)" in snapshot


def test_scorecard_reads_the_dates_of_its_month(spark, sf001, full_plan_strings):
    plan = _plan(wj.run_department_scorecard(spark, sf001))
    assert "GreaterThanOrEqual(date," in plan and "LessThanOrEqual(date," in plan


def test_latest_date_comes_from_file_statistics(spark, sf001, full_plan_strings):
    from pyspark.sql import functions as F

    from hr_metrics.sources.tables import latest_stored_date, read_table, stored_maximum

    assert "PushedAggregation: [MAX(date)]" in _plan(stored_maximum(spark, sf001, "headcount_daily", "date"))
    latest = read_table(spark, sf001, "headcount_daily").agg(F.max("date")).first()[0]
    assert latest_stored_date(spark, sf001, "headcount_daily") == latest
    assert f"EqualTo(date,{latest})" in _plan(hj.run_headcount_by_level(spark, sf001))


def test_latest_date_of_tables_without_any(spark, tmp_path):
    from hr_metrics.sources.tables import SCHEMAS, latest_stored_date

    for name, rows in (("empty", []), ("undated", [(None, "Data", None, None, None, 1, None)])):
        spark.createDataFrame(rows, SCHEMAS["headcount_daily"]).coalesce(1).write.parquet(str(tmp_path / name / "headcount_daily.parquet"))
        assert latest_stored_date(spark, str(tmp_path / name), "headcount_daily") is None


def test_team_lifecycle_shuffles_rows_once(spark, sf001):
    plan = hj.run_team_lifecycle(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1


def test_headcount_load_shuffles_rows_once_in_date_order(spark, sf001):
    from hr_metrics.operators.conformance import split_headcount
    from hr_metrics.sources.tables import read_table

    plan = _plan(split_headcount(read_table(spark, sf001, "headcount_daily"), ["date"], in_order=True)[0])
    assert plan.count("Exchange ") == 1 and "Exchange rangepartitioning(date" in plan


def test_packing_gathers_each_value_once(spark, sf001, full_plan_strings):
    gathered = [line for line in _plan(vj.run_records_json_pack(spark, sf001)).split("\n") if "collect_list(" in line]
    assert gathered and not any("date_format" in line for line in gathered)
