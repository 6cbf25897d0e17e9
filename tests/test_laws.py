"""Laws that tie reports to each other, checked on the sf0.01 tables."""

from __future__ import annotations

import collections

from pyspark.sql import functions as F

from hr_metrics.operators import headcount as hc
from hr_metrics.operators import recruiting as rc
from hr_metrics.sources.tables import read_table


def test_snapshot_total_equals_trend_total(spark, sf01):
    df = read_table(spark, sf01, "headcount_daily")
    snap = hc.headcount_snapshot(df, "2024-06-30").agg(F.sum("headcount")).first()[0]
    trend = hc.headcount_trend(df, start_date="2024-06-30", end_date="2024-06-30").agg(F.sum("headcount")).first()[0]
    assert snap == trend


def test_series_sum_to_filtered_total(spark, sf01):
    df = read_table(spark, sf01, "headcount_daily")
    sel = dict(department=["Engineering", "Data"], employment_type="full_time", start_date="2024-01-01",
               end_date="2024-03-31")
    for by in ("department", "level"):
        series = hc.headcount_series(df, by, **sel).groupBy("date").agg(F.sum("headcount").alias("t"))
        total = hc.filter_headcount(df, **sel).groupBy("date").agg(F.sum("headcount").alias("t"))
        assert sorted(map(tuple, series.collect())) == sorted(map(tuple, total.collect()))


def test_funnel_by_department_equals_single_department_funnels(spark, sf01):
    df = read_table(spark, sf01, "recruiting_funnel")
    everyone = rc.funnel_by_department(df, "2023-01", "2024-12").collect()
    by_dept = collections.defaultdict(list)
    for r in everyone:
        by_dept[r.department].append((r.stage, r.ordinal, r["count"], r.conversion_rate_pct))
    for dept in sorted(by_dept)[:4]:
        alone = [tuple(r) for r in rc.funnel_summary(df, dept, "2023-01", "2024-12").collect()]
        assert sorted(by_dept[dept]) == sorted(alone)
