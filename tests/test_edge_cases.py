"""Hand-computed cases for the rules the reports must keep: rounding, empty inputs, null groups,
ties, quoting, expiry and masking. Inputs are small rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from hr_metrics.operators import attrition as at
from hr_metrics.operators import headcount as hc
from hr_metrics.operators import recruiting as rc
from hr_metrics.operators.masking import mask_restricted
from hr_metrics.sources.tables import SCHEMAS

D = dt.date
UTC = dt.timezone.utc


def ts(*args):
    return dt.datetime(*args, tzinfo=UTC)


def headcount_rows(spark, rows):
    """rows: (date, department, team, level, employment_type, headcount[, loaded_at])"""
    full = [r if len(r) == 7 else (*r, ts(2024, 1, 2, 6)) for r in rows]
    return spark.createDataFrame(full, SCHEMAS["headcount_daily"])


def attrition_rows(spark, rows):
    """rows: (year_month, department, vol, invol, total, rate, rolling[, loaded_at])"""
    full = []
    for r in rows:
        r = list(r)
        for i in (5, 6):
            r[i] = None if r[i] is None else Decimal(str(r[i]))
        if len(r) == 7:
            r.append(ts(2024, 2, 2))
        full.append(tuple(r))
    return spark.createDataFrame(full, SCHEMAS["attrition_monthly"])


def funnel_rows(spark, rows):
    """rows: (year_month, department, job_title, requisition_id, a, s, i, o, h, days, rate)"""
    full = []
    for r in rows:
        r = list(r)
        for i in (9, 10):
            r[i] = None if r[i] is None else Decimal(str(r[i]))
        full.append(tuple(r))
    return spark.createDataFrame(full, SCHEMAS["recruiting_funnel"])


def test_total_headcount_sums_all_cells_on_latest_date(spark):
    df = headcount_rows(spark, [
        (D(2024, 1, 1), "Data", "t1", "IC3", "full_time", 100),
        (D(2024, 1, 2), "Data", "t1", "IC3", "full_time", 5),
        (D(2024, 1, 2), "HR", "t2", "M1", "full_time", 9),
    ])
    row = hc.headcount_kpis(df).first()
    assert (row.total_headcount, row.data_as_of) == (14, D(2024, 1, 2))


def test_kpis_empty_and_all_null(spark):
    df = headcount_rows(spark, [(D(2024, 1, 2), "Data", "t1", "IC3", "full_time", None)])
    assert tuple(hc.headcount_kpis(df, department="Nope").first()) == (0, None)
    assert tuple(hc.headcount_kpis(df).first()) == (None, D(2024, 1, 2))


def test_snapshot_rounding_half_up_and_zero_total(spark):
    df = headcount_rows(spark, [
        (D(2024, 1, 1), "A", "t", "IC1", "full_time", 1),
        (D(2024, 1, 1), "B", "t", "IC1", "full_time", 15),
        (D(2024, 1, 2), "A", "t", "IC1", "full_time", 0),
    ])
    rows = {r.department: r.pct_of_total for r in hc.headcount_snapshot(df, "2024-01-01").collect()}
    assert rows == {"A": Decimal("6.3"), "B": Decimal("93.8")}
    zero = hc.headcount_snapshot(df, "2024-01-02").first()
    assert zero.pct_of_total is None
    assert hc.headcount_snapshot(df, "2030-01-01").count() == 0


def test_latest_date_taken_before_department_filter(spark):
    df = headcount_rows(spark, [
        (D(2024, 1, 1), "Data", "t", "IC1", "full_time", 3),
        (D(2024, 1, 2), "HR", "t", "IC1", "full_time", 4),
    ])
    assert hc.headcount_by_level(df, "Data").count() == 0
    assert hc.headcount_by_level(df, "HR").first().headcount == 4


def test_filters_match_literally_and_exclude_nulls(spark):
    df = headcount_rows(spark, [
        (D(2024, 1, 1), "O'Brien Lab", "t", "IC1", "full_time", 3),
        (D(2024, 1, 1), "Data", "t", None, "full_time", 4),
    ])
    assert hc.headcount_trend(df, department="O'Brien Lab").first().headcount == 3
    assert hc.headcount_trend(df, level=["IC1", "IC2"]).count() == 1
    # a null level is its own group when unfiltered
    assert {r.level for r in hc.headcount_trend(df).collect()} == {"IC1", None}


def test_month_over_month_clamps_to_month_end(spark):
    df = headcount_rows(spark, [
        (D(2024, 3, 31), "Data", "t", "IC1", "full_time", 12),
        (D(2024, 2, 29), "Data", "t", "IC1", "full_time", 10),
        (D(2024, 3, 31), "HR", "t", "IC1", "full_time", 5),
    ])
    rows = {r.grp: r for r in hc.headcount_mom(df, "2024-03-31", "department").collect()}
    assert rows["Data"].prior_date == D(2024, 2, 29)
    assert (rows["Data"].change, rows["Data"].change_pct) == (2, Decimal("20.0"))
    assert rows["HR"].prior_headcount is None and rows["HR"].change_pct is None


def test_negative_change_rounds_away_from_zero(spark):
    df = headcount_rows(spark, [
        (D(2024, 3, 31), "Data", "t", "IC1", "full_time", 15),
        (D(2024, 2, 29), "Data", "t", "IC1", "full_time", 16),
    ])
    row = hc.headcount_mom(df, "2024-03-31").first()
    assert row.change_pct == Decimal("-6.3")  # -6.25 rounds half away from zero


def test_rollup_always_has_grand_total(spark):
    df = headcount_rows(spark, [(D(2024, 1, 1), "Data", "t", "IC1", "full_time", 3)])
    rows = hc.headcount_rollup(df, "2024-05-05").collect()
    assert [(r.grouping_level, r.headcount) for r in rows] == [(3, None)]
    levels = sorted(r.grouping_level for r in hc.headcount_rollup(df, "2024-01-01").collect())
    assert levels == [0, 1, 2, 3]


def test_month_bound_cut_from_date(spark):
    df = attrition_rows(spark, [
        ("2024-01", "Data", 1, 1, 2, 1.0, 2.0),
        ("2023-12", "Data", 1, 1, 2, 1.0, 2.0),
    ])
    assert [r.year_month for r in at.attrition_trend(df, start_month="2024-01-15").collect()] == ["2024-01"]


def test_current_attrition_one_row_per_department(spark):
    df = attrition_rows(spark, [
        ("2024-01", "Data", 1, 1, 2, 1.0, 2.0),
        ("2024-03", "Data", 1, 1, 2, 3.0, 4.0),
        ("2024-02", "HR", 1, 1, 2, 5.0, 6.0),
    ])
    rows = {r.department: (r.year_month, r.attrition_rate_pct) for r in at.current_attrition(df).collect()}
    assert rows == {"Data": ("2024-03", Decimal("3.000000")), "HR": ("2024-02", Decimal("5.000000"))}


def test_top_departments_ties_and_null_last(spark):
    df = attrition_rows(spark, [
        ("2024-01", "B", 1, 1, 2, 1.0, 5.0),
        ("2024-01", "A", 1, 1, 2, 1.0, 5.0),
        ("2024-01", "C", 1, 1, 2, 1.0, None),
        ("2024-01", "D", 1, 1, 2, 1.0, 1.0),
    ])
    assert [r.department for r in at.top_attrition_departments(df, 1).collect()] == ["A"]
    assert [r.department for r in at.top_attrition_departments(df, 4).collect()] == ["A", "B", "D", "C"]
    with pytest.raises(ValueError):
        at.top_attrition_departments(df, -1)


def test_attrition_yoy_gap_is_null(spark):
    df = attrition_rows(spark, [
        ("2024-05", "Data", 1, 1, 2, 3.0, 4.0),
        ("2023-04", "Data", 1, 1, 2, 1.0, 1.0),
        ("2023-06", "Data", 1, 1, 2, 1.0, 1.0),
    ])
    row = [r for r in at.attrition_yoy(df).collect() if r.year_month == "2024-05"][0]
    assert row.prior_month == "2023-05" and row.rate_change_pp is None


def test_funnel_empty_zero_and_non_monotone(spark):
    rows = [("2024-01", "Data", "Analyst", 1, 50, 100, 40, 10, 5, None, None),
            ("2024-01", "Zero", "Analyst", 2, 0, 0, 0, 0, 0, None, None)]
    df = funnel_rows(spark, rows)
    empty = rc.funnel_summary(df, department="Nobody").collect()
    assert [r.stage for r in empty] == rc.stage_order()
    assert all(r["count"] is None and r.conversion_rate_pct is None for r in empty)
    zero = rc.funnel_summary(df, department="Zero").collect()
    assert [r["count"] for r in zero] == [0] * 5 and all(r.conversion_rate_pct is None for r in zero)
    rates = [r.conversion_rate_pct for r in rc.funnel_summary(df, department="Data").collect()]
    assert rates == [Decimal(x) for x in ("50.0", "100.0", "40.0", "10.0", "5.0")]
    steps = rc.funnel_step_conversion(df, department="Data").collect()
    assert steps[1].step_rate_pct == Decimal("200.0") and steps[1].drop_off == -50
    assert steps[0].step_rate_pct is None and steps[0].drop_off is None


def test_unweighted_mean_of_means(spark):
    df = funnel_rows(spark, [
        ("2024-01", "Data", "Analyst", 1, 10, 5, 3, 1, 1, 10, 100),
        ("2024-02", "Data", "Analyst", 1, 10, 9, 9, 9, 9, 30, 100),
        ("2024-03", "Data", "Analyst", 1, 10, 5, 3, 1, 0, None, None),
    ])
    row = rc.time_to_hire_by_role(df).first()
    assert row.application_to_hire_days_avg == Decimal("20.000000") and row.hired_count == 10


def test_recruiting_kpis_empty_and_null(spark):
    df = funnel_rows(spark, [("2024-01", "Data", "Analyst", 1, 10, 5, 3, 1, 1, None, None)])
    assert tuple(rc.recruiting_kpis(df, "Nobody").first()) == (0, 0.0, 0.0)
    assert tuple(rc.recruiting_kpis(df).first()) == (1, None, None)


def puts(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["cache_puts"])


def test_masking_for_analyst(spark):
    df = attrition_rows(spark, [("2024-01", "Data", 1, 2, 3, 1.0, 2.0)])
    policies = spark.createDataFrame(
        [("analyst_reader", "attrition_monthly", "voluntary_terminations", "mask"),
         ("analyst_reader", "attrition_monthly", "involuntary_terminations", "mask")],
        SCHEMAS["column_policies"],
    )
    masked = mask_restricted(at.attrition_by_department(df), policies, "analyst_reader").first()
    assert (masked.voluntary_terminations, masked.involuntary_terminations, masked.total_terminations) == (None, None, 3)
    assert masked.restricted is True
    plain = mask_restricted(at.attrition_by_department(df), policies, "leadership").first()
    assert (plain.voluntary_terminations, plain.restricted) == (1, False)


def test_csv_round_trip_keeps_awkward_text(spark, tmp_path):
    from hr_metrics.sources.csv_files import read_csv, write_csv

    schema = "date date, department string, level string, headcount bigint"
    rows = [
        (D(2024, 1, 1), 'A, "quoted" name', " lead space", 1),
        (D(2024, 1, 2), "line\nbreak", "trail ", None),
        (D(2024, 1, 3), "", None, 3),
    ]
    df = spark.createDataFrame(rows, schema)
    back = read_csv(spark, write_csv(df, str(tmp_path / "out")), df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_density_bins(spark):
    df = attrition_rows(spark, [
        ("2024-01", "Data", 1, 1, 7, 1.0, 1.0),
        ("2024-02", "Data", 1, 1, 9, 1.0, 1.0),
        ("2024-03", "Data", None, None, None, 1.0, 1.0),
    ])
    cells = {(r.bin_start, r.cells) for r in at.attrition_density(df, 5).collect()}
    assert cells == {(5, 2), (None, 1)}


def test_exact_ratio_helper(spark):
    from hr_metrics.functions.expressions import half_up_ratio

    df = spark.createDataFrame([(1, 8), (-1, 8), (2, 3), (5, 0), (None, 3)], "n long, d long")
    out = [r[0] for r in df.select(half_up_ratio(F.col("n"), F.col("d"), 2)).collect()]
    assert out == [Decimal("0.13"), Decimal("-0.13"), Decimal("0.67"), None, None]
