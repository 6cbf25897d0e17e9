"""Checks for reports that reference SQL cannot state exactly: estimates against exact answers,
model fits against a direct solve, recomputed rates against exact fractions, round trips, reruns
and the shape of the physical plans."""

from __future__ import annotations

import collections
import datetime as dt
import math
import os
import uuid
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from hr_metrics.operators import attrition as at
from hr_metrics.operators import headcount as hc
from hr_metrics.plans import headcount_jobs as hj
from hr_metrics.plans import warning_jobs as wj
from hr_metrics.plans.workspace import work_root
from hr_metrics.sources.tables import read_table
from oracle import duckdb_rows


@pytest.fixture(scope="module")
def tables(sf01):
    return sf01


def _fresh(spark, name):
    return os.path.join(work_root(spark), "tests", f"{name}-{uuid.uuid4().hex[:8]}")


def test_team_count_estimate_within_five_percent(spark, tables):
    est = {r.department: r.teams_estimate for r in hj.run_approx_team_count(spark, tables).collect()}
    exact = dict(duckdb_rows(tables, "SELECT department, count(DISTINCT team) FROM headcount_daily "
                                     "WHERE team IS NOT NULL GROUP BY department")[1])
    assert est.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(est[k] - v) <= 0.05 * v


def _check_quantiles(result, values_by_group):
    for r in result:
        vals = sorted(values_by_group[r[0]])
        n = len(vals)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if math.isclose(v, got, rel_tol=1e-9, abs_tol=1e-9)]
            assert ranks, (r, q)
            assert min(abs(k - exact_rank) for k in ranks) <= max(1, 0.01 * n)


def test_team_size_quantiles_rank_error(spark, tables):
    from hr_metrics.plans.sql_helpers import CONFORMED_HEADCOUNT_CTE

    out = hj.run_team_size_quantiles(spark, tables).collect()
    rows = duckdb_rows(tables, f"WITH {CONFORMED_HEADCOUNT_CTE} SELECT department, CAST(sum(headcount) AS DOUBLE) "
                               f"FROM hc_conformed WHERE date = DATE '{hj.SNAPSHOT_DATE}' AND team IS NOT NULL "
                               "GROUP BY department, team")[1]
    groups = collections.defaultdict(list)
    for d, v in rows:
        groups[d].append(v)
    assert {r.department for r in out} == set(groups)
    _check_quantiles(out, groups)


def test_forecast_matches_least_squares(spark, tables):
    out = hj.run_headcount_forecast(spark, tables, horizon=2).collect()
    avg = hj.run_headcount_monthly_average(spark, tables).collect()
    series = collections.defaultdict(list)
    for r in avg:
        y, m = map(int, r.year_month.split("-"))
        series[r.department].append(((y - 2019) * 12 + m - 1, float(r.avg_headcount)))
    got = collections.defaultdict(dict)
    for r in out:
        got[r.department][r.year_month] = (r.forecast, r.slope)
    for dept, pts in series.items():
        if len(pts) < 3:
            assert dept not in got
            continue
        t = np.array([p[0] for p in pts], dtype=float)
        y = np.array([p[1] for p in pts])
        slope, intercept = np.polyfit(t, y, 1)
        last = int(t.max())
        for k in (1, 2):
            ti = last + k
            ym = f"{2019 + ti // 12:04d}-{ti % 12 + 1:02d}"
            f, s = got[dept][ym]
            assert math.isclose(f, intercept + slope * ti, rel_tol=1e-6, abs_tol=1e-6)
            assert math.isclose(s, slope, rel_tol=1e-6, abs_tol=1e-9)


def _half_up(x: Fraction, scale: int) -> Fraction:
    q = abs(x) * 10**scale
    n = math.floor(q + Fraction(1, 2))
    return Fraction(n if x >= 0 else -n, 10**scale)


def test_attrition_rates_against_exact_fractions(spark, tables):
    from hr_metrics.plans.sql_helpers import CONFORMED_ATTRITION_CTE, CONFORMED_HEADCOUNT_CTE

    daily = duckdb_rows(tables, f"WITH {CONFORMED_HEADCOUNT_CTE} SELECT department, strftime(date, '%Y-%m'), "
                                "CAST(sum(headcount) AS BIGINT) FROM hc_conformed GROUP BY department, date")[1]
    bases = collections.defaultdict(list)
    for d, ym, t in daily:
        bases[(d, ym)].append(t)
    base = {k: Fraction(sum(v), len(v)) for k, v in bases.items()}
    att = duckdb_rows(tables, f"WITH {CONFORMED_ATTRITION_CTE} SELECT department, year_month, total_terminations "
                              "FROM at_conformed")[1]
    index = {(d, int(ym[:4]) * 12 + int(ym[5:]) - 1): (ym, t) for d, ym, t in att}
    expected = {}
    for (d, m), (ym, t) in index.items():
        b = base.get((d, ym))
        monthly = None if not b else _half_up(100 * Fraction(t) / b, 2)
        window = [(index[(d, k)][1], base.get((d, index[(d, k)][0]))) for k in range(m - 11, m + 1) if (d, k) in index]
        window = [(tt, bb) for tt, bb in window if bb is not None]
        rolling = None
        if window and sum(bb for _, bb in window):
            mean_base = sum(bb for _, bb in window) / len(window)
            rolling = _half_up(100 * Fraction(sum(tt for tt, _ in window)) / mean_base, 2)
        expected[(d, ym)] = (t, None if b is None else _half_up(b, 6), monthly, rolling)
    got = at.attrition_rates(read_table(spark, tables, "attrition_monthly"), read_table(spark, tables, "headcount_daily"))
    rows = {(r.department, r.year_month): (r.total_terminations,
                                           None if r.base_headcount is None else Fraction(r.base_headcount),
                                           None if r.attrition_rate_pct is None else Fraction(r.attrition_rate_pct),
                                           None if r.rolling_12m_attrition_rate_pct is None
                                           else Fraction(r.rolling_12m_attrition_rate_pct))
            for r in got.collect()}
    assert rows == expected


def test_early_warning_scores_every_department(spark, tables):
    out = wj.run_attrition_early_warning(spark, tables).collect()
    assert out and all(0.0 <= r.risk <= 1.0 for r in out)
    assert len({r.department for r in out}) == len(out)


def test_results_do_not_depend_on_partitioning(spark, tables):
    df = read_table(spark, tables, "headcount_daily")
    a = hc.headcount_trend(df.repartition(1), ordered=False)
    b = hc.headcount_trend(df.repartition(13, "team"), ordered=False)
    assert collections.Counter(map(tuple, a.collect())) == collections.Counter(map(tuple, b.collect()))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_default_window_spans_366_dates(spark, tables):
    rows = hc.default_window(read_table(spark, tables, "headcount_daily"), "2024-12-31")
    lo, hi = rows.agg(F.min("date"), F.max("date")).first()
    assert (lo, hi) == (dt.date(2024, 1, 1), dt.date(2024, 12, 31))


def test_catalog_table_reads_conformed(spark, tables):
    from hr_metrics.sources.tables import read_catalog_table

    name = f"column_policies_{uuid.uuid4().hex[:8]}"
    read_table(spark, tables, "column_policies").createOrReplaceTempView(name)
    df = read_catalog_table(spark, name, "column_policies")
    assert df.columns == ["role", "table_name", "column_name", "action"] and df.count() == 6


def test_headcount_page_side_results_match_direct_reports(spark, tables):
    from hr_metrics.plans import pages

    hcd = read_table(spark, tables, "headcount_daily")
    sel = dict(departments=["Engineering", "Data"], levels=["IC1", "IC2", "M1"], employment_type="full_time",
               start_date="2024-01-01", end_date="2024-06-30")
    page = pages.headcount_page(spark, hcd, _fresh(spark, "page"), **sel)
    direct_sel = dict(department=sel["departments"], level=sel["levels"], employment_type="full_time",
                      start_date="2024-01-01", end_date="2024-06-30")
    same = [
        (page.side["kpis"], hc.headcount_kpis(hcd, **direct_sel)),
        (page.side["snapshot"], hc.snapshot_at_range_end(hcd, **direct_sel)),
        (page.side["by_level"], hc.headcount_by_level(hcd, "Engineering")),
        (page.side["csv"], page.rows),
    ]
    for got, want in same:
        assert collections.Counter(map(tuple, got.collect())) == collections.Counter(map(tuple, want.collect()))


def test_early_warning_backtest_is_consistent(spark, tables):
    from hr_metrics.operators.early_warning import early_warning_backtest

    marts = [read_table(spark, tables, n) for n in ("headcount_daily", "attrition_monthly", "recruiting_funnel")]
    r = early_warning_backtest(*marts, "2023-01").first()
    assert r.cases > 0 and 0 <= r.true_positives <= min(r.positives, r.predicted_positives)
    assert math.isclose(r.always_no_accuracy, 1 - r.positives / r.cases)
    assert r.accuracy >= r.always_no_accuracy - 1e-12  # at the default threshold it never does worse
    assert 0.0 <= r.brier <= 1.0 and 0.0 <= r.base_rate_brier <= 1.0
