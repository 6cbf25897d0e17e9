"""Cross-mart jobs: department scorecard, headcount reconciliation and the attrition early
warning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hr_metrics.operators import workforce as wf
from hr_metrics.operators.early_warning import attrition_early_warning
from hr_metrics.plans.sql_helpers import CONFORMED_ATTRITION_CTE, CONFORMED_HEADCOUNT_CTE, CONFORMED_RECRUITING_CTE
from hr_metrics.sources.tables import read_table

SCORECARD_MONTH = "2024-06"


def _marts(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, tables_dir, "headcount_daily"),
        read_table(spark, tables_dir, "attrition_monthly"),
        read_table(spark, tables_dir, "recruiting_funnel"),
    )


def run_department_scorecard(spark: SparkSession, tables_dir: str, month: str = SCORECARD_MONTH) -> DataFrame:
    """One row per department for a month across the three marts."""
    return wf.department_scorecard(*_marts(spark, tables_dir), month)


def run_net_headcount_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly headcount change reconciled with hires minus terminations."""
    return wf.net_headcount_change(*_marts(spark, tables_dir))


def run_attrition_early_warning(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """Departments likely to have an attrition hot spot next month."""
    return attrition_early_warning(*_marts(spark, tables_dir), threshold=threshold)


DEPARTMENT_SCORECARD_SQL = f"""
WITH {CONFORMED_HEADCOUNT_CTE}, {CONFORMED_ATTRITION_CTE}, {CONFORMED_RECRUITING_CTE},
daily AS (SELECT department, date, sum(headcount) AS t FROM hc_conformed
          WHERE strftime(date, '%Y-%m') = '{SCORECARD_MONTH}' GROUP BY department, date),
hc AS (SELECT department, CAST(arg_max(t, date) AS BIGINT) AS month_end_headcount FROM daily GROUP BY department),
att AS (SELECT department, total_terminations AS terminations, rolling_12m_attrition_rate_pct AS rolling_rate
       FROM at_conformed WHERE year_month = '{SCORECARD_MONTH}'),
rc AS (SELECT department, CAST(sum(hired_count) AS BIGINT) AS hires, count(DISTINCT requisition_id) AS active_requisitions
       FROM rf_conformed WHERE year_month = '{SCORECARD_MONTH}' GROUP BY department),
d AS (SELECT department FROM hc UNION SELECT department FROM att UNION SELECT department FROM rc)
SELECT d.department, hc.month_end_headcount, att.terminations, att.rolling_rate,
       coalesce(rc.hires, 0) AS hires, coalesce(rc.active_requisitions, 0) AS active_requisitions
FROM d LEFT JOIN hc USING (department) LEFT JOIN att USING (department) LEFT JOIN rc USING (department)
"""

NET_HEADCOUNT_CHANGE_SQL = f"""
WITH {CONFORMED_HEADCOUNT_CTE}, {CONFORMED_ATTRITION_CTE}, {CONFORMED_RECRUITING_CTE},
daily AS (SELECT department, date, sum(headcount) AS t FROM hc_conformed GROUP BY department, date),
ends AS (SELECT department, strftime(date, '%Y-%m') AS year_month, arg_max(t, date) AS e,
                CAST(strftime(date, '%Y') AS INTEGER) * 12 + CAST(strftime(date, '%m') AS INTEGER) - 1 AS m
         FROM daily GROUP BY department, strftime(date, '%Y-%m'), strftime(date, '%Y'), strftime(date, '%m')),
pairs AS (SELECT c.department, c.year_month, c.e - p.e AS headcount_change
          FROM ends c JOIN ends p ON c.department = p.department AND p.m = c.m - 1),
h AS (SELECT department, year_month, sum(hired_count) AS hires FROM rf_conformed GROUP BY department, year_month)
SELECT pairs.department, pairs.year_month, CAST(coalesce(h.hires, 0) AS BIGINT) AS hires,
       CAST(coalesce(a.total_terminations, 0) AS BIGINT) AS terminations, CAST(headcount_change AS BIGINT) AS headcount_change,
       CAST(headcount_change - (coalesce(h.hires, 0) - coalesce(a.total_terminations, 0)) AS BIGINT) AS gap
FROM pairs LEFT JOIN h ON pairs.department = h.department AND pairs.year_month = h.year_month
LEFT JOIN at_conformed a ON pairs.department = a.department AND pairs.year_month = a.year_month
"""
