"""Headcount report jobs: each reads the marts from a folder and returns the report.

Every job is a function of (spark, tables_dir) with keyword parameters whose defaults are a
standard run. Beside a job whose result SQL can state exactly sits that SQL (DuckDB dialect,
with the tables registered as views under their names) for the same default parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hr_metrics.operators import headcount as hc
from hr_metrics.operators import workforce as wf
from hr_metrics.plans.sql_helpers import CONFORMED_HEADCOUNT_CTE, pct_sql
from hr_metrics.sources.tables import latest_stored_date, read_headcount_source, read_table

TREND_TYPES = ["full_time", "part_time"]
SNAPSHOT_DATE = "2024-06-30"
KPI_DEPARTMENTS = ["Engineering", "Data"]
KPI_START = "2024-01-01"
KPI_END = "2024-06-30"


def _headcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "headcount_daily")


def run_headcount_trend(spark: SparkSession, tables_dir: str, department=None, level=None,
                        employment_type=TREND_TYPES, start_date=None, end_date=None) -> DataFrame:
    """Daily headcount per department and level for the given filters."""
    return hc.headcount_trend(_headcount(spark, tables_dir), department, level, employment_type, start_date, end_date)


HEADCOUNT_TREND_SQL = """
SELECT date, department, level, CAST(sum(headcount) AS BIGINT) AS headcount
FROM headcount_daily
WHERE employment_type IN ('full_time', 'part_time')
GROUP BY date, department, level
"""


def run_headcount_snapshot(spark: SparkSession, tables_dir: str, as_of_date=SNAPSHOT_DATE) -> DataFrame:
    """Headcount per department on one date with shares of the day's total."""
    return hc.headcount_snapshot(_headcount(spark, tables_dir), as_of_date)


HEADCOUNT_SNAPSHOT_SQL = f"""
WITH g AS (
  SELECT department, CAST(sum(headcount) AS BIGINT) AS headcount
  FROM headcount_daily WHERE date = DATE '{SNAPSHOT_DATE}' GROUP BY department
)
SELECT department, headcount, {pct_sql("headcount", "sum(headcount) OVER ()")} AS pct_of_total FROM g
"""


def run_headcount_by_level(spark: SparkSession, tables_dir: str, department=None) -> DataFrame:
    """Headcount per level on the table's latest date."""
    latest = latest_stored_date(spark, tables_dir, "headcount_daily")
    return hc.headcount_by_level(_headcount(spark, tables_dir), department, latest)


HEADCOUNT_BY_LEVEL_SQL = f"""
WITH g AS (
  SELECT level, CAST(sum(headcount) AS BIGINT) AS headcount
  FROM headcount_daily WHERE date = (SELECT max(date) FROM headcount_daily) GROUP BY level
)
SELECT level, headcount, {pct_sql("headcount", "sum(headcount) OVER ()")} AS pct_of_total FROM g
"""


def run_headcount_kpis(spark: SparkSession, tables_dir: str, department=KPI_DEPARTMENTS, level=None,
                       employment_type=None, start_date=KPI_START, end_date=KPI_END) -> DataFrame:
    """Total headcount on the latest filtered date, and that date."""
    return hc.headcount_kpis(_headcount(spark, tables_dir), department, level, employment_type, start_date, end_date)


_KPI_WHERE = f"department IN ('Engineering', 'Data') AND date BETWEEN DATE '{KPI_START}' AND DATE '{KPI_END}'"

HEADCOUNT_KPIS_SQL = f"""
WITH f AS (SELECT * FROM headcount_daily WHERE {_KPI_WHERE}),
m AS (SELECT max(date) AS d FROM f)
SELECT CASE WHEN m.d IS NULL THEN 0 ELSE (SELECT CAST(sum(headcount) AS BIGINT) FROM f WHERE date = m.d) END
         AS total_headcount,
       m.d AS data_as_of
FROM m
"""


def run_snapshot_at_range_end(spark: SparkSession, tables_dir: str, department=KPI_DEPARTMENTS, level=None,
                              employment_type=None, start_date=KPI_START, end_date=KPI_END) -> DataFrame:
    """Unfiltered department snapshot on the latest date of the filtered trend."""
    return hc.snapshot_at_range_end(
        _headcount(spark, tables_dir), department, level, employment_type, start_date, end_date
    )


SNAPSHOT_AT_RANGE_END_SQL = f"""
WITH g AS (
  SELECT department, CAST(sum(headcount) AS BIGINT) AS headcount FROM headcount_daily
  WHERE date = (SELECT max(date) FROM headcount_daily WHERE {_KPI_WHERE}) GROUP BY department
)
SELECT department, headcount, {pct_sql("headcount", "sum(headcount) OVER ()")} AS pct_of_total FROM g
"""


def run_headcount_series(spark: SparkSession, tables_dir: str, by="level", department="Engineering", level=None,
                         employment_type=None, start_date=None, end_date=None) -> DataFrame:
    """Filtered headcount per date split by one column."""
    return hc.headcount_series(_headcount(spark, tables_dir), by, department, level, employment_type,
                               start_date, end_date)


HEADCOUNT_SERIES_SQL = """
SELECT date, level AS series, CAST(sum(headcount) AS BIGINT) AS headcount
FROM headcount_daily WHERE department = 'Engineering' GROUP BY date, level
"""

CHANGE_DATE = "2024-03-31"


def run_headcount_mom(spark: SparkSession, tables_dir: str, as_of=CHANGE_DATE, by="department") -> DataFrame:
    """Month-over-month headcount change per department."""
    return hc.headcount_mom(_headcount(spark, tables_dir), as_of, by)


def run_headcount_yoy(spark: SparkSession, tables_dir: str, as_of=CHANGE_DATE, by="department") -> DataFrame:
    """Year-over-year headcount change per department."""
    return hc.headcount_yoy(_headcount(spark, tables_dir), as_of, by)


def _change_sql(months: int) -> str:
    prior = f"CAST(DATE '{CHANGE_DATE}' - INTERVAL {months} MONTH AS DATE)"
    return f"""
WITH cur AS (SELECT department AS grp, CAST(sum(headcount) AS BIGINT) AS headcount
             FROM headcount_daily WHERE date = DATE '{CHANGE_DATE}' GROUP BY department),
pri AS (SELECT department AS grp, CAST(sum(headcount) AS BIGINT) AS prior_headcount
        FROM headcount_daily WHERE date = {prior} GROUP BY department)
SELECT cur.grp, DATE '{CHANGE_DATE}' AS as_of, {prior} AS prior_date, headcount, prior_headcount,
       headcount - prior_headcount AS change,
       {pct_sql("headcount - prior_headcount", "prior_headcount")} AS change_pct
FROM cur LEFT JOIN pri ON cur.grp IS NOT DISTINCT FROM pri.grp
"""


HEADCOUNT_MOM_SQL = _change_sql(1)
HEADCOUNT_YOY_SQL = _change_sql(12)


def run_level_mix_trend(spark: SparkSession, tables_dir: str, department=None) -> DataFrame:
    """Share of each level in the date's headcount."""
    return hc.level_mix_trend(_headcount(spark, tables_dir), department)


LEVEL_MIX_TREND_SQL = f"""
WITH g AS (SELECT date, level, CAST(sum(headcount) AS BIGINT) AS headcount FROM headcount_daily GROUP BY date, level)
SELECT date, level, headcount, {pct_sql("headcount", "sum(headcount) OVER (PARTITION BY date)")} AS pct_of_date FROM g
"""


def run_manager_ratio(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_DATE) -> DataFrame:
    """Contributors per manager per department on one date."""
    return hc.manager_ratio(_headcount(spark, tables_dir), as_of)


MANAGER_RATIO_SQL = f"""
WITH g AS (
  SELECT department,
         CAST(coalesce(sum(CASE WHEN level IN ('M1','M2','M3','M4') THEN coalesce(headcount, 0) ELSE 0 END), 0) AS BIGINT) AS managers,
         CAST(coalesce(sum(CASE WHEN level IN ('IC1','IC2','IC3','IC4','IC5') THEN coalesce(headcount, 0) ELSE 0 END), 0) AS BIGINT) AS contributors
  FROM headcount_daily WHERE date = DATE '{SNAPSHOT_DATE}' GROUP BY department
)
SELECT department, managers, contributors, {pct_sql("contributors", "managers", 2, 1)} AS ratio FROM g
"""


def run_employment_mix_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contractor and part-time shares per department and date."""
    return hc.employment_mix_trend(_headcount(spark, tables_dir))


EMPLOYMENT_MIX_TREND_SQL = f"""
WITH g AS (
  SELECT department, date, CAST(sum(headcount) AS BIGINT) AS total,
         sum(CASE WHEN employment_type = 'contractor' THEN coalesce(headcount, 0) ELSE 0 END) AS c,
         sum(CASE WHEN employment_type = 'part_time' THEN coalesce(headcount, 0) ELSE 0 END) AS p
  FROM headcount_daily GROUP BY department, date
)
SELECT department, date, total, {pct_sql("c", "total")} AS contractor_pct, {pct_sql("p", "total")} AS part_time_pct FROM g
"""


def run_headcount_rollup(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_DATE) -> DataFrame:
    """Headcount on one date with subtotals and a grand total."""
    return hc.headcount_rollup(_headcount(spark, tables_dir), as_of)


HEADCOUNT_ROLLUP_SQL = f"""
WITH d AS (SELECT * FROM headcount_daily WHERE date = DATE '{SNAPSHOT_DATE}')
SELECT 0 AS grouping_level, department, level, employment_type, CAST(sum(headcount) AS BIGINT) AS headcount
  FROM d GROUP BY department, level, employment_type
UNION ALL
SELECT 1, department, level, NULL, CAST(sum(headcount) AS BIGINT) FROM d GROUP BY department, level
UNION ALL
SELECT 2, department, NULL, NULL, CAST(sum(headcount) AS BIGINT) FROM d GROUP BY department
UNION ALL
SELECT 3, NULL, NULL, NULL, CAST(sum(headcount) AS BIGINT) FROM d
"""

GROWTH_START = "2024-01-01"
GROWTH_END = "2024-12-31"


def run_headcount_growth_ranking(spark: SparkSession, tables_dir: str, start_date=GROWTH_START,
                                 end_date=GROWTH_END, n: int = 5) -> DataFrame:
    """Top n departments by headcount growth between two dates."""
    return hc.headcount_growth_ranking(_headcount(spark, tables_dir), start_date, end_date, n)


HEADCOUNT_GROWTH_RANKING_SQL = f"""
WITH s AS (SELECT department, CAST(sum(headcount) AS BIGINT) AS v FROM headcount_daily
           WHERE date = DATE '{GROWTH_START}' GROUP BY department),
e AS (SELECT department, CAST(sum(headcount) AS BIGINT) AS v FROM headcount_daily
      WHERE date = DATE '{GROWTH_END}' GROUP BY department),
j AS (SELECT s.department, s.v AS start_headcount, e.v AS end_headcount, e.v - s.v AS growth
      FROM s JOIN e ON s.department IS NOT DISTINCT FROM e.department),
r AS (SELECT *, row_number() OVER (ORDER BY growth DESC NULLS LAST, department ASC NULLS LAST) AS rank FROM j)
SELECT CAST(rank AS INTEGER) AS rank, department, start_headcount, end_headcount, growth,
       {pct_sql("growth", "start_headcount")} AS growth_pct
FROM r WHERE rank <= 5
"""


def run_load_latency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows loaded per UTC load day, late rows and the largest lag."""
    return hc.load_latency_report(_headcount(spark, tables_dir))


LOAD_LATENCY_REPORT_SQL = """
WITH r AS (SELECT CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS load_day, date FROM headcount_daily)
SELECT load_day, count(*) AS rows, count(*) FILTER (WHERE load_day - date > 1) AS late_rows,
       CAST(max(load_day - date) AS BIGINT) AS max_lag_days
FROM r GROUP BY load_day
"""


def run_headcount_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of missing dates inside each department's reported span."""
    return hc.headcount_gaps(_headcount(spark, tables_dir))


HEADCOUNT_GAPS_SQL = """
WITH d AS (SELECT DISTINCT department, date FROM headcount_daily),
n AS (SELECT department, date, lead(date) OVER (PARTITION BY department ORDER BY date) AS nxt FROM d)
SELECT department, CAST(date + 1 AS DATE) AS gap_start, CAST(nxt - 1 AS DATE) AS gap_end,
       CAST(nxt - date - 1 AS BIGINT) AS days
FROM n WHERE nxt - date > 1
"""


def run_headcount_monthly_average(spark: SparkSession, tables_dir: str, mart_dir: str | None = None) -> DataFrame:
    """Average daily and month-end headcount per department and month (conformed rows; from the
    mart a load wrote to `mart_dir` when given)."""
    return wf.headcount_monthly_average(*read_headcount_source(spark, tables_dir, mart_dir))


def run_team_lifecycle(spark: SparkSession, tables_dir: str, mart_dir: str | None = None) -> DataFrame:
    """First and last date, days reported and peak size of every team (conformed rows; from the
    mart a load wrote to `mart_dir` when given)."""
    return wf.team_lifecycle(*read_headcount_source(spark, tables_dir, mart_dir))


def run_approx_team_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct teams per department."""
    return wf.approx_team_count(_headcount(spark, tables_dir))


def run_team_size_quantiles(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_DATE,
                            mart_dir: str | None = None) -> DataFrame:
    """Approximate median and 90th percentile of team sizes per department on one date."""
    rows, conformed = read_headcount_source(spark, tables_dir, mart_dir)
    return wf.team_size_quantiles(rows, as_of, conformed=conformed)


def run_headcount_forecast(spark: SparkSession, tables_dir: str, horizon: int = 3,
                           mart_dir: str | None = None) -> DataFrame:
    """Linear-trend forecast of monthly average headcount per department."""
    rows, conformed = read_headcount_source(spark, tables_dir, mart_dir)
    return wf.headcount_forecast(rows, horizon, conformed=conformed)


HEADCOUNT_MONTHLY_AVERAGE_SQL = f"""
WITH {CONFORMED_HEADCOUNT_CTE},
daily AS (SELECT department, date, sum(headcount) AS t FROM hc_conformed GROUP BY department, date)
SELECT department, strftime(date, '%Y-%m') AS year_month, count(*) AS days_reported,
       CAST(((2 * 1000000 * sum(t) + count(*)) // (2 * count(*))) / 1000000 AS DECIMAL(38,6)) AS avg_headcount,
       CAST(arg_max(t, date) AS BIGINT) AS month_end_headcount
FROM daily GROUP BY department, strftime(date, '%Y-%m')
"""

TEAM_LIFECYCLE_SQL = f"""
WITH {CONFORMED_HEADCOUNT_CTE},
daily AS (SELECT department, team, date, CAST(sum(headcount) AS BIGINT) AS t FROM hc_conformed
          WHERE team IS NOT NULL GROUP BY department, team, date)
SELECT department, team, min(date) AS first_date, max(date) AS last_date, count(*) AS days_reported,
       max(t) AS peak_headcount, min(date) FILTER (WHERE t = peak) AS peak_date
FROM (SELECT *, max(t) OVER (PARTITION BY department, team) AS peak FROM daily)
GROUP BY department, team
"""
