"""Batch jobs over the marts in a folder: loads, the incremental merge, exports, scheduled
refreshes and page jobs. Each writes into a new run folder under the session's shared work
root unless given an output folder, and returns its result read back from what it wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hr_metrics.operators import headcount as hc
from hr_metrics.operators.masking import mask_columns
from hr_metrics.operators.quality import department_name_variants, headcount_quality_report
from hr_metrics.plans import loads, pages, refresh
from hr_metrics.plans.result_store import ResultStore, utc
from hr_metrics.plans.sql_helpers import CONFORMED_ATTRITION_CTE, CONFORMED_HEADCOUNT_CTE, CONFORMED_RECRUITING_CTE
from hr_metrics.plans.workspace import join, new_run_dir
from hr_metrics.sources.csv_files import read_csv, write_csv
from hr_metrics.sources.tables import read_table

REFRESH_AS_OF = dt.date(2024, 6, 30)
REFRESH_NOW = dt.datetime(2024, 6, 30, 7, tzinfo=dt.timezone.utc)
BACKFILL_FIRST = dt.date(2024, 6, 28)
BACKFILL_LAST = dt.date(2024, 6, 30)
MERGE_WATERMARK = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
EXPORT_DEPARTMENTS = ["Engineering", "Data"]
EXPORT_START = "2024-01-01"
EXPORT_END = "2024-03-31"
EXPORT_ROLE = "analyst_reader"


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _out(spark: SparkSession, out_dir: str | None, job: str) -> str:
    return out_dir or new_run_dir(spark, job)


def run_headcount_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Conformed headcount mart with quarantine and row counts."""
    return loads.load_headcount(spark, _t(spark, tables_dir, "headcount_daily"), _out(spark, out_dir, "headcount_load")).mart


HEADCOUNT_LOAD_SQL = f"WITH {CONFORMED_HEADCOUNT_CTE} SELECT * FROM hc_conformed"


def run_attrition_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Conformed monthly attrition mart with quarantine."""
    return loads.load_attrition(spark, _t(spark, tables_dir, "attrition_monthly"), _out(spark, out_dir, "attrition_load")).mart


ATTRITION_LOAD_SQL = f"WITH {CONFORMED_ATTRITION_CTE} SELECT * FROM at_conformed"


def run_recruiting_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Conformed recruiting mart with trimmed titles, a monotone flag and quarantine."""
    return loads.load_recruiting(spark, _t(spark, tables_dir, "recruiting_funnel"), _out(spark, out_dir, "recruiting_load")).mart


def run_headcount_incremental_merge(spark: SparkSession, tables_dir: str, watermark=MERGE_WATERMARK,
                                    out_dir: str | None = None) -> DataFrame:
    """Load the rows up to `watermark` as the target mart, then merge the later rows into it."""
    base = _out(spark, out_dir, "headcount_merge")
    raw = _t(spark, tables_dir, "headcount_daily")
    w = F.lit(utc(watermark))
    loads.load_headcount(spark, raw.where(F.col("loaded_at") <= w), join(base, "initial"))
    return loads.merge_headcount_batch(spark, loads.mart_dir(join(base, "initial")), join(base, "state"),
                                       raw.where(F.col("loaded_at") > w))


def run_trend_csv_export(spark: SparkSession, tables_dir: str, department=EXPORT_DEPARTMENTS, level=None,
                         employment_type=None, start_date=EXPORT_START, end_date=EXPORT_END,
                         out_dir: str | None = None) -> DataFrame:
    """Export the filtered headcount trend as CSV and return the file read back."""
    trend = hc.headcount_trend(_t(spark, tables_dir, "headcount_daily"), department, level, employment_type,
                               start_date, end_date, ordered=False)
    path = write_csv(trend, join(_out(spark, out_dir, "trend_csv_export"), "csv"))
    return read_csv(spark, path, trend.schema)


TREND_CSV_EXPORT_SQL = f"""
SELECT date, department, level, CAST(sum(headcount) AS BIGINT) AS headcount FROM headcount_daily
WHERE department IN ('Engineering', 'Data') AND date BETWEEN DATE '{EXPORT_START}' AND DATE '{EXPORT_END}'
GROUP BY date, department, level
"""


def run_masked_export(spark: SparkSession, tables_dir: str, role=EXPORT_ROLE, out_dir: str | None = None) -> DataFrame:
    """Export the attrition mart as CSV for a role with its restricted columns emptied."""
    rows = _t(spark, tables_dir, "attrition_monthly").drop("loaded_at")
    masked = mask_columns(rows, _t(spark, tables_dir, "column_policies"), role, "attrition_monthly")
    path = write_csv(masked, join(_out(spark, out_dir, "masked_export"), "csv"))
    return read_csv(spark, path, masked.schema)


MASKED_EXPORT_SQL = """
WITH p AS (SELECT list(column_name) AS cols FROM column_policies
           WHERE role = 'analyst_reader' AND table_name = 'attrition_monthly' AND action = 'mask')
SELECT year_month, department,
  CASE WHEN list_contains(cols, 'voluntary_terminations') THEN NULL ELSE voluntary_terminations END AS voluntary_terminations,
  CASE WHEN list_contains(cols, 'involuntary_terminations') THEN NULL ELSE involuntary_terminations END AS involuntary_terminations,
  CASE WHEN list_contains(cols, 'total_terminations') THEN NULL ELSE total_terminations END AS total_terminations,
  CASE WHEN list_contains(cols, 'attrition_rate_pct') THEN NULL ELSE attrition_rate_pct END AS attrition_rate_pct,
  CASE WHEN list_contains(cols, 'rolling_12m_attrition_rate_pct') THEN NULL ELSE rolling_12m_attrition_rate_pct END
    AS rolling_12m_attrition_rate_pct,
  coalesce(len(list_filter(cols, lambda x: x IN ('voluntary_terminations', 'involuntary_terminations', 'total_terminations',
           'attrition_rate_pct', 'rolling_12m_attrition_rate_pct'))) > 0, false) AS restricted
FROM attrition_monthly, p
"""


def run_daily_cache_refresh(spark: SparkSession, tables_dir: str, as_of=REFRESH_AS_OF, now=REFRESH_NOW,
                            ttl_hours: float = 24, store_dir: str | None = None) -> DataFrame:
    """The daily default-view refresh; returns keys_refreshed and total_rows_cached."""
    store = ResultStore(spark, store_dir or join(new_run_dir(spark, "daily_refresh"), "store"))
    return refresh.daily_cache_refresh(
        store, _t(spark, tables_dir, "headcount_daily"), _t(spark, tables_dir, "attrition_monthly"),
        _t(spark, tables_dir, "recruiting_funnel"), as_of, utc(now), ttl_hours,
    )


DAILY_CACHE_REFRESH_SQL = f"""
SELECT CAST(3 AS BIGINT) AS keys_refreshed,
  CAST((SELECT count(*) FROM (SELECT DISTINCT date, department, level FROM headcount_daily
         WHERE date BETWEEN DATE '{REFRESH_AS_OF - dt.timedelta(days=365)}' AND DATE '{REFRESH_AS_OF}'))
     + (SELECT count(*) FROM attrition_monthly WHERE year_month >= '{(REFRESH_AS_OF - dt.timedelta(days=365)).isoformat()[:7]}'
         AND year_month <= '{REFRESH_AS_OF.isoformat()[:7]}')
     + 5 AS BIGINT) AS total_rows_cached
"""


def run_refresh_backfill(spark: SparkSession, tables_dir: str, first_day=BACKFILL_FIRST, last_day=BACKFILL_LAST,
                         ttl_hours: float = 24, store_dir: str | None = None) -> DataFrame:
    """Replay the daily refresh over a range of days; return the store it leaves."""
    store = ResultStore(spark, store_dir or join(new_run_dir(spark, "refresh_backfill"), "store"))
    return refresh.refresh_backfill(
        store, _t(spark, tables_dir, "headcount_daily"), _t(spark, tables_dir, "attrition_monthly"),
        _t(spark, tables_dir, "recruiting_funnel"), first_day, last_day, ttl_hours,
    )


PAGE_DEPARTMENTS = ["Engineering"]
PAGE_START = "2024-01-01"
PAGE_END = "2024-06-30"


def run_headcount_page(spark: SparkSession, tables_dir: str, departments=PAGE_DEPARTMENTS, levels=None,
                       employment_type=None, start_date=PAGE_START, end_date=PAGE_END,
                       out_dir: str | None = None) -> DataFrame:
    """Headcount page for one selection; side results are written beside the trend."""
    return pages.headcount_page(spark, _t(spark, tables_dir, "headcount_daily"), _out(spark, out_dir, "headcount_page"),
                                departments, levels, employment_type, start_date, end_date).rows


HEADCOUNT_PAGE_SQL = f"""
SELECT date, department, level, CAST(sum(headcount) AS BIGINT) AS headcount FROM headcount_daily
WHERE department IN ('Engineering') AND date BETWEEN DATE '{PAGE_START}' AND DATE '{PAGE_END}'
GROUP BY date, department, level
"""


def run_attrition_page(spark: SparkSession, tables_dir: str, department=None, role=EXPORT_ROLE,
                       out_dir: str | None = None) -> DataFrame:
    """Attrition page for a department and viewer role."""
    return pages.attrition_page(spark, _t(spark, tables_dir, "attrition_monthly"),
                                _t(spark, tables_dir, "column_policies"), _out(spark, out_dir, "attrition_page"),
                                department, role).rows


ATTRITION_PAGE_SQL = """
SELECT year_month, department, attrition_rate_pct, rolling_12m_attrition_rate_pct FROM attrition_monthly
"""


def run_recruiting_page(spark: SparkSession, tables_dir: str, department=None, out_dir: str | None = None) -> DataFrame:
    """Recruiting page for a department."""
    return pages.recruiting_page(spark, _t(spark, tables_dir, "recruiting_funnel"),
                                 _out(spark, out_dir, "recruiting_page"), department).rows


def run_attrition_page_export(spark: SparkSession, tables_dir: str, department=None, role=EXPORT_ROLE,
                              out_dir: str | None = None) -> DataFrame:
    """Export the attrition page's results as CSV without the columns hidden from a role."""
    return pages.attrition_page_export(spark, _t(spark, tables_dir, "attrition_monthly"),
                                       _t(spark, tables_dir, "column_policies"),
                                       _out(spark, out_dir, "attrition_page_export"), department, role)


def run_recruiting_page_export(spark: SparkSession, tables_dir: str, department=None,
                               out_dir: str | None = None) -> DataFrame:
    """Export the recruiting page's results as CSV."""
    return pages.recruiting_page_export(spark, _t(spark, tables_dir, "recruiting_funnel"),
                                        _out(spark, out_dir, "recruiting_page_export"), department)


def run_headcount_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offending raw headcount rows per kind of defect."""
    return headcount_quality_report(_t(spark, tables_dir, "headcount_daily"))


HEADCOUNT_QUALITY_REPORT_SQL = """
WITH d AS (SELECT date, department, team, level, employment_type, headcount, loaded_at, count(*) AS n
           FROM headcount_daily GROUP BY ALL),
v AS (SELECT *, count(*) OVER (PARTITION BY date, department, team, level, employment_type) AS versions FROM d)
SELECT * FROM (
  SELECT 'null_team' AS check_name, CAST(coalesce(sum(n) FILTER (WHERE team IS NULL), 0) AS BIGINT) AS offending FROM v
  UNION ALL SELECT 'null_level', CAST(coalesce(sum(n) FILTER (WHERE level IS NULL), 0) AS BIGINT) FROM v
  UNION ALL SELECT 'null_employment_type', CAST(coalesce(sum(n) FILTER (WHERE employment_type IS NULL), 0) AS BIGINT) FROM v
  UNION ALL SELECT 'null_headcount', CAST(coalesce(sum(n) FILTER (WHERE headcount IS NULL), 0) AS BIGINT) FROM v
  UNION ALL SELECT 'unknown_level', CAST(coalesce(sum(n) FILTER (WHERE level IS NOT NULL AND level NOT IN
      ('IC1','IC2','IC3','IC4','IC5','M1','M2','M3','M4')), 0) AS BIGINT) FROM v
  UNION ALL SELECT 'unknown_employment_type', CAST(coalesce(sum(n) FILTER (WHERE employment_type IS NOT NULL AND
      employment_type NOT IN ('full_time','part_time','contractor')), 0) AS BIGINT) FROM v
  UNION ALL SELECT 'exact_repeat', CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM v
  UNION ALL SELECT 'restated', CAST(count(*) FILTER (WHERE versions > 1) AS BIGINT) FROM v
  UNION ALL SELECT 'late', CAST(coalesce(sum(n) FILTER (WHERE loaded_at > CAST(date AS TIMESTAMP) AT TIME ZONE 'UTC'
      + INTERVAL 2 DAY), 0) AS BIGINT) FROM v
)
"""


def run_department_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Department spellings that differ only in case or white space across the three marts."""
    return department_name_variants(
        _t(spark, tables_dir, "headcount_daily"), _t(spark, tables_dir, "attrition_monthly"),
        _t(spark, tables_dir, "recruiting_funnel"),
    )



HEADCOUNT_INCREMENTAL_MERGE_SQL = HEADCOUNT_LOAD_SQL

RECRUITING_LOAD_SQL = f"""
WITH {CONFORMED_RECRUITING_CTE}
SELECT *, applied_count >= phone_screen_count AND phone_screen_count >= interview_count
          AND interview_count >= offer_count AND offer_count >= hired_count AS monotone
FROM rf_conformed
"""

RECRUITING_PAGE_SQL = """
WITH s AS (SELECT CAST(sum(applied_count) AS BIGINT) AS a1, CAST(sum(phone_screen_count) AS BIGINT) AS a2,
                  CAST(sum(interview_count) AS BIGINT) AS a3, CAST(sum(offer_count) AS BIGINT) AS a4,
                  CAST(sum(hired_count) AS BIGINT) AS a5 FROM recruiting_funnel),
g AS (SELECT *, greatest(coalesce(a1, -1), coalesce(a2, -1), coalesce(a3, -1), coalesce(a4, -1), coalesce(a5, -1)) AS m FROM s)
SELECT stage, count, CAST(CASE WHEN m <= 0 OR count IS NULL THEN NULL
                               ELSE ((2000 * count + m) // (2 * m)) / 10 END AS DECIMAL(38,1)) AS conversion_rate_pct
FROM g, LATERAL (VALUES ('applied', a1), ('phone_screen', a2), ('interview', a3), ('offer', a4), ('hired', a5)) t(stage, count)
"""

DEPARTMENT_NAME_VARIANTS_SQL = """
WITH s AS (
  SELECT department AS spelling, count(*) AS rows FROM (
    SELECT department FROM headcount_daily UNION ALL SELECT department FROM attrition_monthly
    UNION ALL SELECT department FROM recruiting_funnel) WHERE department IS NOT NULL GROUP BY department
),
n AS (SELECT *, lower(regexp_replace(regexp_replace(spelling, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS normal_form FROM s),
c AS (SELECT *, count(*) OVER (PARTITION BY normal_form) AS variants,
             first(spelling ORDER BY rows DESC, spelling ASC) OVER (PARTITION BY normal_form) AS canonical FROM n)
SELECT normal_form, spelling, rows, canonical FROM c WHERE variants >= 2
"""


REFRESH_BACKFILL_SQL = f"""
WITH days AS (SELECT CAST(d AS DATE) AS as_of
              FROM generate_series(DATE '{BACKFILL_FIRST}', DATE '{BACKFILL_LAST}', INTERVAL 1 DAY) t(d)),
v AS (SELECT as_of, CAST(as_of - INTERVAL 365 DAY AS DATE) AS s,
             left(sha256('{{"departments":[],"employment_type":null,"end_date":"' || strftime(as_of, '%Y-%m-%d')
                         || '","levels":[],"start_date":"' || strftime(as_of - INTERVAL 365 DAY, '%Y-%m-%d')
                         || '"}}'), 16) AS digest,
             (CAST(as_of AS TIMESTAMP) + INTERVAL 7 HOUR) AT TIME ZONE 'UTC' AS computed_at
      FROM days),
h AS (SELECT v.as_of, count(*) AS n FROM v JOIN (SELECT DISTINCT date, department, level FROM headcount_daily) x
        ON x.date BETWEEN v.s AND v.as_of GROUP BY v.as_of),
a AS (SELECT v.as_of, count(*) AS n FROM v JOIN attrition_monthly m
        ON m.year_month >= strftime(v.s, '%Y-%m') AND m.year_month <= strftime(v.as_of, '%Y-%m') GROUP BY v.as_of),
e AS (
  SELECT 'headcount_trend_' || digest AS cache_key, 'headcount_trend' AS report, v.as_of,
         CAST(coalesce(h.n, 0) AS BIGINT) AS row_count, computed_at FROM v LEFT JOIN h USING (as_of)
  UNION ALL
  SELECT 'attrition_trend_' || digest, 'attrition_trend', v.as_of, CAST(coalesce(a.n, 0) AS BIGINT), computed_at
  FROM v LEFT JOIN a USING (as_of)
  UNION ALL
  SELECT 'funnel_summary_' || digest, 'funnel_summary', as_of, CAST(5 AS BIGINT), computed_at FROM v
)
SELECT cache_key, report, as_of, row_count, computed_at, computed_at + INTERVAL 24 HOUR AS expires_at,
       computed_at + INTERVAL 24 HOUR > (CAST(DATE '{BACKFILL_LAST}' AS TIMESTAMP) + INTERVAL 7 HOUR) AT TIME ZONE 'UTC'
         AS live
FROM e
"""
