"""Attrition report jobs over the marts in a folder; reference SQL beside each exact report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hr_metrics.operators import attrition as at
from hr_metrics.operators.masking import mask_restricted
from hr_metrics.plans.sql_helpers import CONFORMED_ATTRITION_CTE, CONFORMED_HEADCOUNT_CTE, mean6_sql, pct_sql
from hr_metrics.sources.tables import read_headcount_source, read_table

TREND_START = "2020-01-15"
TREND_END = "2024-06"
MATRIX_YEAR = 2023
RESTRICTED_ROLE = "analyst_reader"


def _attrition(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "attrition_monthly")


def run_attrition_trend(spark: SparkSession, tables_dir: str, department=None, start_month=TREND_START,
                        end_month=TREND_END) -> DataFrame:
    """Stored monthly and rolling rates for a department and month range."""
    return at.attrition_trend(_attrition(spark, tables_dir), department, start_month, end_month)


ATTRITION_TREND_SQL = """
SELECT year_month, department, attrition_rate_pct, rolling_12m_attrition_rate_pct
FROM attrition_monthly WHERE year_month >= '2020-01' AND year_month <= '2024-06'
"""


def run_attrition_by_department(spark: SparkSession, tables_dir: str, year_month=None) -> DataFrame:
    """Terminations per department over all history or one month."""
    return at.attrition_by_department(_attrition(spark, tables_dir), year_month)


ATTRITION_BY_DEPARTMENT_SQL = """
SELECT department, CAST(sum(voluntary_terminations) AS BIGINT) AS voluntary_terminations,
       CAST(sum(involuntary_terminations) AS BIGINT) AS involuntary_terminations,
       CAST(sum(total_terminations) AS BIGINT) AS total_terminations
FROM attrition_monthly GROUP BY department
"""


def run_top_attrition_departments(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Top n departments by mean stored rolling rate."""
    return at.top_attrition_departments(_attrition(spark, tables_dir), n)


TOP_ATTRITION_DEPARTMENTS_SQL = f"""
SELECT department, {mean6_sql("rolling_12m_attrition_rate_pct")} AS rolling_12m_attrition_rate_pct
FROM attrition_monthly GROUP BY department
ORDER BY rolling_12m_attrition_rate_pct DESC NULLS LAST, department ASC NULLS LAST LIMIT 5
"""


def run_current_attrition(spark: SparkSession, tables_dir: str, department=None) -> DataFrame:
    """Each department's rates at its latest stored month."""
    return at.current_attrition(_attrition(spark, tables_dir), department)


CURRENT_ATTRITION_SQL = """
SELECT department, arg_max(year_month, (year_month, loaded_at)) AS year_month,
       arg_max(attrition_rate_pct, (year_month, loaded_at)) AS attrition_rate_pct,
       arg_max(rolling_12m_attrition_rate_pct, (year_month, loaded_at)) AS rolling_12m_attrition_rate_pct
FROM attrition_monthly GROUP BY department
"""


def run_attrition_density(spark: SparkSession, tables_dir: str, width: int = 5, source: str = "monthly") -> DataFrame:
    """Rows per department and bin of total terminations."""
    return at.attrition_density(_attrition(spark, tables_dir), width, source)


ATTRITION_DENSITY_SQL = """
SELECT department, CAST(floor(total_terminations / 5) * 5 AS BIGINT) AS bin_start, count(*) AS cells
FROM attrition_monthly GROUP BY department, CAST(floor(total_terminations / 5) * 5 AS BIGINT)
"""


def run_attrition_yoy(spark: SparkSession, tables_dir: str, department=None) -> DataFrame:
    """Point change of both stored rates against the same month a year earlier."""
    return at.attrition_yoy(_attrition(spark, tables_dir), department)


ATTRITION_YOY_SQL = """
WITH v AS (
  SELECT department, year_month,
         arg_max(attrition_rate_pct, loaded_at) AS r, arg_max(rolling_12m_attrition_rate_pct, loaded_at) AS rr
  FROM attrition_monthly WHERE regexp_full_match(year_month, '[0-9]{4}-(0[1-9]|1[0-2])')
  GROUP BY department, year_month
), k AS (
  SELECT *, printf('%04d-%s', CAST(substr(year_month, 1, 4) AS INTEGER) - 1, substr(year_month, 6, 2)) AS prior_month
  FROM v
)
SELECT k.department, k.year_month, k.prior_month,
       CAST(k.r - p.r AS DECIMAL(38,6)) AS rate_change_pp, CAST(k.rr - p.rr AS DECIMAL(38,6)) AS rolling_change_pp
FROM k LEFT JOIN v p ON p.department = k.department AND p.year_month = k.prior_month
"""


def run_attrition_trend_indicator(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Top n departments by mean rolling rate with the direction of their latest change."""
    return at.attrition_trend_indicator(_attrition(spark, tables_dir), n)


ATTRITION_TREND_INDICATOR_SQL = f"""
WITH top AS (
  SELECT department, {mean6_sql("rolling_12m_attrition_rate_pct")} AS rolling_12m_attrition_rate_pct
  FROM attrition_monthly GROUP BY department
  ORDER BY rolling_12m_attrition_rate_pct DESC NULLS LAST, department ASC NULLS LAST LIMIT 5
), m AS (
  SELECT department, year_month, arg_max(rolling_12m_attrition_rate_pct, loaded_at) AS rate
  FROM attrition_monthly WHERE rolling_12m_attrition_rate_pct IS NOT NULL GROUP BY department, year_month
), r AS (
  SELECT *, row_number() OVER (PARTITION BY department ORDER BY year_month DESC) AS rn FROM m
), d AS (
  SELECT department, max(rate) FILTER (WHERE rn = 1) AS latest, max(rate) FILTER (WHERE rn = 2) AS prev, count(*) AS c
  FROM r WHERE rn <= 2 GROUP BY department
)
SELECT top.department, top.rolling_12m_attrition_rate_pct,
       CASE WHEN d.c IS NULL OR d.c < 2 THEN NULL WHEN latest > prev THEN 'up' WHEN latest < prev THEN 'down' ELSE 'flat' END
         AS direction
FROM top LEFT JOIN d ON top.department IS NOT DISTINCT FROM d.department
"""


def run_attrition_matrix(spark: SparkSession, tables_dir: str, year: int = MATRIX_YEAR) -> DataFrame:
    """Department-by-month grid of mean stored monthly rates for one year."""
    return at.attrition_matrix(_attrition(spark, tables_dir), year)


ATTRITION_MATRIX_SQL = (
    "SELECT department, "
    + ", ".join(
        f"{mean6_sql(f'CASE WHEN year_month = {chr(39)}{MATRIX_YEAR}-{m:02d}{chr(39)} THEN attrition_rate_pct END')} AS m{m:02d}"
        for m in range(1, 13)
    )
    + f" FROM attrition_monthly WHERE year_month IN ("
    + ", ".join(f"'{MATRIX_YEAR}-{m:02d}'" for m in range(1, 13))
    + ") GROUP BY department"
)


def run_attrition_by_tenure(spark: SparkSession, tables_dir: str, department=None, start_month=None,
                            end_month=None) -> DataFrame:
    """Terminations per department and tenure band."""
    return at.attrition_by_tenure(read_table(spark, tables_dir, "attrition_tenure"), department, start_month, end_month)


ATTRITION_BY_TENURE_SQL = """
SELECT department, tenure_band, CAST(sum(voluntary_terminations) AS BIGINT) AS voluntary_terminations,
       CAST(sum(involuntary_terminations) AS BIGINT) AS involuntary_terminations,
       CAST(sum(total_terminations) AS BIGINT) AS total_terminations
FROM attrition_tenure GROUP BY department, tenure_band
"""


def run_attrition_rates(spark: SparkSession, tables_dir: str, months: int = 12,
                        mart_dir: str | None = None) -> DataFrame:
    """Monthly and rolling rates recomputed from conformed counts and average daily headcount."""
    rows, conformed = read_headcount_source(spark, tables_dir, mart_dir)
    out = at.attrition_rates(_attrition(spark, tables_dir), rows, months, conformed=conformed)
    return out.drop("stored_rate")


def run_attrition_rate_audit(spark: SparkSession, tables_dir: str, threshold: float = 0.5,
                             mart_dir: str | None = None) -> DataFrame:
    """Stored monthly rates against recomputed ones, flagging large differences."""
    rows, conformed = read_headcount_source(spark, tables_dir, mart_dir)
    return at.attrition_rate_audit(_attrition(spark, tables_dir), rows, threshold, conformed=conformed)


def run_attrition_hotspots(spark: SparkSession, tables_dir: str, threshold: float = 2.0) -> DataFrame:
    """Department-months far above the department's usual monthly rate."""
    return at.attrition_hotspots(_attrition(spark, tables_dir), threshold)


ATTRITION_HOTSPOTS_SQL = f"""
WITH {CONFORMED_ATTRITION_CTE},
r AS (SELECT department, year_month, CAST(attrition_rate_pct AS DOUBLE) AS rate FROM at_conformed
      WHERE attrition_rate_pct IS NOT NULL),
s AS (SELECT *, avg(rate) OVER (PARTITION BY department) AS mean,
             stddev_pop(rate) OVER (PARTITION BY department) AS sd FROM r)
SELECT department, year_month, rate, mean, sd, CASE WHEN sd <> 0 THEN (rate - mean) / sd END AS z,
       coalesce(CASE WHEN sd <> 0 THEN (rate - mean) / sd END > 2, false) AS hotspot
FROM s
"""


def run_mask_restricted(spark: SparkSession, tables_dir: str, role=RESTRICTED_ROLE, year_month=None) -> DataFrame:
    """Per-department termination counts with the role's restricted columns hidden."""
    by_dept = at.attrition_by_department(_attrition(spark, tables_dir), year_month)
    return mask_restricted(by_dept, read_table(spark, tables_dir, "column_policies"), role)


MASK_RESTRICTED_SQL = """
WITH p AS (SELECT list(column_name) AS cols FROM column_policies
           WHERE role = 'analyst_reader' AND table_name = 'attrition_monthly' AND action = 'mask'),
g AS (SELECT department, CAST(sum(voluntary_terminations) AS BIGINT) AS v,
             CAST(sum(involuntary_terminations) AS BIGINT) AS i, CAST(sum(total_terminations) AS BIGINT) AS t
      FROM attrition_monthly GROUP BY department)
SELECT department,
       CASE WHEN list_contains(p.cols, 'voluntary_terminations') THEN NULL ELSE v END AS voluntary_terminations,
       CASE WHEN list_contains(p.cols, 'involuntary_terminations') THEN NULL ELSE i END AS involuntary_terminations,
       CASE WHEN list_contains(p.cols, 'total_terminations') THEN NULL ELSE t END AS total_terminations,
       coalesce(len(list_filter(p.cols, lambda x: x IN ('voluntary_terminations', 'involuntary_terminations',
                'total_terminations'))) > 0, false) AS restricted
FROM g, p
"""


# Least common multiple of 1..31, so mean daily bases of different months add up as integers.
_DAYS_LCM = 72201776446800

_RATES_BODY = f"""
{CONFORMED_HEADCOUNT_CTE}, {CONFORMED_ATTRITION_CTE},
daily AS (SELECT department, date, sum(headcount) AS t FROM hc_conformed GROUP BY department, date),
b AS (SELECT department, strftime(date, '%Y-%m') AS year_month, CAST(sum(t) AS HUGEINT) AS s,
             CAST(count(*) AS HUGEINT) AS n FROM daily GROUP BY department, strftime(date, '%Y-%m')),
j AS (SELECT a.department, a.year_month, a.total_terminations AS tt, a.attrition_rate_pct AS stored, b.s, b.n,
             CAST(substr(a.year_month, 1, 4) AS INTEGER) * 12 + CAST(substr(a.year_month, 6, 2) AS INTEGER) - 1 AS m,
             CASE WHEN b.n > 0 THEN b.s * ({_DAYS_LCM} // b.n) END AS scaled
      FROM at_conformed a LEFT JOIN b ON a.department = b.department AND a.year_month = b.year_month),
r AS (SELECT *, sum(CASE WHEN scaled IS NOT NULL THEN tt END) OVER w AS st, count(scaled) OVER w AS c,
             sum(scaled) OVER w AS ss
      FROM j WINDOW w AS (PARTITION BY department ORDER BY m RANGE BETWEEN 11 PRECEDING AND CURRENT ROW)),
rates AS (
  SELECT department, year_month, tt AS total_terminations,
         {pct_sql("s", "n", 6, 1)} AS base_headcount,
         CAST({pct_sql("tt * n", "s", 2)} AS DECIMAL(38,2)) AS attrition_rate_pct,
         CAST(CASE WHEN c > 0 THEN {pct_sql(f"st * c * {_DAYS_LCM}", "ss", 2)} END AS DECIMAL(38,2))
           AS rolling_12m_attrition_rate_pct,
         stored
  FROM r
)"""

ATTRITION_RATES_SQL = f"""
WITH {_RATES_BODY}
SELECT department, year_month, total_terminations, base_headcount, attrition_rate_pct, rolling_12m_attrition_rate_pct
FROM rates
"""

ATTRITION_RATE_AUDIT_SQL = f"""
WITH {_RATES_BODY}
SELECT department, year_month, stored, attrition_rate_pct AS recomputed,
       CAST(stored - attrition_rate_pct AS DECIMAL(38,6)) AS diff,
       coalesce(abs(stored - attrition_rate_pct) > 0.5, false) AS flagged
FROM rates
"""


def run_attrition_tenure_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each tenure band in terminations per department and year."""
    return at.attrition_tenure_mix(read_table(spark, tables_dir, "attrition_tenure"))


ATTRITION_TENURE_MIX_SQL = f"""
WITH b AS (
  SELECT department, substr(year_month, 1, 4) AS year, tenure_band, CAST(sum(total_terminations) AS BIGINT) AS terminations
  FROM attrition_tenure WHERE regexp_full_match(year_month, '[0-9]{{4}}-(0[1-9]|1[0-2])')
  GROUP BY department, substr(year_month, 1, 4), tenure_band
)
SELECT department, year, tenure_band, terminations,
       {pct_sql("terminations", "sum(terminations) OVER (PARTITION BY department, year)")} AS share_pct
FROM b
"""
