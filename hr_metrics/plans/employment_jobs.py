"""Jobs over the log of personnel events. The reference SQL looks at every person on every day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hr_metrics.operators import employment as em
from hr_metrics.operators.conformance import split_events
from hr_metrics.plans.sql_helpers import pct_sql
from hr_metrics.plans.workspace import join, new_run_dir
from hr_metrics.sources.tables import read_table

FIRST_MONTH, LAST_MONTH = "2019-01", "2024-12"
FIRST_DATE, LAST_DATE = "2019-01-01", "2024-12-31"
RETENTION_MONTHS = 12


def _valid_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_events(read_table(spark, tables_dir, "employment_events"))[0]


def run_headcount_mart_build(spark: SparkSession, tables_dir: str, first_date=FIRST_DATE, last_date=LAST_DATE,
                             out_dir: str | None = None) -> DataFrame:
    """Daily headcount mart built from personnel events; events of unknown type are quarantined."""
    out = out_dir or new_run_dir(spark, "headcount_mart_build")
    valid, unknown = split_events(read_table(spark, tables_dir, "employment_events"))
    unknown.write.parquet(join(out, "quarantine"))
    mart = em.headcount_by_day(valid, first_date, last_date)
    mart.write.parquet(join(out, "mart"))
    return spark.read.schema(mart.schema).parquet(join(out, "mart"))


def run_attrition_mart_build(spark: SparkSession, tables_dir: str, first_month=FIRST_MONTH, last_month=LAST_MONTH,
                             out_dir: str | None = None) -> DataFrame:
    """Monthly attrition mart, counts and rates, built from personnel events."""
    out = out_dir or new_run_dir(spark, "attrition_mart_build")
    mart = em.attrition_by_month(_valid_events(spark, tables_dir), first_month, last_month)
    mart.write.parquet(join(out, "mart"))
    return spark.read.schema(mart.schema).parquet(join(out, "mart"))


def run_attrition_tenure_mart_build(spark: SparkSession, tables_dir: str, first_month=FIRST_MONTH, last_month=LAST_MONTH,
                                    out_dir: str | None = None) -> DataFrame:
    """Monthly attrition mart by department and tenure band, built from personnel events."""
    out = out_dir or new_run_dir(spark, "attrition_tenure_mart_build")
    mart = em.attrition_by_month(_valid_events(spark, tables_dir), first_month, last_month, by_tenure=True)
    mart.write.parquet(join(out, "mart"))
    return spark.read.schema(mart.schema).parquet(join(out, "mart"))


def run_attrition_mix_adjusted(spark: SparkSession, tables_dir: str, first_date=FIRST_DATE, last_date=LAST_DATE) -> DataFrame:
    """Departments that lose more people than their levels, employment types and tenure explain."""
    return em.attrition_mix_adjusted(_valid_events(spark, tables_dir), first_date, last_date)


def run_headcount_movements(spark: SparkSession, tables_dir: str, first_month=FIRST_MONTH,
                            last_month=LAST_MONTH) -> DataFrame:
    """Hires, moves and exits that explain each department's monthly headcount change."""
    return em.headcount_movements(_valid_events(spark, tables_dir), first_month, last_month)


def run_new_hire_retention(spark: SparkSession, tables_dir: str, months: int = RETENTION_MONTHS,
                           last_date=LAST_DATE) -> DataFrame:
    """Share of each department's monthly hires still employed `months` months later."""
    return em.new_hire_retention(_valid_events(spark, tables_dir), months, last_date)


def employed_sql(first_day: str) -> str:
    """Common table expressions: every person employed on every date from `first_day` on."""
    return f"""
ev AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY recorded_at DESC) AS version
                      FROM employment_events)
       WHERE version = 1 AND event_type IN ('hire', 'change', 'termination')),
span AS (SELECT *, lead(effective_date) OVER (PARTITION BY employee_id ORDER BY effective_date, event_id) AS until FROM ev),
days AS (SELECT CAST(d AS DATE) AS date FROM generate_series({first_day}, DATE '{LAST_DATE}', INTERVAL 1 DAY) t(d)),
standing AS (SELECT days.date, span.* FROM days JOIN span
             ON days.date >= effective_date AND (until IS NULL OR days.date < until)),
employed AS (SELECT * FROM standing WHERE event_type <> 'termination')"""


# Every employed day with its tenure band, counted from the first day of an unbroken run of them.
BANDED_SQL = """
banded AS (
  SELECT *, CASE WHEN date < start + INTERVAL 1 YEAR THEN '<1y' WHEN date < start + INTERVAL 3 YEAR THEN '1-3y'
                 WHEN date < start + INTERVAL 5 YEAR THEN '3-5y' ELSE '5y+' END AS tenure_band
  FROM (SELECT *, min(date) OVER (PARTITION BY employee_id, run) AS start
        FROM (SELECT *, date - CAST(row_number() OVER (PARTITION BY employee_id ORDER BY date) AS INTEGER) AS run
              FROM employed)))"""


HEADCOUNT_MART_BUILD_SQL = f"""
WITH {employed_sql(f"DATE '{FIRST_DATE}'")}
SELECT date, department, level, employment_type, count(*) AS headcount FROM employed GROUP BY ALL
"""

HEADCOUNT_MOVEMENTS_SQL = f"""
WITH {employed_sql(f"DATE '{FIRST_DATE}' - 1")},
pairs AS (SELECT coalesce(a.date, b.date + 1) AS date, a.date IS NOT NULL AS here, b.date IS NOT NULL AS was,
                 a.department AS now, b.department AS before
          FROM employed a FULL JOIN employed b ON a.employee_id = b.employee_id AND a.date = b.date + 1),
happened AS (
  SELECT date, now AS department, 0 AS opening, 1 AS hires, 0 AS moves_in, 0 AS moves_out, 0 AS exits, 0 AS closing
  FROM pairs WHERE NOT was
  UNION ALL SELECT date, now, 0, 0, 1, 0, 0, 0 FROM pairs WHERE here AND was AND now IS DISTINCT FROM before
  UNION ALL SELECT date, before, 0, 0, 0, 1, 0, 0 FROM pairs WHERE here AND was AND now IS DISTINCT FROM before
  UNION ALL SELECT date, before, 0, 0, 0, 0, 1, 0 FROM pairs WHERE NOT here
  UNION ALL SELECT date, before, 1, 0, 0, 0, 0, 0 FROM pairs WHERE was AND day(date) = 1
  UNION ALL SELECT date, now, 0, 0, 0, 0, 0, 1 FROM pairs WHERE here AND date = last_day(date))
SELECT strftime(date, '%Y-%m') AS year_month, department, CAST(sum(opening) AS BIGINT) AS opening,
       CAST(sum(hires) AS BIGINT) AS hires, CAST(sum(moves_in) AS BIGINT) AS moves_in,
       CAST(sum(moves_out) AS BIGINT) AS moves_out, CAST(sum(exits) AS BIGINT) AS exits,
       CAST(sum(closing) AS BIGINT) AS closing
FROM happened WHERE date BETWEEN DATE '{FIRST_DATE}' AND DATE '{LAST_DATE}' GROUP BY ALL
"""

def attrition_months_sql(people: str, employed: str, by: list[str]) -> str:
    """Monthly counts and rates per group; `people` defines the table `employed` of employed days."""

    def keys(table: str) -> str:
        return ", ".join(f"{table}.{c}" for c in by)

    def same(a: str, b: str) -> str:
        return " AND ".join(f"{a}.{c} IS NOT DISTINCT FROM {b}.{c}" for c in by)

    either = ", ".join(f"coalesce(s.{c}, g.{c}) AS {c}" for c in by)
    return f"""
WITH {people},
stock AS (SELECT last_day(date) AS month, {keys(employed)}, count(*) AS person_days FROM {employed}
          WHERE date >= DATE '{FIRST_DATE}' GROUP BY ALL),
gone AS (SELECT last_day(s.date) AS month, {keys('b')}, count(*) AS total,
                count(*) FILTER (s.termination_type = 'voluntary') AS voluntary,
                count(*) FILTER (s.termination_type = 'involuntary') AS involuntary
         FROM standing s JOIN {employed} b ON b.employee_id = s.employee_id AND b.date + 1 = s.date
         WHERE s.event_type = 'termination' AND s.date >= DATE '{FIRST_DATE}' GROUP BY ALL),
m AS (SELECT coalesce(s.month, g.month) AS month, {either},
             coalesce(person_days, 0) AS person_days, coalesce(total, 0) AS total,
             coalesce(voluntary, 0) AS voluntary, coalesce(involuntary, 0) AS involuntary,
             coalesce(person_days, 0) * ({em.DAY_PARTS} // day(coalesce(s.month, g.month))) AS parts
      FROM stock s FULL JOIN gone g ON s.month = g.month AND {same('s', 'g')}),
y AS (SELECT a.month, {keys('a')}, sum(b.total) AS total_12m, sum(b.parts) AS parts_12m, count(*) AS months
      FROM m a JOIN m b ON {same('a', 'b')}
       AND datediff('month', b.month, a.month) BETWEEN 0 AND 11 GROUP BY ALL)
SELECT strftime(m.month, '%Y-%m') AS year_month, {keys('m')}, voluntary AS voluntary_terminations,
       involuntary AS involuntary_terminations, total AS total_terminations,
       CAST({pct_sql("total * day(m.month)", "person_days", 2)} AS DECIMAL(38,6)) AS attrition_rate_pct,
       CAST({pct_sql(f"total_12m * months * {em.DAY_PARTS}", "parts_12m", 2)} AS DECIMAL(38,6)) AS rolling_12m_attrition_rate_pct
FROM m JOIN y ON m.month = y.month AND {same('m', 'y')}
"""


ATTRITION_MART_BUILD_SQL = attrition_months_sql(employed_sql(f"DATE '{FIRST_DATE}' - 1"), "employed", ["department"])

ALL_BANDED_SQL = employed_sql("(SELECT min(effective_date) FROM employment_events)") + "," + BANDED_SQL

ATTRITION_TENURE_MART_BUILD_SQL = attrition_months_sql(ALL_BANDED_SQL, "banded", ["department", "tenure_band"])

ATTRITION_MIX_ADJUSTED_SQL = f"""
WITH {ALL_BANDED_SQL},
people AS (SELECT a.department, a.level, a.employment_type, a.tenure_band, b.date IS NULL AS gone
           FROM banded a LEFT JOIN employed b ON a.employee_id = b.employee_id AND b.date = a.date + 1
           WHERE a.date BETWEEN DATE '{FIRST_DATE}' - 1 AND DATE '{LAST_DATE}' - 1),
rated AS (SELECT *, avg(CAST(gone AS INTEGER)) OVER (PARTITION BY level, employment_type, tenure_band) AS rate FROM people)
SELECT department, count(*) AS person_days, count(*) FILTER (gone) AS exits, sum(rate) AS expected_exits,
       count(*) FILTER (gone) / nullif(sum(rate), 0) AS ratio
FROM rated GROUP BY department
"""

NEW_HIRE_RETENTION_SQL = f"""
WITH {employed_sql("(SELECT min(effective_date) FROM employment_events)")},
starts AS (SELECT a.employee_id, a.department, a.date, CAST(a.date + INTERVAL {RETENTION_MONTHS} MONTH AS DATE) AS due
           FROM employed a ANTI JOIN employed b ON a.employee_id = b.employee_id AND a.date = b.date + 1),
stays AS (SELECT s.employee_id, s.department, s.date, count(*) = s.due - s.date + 1 AS retained
          FROM starts s JOIN employed e ON e.employee_id = s.employee_id AND e.date BETWEEN s.date AND s.due
          WHERE s.due <= DATE '{LAST_DATE}' GROUP BY s.employee_id, s.department, s.date, s.due),
g AS (SELECT department, strftime(date, '%Y-%m') AS hire_month, count(*) AS hires, count(*) FILTER (retained) AS retained
      FROM stays GROUP BY ALL)
SELECT *, {pct_sql("retained", "hires", 1)} AS retained_pct FROM g
"""
