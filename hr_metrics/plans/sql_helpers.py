"""Snippets for writing reference SQL (DuckDB dialect) that states a report's result exactly.

DuckDB divides integers into doubles, so exact half-up ratios are written with integer division
on non-negative magnitudes and the sign applied afterwards.
"""

from __future__ import annotations


def pct_sql(num: str, den: str, scale: int = 1, factor: int = 100) -> str:
    """factor x num / den half away from zero to `scale` decimals; NULL when den is 0 or NULL."""
    m = 2 * factor * 10**scale
    return (
        f"CAST(CASE WHEN ({den}) IS NULL OR ({den}) = 0 OR ({num}) IS NULL THEN NULL ELSE "
        f"sign(({num})::HUGEINT) * sign(({den})::HUGEINT) * "
        f"(({m} * abs(({num})::HUGEINT) + abs(({den})::HUGEINT)) // (2 * abs(({den})::HUGEINT))) / {10**scale} "
        f"END AS DECIMAL(38,{scale}))"
    )


def mean6_sql(x: str) -> str:
    """Mean of a non-negative decimal(38,6) column, half-up to 6 decimals, as DECIMAL(38,6)."""
    m = f"sum(CAST(({x}) * 1000000 AS HUGEINT))"
    c = f"count({x})"
    return f"CAST(((2 * {m} + {c}) // nullif(2 * {c}, 0)) / 1000000 AS DECIMAL(38,6))"


# Conformed marts as SQL common table expressions: valid rows, one survivor per grain.
CONFORMED_HEADCOUNT_CTE = """
hc_valid AS (
  SELECT * FROM headcount_daily
  WHERE headcount IS NOT NULL AND headcount >= 0
    AND level IN ('IC1','IC2','IC3','IC4','IC5','M1','M2','M3','M4')
    AND employment_type IN ('full_time','part_time','contractor')
),
hc_conformed AS (
  SELECT date, department, team, level, employment_type, headcount, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY date, department, team, level, employment_type
                                 ORDER BY loaded_at DESC, headcount DESC) AS rn
    FROM hc_valid) WHERE rn = 1
)"""

CONFORMED_ATTRITION_CTE = """
at_conformed AS (
  SELECT year_month, department, voluntary_terminations, involuntary_terminations, total_terminations,
         attrition_rate_pct, rolling_12m_attrition_rate_pct, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY year_month, department
                                 ORDER BY loaded_at DESC, total_terminations DESC) AS rn
    FROM attrition_monthly
    WHERE regexp_full_match(year_month, '[0-9]{4}-(0[1-9]|1[0-2])')
      AND voluntary_terminations >= 0 AND involuntary_terminations >= 0 AND total_terminations >= 0
      AND total_terminations = voluntary_terminations + involuntary_terminations) WHERE rn = 1
)"""

CONFORMED_RECRUITING_CTE = """
rf_conformed AS (
  SELECT DISTINCT year_month, department, regexp_replace(job_title, '^\\s+|\\s+$', '', 'g') AS job_title,
         requisition_id, applied_count, phone_screen_count, interview_count, offer_count, hired_count,
         application_to_hire_days_avg, offer_acceptance_rate_pct
  FROM recruiting_funnel
  WHERE regexp_full_match(year_month, '[0-9]{4}-(0[1-9]|1[0-2])') AND job_title IS NOT NULL
    AND applied_count >= 0 AND phone_screen_count >= 0 AND interview_count >= 0
    AND offer_count >= 0 AND hired_count >= 0
)"""
