"""Jobs over saved views, the result store and the request log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from hr_metrics.operators import store as st
from hr_metrics.operators import usage as us
from hr_metrics.operators import views as vw
from hr_metrics.operators.freshness import view_result_freshness
from hr_metrics.operators.quality import saved_views_validate
from hr_metrics.plans.refresh import view_results_materialize
from hr_metrics.plans.result_store import ResultStore
from hr_metrics.plans.sql_helpers import pct_sql
from hr_metrics.plans.workspace import join, new_run_dir
from hr_metrics.sources.tables import read_table

VIEWS_AS_OF = "2024-12-31"
STORE_NOW = dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc)
MATERIALIZE_NOW = dt.datetime(2025, 1, 1, 7, tzinfo=dt.timezone.utc)


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def run_normalize_views(spark: SparkSession, tables_dir: str, as_of=VIEWS_AS_OF) -> DataFrame:
    """Every saved view's selection cleaned into query-ready filters."""
    return vw.normalize_views(_t(spark, tables_dir, "saved_views"), as_of)


NORMALIZE_VIEWS_SQL = f"""
SELECT view_id, page,
  list_filter(coalesce(departments, []::VARCHAR[]), lambda x: x IS NOT NULL AND x <> '' AND x <> 'All') AS departments,
  list_filter(coalesce(levels, []::VARCHAR[]), lambda x: x IS NOT NULL AND x <> '' AND x <> 'All') AS levels,
  CASE employment_type WHEN 'Full-time' THEN 'full_time' WHEN 'Part-time' THEN 'part_time'
       WHEN 'Contractor' THEN 'contractor' WHEN 'full_time' THEN 'full_time' WHEN 'part_time' THEN 'part_time'
       WHEN 'contractor' THEN 'contractor' END AS employment_type,
  CASE WHEN start_date IS NULL OR start_date = '' THEN strftime(DATE '{VIEWS_AS_OF}' - INTERVAL 365 DAY, '%Y-%m-%d')
       ELSE start_date END AS start_date,
  CASE WHEN end_date IS NULL OR end_date = '' THEN '{VIEWS_AS_OF}' ELSE end_date END AS end_date
FROM saved_views
"""


def run_view_cache_keys(spark: SparkSession, tables_dir: str, as_of=VIEWS_AS_OF) -> DataFrame:
    """Deterministic result key per saved view."""
    return vw.view_cache_keys(_t(spark, tables_dir, "saved_views"), as_of)


def run_apply_views_headcount(spark: SparkSession, tables_dir: str, as_of=VIEWS_AS_OF) -> DataFrame:
    """Headcount trend of every saved headcount view, by key."""
    return vw.apply_views_headcount(_t(spark, tables_dir, "saved_views"), _t(spark, tables_dir, "headcount_daily"), as_of)


def run_apply_views_attrition(spark: SparkSession, tables_dir: str, as_of=VIEWS_AS_OF) -> DataFrame:
    """Attrition trend of every saved attrition view, by key."""
    return vw.apply_views_attrition(
        _t(spark, tables_dir, "saved_views"), _t(spark, tables_dir, "attrition_monthly"), as_of
    )


def run_apply_views_funnel(spark: SparkSession, tables_dir: str, as_of=VIEWS_AS_OF) -> DataFrame:
    """Five-stage funnel of every saved recruiting view, by key."""
    return vw.apply_views_funnel(_t(spark, tables_dir, "saved_views"), _t(spark, tables_dir, "recruiting_funnel"), as_of)


def run_view_results_materialize(spark: SparkSession, tables_dir: str, as_of=VIEWS_AS_OF, now=MATERIALIZE_NOW,
                                 ttl_hours: float = 24, store_dir: str | None = None) -> DataFrame:
    """Store every saved view's report under its key; return refresh statistics."""
    store = ResultStore(spark, store_dir or join(new_run_dir(spark, "view_results"), "store"))
    return view_results_materialize(
        store,
        _t(spark, tables_dir, "saved_views"),
        _t(spark, tables_dir, "headcount_daily"),
        _t(spark, tables_dir, "attrition_monthly"),
        _t(spark, tables_dir, "recruiting_funnel"),
        dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of,
        now,
        ttl_hours,
    )


def run_records_json_pack(spark: SparkSession, tables_dir: str, as_of=VIEWS_AS_OF) -> DataFrame:
    """Each headcount view key's trend packed into one JSON array of records."""
    views = _t(spark, tables_dir, "saved_views")
    rows = vw.apply_views_headcount(views, _t(spark, tables_dir, "headcount_daily"), as_of)
    keys = vw.view_cache_keys(views, as_of).where("report = 'headcount_trend'")
    return st.records_json_pack(rows, keys)


def run_records_json_decode(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Stored headcount payloads unpacked into typed rows; unparseable payloads quarantined."""
    rows, bad = st.records_json_decode(_t(spark, tables_dir, "cache_puts"))
    bad.write.mode("errorifexists").parquet(quarantine_dir or join(new_run_dir(spark, "records_json_decode"), "quarantine"))
    return rows


def run_cache_upsert_state(spark: SparkSession, tables_dir: str, cutoff=None) -> DataFrame:
    """The current store folded from the write log."""
    return st.cache_upsert_state(_t(spark, tables_dir, "cache_puts"), cutoff)


CACHE_UPSERT_STATE_SQL = """
SELECT DISTINCT ON (cache_key) cache_key, data_json, row_count, computed_at, expires_at
FROM cache_puts ORDER BY cache_key, computed_at DESC
"""


def run_result_get(spark: SparkSession, tables_dir: str, now=STORE_NOW) -> DataFrame:
    """Live stored results at `now`."""
    return st.result_get(_t(spark, tables_dir, "cache_puts"), now)


_NOW_SQL = f"TIMESTAMPTZ '{STORE_NOW.isoformat()}'"

RESULT_GET_SQL = f"""
WITH n AS (SELECT DISTINCT ON (cache_key) * FROM cache_puts WHERE computed_at <= {_NOW_SQL}
           ORDER BY cache_key, computed_at DESC)
SELECT cache_key, data_json, row_count, computed_at, expires_at FROM n
WHERE expires_at IS NULL OR expires_at > {_NOW_SQL}
"""


def run_result_purge(spark: SparkSession, tables_dir: str, now=STORE_NOW, mode: str = "dead",
                     store_dir: str | None = None) -> DataFrame:
    """Rewrite the store without dropped writes and return the kept writes."""
    kept = st.result_purge(_t(spark, tables_dir, "cache_puts"), now, mode)
    path = store_dir or join(new_run_dir(spark, "result_purge"), "store")
    kept.write.mode("errorifexists").parquet(path)
    return spark.read.schema(kept.schema).parquet(path)


RESULT_PURGE_SQL = RESULT_GET_SQL + f"""
UNION ALL
SELECT DISTINCT cache_key, data_json, row_count, computed_at, expires_at FROM cache_puts WHERE computed_at > {_NOW_SQL}
"""


def run_read_through(spark: SparkSession, tables_dir: str, as_of=VIEWS_AS_OF) -> DataFrame:
    """Whether each page request could be served from the store."""
    keys = vw.view_cache_keys(_t(spark, tables_dir, "saved_views"), as_of)
    return st.read_through(_t(spark, tables_dir, "page_requests"), keys, _t(spark, tables_dir, "cache_puts"))


def run_cache_hit_rate(spark: SparkSession, tables_dir: str, as_of=VIEWS_AS_OF) -> DataFrame:
    """Share of keyed requests per day the store could have served."""
    return st.cache_hit_rate(run_read_through(spark, tables_dir, as_of))


def run_cache_payload_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload parse and record-count check of every stored write."""
    return st.cache_payload_check(_t(spark, tables_dir, "cache_puts"))


def run_saved_views_validate(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Validation of every saved view; invalid views are written to quarantine with reasons."""
    out = saved_views_validate(_t(spark, tables_dir, "saved_views"), _t(spark, tables_dir, "headcount_daily"))
    path = quarantine_dir or join(new_run_dir(spark, "saved_views_validate"), "quarantine")
    out.where("NOT valid").write.mode("errorifexists").parquet(path)
    return out


def run_view_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and distinct roles per saved view and day."""
    return us.view_usage(_t(spark, tables_dir, "page_requests"))


VIEW_USAGE_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM page_requests)
SELECT view_id, CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS requests,
       count(DISTINCT role) AS roles
FROM r WHERE view_id IS NOT NULL GROUP BY view_id, CAST(requested_at AT TIME ZONE 'UTC' AS DATE)
"""


def run_role_access_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per role and page, and whether the role sees masked columns."""
    return us.role_access_summary(_t(spark, tables_dir, "page_requests"), _t(spark, tables_dir, "column_policies"))


ROLE_ACCESS_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM page_requests)
SELECT role, page, count(*) AS requests,
       coalesce(role IN (SELECT role FROM column_policies WHERE action = 'mask'), false) AS masked
FROM r GROUP BY role, page
"""


def run_request_heavy_views(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The saved views with the most requests."""
    return us.request_heavy_views(_t(spark, tables_dir, "page_requests"), k)


# Normalized and keyed views as a SQL common table expression (DuckDB), for the same as_of.
KEYED_VIEWS_CTE = f"""
nv AS ({NORMALIZE_VIEWS_SQL}),
keyed AS (
  SELECT *, CASE WHEN report IS NOT NULL THEN report || '_' || left(sha256(to_json({{
      'departments': list_sort(list_distinct(departments)), 'employment_type': employment_type,
      'end_date': end_date, 'levels': list_sort(list_distinct(levels)), 'start_date': start_date}})::VARCHAR), 16)
    END AS cache_key
  FROM (SELECT *, CASE page WHEN 'headcount' THEN 'headcount_trend' WHEN 'attrition' THEN 'attrition_trend'
                            WHEN 'recruiting' THEN 'funnel_summary' END AS report FROM nv)
),
sel AS (
  SELECT DISTINCT report, cache_key, list_sort(list_distinct(departments)) AS departments,
         list_sort(list_distinct(levels)) AS levels, employment_type, start_date, end_date,
         CASE WHEN regexp_full_match(start_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) END AS s,
         CASE WHEN regexp_full_match(end_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN CAST(try_strptime(end_date, '%Y-%m-%d') AS DATE) END AS e
  FROM keyed WHERE cache_key IS NOT NULL
)"""

VIEW_CACHE_KEYS_SQL = f"WITH {KEYED_VIEWS_CTE} SELECT view_id, report, cache_key FROM keyed"

APPLY_VIEWS_HEADCOUNT_SQL = f"""
WITH {KEYED_VIEWS_CTE}
SELECT v.cache_key, h.date, h.department, h.level, CAST(sum(h.headcount) AS BIGINT) AS headcount
FROM sel v JOIN headcount_daily h
  ON (len(v.departments) = 0 OR list_contains(v.departments, h.department))
 AND (len(v.levels) = 0 OR list_contains(v.levels, h.level))
 AND (v.employment_type IS NULL OR h.employment_type = v.employment_type)
 AND h.date BETWEEN v.s AND v.e
WHERE v.report = 'headcount_trend'
GROUP BY v.cache_key, h.date, h.department, h.level
"""

APPLY_VIEWS_ATTRITION_SQL = f"""
WITH {KEYED_VIEWS_CTE}
SELECT v.cache_key, a.year_month, a.department, a.attrition_rate_pct, a.rolling_12m_attrition_rate_pct
FROM sel v JOIN attrition_monthly a
  ON (len(v.departments) = 0 OR list_contains(v.departments, a.department))
 AND a.year_month >= left(v.start_date, 7) AND a.year_month <= left(v.end_date, 7)
WHERE v.report = 'attrition_trend' AND v.s IS NOT NULL AND v.e IS NOT NULL
"""

APPLY_VIEWS_FUNNEL_SQL = f"""
WITH {KEYED_VIEWS_CTE},
k AS (SELECT * FROM sel WHERE report = 'funnel_summary'),
m AS (
  SELECT k.cache_key, sum(f.applied_count) AS a1, sum(f.phone_screen_count) AS a2, sum(f.interview_count) AS a3,
         sum(f.offer_count) AS a4, sum(f.hired_count) AS a5
  FROM k JOIN recruiting_funnel f
    ON (len(k.departments) = 0 OR list_contains(k.departments, f.department))
   AND f.year_month >= left(k.start_date, 7) AND f.year_month <= left(k.end_date, 7)
  WHERE k.s IS NOT NULL AND k.e IS NOT NULL
  GROUP BY k.cache_key
),
s AS (SELECT k.cache_key, CAST(a1 AS BIGINT) AS a1, CAST(a2 AS BIGINT) AS a2, CAST(a3 AS BIGINT) AS a3,
             CAST(a4 AS BIGINT) AS a4, CAST(a5 AS BIGINT) AS a5,
             greatest(coalesce(a1, -1), coalesce(a2, -1), coalesce(a3, -1), coalesce(a4, -1), coalesce(a5, -1)) AS g
      FROM k LEFT JOIN m ON k.cache_key = m.cache_key)
SELECT cache_key, stage, ordinal, count,
       {pct_sql("count", "CASE WHEN g < 0 THEN NULL ELSE g END")} AS conversion_rate_pct
FROM s, LATERAL (VALUES ('applied', 1, a1), ('phone_screen', 2, a2), ('interview', 3, a3), ('offer', 4, a4),
                        ('hired', 5, a5)) t(stage, ordinal, count)
"""

READ_THROUGH_SQL = f"""
WITH {KEYED_VIEWS_CTE},
r AS (SELECT DISTINCT ON (request_id) request_id, requested_at, view_id FROM page_requests),
rk AS (SELECT r.request_id, r.requested_at, k.cache_key FROM r LEFT JOIN keyed k ON r.view_id = k.view_id),
w AS (SELECT DISTINCT cache_key, computed_at, expires_at FROM cache_puts)
SELECT rk.request_id, rk.requested_at, rk.cache_key,
       CASE WHEN w.computed_at IS NOT NULL AND (w.expires_at IS NULL OR w.expires_at > rk.requested_at)
            THEN 'cache' ELSE 'compute' END AS served_from
FROM rk ASOF LEFT JOIN w ON rk.cache_key = w.cache_key AND rk.requested_at >= w.computed_at
"""

CACHE_HIT_RATE_SQL = f"""
WITH t AS ({READ_THROUGH_SQL})
SELECT CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS day, count(DISTINCT request_id) AS requests,
       count(DISTINCT request_id) FILTER (WHERE cache_key IS NOT NULL) AS keyed,
       count(DISTINCT request_id) FILTER (WHERE served_from = 'cache') AS hits,
       {pct_sql("count(DISTINCT request_id) FILTER (WHERE served_from = 'cache')",
                "count(DISTINCT request_id) FILTER (WHERE cache_key IS NOT NULL)")} AS hit_pct
FROM t GROUP BY CAST(requested_at AT TIME ZONE 'UTC' AS DATE)
"""

CACHE_PAYLOAD_CHECK_SQL = """
WITH d AS (SELECT DISTINCT * FROM cache_puts),
j AS (SELECT *, CASE WHEN json_valid(data_json) AND json_type(data_json) = 'ARRAY'
                     THEN CAST(json_array_length(data_json) AS BIGINT) END AS records FROM d)
SELECT cache_key, computed_at, row_count, records,
       CASE WHEN records IS NULL THEN 'invalid_json' WHEN row_count IS NULL THEN 'null_count'
            WHEN row_count <> records THEN 'count_mismatch' ELSE 'ok' END AS status
FROM j
"""

RECORDS_JSON_DECODE_SQL = """
WITH d AS (SELECT DISTINCT * FROM cache_puts WHERE starts_with(cache_key, 'headcount_')
           AND json_valid(data_json) AND json_type(data_json) = 'ARRAY'),
u AS (SELECT cache_key, computed_at,
             unnest(from_json(data_json, '[{"date":"VARCHAR","department":"VARCHAR","level":"VARCHAR","headcount":"BIGINT"}]')) AS r
      FROM d)
SELECT cache_key, computed_at, CAST(try_strptime(r.date, '%Y-%m-%d') AS DATE) AS date, r.department AS department,
       r.level AS level, r.headcount AS headcount
FROM u
"""

REQUEST_HEAVY_VIEWS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM page_requests WHERE view_id IS NOT NULL),
c AS (SELECT view_id, CAST(count(*) AS DOUBLE) AS requests_estimate FROM r GROUP BY view_id)
SELECT * FROM c ORDER BY requests_estimate DESC, view_id ASC LIMIT 20
"""

_VALID_DATE = "regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime({c}, '%Y-%m-%d') IS NOT NULL"

SAVED_VIEWS_VALIDATE_SQL = f"""
WITH known AS (SELECT DISTINCT department FROM headcount_daily WHERE department IS NOT NULL),
items AS (SELECT view_id, unnest(departments) AS d FROM saved_views),
unk AS (SELECT DISTINCT view_id FROM items
        WHERE d IS NOT NULL AND d <> '' AND d <> 'All' AND d NOT IN (SELECT department FROM known)),
r AS (
  SELECT v.view_id, list_sort(list_filter([
    CASE WHEN page IS NULL OR page NOT IN ('headcount', 'attrition', 'recruiting') THEN 'unknown_page' END,
    CASE WHEN start_date IS NOT NULL AND start_date <> '' AND NOT coalesce({_VALID_DATE.format(c="start_date")}, false)
         THEN 'bad_start_date' END,
    CASE WHEN end_date IS NOT NULL AND end_date <> '' AND NOT coalesce({_VALID_DATE.format(c="end_date")}, false)
         THEN 'bad_end_date' END,
    CASE WHEN coalesce({_VALID_DATE.format(c="start_date")}, false) AND coalesce({_VALID_DATE.format(c="end_date")}, false)
              AND try_strptime(start_date, '%Y-%m-%d') > try_strptime(end_date, '%Y-%m-%d') THEN 'reversed_range' END,
    CASE WHEN employment_type IS NOT NULL AND employment_type NOT IN
         ('All', 'Full-time', 'Part-time', 'Contractor', 'full_time', 'part_time', 'contractor')
         THEN 'unknown_employment_type' END,
    CASE WHEN len(list_filter(coalesce(levels, []::VARCHAR[]), lambda x: x IS NOT NULL AND x NOT IN
         ('', 'All', 'IC1', 'IC2', 'IC3', 'IC4', 'IC5', 'M1', 'M2', 'M3', 'M4'))) > 0 THEN 'unknown_level' END,
    CASE WHEN u.view_id IS NOT NULL THEN 'unknown_department' END], lambda x: x IS NOT NULL)) AS reasons
  FROM saved_views v LEFT JOIN unk u ON v.view_id = u.view_id
)
SELECT view_id, len(reasons) = 0 AS valid, reasons FROM r
"""

VIEW_RESULTS_MATERIALIZE_SQL = f"""
SELECT (SELECT count(DISTINCT cache_key) FROM ({VIEW_CACHE_KEYS_SQL})) AS keys_refreshed,
       (SELECT count(*) FROM ({APPLY_VIEWS_HEADCOUNT_SQL}))
       + (SELECT count(*) FROM ({APPLY_VIEWS_ATTRITION_SQL}))
       + (SELECT count(*) FROM ({APPLY_VIEWS_FUNNEL_SQL})) AS total_rows_cached
"""


def run_view_result_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age of the newest stored result of its view at each page request."""
    return view_result_freshness(*[read_table(spark, tables_dir, t) for t in ("page_requests", "saved_views", "view_refreshes")])


VIEW_RESULT_FRESHNESS_SQL = """
WITH r AS (SELECT DISTINCT request_id, view_id, requested_at FROM page_requests
           WHERE view_id IN (SELECT view_id FROM saved_views)),
s AS (SELECT DISTINCT refresh_id, view_id, stored_at, expires_at FROM view_refreshes WHERE stored_at IS NOT NULL),
j AS (SELECT r.*, stored_at, expires_at,
             row_number() OVER (PARTITION BY request_id ORDER BY stored_at DESC NULLS LAST, refresh_id DESC) AS place
      FROM r LEFT JOIN s ON s.view_id = r.view_id AND stored_at <= requested_at)
SELECT request_id, view_id, requested_at, stored_at AS last_refreshed,
       (epoch_us(requested_at) - epoch_us(stored_at)) // 1000000 AS age_seconds,
       stored_at IS NOT NULL AND (expires_at IS NULL OR expires_at > requested_at) AS live
FROM j WHERE place = 1
"""
