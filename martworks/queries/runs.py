"""Reports on the archive of JSON run logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martworks.reports import runs
from martworks.sources.raw import read_raw

_ENTRIES = """
logs AS (
    SELECT run_id, archived_at, json_extract(if(json_valid(body), body, '{}'), '$.results') AS results,
        json_type(results) IS NOT DISTINCT FROM 'ARRAY' AS is_readable
    FROM run_logs),
entries AS (
    SELECT *, entry ->> 'unique_id' AS unique_id, entry ->> 'status' AS status
    FROM (
        SELECT run_id, archived_at, unnest(list) AS entry, generate_subscripts(list, 1)::INT AS entry_no
        FROM (SELECT *, json_extract(results, '$[*]') AS list FROM logs WHERE is_readable)))
"""


def run_log_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the errors, invalid statuses and malformed logs in the archive."""
    return runs.run_failures(read_raw(spark, data_dir, "run_logs"))


RUN_LOG_FAILURES_SQL = f"""
WITH {_ENTRIES}
SELECT run_id, entry_no, unique_id, status, entry ->> 'message' AS message,
    CASE WHEN status IS NULL THEN 'missing_status' WHEN status = 'error' THEN 'error'
        ELSE 'unknown_status' END AS problem
FROM entries WHERE status IS NULL OR status NOT IN ('success', 'skipped', 'warn', 'pass', 'fail')
UNION ALL SELECT run_id, 0, NULL, NULL, NULL, 'unreadable_log' FROM logs WHERE NOT is_readable
"""


def run_log_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize execution time, errors and rows written for each table and check in the archive."""
    return runs.run_timings(read_raw(spark, data_dir, "run_logs"))


RUN_LOG_TIMINGS_SQL = f"""
WITH {_ENTRIES}
SELECT unique_id, count(*) AS entries, count(*) FILTER (status = 'error') AS errors,
    count(*) FILTER (status = 'fail') AS fails, count(*) FILTER (status = 'skipped') AS skips,
    sum(took) AS total_seconds, median(took) AS median_seconds, max(took) AS max_seconds,
    coalesce(sum((entry ->> '$.adapter_response.rows_affected')::BIGINT), 0)::BIGINT AS rows_affected,
    max(archived_at) AS last_seen_at
FROM (SELECT *, (entry ->> 'execution_time')::DOUBLE AS took FROM entries)
WHERE unique_id IS NOT NULL GROUP BY unique_id
"""


def run_log_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaks of consecutive failures for each table or check, with their recovery times."""
    return runs.failure_streaks(read_raw(spark, data_dir, "run_logs"))


RUN_LOG_FAILURE_STREAKS_SQL = f"""
WITH {_ENTRIES},
outcomes AS (
    SELECT unique_id, archived_at, status IN ('error', 'fail') AS is_bad,
        count(*) FILTER (NOT is_bad) OVER (
            PARTITION BY unique_id ORDER BY archived_at, run_id, entry_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS good_before
    FROM entries WHERE unique_id IS NOT NULL AND status IN ('error', 'fail', 'success', 'pass', 'warn'))
SELECT unique_id, row_number() OVER (PARTITION BY unique_id ORDER BY good_before) AS streak_no,
    count(*) FILTER (is_bad) AS bad_entries, min(archived_at) FILTER (is_bad) AS started_at,
    max(archived_at) FILTER (is_bad) AS last_bad_at, max(archived_at) FILTER (NOT is_bad) AS recovered_at
FROM outcomes GROUP BY unique_id, good_before HAVING bool_or(is_bad)
"""
