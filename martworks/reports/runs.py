"""Failure and execution time reports over archived run logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from martworks.functions.columns import all_not_null, zero_fill
from martworks.operators.ranking import cumulative_counts, median
from martworks.operators.sequences import build_sliced_window, lag, running_sum
from martworks.session import materialize
from martworks.sources.run_logs import parse_log_entries

# Valid result statuses.
SUCCESS_STATUSES = ("success", "pass", "warn")
FAILURE_STATUSES = ("error", "fail")
KNOWN_STATUSES = (*SUCCESS_STATUSES, *FAILURE_STATUSES, "skipped")


def run_failures(logs: DataFrame) -> DataFrame:
    """Return unreadable logs and results whose status is ``error``, missing or unknown."""
    status = col("status")
    failure_type = (
        when(col("entry_no") == 0, "unreadable_log")
        .when(status.isNull(), "missing_status")
        .when(status == "error", "error")
        .when(~status.isin(*KNOWN_STATUSES), "unknown_status")
    )
    entries = parse_log_entries(logs).select(
        "run_id",
        "entry_no",
        "unique_id",
        status,
        "message",
        failure_type.alias("problem"),
    )
    return entries.where(all_not_null("problem"))


def run_timings(logs: DataFrame) -> DataFrame:
    """Summarize each table or check: run and failure counts, total, median and max duration, and rows affected."""
    status_by_alias = {"errors": "error", "fails": "fail", "skips": "skipped"}
    duration_counts = cumulative_counts(
        parse_log_entries(logs).where(all_not_null("unique_id")),
        "unique_id",
        "execution_time",
        count("*").alias("entries"),
        *[
            count_if(col("status") == status).alias(name)
            for name, status in status_by_alias.items()
        ],
        F.sum("adapter_response.rows_affected").alias("rows_affected"),
        F.max("archived_at").alias("last_seen_at"),
    )
    return duration_counts.groupBy("unique_id").agg(
        *[F.sum(name).alias(name) for name in ("entries", *status_by_alias)],
        F.sum(col("execution_time") * col("value_rows")).alias("total_seconds"),
        median("execution_time").alias("median_seconds"),
        F.max("execution_time").alias("max_seconds"),
        zero_fill(F.sum("rows_affected")).alias("rows_affected"),
        F.max("last_seen_at").alias("last_seen_at"),
    )


def failure_streaks(logs: DataFrame) -> DataFrame:
    """Return each streak of consecutive failures per table or check, with the time of the success that ended it.

    Skipped and invalid results neither extend nor end a streak.
    """
    outcomes = (
        parse_log_entries(logs)
        .where(
            all_not_null("unique_id")
            & col("status").isin(*SUCCESS_STATUSES, *FAILURE_STATUSES)
        )
        .select(
            "unique_id",
            "archived_at",
            "run_id",
            "entry_no",
            col("status").isin(*FAILURE_STATUSES).alias("is_bad"),
        )
    )
    is_failure = col("is_bad")
    previous_failed = col("was_bad").eqNullSafe(True)
    streaks = (
        build_sliced_window(
            materialize(outcomes), "unique_id", ["archived_at", "run_id", "entry_no"]
        )
        .annotate(was_bad=lag("is_bad"))
        .where(is_failure | previous_failed)
        .annotate(streak_no=running_sum((is_failure & ~previous_failed).cast("int")))
    )
    failed_at = when(is_failure, col("archived_at"))
    return (
        streaks.to_frame()
        .groupBy("unique_id", "streak_no")
        .agg(
            count_if(is_failure).alias("bad_entries"),
            F.min(failed_at).alias("started_at"),
            F.max(failed_at).alias("last_bad_at"),
            F.max(when(~is_failure, col("archived_at"))).alias("recovered_at"),
        )
    )
