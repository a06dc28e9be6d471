"""Build type 2 slowly changing dimensions (SCD2) with validity intervals from a change log."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, struct, when

from martworks.functions.columns import Names, as_name_list
from martworks.functions.text import NULL_TOKEN, change_hash
from martworks.functions.times import END_OF_TIME, literal, to_naive_timestamp
from martworks.operators.sequences import (
    SlicedWindow,
    lead,
    build_sliced_window,
    position,
    lag,
)


@dataclass(frozen=True)
class Scd2Spec:
    """Configuration for reading a change log and naming the four SCD2 metadata columns.

    Rows within a key are ordered by ``time`` (nulls last), then ``tie_breakers``, then change hash, so
    the result is deterministic regardless of input order.
    """

    key: Names
    tracked: Sequence[str]
    time: str
    tie_breakers: Sequence[str] = ()
    change_hash: str = "change_hash"
    valid_from: str = "valid_from"
    valid_to: str = "valid_to"
    is_current: str = "is_current"
    null_token: str = NULL_TOKEN


def build_scd2(
    change_log: DataFrame,
    spec: Scd2Spec,
    *,
    close_on: str = "next_change",
    open_end: datetime | None = END_OF_TIME,
    keep_helpers: bool = False,
) -> DataFrame:
    """Build an SCD2 dimension with a version for each key's first log row and every subsequent change.

    Intervals are half-open, and the current version ends at ``open_end``. With ``close_on='next_change'``
    a version is valid until the next one, so there are no gaps. ``'next_row'`` closes it at the next log row
    even if that row is unchanged, which leaves gaps and keys without a current version; use it to
    reproduce tables that were built that way. ``keep_helpers`` also returns the ``previous_<hash>`` and
    ``next_<valid_from>`` columns.
    """
    prev_hash_col = f"previous_{spec.change_hash}"
    next_start_col = f"next_{spec.valid_from}"
    lag_step = {prev_hash_col: lag(spec.change_hash)}
    lead_step = {"_next": lead(struct(to_naive_timestamp(spec.time).alias("time")))}
    is_change = _is_distinct_from(spec.change_hash, prev_hash_col)
    if close_on == "next_change":
        versions = (
            _order_change_log(change_log, spec)
            .annotate(**lag_step)
            .where(is_change)
            .annotate(**lead_step)
        )
    elif close_on == "next_row":
        versions = (
            _order_change_log(change_log, spec)
            .annotate(**lag_step, **lead_step)
            .where(is_change)
        )
    else:
        raise ValueError(f"close_on is 'next_change' or 'next_row', not {close_on!r}.")
    return versions.to_frame().select(
        *change_log.columns,
        spec.change_hash,
        *(
            [prev_hash_col, col("_next.time").alias(next_start_col)]
            if keep_helpers
            else []
        ),
        to_naive_timestamp(spec.time).alias(spec.valid_from),
        coalesce("_next.time", literal(open_end)).alias(spec.valid_to),
        col("_next").isNull().alias(spec.is_current),
    )


def annotate_change_log(change_log: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Add each log row's number, hash, previous hash, next timestamp and whether it starts a new version."""
    steps = {
        "log_no": position(),
        "previous_hash": lag(spec.change_hash),
        f"next_{spec.time}": lead(spec.time),
    }
    annotated_df = _order_change_log(change_log, spec).annotate(**steps).to_frame()
    return annotated_df.withColumn(
        "is_change", _is_distinct_from(spec.change_hash, "previous_hash")
    )


def audit_versions(dimension: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Count versions, gaps, overlaps and current versions per key of any SCD2 table, and find each key's first gap."""
    end = coalesce(spec.valid_to, literal(END_OF_TIME))
    next_start = col("_next_start")
    window = build_sliced_window(dimension, spec.key, [spec.valid_from, end])
    annotated_df = window.annotate(_next_start=lead(spec.valid_from)).to_frame()
    return annotated_df.groupBy(*as_name_list(spec.key)).agg(
        count("*").alias("versions"),
        count_if(end < next_start).alias("gaps"),
        count_if(end > next_start).alias("overlaps"),
        F.min(when(end < next_start, end)).alias("first_gap_at"),
        count_if(spec.is_current).alias("current_versions"),
    )


def number_versions(dimension: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Add ``row_no``, a global row number ordered by key, start time, tie-breakers and hash."""
    order_by = [
        *as_name_list(spec.key),
        spec.valid_from,
        *spec.tie_breakers,
        spec.change_hash,
    ]
    return (
        build_sliced_window(dimension, [], order_by)
        .annotate(row_no=position())
        .to_frame()
    )


def _order_change_log(change_log: DataFrame, spec: Scd2Spec) -> SlicedWindow:
    hashed_df = change_log.withColumn(
        spec.change_hash, change_hash(spec.tracked, spec.null_token)
    )
    order_by = [isnull(spec.time), spec.time, *spec.tie_breakers, spec.change_hash]
    return build_sliced_window(hashed_df, spec.key, order_by)


def _is_distinct_from(left_col: str, right_col: str) -> Column:
    return ~col(left_col).eqNullSafe(col(right_col))
