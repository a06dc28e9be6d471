"""As-of (point-in-time) join against a change log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from martworks.functions.columns import ColumnOrName, Names, as_name_list, all_not_null
from martworks.functions.times import to_naive_timestamp
from martworks.operators.sequences import build_sliced_window, last_non_null


def as_of_join(
    df: DataFrame,
    change_log: DataFrame,
    join_key: Names,
    *,
    time: str,
    log_time: str,
    values: Sequence[ColumnOrName],
    tie_breakers: Sequence[ColumnOrName] = (),
    into: str = "state",
) -> DataFrame:
    """Add a struct column ``into`` with the ``values`` of the latest matching log entry at or before each row's time.

    Timestamp ties resolve to the greatest entry by ``tie_breakers``, then by ``values``; nulls sort lowest.
    The struct is null if no entry matches, or if the row's join key or timestamp is null.

    Both inputs are unioned into one timeline and the log values are forward-filled. Each row is
    shuffled once, whereas a range join would pair every row of a hot key with all of its log entries.
    """
    join_key = as_name_list(join_key)
    log_entries = change_log.where(all_not_null(*join_key, log_time)).select(
        *join_key,
        to_naive_timestamp(log_time).alias("_time"),
        struct(lit(0), *tie_breakers).alias("_tie"),
        struct(*values).alias("_entry"),
    )
    timeline = df.withColumn("_time", to_naive_timestamp(time)).unionByName(
        log_entries, allowMissingColumns=True
    )
    is_left_row = col("_entry").isNull()
    window = build_sliced_window(
        timeline, join_key, ["_time", is_left_row, "_tie", "_entry"]
    )
    return (
        window.annotate(**{into: last_non_null("_entry")})
        .to_frame()
        .where(is_left_row)
        .select(*df.columns, into)
    )
