"""Track the history of a current-state table by comparing successive snapshots."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    first,
    inline,
    lit,
    nullif,
    raise_error,
    struct,
    when,
)

from martworks.functions.columns import Names, all_of, as_name_list, all_not_null
from martworks.functions.text import change_hash
from martworks.functions.times import literal


def apply_check_snapshot(
    history: DataFrame | None,
    snapshot: DataFrame,
    key: Names,
    check_cols: Sequence[str],
    run_at: datetime,
    close_missing: bool = False,
    check_keys: bool = True,
) -> DataFrame:
    """Merge ``snapshot`` into the SCD2 history as of ``run_at``. ``history`` is None on the first run.

    A new key opens a version. If a key's ``check_cols`` differ from its open version (null-safe comparison),
    that version is closed and a new one is opened. A key missing from the snapshot keeps its open version unless
    ``close_missing`` is set. Open versions have a null ``valid_to``. The job fails on a null or duplicate key
    in ``snapshot``, or a change that is not later than the version it closes. Disable ``check_keys`` only for
    rows that were just deduplicated.
    """
    key, run_ts = as_name_list(key), literal(run_at)
    staged_df = (_assert_unique_keys(snapshot, key) if check_keys else snapshot).select(
        *snapshot.columns,
        change_hash([*key, run_ts]).alias("scd_id"),
        run_ts.alias("valid_from"),
        lit(None).cast("timestamp_ntz").alias("valid_to"),
    )
    if history is None:
        return staged_df

    history = history.select(*staged_df.columns)
    is_open = col("valid_to").isNull()
    old, new = col("old"), col("new")
    closed_at = when(old["valid_from"] < run_ts, run_ts).otherwise(
        raise_error("A snapshot run must be later than the versions it closes.")
    )
    closed_version = old.withField("valid_to", closed_at)
    versions = (
        when(old.isNull(), array(new))
        .when(new.isNull(), array(closed_version if close_missing else old))
        .when(
            all_of(old[name].eqNullSafe(new[name]) for name in check_cols), array(old)
        )
        .otherwise(array(closed_version, new))
    )
    merged_df = _full_outer_join_states(history.where(is_open), staged_df, key).select(
        inline(versions)
    )
    return history.where(~is_open).unionByName(merged_df)


def diff_snapshots(
    before: DataFrame, after: DataFrame, key: Names, check_cols: Sequence[str]
) -> DataFrame:
    """Return the inserts, updates and deletes between two snapshots. Keys must be unique on both sides.

    Rows contain the new values, or the old values for a delete. ``changed_columns`` is set only for updates.
    """
    key = as_name_list(key)
    old, new = col("old"), col("new")
    changed_names = [
        when(~old[name].eqNullSafe(new[name]), lit(name)) for name in check_cols
    ]
    changed_cols = when(
        all_not_null(old, new), nullif(concat_ws(",", *changed_names), lit(""))
    )
    change_kind = (
        when(old.isNull(), "insert")
        .when(new.isNull(), "delete")
        .when(changed_cols.isNotNull(), "update")
    )
    joined_df = _full_outer_join_states(
        before.select(*key, *check_cols), after.select(*key, *check_cols), key
    )
    return joined_df.select(
        *key,
        change_kind.alias("change_kind"),
        *[coalesce(new, old)[name].alias(name) for name in check_cols],
        changed_cols.alias("changed_columns"),
    ).where(all_not_null("change_kind"))


def _full_outer_join_states(
    old_df: DataFrame, new_df: DataFrame, key: list[str]
) -> DataFrame:
    def pack_as_struct(df: DataFrame, name: str) -> DataFrame:
        return df.select(*key, struct(*df.columns).alias(name))

    return pack_as_struct(old_df, "old").join(
        pack_as_struct(new_df, "new"), key, "full"
    )


def _assert_unique_keys(df: DataFrame, key: list[str]) -> DataFrame:
    """Validate that keys are unique and non-null. The check runs lazily in the consuming job to avoid an extra scan."""
    value_cols: list[Column] = [
        first(name).alias(name) for name in df.columns if name not in key
    ]
    grouped_df = df.groupBy(*key).agg(count("*").alias("_rows"), *value_cols)
    is_valid = when(all_not_null(*key) & (col("_rows") == 1), True)
    return grouped_df.where(
        is_valid.otherwise(raise_error("A snapshot's key must be unique and not null."))
    )
