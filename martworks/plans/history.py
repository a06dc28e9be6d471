"""Maintain customer history: per-run snapshots and an SCD Type 2 dimension that handles late-arriving changes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from martworks.functions.columns import Names
from martworks.functions.times import literal
from martworks.models.profiles import PROFILE_COLUMNS, PROFILE_LOG, deduplicate_profiles
from martworks.models.staging import (
    stg_customer_profile_history,
    stg_customer_snapshot_source,
)
from martworks.operators.scd2 import build_scd2
from martworks.operators.snapshots import apply_check_snapshot
from martworks.session import cached, dir_exists, make_dir, materialize
from martworks.warehouse import RevisedTable, Table, by_day
from martworks.warehouse.layers import MARTS, SNAPSHOTS, STAGING, STATE, Warehouse
from martworks.warehouse.writes import (
    append_new_rows,
    union_distinct_with_new_flag,
    collect_batch_key_stats,
)

# Open versions have no close date, so they are stored in their own partition.
CLOSE_DATE_PARTITIONING = by_day("valid_to", "closed_on", rebalance=False)
# Timestamp of the empty run that creates the table when there are no extracts yet.
MIN_EXTRACT_TIME = datetime(1970, 1, 1)
# Above this many extracts, materializing one partition per extract is cheaper than a full scan in every run.
MAX_RESCANS = 4


@dataclass(frozen=True)
class Snapshot:
    """The history of a current-state table, stored as ``snapshots.<name>``. See ``apply_check_snapshot`` for the rules."""

    name: str
    key: Names
    checked: Sequence[str]
    close_missing: bool = False
    check_keys: bool = True

    def table(self, warehouse: Warehouse) -> Table:
        return warehouse.table(self.name, SNAPSHOTS, CLOSE_DATE_PARTITIONING)

    def run(self, warehouse: Warehouse, current: DataFrame, run_at: datetime) -> Table:
        """Record the table's state at ``run_at``. Repeating a run is a no-op; any other out-of-order run is rejected.

        Only open versions and those closed on the run date are read and rewritten. Older history is never
        accessed, regardless of its size.
        """
        table = self.table(warehouse)
        affected_partitions = [None, run_at.date().isoformat()]
        last_run = datetime.fromisoformat(stamp) if (stamp := table.stamp()) else None

        def get_marker_path(run_time: datetime) -> str:
            return f"{table.home}/_runs/{run_time:%Y%m%dT%H%M%S.%f}"

        if last_run and run_at <= last_run:
            if run_at < last_run and not dir_exists(
                warehouse.spark, get_marker_path(run_at)
            ):
                raise ValueError(
                    f"{table.name} has reached {last_run} and never took in the extract of {run_at}."
                )
            return table
        with warehouse.run_log.step("snapshot", self.name):
            if last_run:
                make_dir(warehouse.spark, get_marker_path(last_run))
            history = table.read(affected_partitions) if table.exists() else None
            options = (self.close_missing, self.check_keys)
            updated = apply_check_snapshot(
                history, current, self.key, self.checked, run_at, *options
            )
            table.replace_partitions(
                updated, affected_partitions, stamp=run_at.isoformat()
            )
        return table


# A change to the update timestamp alone creates no new version. Callers deduplicate each extract by customer first.
PROFILE_SNAPSHOT = Snapshot(
    "customer_profile_snapshot", "customer_id", PROFILE_COLUMNS, check_keys=False
)


def snapshot_profiles(warehouse: Warehouse, run_at: datetime) -> Table:
    """Run the profile snapshot against the published staging view of current profiles."""
    current = deduplicate_profiles(
        warehouse.read(stg_customer_snapshot_source.name, STAGING)
    )
    return PROFILE_SNAPSHOT.run(warehouse, current, run_at)


def snapshot_extracts(
    warehouse: Warehouse, raw_extracts: DataFrame, snapshot: Snapshot = PROFILE_SNAPSHOT
) -> Table:
    """Run a profile snapshot once per extract, oldest first, using the extraction time as the run time."""
    run_times = raw_extracts.select("extracted_at").distinct().collect()
    if len(run_times) > MAX_RESCANS:
        raw_extracts = materialize(
            raw_extracts.hint("rebalance", "extracted_at"), partition_by="extracted_at"
        )
    table = snapshot.table(warehouse)
    for run_at in sorted(row.extracted_at for row in run_times) or [
        MIN_EXTRACT_TIME
    ] * (not table.exists()):
        extract = raw_extracts.where(col("extracted_at") == literal(run_at)).drop(
            "extracted_at"
        )
        table = snapshot.run(
            warehouse,
            deduplicate_profiles(stg_customer_snapshot_source(extract)),
            run_at,
        )
    return table


def get_profile_versions_table(warehouse: Warehouse, name: str) -> RevisedTable:
    return RevisedTable(
        warehouse, name, MARTS, ["customer_id", "valid_from", "change_hash"]
    )


def merge_profile_changes(
    warehouse: Warehouse, delivery: DataFrame, name: str = "customer_profile_versions"
) -> RevisedTable:
    """Merge new raw change log rows, including late-arriving ones, into a stored SCD Type 2 dimension.

    A late row can split a closed version or turn a previously collapsed duplicate into a version, so the log is also
    stored, in ``state.<name>_log``. Only customers in the batch are rebuilt from it, and only their
    changed versions are written. The result equals a full rebuild, even if batches arrive out of order or
    are replayed.
    """
    dimension = get_profile_versions_table(warehouse, name)
    log_table = warehouse.table(f"{name}_log", STATE, warehouse.by_key("customer_id"))
    changes = stg_customer_profile_history(delivery)
    if not dimension.exists():
        append_new_rows(log_table, changes, "customer_id")
        dimension.replace(
            _build_profile_versions(log_table.read(log_table.partitions()))
        )
        return dimension

    with cached(changes):
        batch_keys = collect_batch_key_stats(log_table, changes, "customer_id")
        with cached(
            union_distinct_with_new_flag(
                batch_keys.matching(log_table.read(batch_keys.partitions)), changes
            )
        ) as merged_log:
            dimension.rebuild(
                batch_keys, _build_profile_versions(merged_log.drop("is_new"))
            )
            log_table.append(merged_log.where("is_new"), batch_keys.partitions)
    return dimension


def _build_profile_versions(change_log: DataFrame) -> DataFrame:
    return build_scd2(change_log, PROFILE_LOG, open_end=None)
