"""The SCD Type 2 profile dimension, updated from a stream of change-log rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from martworks.plans.history import merge_profile_changes, get_profile_versions_table
from martworks.streaming.runner import maintain
from martworks.warehouse import RevisedTable, Warehouse


def update_profile_versions(
    warehouse: Warehouse, changes: DataFrame, name: str = "live_profile_versions"
) -> RevisedTable:
    """Merge each batch of raw change-log rows into the dimension table. Rows may arrive out of order.

    The change log is stored in a table rather than in per-customer streaming state, where a customer's entire
    history would have to fit in a single state value.
    """
    table = get_profile_versions_table(warehouse, name)
    maintain(
        table.view,
        changes,
        lambda batch_df, _: merge_profile_changes(warehouse, batch_df, name),
    )
    return table
