"""Order tables updated incrementally from a stream of raw orders."""

from __future__ import annotations

from pyspark.sql import DataFrame

from martworks.functions.columns import all_not_null
from martworks.functions.times import day_of
from martworks.models.marts import fct_orders
from martworks.models.orders import get_latest_orders, filter_valid_orders
from martworks.models.staging import stg_orders
from martworks.operators.keys import collect_key_stats, prune_lookup
from martworks.plans.facts import get_order_partitioning
from martworks.session import cached
from martworks.streaming.runner import maintain
from martworks.warehouse import RevisedTable, Table
from martworks.warehouse.layers import MARTS, STAGING, Warehouse
from martworks.warehouse.writes import append_new_rows

# Stored with the fact columns so that an existing row can be ranked against an incoming record.
DELIVERY_COLUMNS = ("product_id", "amount_cents", "loaded_at")


def upsert_arriving_orders(
    warehouse: Warehouse,
    orders: DataFrame,
    customers: DataFrame,
    name: str = "fct_orders_latest",
) -> RevisedTable:
    """Upsert the latest valid record of each order into a fact table, regardless of the order's age.

    ``customers`` is the static staged table. An incoming record replaces an existing row only if it ranks higher,
    so neither a replayed batch nor an out-of-order file can revert an order. A batch writes only the orders it
    contains. Filter the table by ``ordered_on`` to skip the files of other days.
    """
    table = RevisedTable(warehouse, name, MARTS, "order_id")

    def build_facts(latest_df: DataFrame) -> DataFrame:
        lookup_df = prune_lookup(customers, latest_df, "customer_id")
        facts = fct_orders(
            stg_orders(latest_df, keep=["amount_cents", "loaded_at"]),
            lookup_df,
            keep=DELIVERY_COLUMNS,
        )
        return facts.withColumn("ordered_on", day_of("ordered_at"))

    def upsert_latest(df: DataFrame) -> None:
        with cached(get_latest_orders(df)) as latest_df:
            table.revise(build_facts(latest_df), rebalance=False)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        if not table.exists():
            upsert_latest(batch_df)
            return
        # Without caching, each use of the micro-batch would rescan all columns of its files, even for just the IDs.
        with cached(filter_valid_orders(batch_df)) as incoming_df:
            existing_df = table.read(collect_key_stats(incoming_df, "order_id"))
            upsert_latest(
                existing_df.select(*batch_df.columns).unionByName(incoming_df)
            )

    maintain(table.view, orders, process_batch)
    return table


def append_distinct_orders(
    warehouse: Warehouse, orders: DataFrame, name: str = "distinct_orders"
) -> Table:
    """Append deduplicated order records with a non-null ``order_id``, no matter how late a duplicate arrives.

    Spark's streaming deduplication would keep a second copy of every record in state indefinitely. Instead,
    each batch is deduplicated against the target table, reading only the months that the batch has records in.
    """
    table = warehouse.table(name, STAGING, get_order_partitioning(warehouse))
    records = orders.where(all_not_null("order_id")).drop("loaded_at")
    return maintain(
        table, records, lambda batch_df, _: append_new_rows(table, batch_df, "order_id")
    )
