"""Incrementally maintain the order fact tables, which are partitioned by order time."""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Callable, Iterable
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, greatest, isnull, lit, struct, when

from martworks.functions.columns import all_of
from martworks.functions.money import sum_dollars
from martworks.functions.times import day_of, month_of
from martworks.models.marts import fct_orders
from martworks.models.staging import StagingModel, stg_orders
from martworks.operators.incremental import filter_after_high_water_mark, diff_rows
from martworks.operators.keys import distinct_keys, prune_lookup
from martworks.operators.skew import lookup_join
from martworks.session import cached, is_broadcastable, materialize
from martworks.warehouse import Partitioning, Table
from martworks.warehouse.layers import AUDIT, MARTS, STAGING, STATE, Warehouse
from martworks.warehouse.writes import upsert

INCREMENTAL_MART = "fct_orders_incremental"
# Date columns that allow partition pruning on orders, mapped to the functions that derive them from the order time.
ORDER_PERIODS = {"ordered_on": day_of, "order_day": day_of, "order_month": month_of}


def get_order_partitioning(warehouse: Warehouse) -> Partitioning:
    """Return the partitioning shared by all order tables."""
    return warehouse.by_time("ordered_at", "order")


def get_fact_table(warehouse: Warehouse, name: str) -> Table:
    return warehouse.table(name, MARTS, get_order_partitioning(warehouse))


def publish_dated_orders(warehouse: Warehouse, model: StagingModel) -> None:
    """If the raw orders have a date partition column, publish a variant of their staging view that includes it."""
    raw_table = warehouse.table(model.source)
    for period in _get_period_functions(raw_table.read()):
        dated_model = replace(model, columns=(*model.columns, period))
        warehouse.publish_view(
            f"{model.name}_by_{period}", STATE, dated_model.sql(raw_table.name, [])
        )


def read_staged_orders(warehouse: Warehouse) -> DataFrame:
    """Read ``stg_orders``, preferring the variant with a date column to allow partition pruning."""
    for period in _get_period_functions(warehouse.read(stg_orders.source)):
        if (
            dated_view := warehouse.table(f"{stg_orders.name}_by_{period}", STATE)
        ).exists():
            return dated_view.read()
    return warehouse.read(stg_orders.name, STAGING)


def _get_period_functions(orders: DataFrame) -> dict[str, Callable[[Column], Column]]:
    return {
        name: period_fn
        for name, period_fn in ORDER_PERIODS.items()
        if name in orders.columns
    }


def load_new_facts(
    warehouse: Warehouse,
    orders: DataFrame,
    customers: DataFrame,
    *,
    name: str = INCREMENTAL_MART,
    look_back: timedelta | None = None,
    full_refresh: bool = False,
    run_id: str | None = None,
) -> Table:
    """Run an incremental load: upsert the staged orders after the table's high-water mark by order ID.

    All orders are loaded if the table is missing or empty, or on a ``full_refresh``. Otherwise late-arriving rows
    and rows exactly at the mark are missed unless ``look_back`` covers them. The run is skipped if the table is
    already stamped with ``run_id``. A look-back requires a ``run_id``: otherwise a rerun would start from the
    advanced mark and replace orders with only a subset of their rows.

    The orders are scanned once. If they have an ``ORDER_PERIODS`` column, old partitions are pruned.
    """
    if look_back is not None and not run_id:
        raise ValueError(
            "A run with a look-back needs a run_id, by which a repeat of it is recognised."
        )
    table = get_fact_table(warehouse, name)
    if run_id and table.stamp() == run_id:
        return table
    partitions = table.partitions() if table.exists() and not full_refresh else set()
    if not partitions:
        table.replace(fct_orders(orders, customers), run_id)
        return table
    latest_partition = table.read([max(partitions - {None}, default=None)])
    increment = filter_after_high_water_mark(
        orders, latest_partition, "ordered_at", look_back, _get_period_functions(orders)
    )
    with cached(increment) as new_orders:
        pruned_customers = prune_lookup(customers, new_orders, "customer_id")
        upsert(
            table,
            fct_orders(new_orders, pruned_customers),
            "order_id",
            source=new_orders,
            stamp=run_id,
        )
    return table


def compute_monthly_drift(
    facts: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compare stored facts with a full rebuild and return the drift for each month that needs a backfill."""
    surplus = col("surplus")
    return (
        diff_rows(facts, fct_orders(orders, customers), like=orders)
        .groupBy(month_of("ordered_at").alias("order_month"))
        .agg(
            F.sum(greatest(-surplus, lit(0))).alias("missing_rows"),
            F.sum(greatest(surplus, lit(0))).alias("surplus_rows"),
            sum_dollars(surplus * col("amount_dollars")).alias("drift_dollars"),
        )
    )


def backfill_months(
    table: Table, orders: DataFrame, customers: DataFrame, months: Iterable[date]
) -> None:
    """Rebuild the given months of a fact table from the staged orders. Other months are not rewritten."""
    month_starts = sorted({month.replace(day=1) for month in months})
    if not month_starts:
        return
    # Predicate pushdown needs a range filter on the time column itself, not a condition on its month.
    lower_bound = lit(month_starts[0])
    upper_bound = add_months(lit(month_starts[-1]), 1)
    time_columns = ["ordered_at", *_get_period_functions(orders)]
    in_range = orders.where(
        all_of(
            (col(name) >= lower_bound) & (col(name) < upper_bound)
            for name in time_columns
        )
    )
    backfill_orders = in_range.where(
        all_of(month_of(name).isin(month_starts) for name in time_columns)
    )
    # Daily and monthly partitions are both identified by their first day.
    days = [
        start + timedelta(offset)
        for start in month_starts
        for offset in range(monthrange(start.year, start.month)[1])
    ]
    table.replace_partitions(
        fct_orders(backfill_orders, customers), [day.isoformat() for day in days]
    )


def with_current_names(customers: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return customer IDs and names from both inputs, preferring the name in ``profiles`` as ``repair_names`` does."""
    current_names = profiles.select("customer_id", struct("full_name").alias("present"))
    joined = lookup_join(
        customers.select("customer_id", "full_name"), current_names, "customer_id"
    )
    unmatched = profiles.join(
        distinct_keys(customers, "customer_id"), "customer_id", "left_anti"
    )
    return joined.select("customer_id", _current_name_expr()).unionByName(
        unmatched.select("customer_id", "full_name")
    )


def _current_name_expr() -> Column:
    return (
        when(isnull("present"), col("full_name"))
        .otherwise(col("present.full_name"))
        .alias("full_name")
    )


def repair_names(warehouse: Warehouse, name: str, profiles: DataFrame) -> DataFrame:
    """Update a fact table with current customer names; ``profiles`` must have one row per customer.

    Customers missing from ``profiles`` keep their existing name. The changed rows are appended to
    ``audit.<name>_renames`` and returned. Renamed customers are identified first, from the distinct stored
    names. They are usually few enough to broadcast, so the affected partitions can be rewritten without a shuffle.
    """
    partitioning = get_order_partitioning(warehouse)
    facts = get_fact_table(warehouse, name).read()
    current_names = profiles.select("customer_id", struct("full_name").alias("present"))
    new_name = _current_name_expr()
    is_stale = ~new_name.eqNullSafe(col("full_name"))

    name_pairs = (
        facts.select("customer_id", "full_name")
        .distinct()
        .join(current_names, "customer_id")
    )
    renamed_customers = materialize(
        name_pairs.where(is_stale).select(*current_names.columns).distinct()
    )
    stale_facts = lookup_join(facts, renamed_customers, "customer_id", "inner").where(
        is_stale
    )
    name_columns = col("full_name").alias("old_name"), new_name.alias("new_name")
    renames = materialize(
        stale_facts.select("order_id", "customer_id", "ordered_at", *name_columns)
    )
    audit_table = warehouse.table(f"{name}_renames", AUDIT)
    affected_partitions = partitioning.values_in(renames)
    if not audit_table.exists():
        audit_table.replace(renames)
    elif affected_partitions:
        # Skip rows already audited: if a repair is interrupted after this step, its retry finds the same rows.
        audit_table.append(renames.exceptAll(audit_table.read()))
    if affected_partitions:
        table = warehouse.table(
            name,
            MARTS,
            replace(partitioning, rebalance=not is_broadcastable(renamed_customers)),
        )
        joined = lookup_join(
            table.read(affected_partitions), renamed_customers, "customer_id"
        )
        table.replace_partitions(
            joined.withColumn("full_name", new_name), affected_partitions
        )
    return renames
