"""Running totals over a stream of raw orders. Late-arriving rows are never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, when

from martworks.functions.columns import all_not_null
from martworks.functions.money import sum_as_dollars
from martworks.functions.times import day_of
from martworks.models.marts import compute_lifetime_metrics
from martworks.models.orders import filter_valid_orders
from martworks.models.staging import ORDER_STATUSES, stg_orders
from martworks.operators.keys import distinct_keys, prune_lookup
from martworks.streaming.runner import maintain
from martworks.warehouse import RevisedTable, Table
from martworks.warehouse.layers import AUDIT, MARTS, Warehouse

DAILY_STATE_STORES = 4


def update_daily_revenue(
    warehouse: Warehouse, orders: DataFrame, name: str = "daily_revenue"
) -> Table:
    """Update the count and value of valid orders per day and status. Late rows count towards their order date."""
    daily_totals = (
        filter_valid_orders(orders)
        .where(all_not_null("ordered_at"))
        .groupBy(day_of("ordered_at").alias("order_date"), "status")
        .agg(
            count("*").alias("order_rows"),
            sum_as_dollars("amount_cents").alias("total_dollars"),
        )
    )
    table = warehouse.table(name, MARTS)
    # There are three rows per day at any order volume, so a few state stores suffice and each batch rewrites all rows.
    conf = {"spark.sql.shuffle.partitions": str(DAILY_STATE_STORES)}
    return maintain(
        table,
        daily_totals,
        lambda batch_df, _: table.replace(batch_df),
        "complete",
        conf,
    )


def update_customer_totals(
    warehouse: Warehouse, orders: DataFrame, name: str = "customer_totals"
) -> RevisedTable:
    """Update the lifetime metrics of each customer with orders, using the same definitions as the customer dimension.

    The totals are held in streaming state, and only those that changed are emitted and written.
    The upsert is idempotent.
    """
    table = RevisedTable(warehouse, name, MARTS, "customer_id")
    maintain(
        table.view,
        compute_lifetime_metrics(stg_orders(orders)),
        lambda batch_df, _: table.revise(batch_df),
        "update",
    )
    return table


def count_violations(raw_orders: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Count the order rows and the violations of each data quality rule per load date.

    Rows are pre-aggregated before the customer lookup, so the join sees one row per customer per day.
    """
    rules = {
        "null_order_ids": isnull("order_id"),
        "null_customer_ids": isnull("customer_id"),
        "null_amounts": isnull("amount_cents"),
        "bad_statuses": ~col("status").isin(*ORDER_STATUSES),
        "not_positive": col("amount_cents") <= 0,
    }
    customer_counts = raw_orders.groupBy(
        day_of("loaded_at").alias("load_date"), "customer_id"
    ).agg(
        count("*").alias("order_rows"),
        *[count_if(condition).alias(name) for name, condition in rules.items()],
    )
    customer_keys = distinct_keys(raw_customers, "customer_id").withColumn(
        "is_known", lit(True)
    )
    unmatched_count = when(
        all_not_null("customer_id") & isnull("is_known"), col("order_rows")
    ).otherwise(0)
    return (
        customer_counts.join(customer_keys, "customer_id", "left")
        .groupBy("load_date")
        .agg(
            *[F.sum(name).alias(name) for name in ("order_rows", *rules)],
            F.sum(unmatched_count).alias("unknown_customers"),
        )
    )


def update_quality_counts(
    warehouse: Warehouse,
    orders: DataFrame,
    raw_customers: DataFrame,
    name: str = "order_quality_counts",
) -> Table:
    """Add each batch's ``count_violations`` result to the stored counts. The table's stamp prevents double counting."""
    table = warehouse.table(name, AUDIT)

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        batch_stamp = f"batch {batch_no}"
        if table.stamp() == batch_stamp:
            return
        counts = count_violations(
            batch_df, prune_lookup(raw_customers, batch_df, "customer_id")
        )
        if table.exists():
            sum_exprs = [F.sum(column).alias(column) for column in counts.columns[1:]]
            counts = (
                counts.unionByName(table.read()).groupBy("load_date").agg(*sum_exprs)
            )
        table.replace(counts, batch_stamp)

    return maintain(table, orders, process_batch)
