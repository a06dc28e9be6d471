"""Reconciliation reports that explain differences between tables or pipeline stages. All functions take raw tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, when

from martworks.functions.columns import all_not_null, zero_fill
from martworks.functions.money import sum_as_dollars
from martworks.functions.times import month_of, to_naive_timestamp
from martworks.models.staging import (
    stg_customers,
    stg_orders,
    stg_product2,
    stg_products,
)

# The column whose maximum is each raw table's high-water mark.
HIGH_WATER_MARK_COLUMNS = {
    "raw_customers": "created_at",
    "raw_orders": "ordered_at",
    "raw_products": None,
    "raw_products2": None,
    "raw_customer_profile_history": "updated_at",
    "raw_customer_snapshot": "updated_at",
}


def audit_tables(
    read_table: Callable[[str], DataFrame],
    watermark_columns: Mapping[str, str | None] = HIGH_WATER_MARK_COLUMNS,
) -> DataFrame:
    """Return the row count and high-water mark of each table in ``watermark_columns``."""

    def audit_table(name: str) -> DataFrame:
        watermark = (
            F.max(watermark_columns[name]) if watermark_columns[name] else lit(None)
        )
        return read_table(name).agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            to_naive_timestamp(watermark).alias("high_water_mark"),
        )

    return reduce(DataFrame.unionByName, map(audit_table, watermark_columns))


def reconcile_order_totals(
    raw_orders: DataFrame, raw_customers: DataFrame
) -> DataFrame:
    """Compare monthly row counts and dollar totals for raw, staged, fact and orphaned (no customer) orders.

    The fact table is not built. Instead, orders are aggregated by customer and month, then multiplied by the
    number of matching customer rows to reproduce the join fan-out.
    """
    is_staged = stg_orders.accepts().eqNullSafe(True)
    order_month = month_of("ordered_at").alias("order_month")
    orders = raw_orders.groupBy(
        order_month, "customer_id", is_staged.alias("is_staged")
    ).agg(count("*").alias("rows"), F.sum("amount_cents").alias("cents"))
    customer_counts = (
        stg_customers(raw_customers)
        .groupBy("customer_id")
        .agg(count("*").alias("copies"))
    )
    staged_flag = col("is_staged").cast("int")
    weights = {
        "raw": lit(1),
        "staged": staged_flag,
        "fact": staged_flag * coalesce("copies", lit(1)),
        "orphan": staged_flag * isnull("copies").cast("int"),
    }
    totals = []
    for stage, weight in weights.items():
        totals.append(zero_fill(F.sum(weight * col("rows"))).alias(f"{stage}_rows"))
        totals.append(sum_as_dollars(weight * col("cents")).alias(f"{stage}_dollars"))
    return (
        orders.join(customer_counts, "customer_id", "left")
        .groupBy("order_month")
        .agg(*totals)
    )


def reconcile_price_lists(
    raw_products: DataFrame, raw_products2: DataFrame
) -> DataFrame:
    """Compare each active product's minimum price between the cents and mixed-unit price lists."""

    def get_min_prices(products: DataFrame, alias: str) -> DataFrame:
        return (
            products.where(all_not_null("price_dollars"))
            .groupBy("product_id")
            .agg(F.min("price_dollars").alias(alias))
        )

    first_price = col("first_dollars")
    second_price = col("second_dollars")
    match_status = (
        when(second_price.isNull(), "only_first")
        .when(first_price.isNull(), "only_second")
        .when(first_price == second_price, "equal")
        .when(F.abs(first_price - second_price) < 1, "rounding")
        .otherwise("different")
    )
    cents_prices = stg_products(raw_products)
    mixed_prices = stg_product2(raw_products2)
    joined = get_min_prices(cents_prices, "first_dollars").join(
        get_min_prices(mixed_prices, "second_dollars"), "product_id", "full"
    )
    return joined.withColumn("verdict", match_status)
