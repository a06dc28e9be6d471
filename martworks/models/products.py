"""Models for the product catalog and its change log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, lower, trim

from martworks.functions.columns import all_not_null
from martworks.functions.money import DOLLARS_TYPE, cents_to_dollars
from martworks.operators.asof import as_of_join
from martworks.operators.scd2 import Scd2Spec, build_scd2

PRODUCT_LOG = Scd2Spec(
    "product_id",
    ("product_name", "category", "price_cents", "is_active"),
    "effective_on",
)


def category_key(category: str) -> Column:
    """Trim and lowercase a category for model training. Null becomes an empty string."""
    return coalesce(lower(trim(category)), lit(""))


def get_product_categories(raw_products: DataFrame) -> DataFrame:
    """Return one category per product to avoid join fan-out, taking the minimum if there are several."""
    return (
        raw_products.where(all_not_null("product_id"))
        .groupBy("product_id")
        .agg(F.min("category").alias("category"))
    )


def dim_product_scd2(product_log: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each product's name, category, price and availability."""
    return build_scd2(
        product_log.where(all_not_null("product_id", "effective_on")), PRODUCT_LOG
    ).drop("effective_on")


def with_list_price(orders: DataFrame, product_log: DataFrame) -> DataFrame:
    """Add the list price as of the order date to each staged order. Same-day ties resolve to the highest price."""
    joined = as_of_join(
        orders.select("order_id", "product_id", "ordered_at", "amount_dollars"),
        product_log,
        "product_id",
        time="ordered_at",
        log_time="effective_on",
        values=["effective_on", "price_cents", "is_active"],
        into="listing",
    )
    list_dollars = cents_to_dollars("listing.price_cents")
    return joined.withColumns(
        {
            "listed_on": col("listing.effective_on"),
            "list_dollars": list_dollars,
            "was_active": col("listing.is_active"),
            "difference_dollars": (col("amount_dollars") - list_dollars).cast(
                DOLLARS_TYPE
            ),
        }
    ).drop("listing")
