"""Sketch-based approximate metrics for tables where exact results would require a large shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from martworks.operators.sketches import column_profile, find_heavy_hitters
from martworks.queries.trial import union_with_labels, create_trial_warehouse
from martworks.reports.customers import buyers_by_period, monthly_buyer_sketches
from martworks.reports.revenue import amount_quantiles
from martworks.sources.raw import read_raw
from martworks.warehouse.layers import MARTS


def approx_monthly_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per month, per year and overall from persisted monthly sketches."""
    sketches = monthly_buyer_sketches(read_raw(spark, data_dir, "raw_orders"))
    return buyers_by_period(
        create_trial_warehouse(spark)
        .table("monthly_buyer_sketches", MARTS)
        .replace(sketches)
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value by month and status."""
    return amount_quantiles(read_raw(spark, data_dir, "raw_orders"))


def approx_hot_keys(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find customer and product IDs that occur in more than ``share`` of order rows, with estimated counts."""
    return find_heavy_hitters(
        read_raw(spark, data_dir, "raw_orders"), ["customer_id", "product_id"], share
    )


def approx_column_profile(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = ("raw_orders", "raw_customers"),
) -> DataFrame:
    """Return the exact null count and approximate distinct count for each column of the given raw tables."""
    return union_with_labels(
        "table_name",
        {name: column_profile(read_raw(spark, data_dir, name)) for name in tables},
    )
