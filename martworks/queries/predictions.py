"""Machine learning queries. Known outcomes are returned alongside predictions for model evaluation."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martworks.learning import (
    cancellations,
    forecast,
    price_units,
    recommendations,
    repeat_buyers,
    segments,
)
from martworks.queries.trial import MID_YEAR, TODAY
from martworks.sources.raw import read_raw

LAST_QUARTER = date(2025, 10, 1)


def infer_price_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all prices with the probability of being in dollars, holding out every fifth product from training."""
    return price_units.infer_price_units(
        read_raw(spark, data_dir, "raw_products2"), col("product_id") % 5 == 0
    )


def predict_cancellation(
    spark: SparkSession, data_dir: str, cutoff: date = MID_YEAR.date()
) -> DataFrame:
    """Predict cancellation probability for orders on or after ``cutoff``, training on earlier settled orders."""
    read_table = partial(read_raw, spark, data_dir)
    return cancellations.predict_cancellations(
        read_table("raw_orders"), read_table("raw_products"), cutoff
    )


def predict_repeat_purchase(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_QUARTER, until: date = TODAY
) -> DataFrame:
    """Predict each existing buyer's probability of a repeat purchase in the next quarter."""
    return repeat_buyers.predict_repeat_purchases(
        read_raw(spark, data_dir, "raw_orders"), cutoff, until
    )


def customer_segments(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency and spend."""
    return segments.segment_buyers(read_raw(spark, data_dir, "raw_orders"), today)


def recommend_products(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_QUARTER
) -> DataFrame:
    """Recommend the top ten active products each existing buyer has not yet purchased, in rank order."""
    read_table = partial(read_raw, spark, data_dir)
    return recommendations.recommend_products(
        read_table("raw_orders"), read_table("raw_products"), cutoff
    )


def forecast_daily_orders(
    spark: SparkSession, data_dir: str, start: date = LAST_QUARTER
) -> DataFrame:
    """Forecast daily completed orders per category for the four weeks from ``start``."""
    read_table = partial(read_raw, spark, data_dir)
    return forecast.forecast_daily_sales(
        read_table("raw_orders"), read_table("raw_products"), start
    )
