"""Predict the probability that a new order is cancelled."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, hour, lit, log, when

from martworks.functions.columns import all_not_null, zero_fill
from martworks.learning.logistic import fit_logistic_regression
from martworks.models.products import category_key, get_product_categories
from martworks.operators.skew import lookup_join
from martworks.session import materialize

# Pseudo-count, in orders, for smoothing customer and category cancellation rates toward the global rate.
PRIOR_ORDERS = 10
HOURS_PER_SHIFT = 6


def predict_cancellations(
    raw_orders: DataFrame,
    raw_products: DataFrame,
    cutoff: date,
    training_window: timedelta = timedelta(days=120),
) -> DataFrame:
    """Score completed and cancelled orders from ``cutoff`` onward, returning predictions with the actual outcomes.

    The features are the amount, the time of day, and the historical cancellation rates of the customer and
    category. The model is trained on the ``training_window`` before the cutoff, using customer and category
    history from before that window to avoid target leakage.
    """
    labeled_orders = raw_orders.where(
        all_not_null("order_id", "ordered_at")
        & col("status").isin("completed", "cancelled")
    )
    ordered_at = col("ordered_at")
    is_cancelled = col("status") == "cancelled"
    periods = {
        "early": ordered_at < cutoff - training_window,
        "past": ordered_at < cutoff,
    }
    count_conditions = periods | {
        f"{period}_cancelled": in_period & is_cancelled
        for period, in_period in periods.items()
    }

    def count_orders_by(key: str) -> DataFrame:
        counts = [
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ]
        return labeled_orders.where(periods["past"]).groupBy(key).agg(*counts)

    products = get_product_categories(raw_products).withColumn(
        "category", category_key("category")
    )
    by_category = (
        count_orders_by("product_id").join(products, "product_id").groupBy("category")
    )
    category_counts = by_category.agg(
        *[F.sum(name).alias(name) for name in count_conditions]
    )
    # Each product uses the order counts of its whole category.
    counts_by_key = {
        "customer_id": materialize(count_orders_by("customer_id")),
        "product_id": materialize(lookup_join(products, category_counts, "category")),
    }
    smoothed_rate = (zero_fill(F.sum("past_cancelled")) + 1) / (
        zero_fill(F.sum("past")) + 2
    )
    global_rate = counts_by_key["customer_id"].agg(smoothed_rate).first()[0]

    def add_rate_features(orders: DataFrame, period: str) -> DataFrame:
        rate = (col(f"{period}_cancelled") + PRIOR_ORDERS * global_rate) / (
            col(period) + PRIOR_ORDERS
        )
        log_odds_ratio = _log_odds(rate) - _log_odds(lit(global_rate))
        joined = orders
        for key, counts_df in counts_by_key.items():
            joined = lookup_join(
                joined,
                counts_df.select(key, log_odds_ratio.alias(f"{key}_record")),
                key,
                like=orders,
            )
        return joined

    train_df = add_rate_features(
        labeled_orders.where(periods["past"] & ~periods["early"]), "early"
    )
    p_cancelled = fit_logistic_regression(
        train_df, is_cancelled, _build_features()
    ).alias("p_cancelled")
    test_df = add_rate_features(labeled_orders.where(~periods["past"]), "past")
    return test_df.select(
        "order_id", ordered_at, is_cancelled.alias("was_cancelled"), p_cancelled
    )


def _build_features() -> list[Column]:
    log_amount = when(col("amount_cents") > 0, log("amount_cents"))
    hour_bucket = floor(hour("ordered_at") / HOURS_PER_SHIFT)
    return [
        zero_fill("customer_id_record"),
        zero_fill("product_id_record"),
        zero_fill(log_amount),
        log_amount.isNull().cast("int"),
        *[(hour_bucket == i).cast("int") for i in range(24 // HOURS_PER_SHIFT - 1)],
    ]


def _log_odds(rate: Column) -> Column:
    return log(rate / (1 - rate))
