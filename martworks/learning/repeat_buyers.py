"""Predict the probability that an existing customer makes a repeat purchase."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, datediff, lit, log1p, when

from martworks.functions.columns import all_not_null
from martworks.functions.times import day_of
from martworks.learning.logistic import fit_logistic_regression
from martworks.models.orders import filter_completed_sales

# Half-lives, in days, of the exponential decay that gives recent sales more weight.
HALF_LIVES = (60, 240)


def predict_repeat_purchases(
    raw_orders: DataFrame, cutoff: date, end: date
) -> DataFrame:
    """Return each existing customer's probability of a purchase in ``[cutoff, end)``, with the actual outcome.

    The model is trained on the preceding period of the same length, whose labels are known at the cutoff.
    """
    sales = filter_completed_sales(raw_orders).where(all_not_null("customer_id"))
    train_df = _build_buyer_dataset(sales, cutoff - (end - cutoff), cutoff)
    p_again = fit_logistic_regression(train_df, col("bought_again"), _build_features())
    return _build_buyer_dataset(sales, cutoff, end).select(
        "customer_id", "past_sales", "bought_again", p_again.alias("p_again")
    )


def _build_buyer_dataset(sales: DataFrame, cutoff: date, end: date) -> DataFrame:
    """Build one row per existing customer, with features as of ``cutoff`` and a label for ``[cutoff, end)``."""
    is_before_cutoff = col("ordered_at") < cutoff
    age_days = when(is_before_cutoff, datediff(lit(cutoff), day_of("ordered_at")))
    buyers = (
        sales.where(col("ordered_at") < end)
        .groupBy("customer_id")
        .agg(
            count_if(is_before_cutoff).alias("past_sales"),
            bool_or(~is_before_cutoff).alias("bought_again"),
            F.min(age_days).alias("idle_days"),
            F.max(age_days).alias("known_days"),
            *[
                F.sum(F.pow(0.5, age_days / half_life)).alias(f"recent_{half_life}")
                for half_life in HALF_LIVES
            ],
        )
    )
    return buyers.where(col("past_sales") > 0)


def _build_features() -> list[Column]:
    expected_sales_while_idle = col("idle_days") * col("past_sales") / col("known_days")
    features = [
        "past_sales",
        "idle_days",
        "known_days",
        expected_sales_while_idle,
        *[f"recent_{half_life}" for half_life in HALF_LIVES],
    ]
    return [log1p(feature) for feature in features]
