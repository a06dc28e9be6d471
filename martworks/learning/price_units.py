"""Classify prices as dollars or cents, to impute missing unit flags and detect incorrect ones."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log, tanh, try_divide, when

from martworks.functions.columns import all_not_null, zero_fill
from martworks.learning.logistic import fit_logistic_regression
from martworks.models.products import category_key
from martworks.operators.skew import lookup_join
from martworks.session import materialize

LOG_CENTS_PER_DOLLAR = math.log(100)
# Pseudo-count, in products, for smoothing a category's mean log price toward the global mean.
PRIOR_PRODUCTS = 2


def infer_price_units(raw_prices: DataFrame, held_out: Column) -> DataFrame:
    """Predict ``p_dollar``, the probability that each positive price is in dollars. Its own flag is not a feature.

    The same number can be an expensive item in dollars or a cheap one in cents, so each price is compared with
    its category's mean log price. Training uses only rows that have a unit flag and are not ``held_out``.
    """
    prices = raw_prices.where(all_not_null("product_id") & (col("price") > 0)).select(
        "product_id",
        "price",
        "is_dollar",
        held_out.alias("held_out"),
        category_key("category").alias("category"),
    )
    is_training_row = all_not_null("is_dollar") & ~col("held_out")
    log_dollars = log("price") - when(col("is_dollar"), 0.0).otherwise(
        LOG_CENTS_PER_DOLLAR
    )
    category_stats = materialize(
        prices.where(is_training_row)
        .groupBy("category")
        .agg(F.sum(log_dollars).alias("total"), count("*").alias("examples"))
    )
    global_mean = (
        category_stats.agg(try_divide(F.sum("total"), F.sum("examples"))).first()[0]
        or 0.0
    )

    category_mean = (zero_fill("total") + PRIOR_PRODUCTS * global_mean) / (
        zero_fill("examples") + PRIOR_PRODUCTS
    )
    # Centered midway between the dollar and cent interpretations, and bounded so outliers don't dominate the fit.
    price_feature = tanh(log("price") - category_mean - LOG_CENTS_PER_DOLLAR / 2)
    prices_with_stats = lookup_join(prices, category_stats, "category")
    p_dollar = fit_logistic_regression(
        prices_with_stats.where(is_training_row), col("is_dollar"), [price_feature]
    )
    return prices_with_stats.select(
        "product_id", "price", "is_dollar", "held_out", p_dollar.alias("p_dollar")
    )
