"""Forecast daily sales per category."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    count,
    date_sub,
    datediff,
    explode,
    greatest,
    lit,
    percentile,
    sequence,
    try_divide,
    when,
)

from martworks.functions.columns import all_not_null, zero_fill
from martworks.functions.times import day_of
from martworks.models.orders import filter_completed_sales
from martworks.models.products import get_product_categories
from martworks.operators.skew import lookup_join
from martworks.session import materialize

# Averaging these quantiles approximates a trimmed mean, which excludes outliers such as promotions and outages.
CENTRAL_QUANTILES = [0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8]
DAYS_PER_YEAR = 365.25
# Shrinks the yearly seasonal factor toward 1. An estimate based on this many sales gets half weight.
SEASON_SALES = 2000


def forecast_daily_sales(
    raw_orders: DataFrame,
    raw_products: DataFrame,
    start: date,
    horizon_days: int = 28,
    level_half_life: float = 14,
    pattern_half_life: float = 90,
) -> DataFrame:
    """Forecast each category's sales for ``horizon_days`` days from ``start``, returning forecasts with actuals.

    A forecast is the product of the overall level, the yearly seasonal factor, the weekday factor and the category's
    share. All but the share are pooled across categories, since a small category is too noisy on its own.
    The full history is used, with exponentially decaying weights. Half-lives are in days.
    """
    end = start + timedelta(horizon_days)
    order_date = col("order_date")
    sales = filter_completed_sales(raw_orders).where(col("ordered_at") < end)
    sales = sales.select("product_id", day_of("ordered_at").alias("order_date"))
    category_sales = lookup_join(
        sales,
        get_product_categories(raw_products).where(all_not_null("category")),
        "product_id",
        "inner",
    )
    daily_sales = materialize(
        category_sales.groupBy("category", order_date).agg(
            count("*").alias("actual_rows")
        )
    )

    history = daily_sales.where(order_date < start).withColumn(
        "age", datediff(lit(start), order_date)
    )
    weighted_sales = F.sum(
        col("actual_rows").cast("double") * _decay_weight(col("age"), pattern_half_life)
    )
    total_weighted_sales, max_age = history.agg(weighted_sales, F.max("age")).first()
    day_spine = history.sparkSession.range(1, (max_age or 0) + 1).select(
        col("id").cast("int").alias("age")
    )
    daily_totals = history.unionByName(day_spine, allowMissingColumns=True).groupBy(
        "age"
    )
    daily_totals = daily_totals.agg(zero_fill(F.sum("actual_rows")).alias("sales"))
    total_forecast = lit(
        _forecast_by_weekday(
            daily_totals, start, horizon_days, level_half_life, pattern_half_life
        )
    )[F.weekday(order_date)]
    return (
        history.groupBy("category")
        .agg((weighted_sales / lit(total_weighted_sales)).alias("share"))
        .withColumn(
            "order_date", explode(sequence(lit(start), lit(end - timedelta(1))))
        )
        .join(
            daily_sales.where(order_date >= start), ["category", "order_date"], "left"
        )
        .withColumns(
            {
                "actual_rows": zero_fill("actual_rows"),
                "forecast_rows": col("share") * total_forecast,
            }
        )
        .drop("share")
    )


def _forecast_by_weekday(
    daily_totals: DataFrame,
    start: date,
    horizon_days: int,
    level_half_life: float,
    pattern_half_life: float,
) -> list[float]:
    """Forecast total sales for Monday through Sunday from daily ``sales`` keyed by ``age`` (days before ``start``)."""
    age = col("age")
    weekday = F.weekday(date_sub(lit(start), "age"))
    weekday_means = dict(
        daily_totals.groupBy(weekday)
        .agg(_central_mean(col("sales"), _decay_weight(age, pattern_half_life)))
        .collect()
    )
    baselines = [weekday_means.get(i, 0.0) for i in range(7)]
    relative_sales = try_divide("sales", lit(baselines)[weekday])

    years_ago = F.round(age / DAYS_PER_YEAR)
    anniversary_offset = when(years_ago > 0, F.round(years_ago * DAYS_PER_YEAR) - age)
    level, level_before, level_after = daily_totals.agg(
        _central_mean(relative_sales, _decay_weight(age, level_half_life)),
        _central_mean(
            when(anniversary_offset < 0, relative_sales),
            _decay_weight(F.abs(anniversary_offset), level_half_life),
        ),
        _central_mean(
            when(anniversary_offset.between(0, horizon_days - 1), relative_sales),
            lit(1),
        ),
    ).first()
    seasonal_factor, horizon_sales = 1.0, sum(baselines) / 7 * horizon_days
    if level_before and level_after is not None:
        seasonal_factor = (level_after * horizon_sales + SEASON_SALES) / (
            level_before * horizon_sales + SEASON_SALES
        )
    return [baseline * (level or 0.0) * seasonal_factor for baseline in baselines]


def _decay_weight(age: Column, half_life: float) -> Column:
    """Return an exponential decay weight scaled to a positive integer, as percentile frequencies must be integral."""
    return greatest(ceil(F.pow(0.5, age / half_life) * 1e9), lit(1))


def _central_mean(value: Column, weight: Column) -> Column:
    quantiles = percentile(value, CENTRAL_QUANTILES, weight)
    return aggregate(quantiles, lit(0.0), lambda acc, quantile: acc + quantile) / len(
        CENTRAL_QUANTILES
    )
