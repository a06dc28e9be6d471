"""Sales and revenue reports. All functions take raw tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    lag,
    lit,
    percentile_approx,
    struct,
    when,
    year,
)

from martworks.functions.columns import all_not_null, zero_fill
from martworks.functions.money import cents_to_dollars, sum_as_dollars, sum_cents
from martworks.functions.times import day_of, month_of
from martworks.models.orders import (
    filter_completed_sales,
    get_latest_orders,
    latest_delivery_ordering,
    filter_valid_orders,
)
from martworks.models.products import get_product_categories
from martworks.operators.calendar import with_lookback_columns
from martworks.operators.grouping import repartition_and_aggregate, compute_task_count
from martworks.operators.ranking import first_per_key, top_per_key
from martworks.operators.sequences import lead, build_sliced_window, total
from martworks.operators.skew import lookup_join
from martworks.session import materialize

GRAINS = ("month_category", "month", "category", "total")
YOY_OFFSET_DAYS = 364
# The rank error of an approximate quantile is at most a group's row count divided by this value.
QUANTILE_ACCURACY = 2_000


def revenue_rollup(raw_orders: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Aggregate sale counts, distinct buyers and revenue by month and category, by each separately, and overall."""
    sales = filter_completed_sales(raw_orders).select(
        month_of("ordered_at").alias("order_month"),
        "product_id",
        "customer_id",
        "amount_cents",
    )
    grain = col("grain")
    grouping_columns = {
        "order_month": when(grain.isin("month_category", "month"), col("order_month")),
        "category": when(grain.isin("month_category", "category"), col("category")),
    }

    def aggregate_by_buyer(df: DataFrame) -> DataFrame:
        # Grouping sets would add a shuffle even though the sales are already partitioned by buyer.
        return (
            df.withColumn("grain", explode(array(*map(lit, GRAINS))))
            .withColumns(grouping_columns)
            .groupBy("customer_id", "grain", "order_month", "category")
            .agg(F.count("*").alias("sales"), F.sum("amount_cents").alias("cents"))
        )

    sale_count = sales.count()
    task_count = compute_task_count(sales.sparkSession, sale_count)
    categorised = lookup_join(
        sales, get_product_categories(raw_products), "product_id", tasks=task_count
    )
    buyer_totals = repartition_and_aggregate(
        categorised,
        "customer_id",
        aggregate_by_buyer,
        len(GRAINS) * sale_count,
        like=sales,
    )
    return buyer_totals.groupBy("grain", "order_month", "category").agg(
        F.sum("sales").alias("order_rows"),
        F.count("customer_id").alias("buyers"),
        sum_as_dollars("cents").alias("revenue_dollars"),
    )


def daily_revenue_trend(raw_orders: DataFrame) -> DataFrame:
    """Compute daily revenue with rolling 7-day and year-to-date totals, and revenue on the same weekday a year ago."""
    daily = (
        filter_completed_sales(raw_orders)
        .groupBy(day_of("ordered_at").alias("order_date"))
        .agg(F.count("*").alias("order_rows"), sum_cents("amount_cents").alias("cents"))
    )

    def build_lookback_columns(window: WindowSpec) -> dict[str, Column]:
        yoy_window = window.rangeBetween(-YOY_OFFSET_DAYS, -YOY_OFFSET_DAYS)
        return {
            "week": F.sum("cents").over(window.rangeBetween(-6, 0)),
            "year_ago": F.sum("cents").over(yoy_window),
        }

    ytd_window = Window.partitionBy(year("order_date")).orderBy("order_date")
    return with_lookback_columns(daily, "order_date", build_lookback_columns).select(
        "order_date",
        "order_rows",
        cents_to_dollars("cents").alias("revenue_dollars"),
        cents_to_dollars("week").alias("week_dollars"),
        cents_to_dollars(F.sum("cents").over(ytd_window)).alias("year_to_date_dollars"),
        cents_to_dollars("year_ago").alias("year_ago_dollars"),
    )


def top_products(
    raw_orders: DataFrame, raw_products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` active products by revenue for each month and category, breaking ties by lowest ID.

    Sales are pre-aggregated by product and month, so best sellers do not skew the join.
    """
    monthly = (
        filter_completed_sales(raw_orders)
        .groupBy("product_id", month_of("ordered_at").alias("order_month"))
        .agg(
            F.count("*").alias("order_rows"),
            sum_as_dollars("amount_cents").alias("revenue_dollars"),
        )
        .join(get_product_categories(raw_products.where("is_active")), "product_id")
    )
    ranked = top_per_key(
        monthly,
        ["order_month", "category"],
        [desc("revenue_dollars"), "product_id"],
        top_n,
        "place",
    )
    return ranked.select(
        "order_month",
        "category",
        "place",
        "product_id",
        "order_rows",
        "revenue_dollars",
    )


def next_purchase_pairs(raw_orders: DataFrame) -> DataFrame:
    """Count transitions and distinct customers for each pair of consecutively purchased products.

    A redelivered sale counts once: duplicates sort next to each other, and transitions between them are dropped.
    """
    sort_keys = ["ordered_at", "order_id", "product_id"]
    sales = (
        filter_completed_sales(raw_orders).select("customer_id", *sort_keys).dropna()
    )
    pairs = (
        build_sliced_window(sales, "customer_id", sort_keys)
        .annotate(next_sale=lead(struct(*sort_keys)))
        .to_frame()
        .where(col("next_sale") != struct(*sort_keys))
        .groupBy("product_id", col("next_sale.product_id").alias("next_product_id"))
        .agg(
            F.count("*").alias("step_count"),
            count_distinct("customer_id").alias("customers"),
        )
    )
    with_totals = build_sliced_window(
        materialize(pairs), "product_id", ["next_product_id"]
    ).annotate(steps=total("step_count"))
    return (
        with_totals.to_frame()
        .withColumn("step_share", col("step_count") / col("steps"))
        .drop("steps")
    )


def pending_backlog(raw_orders: DataFrame, as_of_date: date) -> DataFrame:
    """Summarize orders whose latest status is pending by age band: order count, distinct customers and value."""
    age = datediff(lit(as_of_date), day_of("ordered_at"))
    age_band = (
        when(age <= 1, "day")
        .when(age <= 7, "week")
        .when(age <= 30, "month")
        .when(age > 30, "older")
    )
    return (
        get_latest_orders(raw_orders)
        .where(col("status") == "pending")
        .groupBy(age_band.otherwise("unknown").alias("age_band"))
        .agg(
            F.count("*").alias("open_orders"),
            count_distinct("customer_id").alias("customers"),
            sum_as_dollars("amount_cents").alias("open_dollars"),
        )
    )


def amount_quantiles(
    raw_orders: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles of order value by month and status. Each is an observed amount."""
    estimates = percentile_approx(
        "amount_cents", [percent / 100 for percent in percentiles], QUANTILE_ACCURACY
    )
    return (
        filter_valid_orders(raw_orders)
        .where(all_not_null("ordered_at", "amount_cents"))
        .groupBy(month_of("ordered_at").alias("order_month"), "status")
        .agg(
            F.count("*").alias("order_rows"),
            *[
                cents_to_dollars(estimates[i]).alias(f"p{percent}_dollars")
                for i, percent in enumerate(percentiles)
            ],
        )
    )


def revenue_restatements(raw_orders: DataFrame) -> DataFrame:
    """Return each month's completed revenue as of every monthly close that changed it, with counts of changed orders.

    Each close books an order's latest version to date if it is completed and has an order date. Null amounts count
    as 0. Orders are first deduplicated per close, so no window partition has more rows than there are months.
    """
    orders = filter_valid_orders(raw_orders).withColumn(
        "close_month", month_of("loaded_at")
    )
    latest_per_close = first_per_key(
        orders, ["order_id", "close_month"], latest_delivery_ordering()
    )
    booking_month = when(col("status") == "completed", month_of("ordered_at"))
    booking = struct(
        booking_month.alias("month"),
        zero_fill("amount_cents").cast("bigint").alias("cents"),
    )
    previous_booking = lag(booking).over(
        Window.partitionBy("order_id").orderBy("close_month")
    )
    adjustments = latest_per_close.select(
        "close_month", booking.alias("new"), previous_booking.alias("old")
    ).selectExpr(
        "close_month",
        """stack(3,
            'added', IF(new.month <=> old.month, NULL, new.month), new.cents,
            'removed', IF(new.month <=> old.month, NULL, old.month), -old.cents,
            'repriced', IF(new.month = old.month AND new.cents != old.cents, new.month, NULL), new.cents - old.cents
        ) AS (move, order_month, cents)""",
    )
    counts = {
        f"{change}_orders": count_if(col("move") == change)
        for change in ("added", "removed", "repriced")
    }
    net_changes = (
        adjustments.where(all_not_null("order_month"))
        .groupBy("close_month", "order_month")
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            F.sum("cents").alias("cents"),
        )
    )
    cumulative_window = Window.partitionBy("order_month").orderBy("close_month")
    return net_changes.select(
        "close_month",
        "order_month",
        *counts,
        F.sum(col("added_orders") - col("removed_orders"))
        .over(cumulative_window)
        .alias("booked_orders"),
        cents_to_dollars(F.sum("cents").over(cumulative_window)).alias(
            "revenue_dollars"
        ),
        cents_to_dollars("cents").alias("change_dollars"),
    )
