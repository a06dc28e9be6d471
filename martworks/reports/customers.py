"""Customer spend, segmentation and retention reports. All functions take raw tables."""

from __future__ import annotations

from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    hll_union_agg,
    inline,
    lit,
    struct,
    trunc,
    try_divide,
)

from martworks.functions.columns import all_not_null, zero_fill
from martworks.functions.money import cents_to_dollars, sum_as_dollars
from martworks.functions.times import day_of, month_of, calendar_months_between
from martworks.models.orders import filter_completed_sales, filter_valid_orders
from martworks.models.staging import stg_customers
from martworks.operators.checks import orphans
from martworks.operators.keys import distinct_keys
from martworks.operators.ranking import cumulative_counts, quantile
from martworks.operators.sequences import (
    build_sliced_window,
    position,
    running_sum,
    total,
)
from martworks.operators.sketches import distinct_estimate, distinct_sketch, merge_group
from martworks.session import materialize

SCORE_LEVELS = 5


def customers_without_orders(
    raw_customers: DataFrame, raw_orders: DataFrame
) -> DataFrame:
    """Return customers who have never placed a valid order of any status."""
    unmatched = orphans(
        stg_customers(raw_customers),
        "customer_id",
        filter_valid_orders(raw_orders),
        "customer_id",
    )
    return unmatched.select("customer_id", "full_name", "email", "status", "created_at")


def rank_customers_by_spend(
    raw_customers: DataFrame, raw_orders: DataFrame
) -> DataFrame:
    """Rank all known customers by lifetime spend, with cumulative spend and cumulative share of the total."""
    spend = (
        filter_valid_orders(raw_orders)
        .groupBy("customer_id")
        .agg(F.sum("amount_cents").alias("cents"))
    )
    customers = distinct_keys(raw_customers, "customer_id").join(
        spend, "customer_id", "left"
    )
    customers = materialize(customers.withColumn("cents", zero_fill("cents")))
    ranked = build_sliced_window(
        customers, [], [-col("cents"), "customer_id"]
    ).annotate(place=position(), so_far=running_sum("cents"), overall=total("cents"))
    return ranked.to_frame().select(
        "customer_id",
        "place",
        cents_to_dollars("cents").alias("total_spent"),
        cents_to_dollars("so_far").alias("running_spent"),
        try_divide("so_far", "overall").alias("running_share"),
    )


def cohort_retention(raw_orders: DataFrame) -> DataFrame:
    """Compute monthly buyer counts, retention and revenue for each first-purchase-month cohort.

    Sales are pre-aggregated by customer and month, so both windows have at most one row per month in a partition.
    """
    monthly_spend = (
        filter_completed_sales(raw_orders)
        .where(all_not_null("customer_id"))
        .groupBy("customer_id", month_of("ordered_at").alias("month"))
        .agg(F.sum("amount_cents").alias("cents"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    cohorts = monthly_spend.groupBy(
        "cohort_month",
        calendar_months_between("cohort_month", "month").alias("months_since"),
    ).agg(count("*").alias("buyers"), sum_as_dollars("cents").alias("revenue_dollars"))
    cohort_size = F.max("buyers").over(Window.partitionBy("cohort_month"))
    return cohorts.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "buyers",
        (col("buyers") / cohort_size).alias("retention"),
        "revenue_dollars",
    )


def compute_rfm_metrics(raw_orders: DataFrame, as_of_date: date) -> DataFrame:
    """Compute each buyer's recency in days, sale count and total spend from sales before ``as_of_date``."""
    return (
        filter_completed_sales(raw_orders)
        .where(all_not_null("customer_id") & (col("ordered_at") < as_of_date))
        .groupBy("customer_id")
        .agg(
            datediff(lit(as_of_date), day_of(F.max("ordered_at"))).alias(
                "recency_days"
            ),
            count("*").alias("order_rows"),
            sum_as_dollars("amount_cents").alias("spent_dollars"),
        )
    )


def rfm_scores(raw_orders: DataFrame, as_of_date: date) -> DataFrame:
    """Score each buyer from 1 (worst) to 5 (best) on recency, frequency and monetary value.

    A score is 1 plus the number of quintile boundaries the buyer strictly outperforms. Comparing buyers against
    the twelve exact boundaries gives the same result as ranking them and avoids three sorts.
    """
    buyers = materialize(compute_rfm_metrics(raw_orders, as_of_date))
    metrics = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("order_rows"),
        "money_score": col("spent_dollars"),
    }
    unpivoted = buyers.withColumns(metrics).unpivot([], list(metrics), "score", "merit")
    cutoffs = array(
        *[
            quantile("merit", Fraction(level, SCORE_LEVELS))
            for level in range(1, SCORE_LEVELS)
        ]
    )
    quintiles = dict(
        cumulative_counts(unpivoted, "score", "merit")
        .groupBy("score")
        .agg(cutoffs)
        .collect()
    )

    def compute_score(name: str) -> Column:
        return sum(
            (
                (metrics[name] > cutoff).cast("int")
                for cutoff in quintiles.get(name, [])
            ),
            lit(1),
        )

    return buyers.withColumns({name: compute_score(name) for name in metrics})


def monthly_buyer_sketches(raw_orders: DataFrame) -> DataFrame:
    """Build a bounded-size summary per month: the valid order count and a HyperLogLog sketch of the buyers."""
    return (
        filter_valid_orders(raw_orders)
        .where(all_not_null("customer_id", "ordered_at"))
        .groupBy(month_of("ordered_at").alias("month"), merge_group())
        .agg(
            count("*").alias("order_rows"),
            distinct_sketch("customer_id").alias("buyer_sketch"),
        )
        .groupBy("month")
        .agg(
            F.sum("order_rows").alias("order_rows"),
            hll_union_agg("buyer_sketch").alias("buyer_sketch"),
        )
    )


def buyers_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per month, per year and overall, using only ``monthly_buyer_sketches`` output."""
    starts = {
        "month": col("month"),
        "year": trunc("month", "year"),
        "total": lit(None).cast("date"),
    }
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in starts.items()
    ]
    return (
        sketches.select("order_rows", "buyer_sketch", inline(array(*periods)))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("order_rows").alias("order_rows"),
            distinct_estimate("buyer_sketch").alias("buyers"),
        )
    )
