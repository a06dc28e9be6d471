"""Recommend to each existing customer the top products they have not yet purchased.

A product's score for a customer is its popularity, scaled by how often the customer has bought from
its category. Within a category, products therefore rank the same for everyone. A customer's top
``n`` must then come from the popularity rankings of their purchased categories or the global ranking,
at a rank of at most ``n`` plus the number of products they already own in that ranking. The result is
identical to scoring every customer against the full catalog, but the cost scales only with the purchases.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    desc,
    explode,
    isnull,
    lit,
    pmod,
    when,
)

from martworks.functions.columns import all_not_null
from martworks.models.orders import filter_completed_sales
from martworks.models.products import category_key
from martworks.operators.grouping import repartition_and_aggregate, compute_task_count
from martworks.operators.ranking import top_per_key
from martworks.operators.sequences import build_sliced_window, running_sum, total
from martworks.operators.skew import expand_copies, find_hot_keys, lookup_join
from martworks.session import materialize

# Pseudo-count, in purchases, for smoothing a customer's category affinity toward the global distribution.
PRIOR_PURCHASES = 3
# Sentinel key for the global ranking. Category keys are trimmed, so the leading space prevents collisions.
ALL_PRODUCTS = " all"


def recommend_products(
    raw_orders: DataFrame, raw_products: DataFrame, cutoff: date, count: int = 10
) -> DataFrame:
    """Return the top ``count`` active products, ranked by ``place``, for each customer who bought before ``cutoff``."""
    past_sales = filter_completed_sales(raw_orders).where(
        all_not_null("customer_id", "product_id") & (col("ordered_at") < cutoff)
    )
    products = raw_products.groupBy("product_id").agg(
        F.min("category").alias("category"), bool_or("is_active").alias("is_active")
    )
    purchases = past_sales.select("customer_id", "product_id")
    sale_count = purchases.count()
    distinct_purchases = repartition_and_aggregate(
        purchases, purchases.columns, lambda df: df.distinct(), sale_count
    )
    owned = lookup_join(
        distinct_purchases,
        products,
        "product_id",
        like=purchases,
        tasks=compute_task_count(purchases.sparkSession, sale_count),
    )
    owned = materialize(owned.withColumn("category", category_key("category")))
    rankings = materialize(_rank_products_by_category(owned))
    owned_count = owned.count()

    category_counts = materialize(
        repartition_and_aggregate(
            owned, "customer_id", _count_purchases_by_category, 2 * owned_count
        )
    )
    # Each purchase adds three candidate rows: itself, and one each from the category and global rankings.
    num_tasks = compute_task_count(
        owned.sparkSession, 3 * owned_count + count * category_counts.count()
    )
    candidate_ranks = expand_copies(
        category_counts.withColumn("depth", col("count") + count),
        "depth",
        "customer_id",
        num_tasks,
    )
    affinity = when(
        col("shelf") != ALL_PRODUCTS, col("count") / col("shelf_buyers")
    ).otherwise(0.0)
    score = col("buyers") * (affinity + PRIOR_PURCHASES / max(1, owned_count))
    scored = lookup_join(
        candidate_ranks, rankings, ["shelf", "depth"], "inner", tasks=num_tasks
    )
    scored = scored.select(*purchases.columns, score.alias("score"))

    # Partition candidates by customer, salting hot keys, so that each task outputs only its top candidates.
    hot_keys = find_hot_keys(owned, "customer_id", num_tasks)
    salt = when(
        hot_keys.contains("customer_id"),
        pmod(F.hash("product_id"), lit(hot_keys.slices)),
    )
    partition_keys = ["customer_id", "share"] if hot_keys else ["customer_id"]
    # Owned products get a null score, so one aggregation both deduplicates candidates and flags those to exclude.
    candidates = (
        scored.unionByName(owned.select(*purchases.columns), allowMissingColumns=True)
        .withColumn("share", salt)
        .repartition(num_tasks, *partition_keys)
        .groupBy(*partition_keys, "product_id")
        .agg(F.max("score").alias("score"), bool_or(isnull("score")).alias("is_owned"))
        .where(~col("is_owned"))
    )
    top_products = top_per_key(
        candidates, "customer_id", [desc("score"), "product_id"], count, "place"
    )
    return top_products.select("customer_id", "place", "product_id")


def _explode_category_and_all() -> Column:
    return explode(array(col("category"), lit(ALL_PRODUCTS)))


def _count_purchases_by_category(owned: DataFrame) -> DataFrame:
    """Count the products each customer owns, per category and overall."""
    return (
        owned.withColumn("shelf", _explode_category_and_all())
        .groupBy("customer_id", "shelf")
        .count()
    )


def _rank_products_by_category(owned: DataFrame) -> DataFrame:
    """Rank active products by descending buyer count, per category and overall. ``depth`` holds the rank."""
    buyer_counts = owned.groupBy("product_id", "category", "is_active").agg(
        F.count("*").alias("buyers")
    )
    window = build_sliced_window(
        buyer_counts.withColumn("shelf", _explode_category_and_all()),
        "shelf",
        [-col("buyers"), "product_id"],
    )
    ranked = window.annotate(
        depth=running_sum(col("is_active").cast("int")), shelf_buyers=total("buyers")
    )
    return (
        ranked.to_frame()
        .where("is_active")
        .select("shelf", "depth", "product_id", "buyers", "shelf_buyers")
    )
