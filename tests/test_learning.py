"""Evaluate models on held-out data and check that data after the cutoff does not leak into predictions."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when

from martworks.learning import recommendations
from martworks.learning.cancellations import predict_cancellations
from martworks.learning.forecast import forecast_daily_sales
from martworks.learning.price_units import infer_price_units
from martworks.learning.recommendations import PRIOR_PURCHASES, recommend_products
from martworks.learning.repeat_buyers import predict_repeat_purchases
from martworks.queries import predictions
from martworks.queries.shared_sql import SALES
from martworks.sources.raw import read_raw
from tests.helpers import (
    to_multiset,
    connect_duckdb,
    max_fixed_shuffle_partitions,
    create_df,
    order,
    explain_plan,
    capture_stored_plans,
)

CUTOFF = date(2025, 10, 1)
PURCHASES_SUBQUERY = (
    f"(FROM {SALES} WHERE customer_id IS NOT NULL AND product_id IS NOT NULL)"
)


@pytest.fixture(params=[0.01, 0.1])
def data_dir(request, sample_dir):
    return sample_dir(request.param)


def area_under_roc(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_price_unit_accuracy_on_held_out_products(spark, data_dir):
    prices = (
        predictions.infer_price_unit(spark, data_dir)
        .where("held_out AND is_dollar IS NOT NULL")
        .toPandas()
    )
    assert ((prices.p_dollar > 0.5) == prices.is_dollar).mean() >= 0.9


def test_cancellation_auc_on_orders_after_cutoff(spark, data_dir):
    orders = predictions.predict_cancellation(spark, data_dir).toPandas()
    assert area_under_roc(orders.was_cancelled, orders.p_cancelled) >= 0.62


def test_repeat_purchase_auc_and_calibration_for_next_quarter(spark, data_dir):
    buyers = predictions.predict_repeat_purchase(spark, data_dir).toPandas()
    assert area_under_roc(buyers.bought_again, buyers.p_again) >= 0.78
    assert buyers.p_again.mean() == pytest.approx(buyers.bought_again.mean(), abs=0.1)


def test_segments_have_low_within_cluster_variance(spark, data_dir):
    buyers = predictions.customer_segments(spark, data_dir).toPandas()
    features = np.log(
        buyers[["recency_days", "order_rows", "spent_dollars"]].to_numpy(float)
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = buyers.segment.to_numpy() - 1
    assert set(labels) == set(range(5))
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(5)]
    )
    assert ((features - centroids[labels]) ** 2).sum() <= 0.35 * (features**2).sum()
    assert (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.95


def test_forecast_error_against_four_week_mean_baseline(spark, data_dir):
    forecast = predictions.forecast_daily_orders(spark, data_dir).toPandas()
    baseline = (
        connect_duckdb(data_dir)
        .execute(f"""
        SELECT category, count(*) FILTER (ordered_at >= DATE '{CUTOFF}' - 28) / 28
        FROM {SALES} JOIN (SELECT product_id, min(category) AS category FROM raw_products GROUP BY 1) USING (product_id)
        WHERE ordered_at < DATE '{CUTOFF}' AND category IS NOT NULL GROUP BY 1""")
        .fetchall()
    )
    assert Counter(forecast.category) == {category: 28 for category, _ in baseline}
    max_error_ratio = 0.9 if forecast.actual_rows.sum() >= 5_000 else 1.15
    baseline_error = (
        (forecast.category.map(dict(baseline)) - forecast.actual_rows).abs().sum()
    )
    assert (
        forecast.forecast_rows - forecast.actual_rows
    ).abs().sum() <= max_error_ratio * baseline_error


def test_forecast_trains_on_full_sales_history(spark):
    """Sales doubled during the forecast period one year earlier. The Crafts category has had no sales since."""
    products_df = create_df(
        spark,
        "raw_products",
        [(1, "Kite", "Toys", 1, True), (2, "Yarn", "Crafts", 1, True)],
    )
    daily_sales_df = spark.range(1, 500).selectExpr(
        "id AS age", "if(id BETWEEN 338 AND 365, 400, 200) AS sales"
    )
    orders_df = daily_sales_df.selectExpr(
        "age", "explode(sequence(1, sales)) AS n"
    ).selectExpr(
        "n AS order_id",
        "if(age > 400 AND n = 1, 2, 1) AS product_id",
        "'completed' AS status",
        f"cast(date_sub(DATE '{CUTOFF}', int(age)) AS TIMESTAMP_NTZ) AS ordered_at",
    )
    forecast = dict(
        forecast_daily_sales(orders_df, products_df, CUTOFF)
        .groupBy("category")
        .avg("forecast_rows")
        .collect()
    )
    assert 0 < forecast["Crafts"] < 1 and 320 < forecast["Toys"] < 400


def get_purchase_history(connection):
    """Return pre-cutoff purchases per customer, buyer counts per product, and active products ranked by buyers."""
    purchases = defaultdict(set)
    query = f"SELECT customer_id, product_id FROM {PURCHASES_SUBQUERY} WHERE ordered_at < DATE '{CUTOFF}'"
    for customer, product in connection.execute(query).fetchall():
        purchases[customer].add(product)
    buyer_counts = Counter(
        product for products in purchases.values() for product in products
    )
    active_products = {
        row[0]
        for row in connection.execute(
            "SELECT product_id FROM raw_products WHERE is_active"
        ).fetchall()
    }
    return (
        purchases,
        buyer_counts,
        sorted(
            active_products & set(buyer_counts),
            key=lambda product: (-buyer_counts[product], product),
        ),
    )


def test_recommendations_outperform_best_seller_baseline(spark, data_dir):
    connection = connect_duckdb(data_dir)
    purchases, _, best_sellers = get_purchase_history(connection)
    query = f"SELECT customer_id, product_id FROM {PURCHASES_SUBQUERY} WHERE ordered_at >= DATE '{CUTOFF}'"
    held_out_purchases = set(connection.execute(query).fetchall())
    baseline = {
        (customer, product)
        for customer, products in purchases.items()
        for product in [
            candidate
            for candidate in best_sellers[: 10 + len(products)]
            if candidate not in products
        ][:10]
    }
    recommended = set(
        to_multiset(
            predictions.recommend_products(spark, data_dir).select(
                "customer_id", "product_id"
            )
        )
    )
    assert len(recommended) == len(baseline)
    assert len(recommended & held_out_purchases) >= 1.05 * len(
        baseline & held_out_purchases
    )


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_recommendations_match_brute_force_scoring(
    spark, sample_dir, odd_dir, tiny_slices, tables
):
    input_dir = sample_dir(0.001) if tables == "sample" else odd_dir
    connection = connect_duckdb(input_dir)
    purchases, buyer_counts, active_products = get_purchase_history(connection)
    category_query = "SELECT product_id, coalesce(lower(trim(min(category))), '') FROM raw_products GROUP BY 1"
    category_by_product = defaultdict(
        str, connection.execute(category_query).fetchall()
    )
    category_counts = Counter(
        category_by_product[product] for product in buyer_counts.elements()
    )

    def get_top_products(purchased):
        affinity = {
            category: n / category_counts[category]
            for category, n in Counter(
                category_by_product[p] for p in purchased
            ).items()
        }
        prior = PRIOR_PURCHASES / buyer_counts.total()
        candidates = [
            product for product in active_products if product not in purchased
        ]
        return sorted(
            candidates,
            key=lambda p: (
                -buyer_counts[p] * (affinity.get(category_by_product[p], 0) + prior),
                p,
            ),
        )[:3]

    orders_df = read_raw(spark, input_dir, "raw_orders")
    products_df = read_raw(spark, input_dir, "raw_products")
    result_df = recommend_products(orders_df, products_df, CUTOFF, count=3)
    assert to_multiset(result_df) == to_multiset(
        (customer, rank, p)
        for customer in purchases
        for rank, p in enumerate(get_top_products(purchases[customer]), start=1)
    )


MODELS = {
    "cancellation": lambda orders, products: predict_cancellations(
        orders, products, CUTOFF
    ).drop("was_cancelled"),
    "repeat": lambda orders, _: predict_repeat_purchases(
        orders, CUTOFF, date(2026, 1, 1)
    ).drop("bought_again"),
    "forecast": lambda orders, products: forecast_daily_sales(
        orders, products, CUTOFF
    ).drop("actual_rows"),
}


@pytest.mark.parametrize("model", MODELS)
def test_edge_case_predictions_are_valid_and_ignore_labels_after_cutoff(
    spark, odd_dir, model
):
    orders_df = read_raw(spark, odd_dir, "raw_orders")
    products_df = read_raw(spark, odd_dir, "raw_products")
    flipped_status = expr(
        "CASE status WHEN 'completed' THEN 'cancelled' WHEN 'cancelled' THEN 'completed' END"
    )
    flipped_df = orders_df.withColumn(
        "status",
        when(col("ordered_at") >= CUTOFF, flipped_status).otherwise(col("status")),
    )
    predicted = to_multiset(MODELS[model](orders_df, products_df))
    assert predicted and all(
        0 <= row[-1] <= (np.inf if model == "forecast" else 1) for row in predicted
    )
    assert to_multiset(MODELS[model](flipped_df, products_df)) == predicted


def test_edge_case_price_unit_probabilities_are_valid_and_ignore_held_out_labels(
    spark, odd_dir
):
    prices_df = read_raw(spark, odd_dir, "raw_products2")
    is_held_out = col("product_id") % 5 == 0
    flipped_df = prices_df.withColumn("is_dollar", col("is_dollar") != is_held_out)
    predicted = to_multiset(
        infer_price_units(prices_df, is_held_out).select("product_id", "p_dollar")
    )
    assert (
        predicted.total()
        == prices_df.where("product_id IS NOT NULL AND price > 0").count()
    )
    assert all(0 <= probability <= 1 for _, probability in predicted)
    assert (
        to_multiset(
            infer_price_units(flipped_df, is_held_out).select("product_id", "p_dollar")
        )
        == predicted
    )


def test_recommendation_shuffle_partitions_scale_with_purchase_count(
    spark, task_rows, monkeypatch
):
    orders = [order(key, customer=key, product=key % 2) for key in range(100)]
    products_df = create_df(
        spark, "raw_products", [(key, "Kite", "Toys", 100, True) for key in range(2)]
    )
    plans = capture_stored_plans(monkeypatch, recommendations)
    result_df = recommend_products(
        create_df(spark, "raw_orders", orders), products_df, CUTOFF, count=1
    )
    assert to_multiset(result_df) == to_multiset(
        (key, 1, 1 - key % 2) for key in range(100)
    )
    for plan, key in [
        (plans[0], "customer_id"),
        (plans[0], "product_id"),
        (explain_plan(result_df), "customer_id"),
    ]:
        assert max_fixed_shuffle_partitions(plan, key) * task_rows >= len(orders)
