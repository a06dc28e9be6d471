"""Tests for the query plan properties needed to perform well at scale."""

import re

import pytest

from martworks.models.marts import dim_customer_profile_scd2, compute_lifetime_metrics
from martworks.models.orders import get_latest_orders
from martworks.models.profiles import with_profile_as_of
from martworks.models.staging import stg_customer_profile_history, stg_orders
from martworks.operators.incremental import filter_after_high_water_mark
from martworks.queries import get_all_queries
from martworks.reports.revenue import GRAINS, revenue_rollup
from martworks.sources.raw import read_raw
from tests.helpers import (
    to_multiset,
    day,
    max_fixed_shuffle_partitions,
    create_df,
    order,
    explain_plan,
)


@pytest.fixture
def orders(spark, odd_dir):
    return read_raw(spark, odd_dir, "raw_orders")


@pytest.fixture
def profile_log(spark, odd_dir):
    return stg_customer_profile_history(
        read_raw(spark, odd_dir, "raw_customer_profile_history")
    )


def get_scan_detail(df, label):
    return re.search(f"{label}: (.*)", explain_plan(df, "formatted"))[1]


def test_filters_and_projections_are_pushed_down_through_staging_view(spark, odd_dir):
    metrics_df = compute_lifetime_metrics(
        get_all_queries()["stg_orders"](spark, odd_dir)
    )
    assert "In(status" in get_scan_detail(metrics_df, "PushedFilters")
    assert not re.search(
        "product_id|loaded_at", get_scan_detail(metrics_df, "ReadSchema")
    )
    assert "partial_sum" in explain_plan(metrics_df)


def test_high_water_mark_filter_is_pushed_down(spark, orders):
    target_df = create_df(spark, "ordered_at TIMESTAMP_NTZ", [(day(1),)])
    new_orders_df = filter_after_high_water_mark(
        stg_orders(orders), target_df, "ordered_at"
    )
    assert "GreaterThan(ordered_at,2025-01-01" in get_scan_detail(
        new_orders_df, "PushedFilters"
    )


def test_history_operators_shuffle_once(orders, profile_log):
    assert explain_plan(dim_customer_profile_scd2(profile_log)).count("Exchange") == 1
    assert (
        explain_plan(with_profile_as_of(stg_orders(orders), profile_log)).count(
            "Exchange"
        )
        == 1
    )


def test_scd2_with_hot_keys_scans_and_shuffles_history_once(profile_log, tiny_slices):
    plan = explain_plan(dim_customer_profile_scd2(profile_log), "formatted")
    assert "_slice" in plan and plan.count("raw_customer_profile_history.parquet") == 1
    assert plan[: plan.index("Scan parquet")].count("Exchange") == 1


def test_latest_orders_applies_window_group_limit_before_shuffle(orders):
    assert re.search(
        r"Exchange.*WindowGroupLimit.*Partial",
        explain_plan(get_latest_orders(orders)),
        re.DOTALL,
    )


def test_run_log_json_is_parsed_once(spark, odd_dir):
    assert (
        explain_plan(get_all_queries()["run_log_failures"](spark, odd_dir)).count(
            "from_json"
        )
        == 1
    )


@pytest.mark.parametrize("sales", [100, 200])
def test_revenue_rollup_shuffle_partitions_scale_with_input_size(
    spark, task_rows, sales
):
    orders_df = create_df(
        spark,
        "raw_orders",
        [order(key, customer=key // 2, product=key) for key in range(sales)],
    )
    products_df = create_df(
        spark,
        "raw_products",
        [(key, "Kite", "Toys", 100, True) for key in range(sales)],
    )
    report_df = revenue_rollup(orders_df, products_df)
    assert (
        max_fixed_shuffle_partitions(explain_plan(report_df), "product_id") * task_rows
        >= sales
    )
    assert (
        max_fixed_shuffle_partitions(explain_plan(report_df), "customer_id") * task_rows
        >= len(GRAINS) * sales
    )
    assert to_multiset(report_df.drop("order_month", "category")) == to_multiset(
        (grain, sales, sales // 2, sales) for grain in GRAINS
    )
