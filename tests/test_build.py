"""Test full and partial builds on a small synthetic shop dataset that passes all data quality checks."""

from datetime import date
from decimal import Decimal

import pytest

from martworks.plans import build
from martworks.plans.run_logs import archived_run, get_log_dir
from martworks.reports.runs import run_failures, run_timings
from martworks.sources.run_logs import read_log_files
from tests.helpers import Stop, to_multiset, day, create_df, order


def test_build_is_idempotent(warehouse, csv_folder):
    first_report = to_multiset(build.build_warehouse(warehouse, csv_folder))
    assert [row for row in first_report if row[-1] != "pass"] == [
        ("stg_product2", "price", "not_null", None, "error")
    ]
    assert (
        to_multiset(build.build_warehouse(warehouse, csv_folder))
        == first_report
        == to_multiset(warehouse.read("quality_report", "audit"))
    )
    assert warehouse.contents("staging") == dict.fromkeys(build.STAGING_MODELS, "view")
    assert warehouse.contents("marts") == dict.fromkeys(build.MART_MODELS, "table")
    assert to_multiset(
        warehouse.read("fct_orders_incremental", "marts").select("order_id")
    ) == to_multiset([(1,), (2,)])
    metrics_df = warehouse.read("dim_customers", "marts").drop(
        "full_name", "email", "status"
    )
    assert to_multiset(metrics_df) == to_multiset(
        [(1, 2, Decimal("21.49"), day(3), day(5)), (2, 0, Decimal("0.00"), None, None)]
    )


def test_failed_run_is_logged_and_reported(warehouse, csv_folder, monkeypatch):
    def raise_disk_error(*_):
        raise Stop("out of disk")

    with monkeypatch.context() as patch, pytest.raises(Stop), archived_run(
        warehouse, "history"
    ):
        patch.setitem(
            build.MART_MODELS,
            "dim_customer_profile_scd2",
            build.Mart(raise_disk_error, ()),
        )
        build.refresh_history(warehouse, csv_folder)
    with archived_run(warehouse, "history"):
        build.refresh_history(warehouse, csv_folder)
        build.check_tables(warehouse, ["dim_customer_profile_scd2"])
    with archived_run(warehouse, "nothing"):
        pass

    logs_df = read_log_files(warehouse.spark, get_log_dir(warehouse))
    site = warehouse.run_log.site
    mart_id = f"model.{site}.dim_customer_profile_scd2"
    feed_id = f"seed.{site}.raw_customer_profile_history"
    assert logs_df.count() == 2
    assert to_multiset(
        run_failures(logs_df).select("unique_id", "message")
    ) == to_multiset([(mart_id, "out of disk")])
    timings = {
        row.unique_id: (row.entries, row.errors, row.rows_affected)
        for row in run_timings(logs_df).collect()
    }
    assert (timings[mart_id], timings[feed_id], len(timings)) == (
        (2, 1, 1),
        (2, 0, 2),
        11,
    )


def test_dev_days_filter_is_opt_in_and_includes_cutoff_and_future_orders(
    spark, warehouse
):
    orders = [order(1, 4.999), order(2, 5), order(3, 400), order(4, None)]
    warehouse.table("raw_orders").replace(create_df(spark, "raw_orders", orders))
    for days, expected_ids in ((5, [2, 3]), (None, [1, 2, 3, 4])):
        build.build_models(
            warehouse, ["stg_orders"], dev_days=days, today=day(10).date()
        )
        assert (
            sorted(
                row.order_id
                for row in build.read_model(warehouse, "stg_orders").collect()
            )
            == expected_ids
        )
