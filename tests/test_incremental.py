"""Tests for jobs that incrementally update fact tables and aggregates."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from martworks.functions.times import day_of
from martworks.models.staging import stg_customers, stg_orders
from martworks.plans import customers as customer_jobs
from martworks.plans.facts import (
    backfill_months,
    compute_monthly_drift,
    load_new_facts,
    repair_names,
)
from martworks.plans.quarantine import quarantine_orders
from martworks.sources.raw import read_raw
from martworks.warehouse import RevisedTable
from tests.helpers import (
    Stop,
    to_multiset,
    with_read_counter,
    customer,
    day,
    create_df,
    order,
)

INITIAL_BATCH = [order(1, 1), order(2, 35, status="pending")]
INCREMENTAL_BATCH = [
    order(3, 36),
    order(1, 37),
    order(4, 35),
    order(5, 2),
    order(2, 35),
    order(6, None),
]


@pytest.fixture
def customers(spark):
    return stg_customers(create_df(spark, "raw_customers", [customer(1)]))


@pytest.fixture
def load(spark, warehouse, customers):
    def run_load(rows, **options):
        return load_new_facts(
            warehouse,
            stg_orders(create_df(spark, "raw_orders", rows)),
            customers,
            **options
        )

    return run_load


def stored(table):
    return to_multiset(table.read().select("order_id", "status", "ordered_at"))


def to_stored_rows(rows):
    return to_multiset((row[0], row[4], row[5]) for row in rows)


def test_loads_only_rows_strictly_after_watermark(load):
    load([])
    load(INITIAL_BATCH)
    for _ in range(2):
        assert stored(load(INITIAL_BATCH + INCREMENTAL_BATCH)) == to_stored_rows(
            [INITIAL_BATCH[1], order(3, 36), order(1, 37)]
        )
    assert stored(
        load(INITIAL_BATCH + INCREMENTAL_BATCH, full_refresh=True)
    ) == to_stored_rows(INITIAL_BATCH + INCREMENTAL_BATCH)


def test_prunes_date_partitions_before_watermark(
    spark, warehouse, load, customers, tmp_path
):
    load(INITIAL_BATCH)
    source_df = create_df(
        spark, "raw_orders", INITIAL_BATCH + INCREMENTAL_BATCH
    ).withColumn("ordered_on", day_of("ordered_at"))
    source_df.write.parquet(str(tmp_path / "orders"), partitionBy="ordered_on")
    # Corrupt the old partitions so the load fails if it reads them.
    for file in tmp_path.glob("orders/ordered_on=2025-01-0?/*.parquet"):
        file.write_text("not Parquet")
    orders_df = stg_orders(
        spark.read.schema(source_df.schema).parquet(str(tmp_path / "orders")),
        keep=["ordered_on"],
    )
    assert stored(load_new_facts(warehouse, orders_df, customers)) == to_stored_rows(
        [INITIAL_BATCH[1], order(3, 36), order(1, 37)]
    )


def test_loads_nothing_when_target_has_only_null_timestamps(load):
    load([order(6, None)])
    assert stored(load(INITIAL_BATCH + INCREMENTAL_BATCH)) == to_stored_rows(
        [order(6, None)]
    )


def test_lookback_includes_watermark_ties_and_skips_completed_run(load):
    load(INITIAL_BATCH)
    new_rows = [*INCREMENTAL_BATCH, order(3, 60)]
    for _ in range(2):
        table = load(
            INITIAL_BATCH + new_rows, look_back=timedelta(days=7), run_id="second"
        )
        assert stored(table) == to_stored_rows(
            [
                INITIAL_BATCH[1],
                order(2, 35),
                order(4, 35),
                *INCREMENTAL_BATCH[:2],
                order(3, 60),
            ]
        )


def test_lookback_requires_run_id_that_persists_across_maintenance(
    spark, warehouse, load, customers
):
    rows = [*INITIAL_BATCH, order(3, 36), order(3, 60)]
    one_week = timedelta(days=7)
    load(INITIAL_BATCH)
    with pytest.raises(ValueError, match="run_id"):
        load(rows, look_back=one_week)
    table = load(rows, look_back=one_week, run_id="second")
    backfill_months(
        table,
        stg_orders(create_df(spark, "raw_orders", rows)),
        customers,
        [date(2025, 1, 1)],
    )
    profiles_df = create_df(spark, "customer_id BIGINT, full_name STRING", [(1, "New")])
    repair_names(warehouse, "fct_orders_incremental", profiles_df)
    assert stored(load(rows, look_back=one_week, run_id="second")) == to_stored_rows(
        rows
    )


def test_insert_only_batch_does_not_rewrite_existing_files(load):
    files_before = set(load(INITIAL_BATCH).read().inputFiles())
    table = load([*INITIAL_BATCH, order(3, 36), order(4, 70)])
    assert files_before < set(table.read().inputFiles())
    assert stored(table) == to_stored_rows([*INITIAL_BATCH, order(3, 36), order(4, 70)])


def test_backfill_rewrites_only_requested_month(spark, load, customers):
    table = load(INITIAL_BATCH)
    orders_df = stg_orders(
        create_df(spark, "raw_orders", [*INITIAL_BATCH, order(5, 2), order(7, 33)])
    )
    february_files = {
        file for file in table.read().inputFiles() if "2025-02-01" in file
    }
    assert compute_monthly_drift(table.read(), orders_df, customers).count() == 2
    for _ in range(2):
        backfill_months(table, orders_df, customers, [date(2025, 1, 15)])
        assert stored(table) == to_stored_rows([*INITIAL_BATCH, order(5, 2)])
    assert february_files < set(table.read().inputFiles())
    assert to_multiset(
        compute_monthly_drift(table.read(), orders_df, customers)
    ) == to_multiset([(date(2025, 2, 1), 1, 0, Decimal("-1.00"))])


def test_repair_names_preserves_rows_and_is_idempotent(spark, warehouse, load):
    table = load(
        [order(1, 1), order(2, 2, customer=2), order(3, 3, customer=3), order(1, 1)],
        name="facts",
    )
    profiles_df = create_df(
        spark, "customer_id BIGINT, full_name STRING", [(1, None), (2, "Late Comer")]
    )
    assert repair_names(warehouse, "facts", profiles_df).count() == 3
    files = table.read().inputFiles()
    assert repair_names(warehouse, "facts", profiles_df).count() == 0
    assert table.read().inputFiles() == files
    assert warehouse.read("facts_renames", "audit").count() == 3
    names = to_multiset(table.read().select("order_id", "full_name"))
    assert names == to_multiset([(1, None), (1, None), (2, "Late Comer"), (3, None)])
    assert (
        repair_names(
            warehouse, "facts", profiles_df.replace("Late Comer", "Renamed")
        ).count()
        == 1
    )
    assert warehouse.read("facts_renames", "audit").count() == 4


def test_reassigned_order_is_removed_from_previous_customer_after_failure_between_writes(
    spark, warehouse, monkeypatch
):
    def apply_batch(*rows):
        return to_multiset(
            customer_jobs.update_customer_figures(
                warehouse, create_df(spark, "raw_orders", rows)
            ).read()
        )

    original_revise = RevisedTable.revise

    def fail_after_first_write(*args, **kwargs):
        original_revise(*args, **kwargs)
        raise Stop

    apply_batch(
        order(1, 1, customer=1), order(2, 2, customer=2), order(3, 3, customer=2)
    )
    corrections = [order(1, 4, customer=3, cents=250), order(3, 5, customer=3)]
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(RevisedTable, "revise", fail_after_first_write)
        apply_batch(*corrections)
    expected = to_multiset(
        [
            (2, 1, Decimal("1.00"), day(2), day(2)),
            (3, 2, Decimal("3.50"), day(4), day(5)),
        ]
    )
    assert apply_batch(*corrections) == expected
    assert apply_batch(*corrections, order(1, 1, customer=1)) == expected


def test_customer_metrics_update_reads_batch_once(spark, warehouse, either_match):
    customer_jobs.update_customer_figures(
        warehouse, create_df(spark, "raw_orders", [order(1), order(2)])
    )
    batch_df, read_counter = with_read_counter(
        create_df(spark, "raw_orders", [order(2, 2, customer=2), order(3, 2)])
    )
    metrics_table = customer_jobs.update_customer_figures(warehouse, batch_df)
    assert to_multiset(
        metrics_table.read().select("customer_id", "total_orders")
    ) == to_multiset([(1, 2), (2, 1)])
    assert read_counter.value == 2


def test_customer_metrics_update_handles_nulls_duplicates_stale_rows_and_empty_batches(
    spark, warehouse, either_match
):
    def apply_batch(*rows):
        return to_multiset(
            customer_jobs.update_customer_figures(
                warehouse, create_df(spark, "raw_orders", rows)
            ).read()
        )

    apply_batch(
        order(1, 5, customer=1), order(2, 5, customer=None), order(3, 5, customer=3)
    )
    reassigned_orders = [
        order(1, 6, customer=None),
        order(2, None, customer=2, cents=None, loaded=6),
    ]
    ignored_orders = [
        order(None, 6, customer=3),
        order(3, 4, customer=4),
        order(3, 6, status=None),
    ]
    expected = to_multiset(
        [(2, 1, Decimal("0.00"), None, None), (3, 1, Decimal("1.00"), day(5), day(5))]
    )
    assert (
        apply_batch(*reassigned_orders, *reassigned_orders, *ignored_orders) == expected
    )
    assert apply_batch() == expected


def test_union_of_clean_and_quarantined_rows_equals_input(spark, warehouse, odd_dir):
    orders_df = read_raw(spark, odd_dir, "raw_orders")
    for _ in range(2):
        quarantined_df = quarantine_orders(
            warehouse, orders_df, read_raw(spark, odd_dir, "raw_customers")
        )
    clean_df = warehouse.read("clean_orders", "staging")
    assert to_multiset(clean_df) + to_multiset(
        quarantined_df.drop("reason")
    ) == to_multiset(orders_df)
    assert set(to_multiset(clean_df.select("order_id")).values()) == {1}
    assert len(warehouse.unused_folders()) == 2
