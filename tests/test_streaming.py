"""Streams that are stopped after writing a batch but before recording it, and so are offered it again."""

from functools import partial
from importlib import import_module

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from martworks.models.staging import stg_customers
from martworks.queries import streams
from martworks.session import changed_settings, get_shuffle_partitions
from martworks.sources.landing import (
    split_into_deliveries,
    write_to_landing,
    read_landing_stream,
)
from martworks.sources.raw import read_raw
from martworks.streaming import alerts, orders, profiles, runner, signups, totals
from martworks.warehouse import Table
from tests.helpers import (
    Stop,
    to_multiset,
    with_read_counter,
    customer,
    day,
    connect_duckdb,
    create_df,
    order,
    explain_plan,
    get_reference_sql,
)

JOBS = {
    streams.load_orders_on_arrival: (orders.upsert_arriving_orders, ["raw_orders"]),
    streams.stream_dedup_orders: (orders.append_distinct_orders, ["raw_orders"]),
    streams.stream_signup_orders: (
        signups.append_signup_orders,
        ["raw_customers", "raw_orders"],
    ),
    streams.stream_daily_revenue: (totals.update_daily_revenue, ["raw_orders"]),
    streams.stream_customer_totals: (totals.update_customer_totals, ["raw_orders"]),
    streams.stream_quality_counts: (totals.update_quality_counts, ["raw_orders"]),
    streams.stream_stuck_orders: (alerts.alert_stuck_orders, ["raw_orders"]),
    streams.stream_profile_scd2: (
        profiles.update_profile_versions,
        ["raw_customer_profile_history"],
    ),
}


def maintain_then_stop(table, stream, apply, *options):
    def apply_then_stop(batch, batch_no):
        apply(batch, batch_no)
        raise Stop

    return runner.maintain(table, stream, apply_then_stop, *options)


@pytest.mark.parametrize("query", JOBS, ids=lambda query: query.__name__)
def test_batch_boundaries_and_replays_change_nothing(
    spark, warehouse, odd_dir, tmp_path, monkeypatch, query
):
    (job, sources), read = JOBS[query], partial(read_raw, spark, odd_dir)
    takes_customers = job in (
        orders.upsert_arriving_orders,
        totals.update_quality_counts,
    )
    static = [stg_customers(read("raw_customers"))] if takes_customers else []

    def deliver(number):
        for name in sources:
            write_to_landing(
                split_into_deliveries(
                    read(name), [day(150)], streams.ARRIVAL_COLUMNS[name]
                )[number],
                str(tmp_path / name),
            )

    def run():
        return job(
            warehouse,
            *[
                read_landing_stream(spark, str(tmp_path / name), name)
                for name in sources
            ],
            *static,
        )

    deliver(0)
    run()
    deliver(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        patch.setattr(import_module(job.__module__), "maintain", maintain_then_stop)
        run()
    expected = connect_duckdb(odd_dir).execute(get_reference_sql(query))
    assert to_multiset(
        run().read().select(*[column[0] for column in expected.description])
    ) == to_multiset(expected.fetchall())


def test_a_restart_reads_only_new_files_and_an_old_delivery_sets_no_order_back(
    spark, warehouse, tmp_path
):
    landing = str(tmp_path / "landing")
    customers = stg_customers(create_df(spark, "raw_customers", [customer(1)]))

    def run():
        return orders.upsert_arriving_orders(
            warehouse, read_landing_stream(spark, landing, "raw_orders", 1), customers
        )

    write_to_landing(
        create_df(spark, "raw_orders", [order(1, 1, status="completed", loaded=3)]),
        landing,
    )
    files = run().read().inputFiles()
    assert run().read().inputFiles() == files
    write_to_landing(
        create_df(
            spark,
            "raw_orders",
            [order(1, 1, status="pending", loaded=2), order(2, -400, loaded=4)],
        ),
        landing,
    )
    table = run()
    assert to_multiset(table.read().select("order_id", "status")) == to_multiset(
        [(1, "completed"), (2, "completed")]
    )

    spark.sql(f"DROP VIEW {table.name}")
    write_to_landing(create_df(spark, "raw_orders", [order(3)]), landing)
    with pytest.raises(StreamingQueryException, match="not in the catalog"):
        run()


def test_a_batch_with_nulls_and_copies_is_read_once_and_not_shuffled_to_be_written(
    spark, warehouse, tmp_path, monkeypatch, either_match
):
    accounts = [customer(1), customer(2, None), customer(2, None), customer(None)]
    landing = str(tmp_path / "landing")
    customers = stg_customers(create_df(spark, "raw_customers", accounts))
    plans, write = [], Table._write

    def record_and_write(table, rows):
        plans.append(explain_plan(rows))
        return write(table, rows)

    def deliver(*rows):
        write_to_landing(create_df(spark, "raw_orders", rows), landing)
        stream, reads = with_read_counter(
            read_landing_stream(spark, landing, "raw_orders")
        )
        table = orders.upsert_arriving_orders(warehouse, stream, customers)
        return (
            to_multiset(table.read().select("order_id", "customer_id", "full_name")),
            reads.value,
        )

    monkeypatch.setattr(Table, "_write", record_and_write)
    deliver(order(1, 5, customer=2), order(2, 5, customer=2))
    later = [
        order(1, 4),
        order(1, 6, status=None),
        order(2, 6),
        order(2, 6),
        order(3, customer=None),
        order(None),
    ]
    expected = to_multiset(
        [(1, 2, None), (1, 2, None), (2, 1, "Ada Byron"), (3, None, None)]
    )
    assert deliver(*later) == (expected, len(later))
    assert deliver() == (expected, 0)
    assert plans and "REBALANCE" not in "".join(plans)


def test_an_order_is_stuck_once_other_orders_move_the_clock_past_its_due_time(
    spark, warehouse, tmp_path
):
    def deliver(*rows):
        write_to_landing(
            create_df(spark, "raw_orders", rows), str(tmp_path / "landing")
        )
        stream = read_landing_stream(spark, str(tmp_path / "landing"), "raw_orders")
        return to_multiset(alerts.alert_stuck_orders(warehouse, stream).read())

    pending = partial(order, status="pending")
    assert not deliver(
        order(3, 1), pending(1, 2), pending(2, 2), pending(3, 2), order(8, 9)
    )
    assert not deliver(order(2, 9), order(9, 50, status="returned"))
    assert deliver(order(9, 10)) == to_multiset([(1, day(2), day(9))])
    assert deliver(pending(1, 11), order(1, 12), order(9, 30)) == to_multiset(
        [(1, day(2), day(9))]
    )


def test_a_stream_with_state_does_not_write_a_file_per_task_and_partition(
    spark, warehouse, tmp_path
):
    write_to_landing(
        create_df(
            spark,
            "raw_orders",
            [order(number, customer=number) for number in range(500)],
        ),
        str(tmp_path / "in"),
    )
    table = totals.update_customer_totals(
        warehouse, read_landing_stream(spark, str(tmp_path / "in"), "raw_orders")
    )
    assert len(table.read().inputFiles()) < warehouse.buckets + get_shuffle_partitions(
        spark
    )


def test_a_running_stream_leaves_the_settings_of_the_session_alone(
    spark, warehouse, tmp_path, monkeypatch
):
    seen, wait = [], StreamingQuery.awaitTermination

    def look_and_wait(query):
        seen.append(get_shuffle_partitions(spark))
        wait(query)
        seen.append(query.lastProgress["stateOperators"][0]["numShufflePartitions"])

    monkeypatch.setattr(StreamingQuery, "awaitTermination", look_and_wait)
    write_to_landing(create_df(spark, "raw_orders", [order(1)]), str(tmp_path / "in"))
    with changed_settings(spark, {"spark.sql.shuffle.partitions": "9"}):
        totals.update_daily_revenue(
            warehouse, read_landing_stream(spark, str(tmp_path / "in"), "raw_orders")
        )
    assert seen == [9, totals.DAILY_STATE_STORES]
