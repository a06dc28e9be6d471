"""Tests for erasure and compaction: table contents, files left on disk and failure recovery."""

import math
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from martworks import Warehouse, cli
from martworks.plans.erasure import erase_customers
from martworks.queries.upkeep import ORDERS_BY_MONTH_SQL, compact_order_files
from martworks.reports.revenue import revenue_restatements
from martworks.warehouse.compaction import collect_file_stats, compact_small_files
from martworks.warehouse.tables import Table, by_month
from tests.helpers import Stop, to_multiset, day, connect_duckdb, create_df, order

MONTH_PARTITIONING = by_month("ordered_at", "order_month")
FACT_SCHEMA = "customer_id BIGINT, full_name STRING, ordered_at TIMESTAMP_NTZ"
# The customer names are synthetic.
FACTS = [
    (1, "Gone", day(1)),
    (1, "Gone", day(1)),
    (1, "", None),
    (1, None, day(40)),
    (None, "Stays", day(40)),
]
FACTS_AFTER_ERASURE = [
    (1, None, day(1)),
    (1, None, day(1)),
    (1, None, None),
    *FACTS[3:],
]


def list_parquet_files(directory):
    return set(Path(directory).rglob("*.parquet"))


def read_names_on_disk(table):
    return {
        name
        for file in list_parquet_files(table.home)
        for name in pq.ParquetFile(file).read()["full_name"].to_pylist()
    }


def run_with_injected_failure(monkeypatch, method_name, job):
    def fail(*args, **kwargs):
        raise Stop

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(Table, method_name, fail)
        job()


@pytest.fixture
def facts(spark, warehouse):
    table = warehouse.table("fct_orders_incremental", "marts", MONTH_PARTITIONING)
    table.replace(create_df(spark, FACT_SCHEMA, FACTS).coalesce(1), stamp="monday")
    return table


def test_interrupted_erasure_completes_on_retry_and_purges_pii_from_disk(
    spark, warehouse, facts, monkeypatch
):
    ids_df = create_df(spark, "customer_id INT", [(1,), (1,), (None,), (7,)])
    february_files = {
        file for file in list_parquet_files(facts.home) if "2025-02" in str(file)
    }
    run_with_injected_failure(
        monkeypatch, "_finish_switch", lambda: erase_customers(warehouse, ids_df)
    )

    report_df, remaining_dirs = erase_customers(warehouse, ids_df)
    expected = to_multiset([("fct_orders_incremental", "full_name", 5, 3, 1)])
    assert (to_multiset(report_df), remaining_dirs) == (expected, [])
    assert (to_multiset(facts.read()), facts.stamp()) == (
        to_multiset(FACTS_AFTER_ERASURE),
        "monday",
    )
    assert read_names_on_disk(facts) == {None, "Stays"}
    assert february_files and february_files < list_parquet_files(facts.home)

    files = list_parquet_files(warehouse.root)
    assert to_multiset(erase_customers(warehouse, ids_df).report) == expected
    assert list_parquet_files(warehouse.root) == files


def test_erasure_reports_but_does_not_delete_directories_from_previous_run(
    spark, warehouse, facts, tmp_path, capsys
):
    files = list_parquet_files(facts.home)
    ids_path = str(tmp_path / "ids")
    create_df(spark, "customer_id BIGINT", [(1,)]).write.parquet(ids_path)
    assert (
        cli.main(
            ["--root", warehouse.root, "--prefix", warehouse.prefix, "erase", ids_path],
            spark,
        )
        == cli.COPIES_LEFT
    )
    reported_dirs = {
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(warehouse.root)
    }
    assert reported_dirs == {
        str(file.parent) for file in files if "2025-02" not in str(file)
    }
    assert files < list_parquet_files(facts.home)
    assert to_multiset(facts.read()) == to_multiset(FACTS_AFTER_ERASURE)


def test_interrupted_compaction_completes_on_retry_and_skips_compact_partitions(
    spark, facts, monkeypatch
):
    facts.append(create_df(spark, FACT_SCHEMA, FACTS[:3]))
    february_files = {
        file for file in list_parquet_files(facts.home) if "2025-02" in str(file)
    }
    run_with_injected_failure(
        monkeypatch, "_switch", lambda: compact_small_files(facts)
    )
    run_with_injected_failure(
        monkeypatch, "_finish_switch", lambda: compact_small_files(facts)
    )

    assert compact_small_files(facts) == []
    files = list_parquet_files(facts.home)
    assert len(files) == 3 and february_files < files
    assert (to_multiset(facts.read()), facts.stamp()) == (
        to_multiset(FACTS + FACTS[:3]),
        "monday",
    )
    compact_small_files(facts)
    assert list_parquet_files(facts.home) == files


def test_compaction_writes_balanced_files_for_large_table_with_duplicates(
    spark, warehouse
):
    warehouse.table("events").replace(
        spark.range(0, 12_000, 1, 12).selectExpr("IF(id % 2 = 0, 0, xxhash64(id)) AS n")
    )
    table = Warehouse(spark, warehouse.root, prefix=warehouse.prefix).stored("events")
    rows_before = to_multiset(table.read())
    size_bytes = collect_file_stats(table)[None].bytes
    assert len(compact_small_files(table, math.ceil(size_bytes / 3))) == 1
    rows_per_file = to_multiset(table.read().select("_metadata.file_name")).values()
    assert len(rows_per_file) == 3 and max(rows_per_file) < 1.2 * min(rows_per_file)
    assert to_multiset(table.read()) == rows_before


def test_compaction_preserves_monthly_order_metrics(spark, odd_dir):
    monthly_rows = compact_order_files(spark, odd_dir).collect()
    assert to_multiset(row[:4] for row in monthly_rows) == to_multiset(
        connect_duckdb(odd_dir).execute(ORDERS_BY_MONTH_SQL).fetchall()
    )
    assert all(
        row.files_before >= row.loads and row.files_after == 1 for row in monthly_rows
    )


def test_revenue_is_restated_for_repriced_redated_and_cancelled_orders(spark):
    order_rows = [
        *[order(1, 5, cents=100)] * 2,
        order(2, 6, cents=None),
        order(1, 5, cents=250, loaded=35),
        order(2, 33, cents=70, loaded=35),
        order(1, 5, cents=250, loaded=65),
        order(1, 5, cents=250, loaded=65, status="cancelled"),
        order(3, None, loaded=65),
    ]
    january, february, march = (date(2025, month, 1) for month in (1, 2, 3))
    assert to_multiset(
        revenue_restatements(create_df(spark, "raw_orders", order_rows))
    ) == to_multiset(
        [
            (january, january, 2, 0, 0, 2, Decimal("1.00"), Decimal("1.00")),
            (february, january, 0, 1, 1, 1, Decimal("2.50"), Decimal("1.50")),
            (february, february, 1, 0, 0, 1, Decimal("0.70"), Decimal("0.70")),
            (march, january, 0, 1, 0, 0, Decimal("0.00"), Decimal("-2.50")),
        ]
    )
