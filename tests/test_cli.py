"""Test the CLI end to end with scheduled and manual workflows."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from martworks import cli
from martworks.operators.checks import Unique
from martworks.plans.build import SHOP_MODELS, get_source_tables
from martworks.queries.marts import FCT_ORDERS_SQL
from martworks.sources.landing import write_to_landing
from martworks.sources.raw import read_raw
from tests.helpers import to_multiset, day


@pytest.fixture
def run(warehouse):
    def run_cli(*args):
        return cli.main(
            ["--root", warehouse.root, "--prefix", warehouse.prefix, *args],
            warehouse.spark,
        )

    return run_cli


def test_commands_return_expected_exit_codes(run, warehouse, odd_dir, capsys):
    assert run("attach", odd_dir) == 0
    assert (
        run("run", "--upstream", "dim_customers", "stg_customer_snapshot_source") == 0
    )
    assert warehouse.contents("marts") == {"dim_customers": "table"}
    assert run("check", "raw_products") == cli.CHECK_FAILED
    assert (
        run(
            "check",
            "raw_products",
            "--warn",
            "unique",
            "--warn",
            "raw_products.product_id.not_null",
        )
        == 0
    )
    assert run("check", "fct_orders") == cli.CHECK_BROKEN
    assert run("freshness", "--as-of", "2025-01-01") == 0
    assert run("freshness", "--as-of", "2030-01-01") == cli.CHECK_FAILED
    assert run("snapshot", "--at", "2025-01-01") == 0
    snapshot_df = warehouse.read("customer_profile_snapshot", "snapshots")
    assert to_multiset(snapshot_df.select("valid_from").distinct()) == to_multiset(
        [(day(1),)]
    )
    assert run("query", "table_audit", odd_dir) == 0
    assert "high_water_mark" in capsys.readouterr().out


@pytest.mark.parametrize("period", ["month", "day"])
def test_detects_and_reconciles_late_arriving_orders_and_customer_rename(
    run, warehouse, csv_folder, capsys, period
):
    def run_and_capture(*args):
        capsys.readouterr()
        assert run("--period", period, *args) == 0
        return capsys.readouterr().out

    def append_and_load(feed, *records):
        with Path(csv_folder, f"{feed}.csv").open("a") as file:
            file.writelines(f"\n{record}" for record in records)
        run_and_capture("load", csv_folder, "--feed", feed)

    def get_names_by_order_id():
        return dict(
            warehouse.read("fct_orders_incremental", "marts")
            .select("order_id", "full_name")
            .collect()
        )

    run_and_capture("load", csv_folder)
    run_and_capture("run", "staging", "marts")
    append_and_load(
        "raw_orders",
        "3,2,1,500,pending,2025-01-04 00:00:00",
        "4,404,1,500,pending,2024-12-31 00:00:00",
    )
    run_and_capture("run", "fct_orders_incremental")
    assert set(get_names_by_order_id()) == {1, 2}
    run_and_capture("run", "fct_orders_incremental", "--look-back", "1")
    assert set(get_names_by_order_id()) == {1, 2, 3}

    assert "2024-12-01" in run_and_capture("drift")
    run_and_capture("backfill", "2024-12")
    assert "2024-12-01" not in run_and_capture("drift")
    assert "404" in run_and_capture(
        "violations", "stg_orders.customer_id.relationships"
    )
    assert "unknown_customer" in run_and_capture("quarantine")

    append_and_load(
        "raw_customer_snapshot",
        "1,Ada King,ada@shop.example,active,2025-02-01 00:00:00",
    )
    assert run_and_capture("repair") == "2 rows renamed\n"
    assert get_names_by_order_id() == {
        1: "Ada King",
        2: "Ada King",
        3: "Bo O'Neil",
        4: None,
    }
    assert "2025-01-01" not in run_and_capture("drift")
    run_and_capture("backfill", "2025-01")
    assert get_names_by_order_id() == {
        1: "Ada King",
        2: "Ada King",
        3: "Bo O'Neil",
        4: None,
    }
    assert "dev.fct_orders_incremental" in run_and_capture("runs", "timings")


def test_fact_jobs_prune_old_raw_partitions_and_lookback_is_idempotent(
    run, warehouse, csv_folder, tmp_path
):
    def append_and_load(*records):
        with Path(csv_folder, "raw_orders.csv").open("a") as file:
            file.writelines(
                f"\n{order_id},1,1,500,pending,{order_date} 00:00:00"
                for order_id, order_date in records
            )
        assert (
            run(
                "load",
                csv_folder,
                "--feed",
                "raw_orders",
                "--feed",
                "raw_customers",
                "--single-line",
            )
            == 0
        )

    append_and_load((9, "2024-06-01"))
    assert run("run", "--upstream", "fct_orders_incremental") == 0
    append_and_load((3, "2025-01-06"), (3, "2025-02-20"), (4, "2024-12-31"))
    assert run("drift", "--output", str(tmp_path / "drift")) == 0
    assert warehouse.spark.read.parquet(str(tmp_path / "drift")).count() == 3
    # Deliberately corrupt the old partition's files so that reading one would fail the run.
    old_files = list(
        Path(warehouse.root).glob("*/raw_orders/**/order_month=2024-06-01/*.parquet")
    )
    assert [file.write_text("not Parquet") for file in old_files]
    lookback_command = ["run", "fct_orders_incremental", "--look-back", "2"]
    for command in (
        lookback_command,
        lookback_command,
        ["backfill", "2024-12"],
        lookback_command,
    ):
        assert run(*command) == 0
    assert to_multiset(
        warehouse.read("fct_orders_incremental", "marts").select("order_id")
    ) == to_multiset(zip([1, 2, 3, 3, 4, 9]))
    assert run("runs", "timings", "--output", str(tmp_path / "timings")) == 0
    assert warehouse.spark.read.parquet(str(tmp_path / "timings")).count() == 5


def test_interrupted_check_blocks_downstream_steps_and_is_rerun(
    run, warehouse, csv_folder, monkeypatch
):
    def raise_stage_failure(*_):
        raise PySparkException("Job aborted due to stage failure")

    with Path(csv_folder, "raw_orders.csv").open("a") as file:
        file.write("\n1,1,1,500,pending,2025-01-04 00:00:00")
    assert run("load", csv_folder, "--strict") == 0
    with monkeypatch.context() as patch:
        patch.setattr(Unique, "failures", raise_stage_failure)
        assert run("daily") == cli.CHECK_BROKEN
    assert "marts_checks" not in warehouse.contents("audit")
    assert run("daily") == cli.CHECK_FAILED


@pytest.mark.parametrize("into", cli.STREAMS)
def test_each_stream_ingests_landing_files(run, warehouse, odd_dir, tmp_path, into):
    write_to_landing(
        read_raw(warehouse.spark, odd_dir, cli.STREAMS[into][1]),
        str(tmp_path / "landing"),
    )
    assert run("attach", odd_dir) == run("run", "stg_customers") == 0
    assert run("ingest", str(tmp_path / "landing"), "--into", into) == 0
    (progress_path,) = Path(warehouse.root).glob("*/*/_progress")
    assert not warehouse.spark.table(".".join(progress_path.parts[-3:-1])).isEmpty()


@pytest.mark.parametrize("layer, name", [(None, "events"), ("marts", "marts.events")])
def test_compact_merges_small_files_and_prints_old_directory(
    run, warehouse, capsys, layer, name
):
    table = warehouse.table("events", layer)
    expected_rows = to_multiset(table.replace(warehouse.spark.range(0, 60, 1, 6)))
    small_files = list(Path(table.home).rglob("*.parquet"))
    assert run("compact", name) == 0
    assert set(capsys.readouterr().out.splitlines()) == {
        str(file.parent) for file in small_files
    }
    assert len(small_files) == 6 and all(file.exists() for file in small_files)
    assert (
        len(table.read().inputFiles()) == 1
        and to_multiset(table.read()) == expected_rows
    )
