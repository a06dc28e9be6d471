"""Run the warehouse's jobs from a shell or a scheduler.

The exit status is 1 if a check fails or a source is stale, 3 if none fails but one cannot run, 4 if an erasure leaves
folders to expire, else 0.
"""

from __future__ import annotations

import argparse
import hashlib
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from martworks.models.profiles import deduplicate_profiles
from martworks.models.suite import check_source_freshness
from martworks.plans import build, erasure, facts, history, load
from martworks.plans.quarantine import quarantine_orders
from martworks.plans.run_logs import archived_run, get_log_dir
from martworks.queries import get_all_queries
from martworks.reports import runs
from martworks.session import build_session, cached
from martworks.sources.jdbc import Database
from martworks.sources.landing import read_landing_stream
from martworks.sources.raw import FEED_SCHEMAS, register_raw_tables
from martworks.sources.run_logs import read_log_files
from martworks.streaming import alerts, orders, profiles, totals
from martworks.warehouse.compaction import TARGET_FILE_BYTES, compact_small_files
from martworks.warehouse.layers import PERIODS, STAGING, Warehouse

CHECK_FAILED, CHECK_BROKEN, COPIES_LEFT = 1, 3, 4
MAX_DISPLAY_ROWS = 100
OUTPUT_HELP = "write the whole result to this new folder, as Parquet"
CURRENT_PROFILES_MODEL = "stg_customer_snapshot_source"
RUN_REPORTS = {
    "failures": runs.run_failures,
    "timings": runs.run_timings,
    "streaks": runs.failure_streaks,
}
# Each streaming job, the raw table whose files it reads, and the static tables that it looks into.
STREAMS = {
    "facts": (orders.upsert_arriving_orders, "raw_orders", ["stg_customers"]),
    "distinct-orders": (orders.append_distinct_orders, "raw_orders", []),
    "daily-revenue": (totals.update_daily_revenue, "raw_orders", []),
    "customer-totals": (totals.update_customer_totals, "raw_orders", []),
    "quality-counts": (totals.update_quality_counts, "raw_orders", ["raw_customers"]),
    "stuck-orders": (alerts.alert_stuck_orders, "raw_orders", []),
    "profile-versions": (
        profiles.update_profile_versions,
        "raw_customer_profile_history",
        [],
    ),
}


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("martworks").setLevel(logging.INFO)
    # A warehouse must outlive the process, so its catalog is the cluster's metastore or an embedded one.
    catalog = "in-memory" if args.job in (_query, _queries) else "hive"
    spark = spark or build_session(
        settings={"spark.sql.catalogImplementation": catalog}
    )
    root = args.root or spark.conf.get("spark.sql.warehouse.dir")
    warehouse = Warehouse(
        spark,
        root,
        args.target,
        prefix=args.prefix,
        buckets=args.buckets,
        period=args.period,
    )
    with archived_run(warehouse, args.command):
        return args.job(warehouse, args) or 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="martworks", description=__doc__)
    parser.add_argument(
        "--root",
        help="folder of the warehouse's files (default: spark.sql.warehouse.dir)",
    )
    parser.add_argument(
        "--target", default="dev", help="dev, prod or a name of your own"
    )
    parser.add_argument("--prefix", default="", help="text before every schema name")
    parser.add_argument(
        "--buckets",
        type=int,
        default=8,
        help="partitions of the stored profile change log",
    )
    parser.add_argument(
        "--period",
        choices=PERIODS,
        default="month",
        help="span of a partition of the order tables",
    )
    commands = parser.add_subparsers(required=True, dest="command", metavar="command")
    now = datetime.now(timezone.utc).replace(tzinfo=None)

    def command(
        job: Callable[[Warehouse, argparse.Namespace], int | None],
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(
            job.__name__.lstrip("_"), help=job.__doc__, description=job.__doc__
        )
        options.set_defaults(job=job)
        return options

    command(_attach).add_argument("data_dir")
    command(_daily).add_argument("--run-id", default=now.date().isoformat())
    command(_refresh).add_argument("scope", nargs="?")
    command(_prices)
    command(_freshness).add_argument(
        "--as-of", type=datetime.fromisoformat, default=now
    )
    command(_snapshot).add_argument("--at", type=datetime.fromisoformat, default=now)
    command(_drift).add_argument("--output", help=OUTPUT_HELP)
    command(_backfill).add_argument("months", nargs="+", type=_month, metavar="YYYY-MM")
    command(_repair)
    command(_quarantine)
    command(_erase).add_argument(
        "ids", help="a Parquet table with the customer_id of each customer to erase"
    )
    command(_unused)
    command(_queries)

    for job in (_build, _history, _load):
        options = command(job)
        options.add_argument("csv_folder")
        options.add_argument(
            "--strict",
            action="store_true",
            help="refuse a feed that has a rejected record",
        )
        options.add_argument(
            "--single-line",
            action="store_true",
            help="no field holds a line break: save a scan",
        )
        if job is _load:
            options.add_argument(
                "--feed",
                action="append",
                choices=FEED_SCHEMAS,
                help="load only this feed",
            )

    options = command(_run)
    options.add_argument("models", nargs="+")
    options.add_argument(
        "--upstream", action="store_true", help="also publish the views that they read"
    )
    options.add_argument(
        "--full-refresh",
        action="store_true",
        help="rebuild the incremental mart from scratch",
    )
    options.add_argument(
        "--look-back",
        type=_days,
        metavar="DAYS",
        help="let the incremental mart take late orders",
    )
    options.add_argument(
        "--run-id",
        help="skip what this run has built (default with a look-back: its input files)",
    )
    options.add_argument(
        "--dev-days",
        type=int,
        metavar="DAYS",
        help="on the dev target, stage only recent orders",
    )
    options.add_argument(
        "--today",
        type=date.fromisoformat,
        help="the day that --dev-days counts back from",
    )

    options = command(_pull)
    options.add_argument("jdbc_url")
    options.add_argument(
        "--table",
        nargs=2,
        action="append",
        default=[],
        metavar=("SOURCE", "DATABASE_TABLE"),
    )
    options.add_argument(
        "--connections", type=int, default=8, help="the most that are open at once"
    )

    options = command(_compact)
    options.add_argument("table", metavar="[LAYER.]TABLE")
    options.add_argument(
        "--file-bytes",
        type=int,
        default=TARGET_FILE_BYTES,
        help="the size that files aim for",
    )

    options = command(_check)
    options.add_argument("tables", nargs="*")
    options.add_argument(
        "--warn",
        action="append",
        default=[],
        metavar="CHECK",
        help="let this check only warn",
    )

    options = command(_violations)
    options.add_argument("check", metavar="TABLE.COLUMN.CHECK")
    options.add_argument("--output", help=OUTPUT_HELP)

    options = command(_ingest)
    options.add_argument("landing_folder")
    options.add_argument(
        "--into", choices=STREAMS, default="facts", help="the table to keep current"
    )

    options = command(_runs)
    options.add_argument("report", choices=RUN_REPORTS)
    options.add_argument(
        "--folder",
        help="read the JSON logs under this folder instead of the warehouse's own",
    )
    options.add_argument("--output", help=OUTPUT_HELP)

    options = command(_query)
    options.add_argument("name", choices=get_all_queries(), metavar="name")
    options.add_argument("data_dir")
    options.add_argument("--output", help=OUTPUT_HELP)
    return parser


def _month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _days(text: str) -> timedelta:
    return timedelta(days=float(text))


def _build(warehouse: Warehouse, args: argparse.Namespace) -> int:
    """Load CSV files, build all views and marts, and run all checks."""
    return _get_exit_code(
        build.build_warehouse(warehouse, args.csv_folder, **_get_load_options(args))
    )


def _load(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Load CSV files into the raw tables."""
    _show_or_write(
        load.load_feeds(
            warehouse,
            args.csv_folder,
            args.feed or FEED_SCHEMAS,
            **_get_load_options(args),
        )
    )


def _attach(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Use a folder of Parquet tables as the raw tables, without copying them."""
    register_raw_tables(warehouse, args.data_dir)


def _run(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Build the named views, marts and layers."""
    run_id = args.run_id
    if args.look_back is not None and not run_id:
        files = sorted(
            file
            for name in build.get_source_tables(args.models)
            for file in warehouse.read(name).inputFiles()
        )
        run_id = hashlib.sha256(
            repr((files, args.look_back, args.full_refresh)).encode()
        ).hexdigest()
    options = {
        "upstream": args.upstream,
        "full_refresh": args.full_refresh,
        "look_back": args.look_back,
    }
    build.build_models(
        warehouse,
        args.models,
        run_id=run_id,
        dev_days=args.dev_days,
        today=args.today,
        **options,
    )


def _pull(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Read customers, orders and price lists from a database, and build their views and marts."""
    build.build_from_database(
        warehouse,
        Database(warehouse.spark, args.jdbc_url, args.connections),
        dict(args.table),
    )


def _refresh(warehouse: Warehouse, args: argparse.Namespace) -> int:
    """Rebuild and check one layer: staging (the default) or marts."""
    return _get_exit_code(build.refresh_layer(warehouse, args.scope))


def _daily(warehouse: Warehouse, args: argparse.Namespace) -> int:
    """Build and check layer by layer, resuming the day's run if it was stopped."""
    try:
        summary = build.build_by_layer(warehouse, args.run_id)
    except build.ChecksInterrupted as interruption:
        print(interruption)
        return CHECK_BROKEN
    _show_or_write(summary)
    return 0 if summary.where("failed_checks > 0").isEmpty() else CHECK_FAILED


def _history(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Load the profile change log, rebuild its dimension and print the row counts."""
    _show_or_write(
        build.refresh_history(warehouse, args.csv_folder, **_get_load_options(args))
    )


def _prices(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Publish the normalised price list if its units are mixed."""
    _show_or_write(build.normalize_prices_if_mixed(warehouse))


def _check(warehouse: Warehouse, args: argparse.Namespace) -> int:
    """Run the checks of the named tables and layers, or all."""
    return _get_exit_code(
        build.check_tables(
            warehouse, args.tables or None, dict.fromkeys(args.warn, "warn")
        )
    )


def _violations(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Show the rows or values that fail one check."""
    _show_or_write(build.get_violations(warehouse, args.check), args.output)


def _quarantine(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Split the raw orders into clean and quarantined ones, and count the latter by reason."""
    held = quarantine_orders(
        warehouse, *_read_tables(warehouse, "raw_orders", "raw_customers")
    )
    _show_or_write(held.groupBy("reason").count())


def _freshness(warehouse: Warehouse, args: argparse.Namespace) -> int:
    """Grade the age of the newest customers and orders."""
    with cached(check_source_freshness(warehouse.read, [args.as_of])) as grades:
        _show_or_write(grades)
        return 0 if grades.where("status = 'error'").isEmpty() else CHECK_FAILED


def _snapshot(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Record the current customer profiles in their snapshot."""
    history.snapshot_profiles(warehouse, args.at)


def _drift(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Show the months in which the incremental mart differs from a full rebuild."""
    stored = facts.get_fact_table(warehouse, facts.INCREMENTAL_MART).read()
    _show_or_write(
        facts.compute_monthly_drift(stored, *_read_fact_sources(warehouse)).orderBy(
            "order_month"
        ),
        args.output,
    )


def _backfill(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Rebuild some months of the incremental mart, to take in their late orders."""
    table = facts.get_fact_table(warehouse, facts.INCREMENTAL_MART)
    facts.backfill_months(table, *_read_fact_sources(warehouse), args.months)


def _repair(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Give the incremental mart's rows the names of the current profiles."""
    renames = facts.repair_names(
        warehouse, facts.INCREMENTAL_MART, _read_current_profiles(warehouse)
    )
    print(f"{renames.count()} rows renamed")


def _erase(warehouse: Warehouse, args: argparse.Namespace) -> int:
    """Erase customers' names and addresses from the stored tables, and print the old folders that must go too."""
    report, folders = erasure.erase_customers(
        warehouse, warehouse.spark.read.parquet(args.ids)
    )
    _show_or_write(report.orderBy("table_name", "column_name"))
    print(*folders, sep="\n")
    return COPIES_LEFT if folders else 0


def _compact(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Merge a table's small files, and print the old folders that can be expired."""
    layer, _, name = args.table.rpartition(".")
    print(
        *compact_small_files(warehouse.stored(name, layer), args.file_bytes), sep="\n"
    )


def _ingest(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Take in the files that have landed since the last run."""
    job, source, static = STREAMS[args.into]
    job(
        warehouse,
        read_landing_stream(warehouse.spark, args.landing_folder, source),
        *_read_tables(warehouse, *static),
    )


def _runs(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Report on the logs of past runs."""
    _show_or_write(
        RUN_REPORTS[args.report](
            read_log_files(warehouse.spark, args.folder or get_log_dir(warehouse))
        ),
        args.output,
    )


def _unused(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Print the folders that no table reads any more."""
    for folder in warehouse.unused_folders():
        print(folder)


def _queries(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, query in get_all_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _query(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of raw Parquet tables, leaving the warehouse alone."""
    _show_or_write(
        get_all_queries()[args.name](warehouse.spark, args.data_dir), args.output
    )


def _get_load_options(args: argparse.Namespace) -> dict[str, bool]:
    return {"strict": args.strict, "quoted_line_breaks": not args.single_line}


def _read_current_profiles(warehouse: Warehouse) -> DataFrame:
    return deduplicate_profiles(build.read_model(warehouse, CURRENT_PROFILES_MODEL))


def _read_fact_sources(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """The orders and the names that upkeep goes by. The names are those that a repair gives, so none undoes one."""
    customers = build.read_model(warehouse, "stg_customers")
    if warehouse.table(CURRENT_PROFILES_MODEL, STAGING).exists():
        customers = facts.with_current_names(
            customers, _read_current_profiles(warehouse)
        )
    return facts.read_staged_orders(warehouse), customers


def _read_tables(warehouse: Warehouse, *names: str) -> list[DataFrame]:
    return [build.read_model(warehouse, name) for name in names]


def _show_or_write(rows: DataFrame, output: str | None = None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show(MAX_DISPLAY_ROWS, truncate=False)


def _get_exit_code(report: DataFrame) -> int:
    _show_or_write(report.orderBy("table_name", "column_name", "check_name"))
    statuses = {row.status for row in report.collect()}
    return (
        CHECK_FAILED
        if "fail" in statuses
        else CHECK_BROKEN if "error" in statuses else 0
    )
