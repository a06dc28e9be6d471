"""Build all or selected staging views and marts, and run their data quality checks.

Raw tables are read by name from the target's schema, whether they were loaded from CSV or attached.
Checks run after the build: a failed check is reported but does not block any table from being published.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import replace
from datetime import date, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from martworks.functions.money import DOLLARS_TYPE, sum_dollars
from martworks.models import marts
from martworks.models.staging import STAGING_MODELS, stg_orders
from martworks.models.suite import ALL_CHECKS, MART_CHECKS, STAGING_CHECKS
from martworks.operators.checks import (
    Check,
    CheckResult,
    build_check_report,
    run_checks,
)
from martworks.operators.filters import has_matching_row
from martworks.plans.facts import (
    INCREMENTAL_MART,
    ORDER_PERIODS,
    get_fact_table,
    load_new_facts,
    publish_dated_orders,
    read_staged_orders,
)
from martworks.plans.load import extract_tables, load_feed, load_feeds
from martworks.session import run_concurrently, create_report_df
from martworks.sources.jdbc import Database
from martworks.warehouse.layers import AUDIT, MARTS, STAGING, Warehouse


class ChecksInterrupted(RuntimeError):
    """The job running some checks was aborted, so they have neither passed nor failed. Retry the step."""


class Mart(NamedTuple):
    """A mart's query and the staging views it takes as arguments."""

    query: Callable[..., DataFrame]
    inputs: tuple[str, ...]


MART_MODELS = {
    "fct_orders": Mart(marts.fct_orders, ("stg_orders", "stg_customers")),
    INCREMENTAL_MART: Mart(marts.fct_orders, ("stg_orders", "stg_customers")),
    "dim_customers": Mart(marts.dim_customers, ("stg_customers", "stg_orders")),
    "dim_customer_profile_scd2": Mart(
        marts.dim_customer_profile_scd2, ("stg_customer_profile_history",)
    ),
}
LAYERS = {STAGING: STAGING_MODELS, MARTS: MART_MODELS}
# Models built from the four tables in the shop's source database, which keeps no history.
SHOP_MODELS = (
    "stg_customers",
    "stg_orders",
    "stg_products",
    "stg_product2",
    "fct_orders",
    "dim_customers",
)


def get_layer(name: str) -> str | None:
    """Return a model's layer, or None for a raw table."""
    return next((layer for layer, models in LAYERS.items() if name in models), None)


def read_model(warehouse: Warehouse, name: str) -> DataFrame:
    """Read a raw table, staging view or mart by logical name, dropping any date partition column."""
    return warehouse.read(name, get_layer(name)).drop(*ORDER_PERIODS)


def resolve_selection(names: Iterable[str]) -> list[str]:
    """Return the deduplicated table names, expanding each layer name to all of its models."""
    return list(
        dict.fromkeys(table for name in names for table in LAYERS.get(name, [name]))
    )


def include_upstream(names: Iterable[str]) -> list[str]:
    """Return the selected models and their upstream staging views."""
    names = resolve_selection(names)
    inputs = [
        view
        for name in names
        if name in MART_MODELS
        for view in MART_MODELS[name].inputs
    ]
    return list(dict.fromkeys([*inputs, *names]))


def get_source_tables(names: Iterable[str]) -> list[str]:
    """Return the raw tables that the selected models depend on."""
    return [
        STAGING_MODELS[name].source
        for name in include_upstream(names)
        if name in STAGING_MODELS
    ]


def build_models(
    warehouse: Warehouse,
    names: Iterable[str],
    *,
    upstream: bool = False,
    full_refresh: bool = False,
    look_back: timedelta | None = None,
    run_id: str | None = None,
    dev_days: int | None = None,
    today: date | None = None,
) -> None:
    """Build only the selected models: publish the staging views, then write the marts concurrently.

    ``upstream`` adds the views that the marts read. ``full_refresh`` and ``look_back`` apply to the incremental
    mart; see ``load_new_facts``. Models already built under this ``run_id`` are skipped, so an interrupted run resumes.
    With ``dev_days``, the ``dev`` target stages only orders on or after ``today`` minus that many days. ``today``
    defaults to the date the view is queried. Other targets ignore both.
    """
    names = include_upstream(names) if upstream else resolve_selection(names)
    if unknown := [name for name in names if get_layer(name) is None]:
        raise ValueError(f"Unknown models: {', '.join(unknown)}.")
    pending = [
        name
        for name in names
        if not run_id or warehouse.table(name, get_layer(name)).stamp() != run_id
    ]

    def publish_staging_view(name: str) -> None:
        model = STAGING_MODELS[name]
        with warehouse.run_log.step("model", name):
            if model is stg_orders:
                if dev_days is not None and warehouse.target == "dev":
                    today_sql = (
                        f"DATE '{today:%Y-%m-%d}'" if today else "current_date()"
                    )
                    cutoff_sql = (
                        f"CAST(date_sub({today_sql}, {dev_days:d}) AS TIMESTAMP_NTZ)"
                    )
                    model = replace(
                        model, where=f"{model.where} AND ordered_at >= {cutoff_sql}"
                    )
                publish_dated_orders(warehouse, model)
            raw_table = warehouse.table(model.source)
            warehouse.publish_view(
                name,
                STAGING,
                model.sql(raw_table.name, raw_table.read().columns),
                run_id,
            )

    def write_mart(name: str) -> None:
        mart = MART_MODELS[name]
        with warehouse.run_log.step("model", name) as result:
            inputs = [warehouse.read(view, STAGING) for view in mart.inputs]
            if name != INCREMENTAL_MART:
                result.count_rows = (
                    warehouse.table(name, MARTS)
                    .replace(mart.query(*inputs), run_id)
                    .count
                )
            elif copy_facts:
                get_fact_table(warehouse, name).replace(
                    warehouse.read("fct_orders", MARTS), run_id
                )
            else:
                options = {
                    "full_refresh": full_refresh,
                    "look_back": look_back,
                    "run_id": run_id,
                }
                load_new_facts(
                    warehouse, read_staged_orders(warehouse), inputs[1], **options
                )

    run_concurrently(
        warehouse.spark,
        publish_staging_view,
        [name for name in pending if name in STAGING_MODELS],
    )
    # On an initial load or full refresh the incremental mart equals fct_orders, so copy it to avoid a second join.
    facts = ["fct_orders", INCREMENTAL_MART]
    copy_facts = set(facts) <= set(pending) and (
        full_refresh or not get_fact_table(warehouse, INCREMENTAL_MART).exists()
    )
    independent = [
        [name]
        for name in pending
        if name in MART_MODELS and not (copy_facts and name in facts)
    ]
    run_concurrently(
        warehouse.spark,
        lambda chain: list(map(write_mart, chain)),
        [facts, *independent] if copy_facts else independent,
    )


def build_target(
    warehouse: Warehouse,
    limit: bool = False,
    today: date | None = None,
    days: int = 100,
) -> None:
    """Run a full refresh of every view and mart for the warehouse's target.

    With ``limit``, the ``dev`` target keeps only orders on or after ``today`` minus ``days``: future orders are kept
    and undated ones are dropped. Other targets are not filtered, so all targets can share one schedule.
    """
    build_models(
        warehouse,
        LAYERS,
        full_refresh=True,
        dev_days=days if limit else None,
        today=today,
    )


def build_from_database(
    warehouse: Warehouse, database: Database, tables: Mapping[str, str] | None = None
) -> None:
    """Build the ``SHOP_MODELS`` from a database without modifying it. See ``extract_tables`` for details.

    ``tables`` maps logical source names to database table names where they differ.
    """
    sources = {name: name for name in get_source_tables(SHOP_MODELS)}
    if unknown := set(tables or ()) - set(sources):
        raise ValueError(f"Unknown sources: {', '.join(sorted(unknown))}.")
    extract_tables(warehouse, database, {**sources, **(tables or {})})
    build_models(warehouse, SHOP_MODELS)


def check_tables(
    warehouse: Warehouse,
    tables: Iterable[str] | None = None,
    severities: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run the checks for the selected tables and layers, or all checks by default.

    ``severities`` maps a check type (``relationships``) or a check ID (``stg_orders.status.not_null``)
    to ``warn`` or ``fail`` for this run.
    """
    known_tables = {check.table for check in ALL_CHECKS} | set(MART_MODELS)
    tables = known_tables if tables is None else set(resolve_selection(tables))
    if unknown := tables - known_tables:
        raise ValueError(f"Unknown tables: {', '.join(sorted(unknown))}.")
    overrides = severities or {}
    if unknown := set(overrides) - {
        label for check in ALL_CHECKS for label in (check.name, check.id)
    }:
        raise ValueError(f"Unknown checks: {', '.join(sorted(unknown))}.")

    def override_severity(check: Check) -> Check:
        default_severity = overrides.get(check.name, check.severity)
        return replace(check, severity=overrides.get(check.id, default_severity))

    checks = [override_severity(check) for check in ALL_CHECKS if check.table in tables]
    return build_check_report(warehouse.spark, _run_and_log_checks(warehouse, checks))


def get_violations(warehouse: Warehouse, check_id: str) -> DataFrame:
    """Return the rows or values that violate a check, such as ``stg_orders.order_id.unique``."""
    checks = {check.id: check for check in ALL_CHECKS}
    if check_id not in checks:
        raise ValueError(f"Unknown check: {check_id}.")
    return checks[check_id].violations(partial(read_model, warehouse))


def refresh_layer(warehouse: Warehouse, scope: str | None = None) -> DataFrame:
    """Rebuild one layer (staging by default) and return its check results."""
    scope = (scope or "").strip() or STAGING
    if scope not in LAYERS:
        raise ValueError(f"The scope is one of {', '.join(LAYERS)}, not {scope!r}.")
    build_models(warehouse, [scope])
    return check_tables(warehouse, [scope])


def build_warehouse(
    warehouse: Warehouse, csv_folder: str, **load_options: bool
) -> DataFrame:
    """Build raw tables, views and marts from CSV, then write and return the check results in ``audit.quality_report``."""
    load_feeds(warehouse, csv_folder, **load_options)
    build_models(warehouse, LAYERS)
    return warehouse.table("quality_report", AUDIT).replace(check_tables(warehouse))


def build_by_layer(warehouse: Warehouse, run_id: str) -> DataFrame:
    """Run the daily build: staging, marts, staging checks and, if none of those fail, mart checks.

    Results are written to ``audit.staging_checks`` and ``audit.marts_checks``. Rerunning with the same
    ``run_id`` (e.g. the date) runs only the unfinished steps. Returns one row per model, with a null
    ``failed_checks`` if its layer's checks were skipped. If a check's job is aborted, its step is left
    unfinished and ``ChecksInterrupted`` is raised.
    """
    models = resolve_selection(LAYERS)
    build_models(warehouse, models, run_id=run_id)

    def run_layer_checks(layer: str, checks: Sequence[Check]) -> list[str]:
        audit_table = warehouse.table(f"{layer}_checks", AUDIT)
        if audit_table.stamp() != run_id:
            results = _run_and_log_checks(warehouse, checks)
            interrupted_ids = [
                result.check.id for result in results if result.interrupted
            ]
            audit_table.replace(
                build_check_report(warehouse.spark, results),
                None if interrupted_ids else run_id,
            )
            if interrupted_ids:
                raise ChecksInterrupted(
                    f"These checks were interrupted: {', '.join(interrupted_ids)}."
                )
        return [
            row.table_name
            for row in audit_table.read().where(col("status") == "fail").collect()
        ]

    staging_failures = run_layer_checks(STAGING, STAGING_CHECKS)
    failures = staging_failures + run_layer_checks(
        MARTS, () if staging_failures else MART_CHECKS
    )

    def summarize_model(name: str) -> tuple:
        layer = get_layer(name)
        failed_checks = (
            None if layer == MARTS and staging_failures else failures.count(name)
        )
        return (
            name,
            layer,
            stored_as[name],
            read_model(warehouse, name).count(),
            failed_checks,
        )

    stored_as = warehouse.contents(STAGING) | warehouse.contents(MARTS)
    schema = "table_name STRING, layer STRING, stored_as STRING, row_count BIGINT, failed_checks BIGINT"
    return create_report_df(
        warehouse.spark,
        run_concurrently(warehouse.spark, summarize_model, models),
        schema,
    )


def refresh_history(
    warehouse: Warehouse, csv_folder: str, **load_options: bool
) -> DataFrame:
    """Load only the profile change log, rebuild its dimension, and report the row count at each stage."""
    load_result = load_feed(
        warehouse, csv_folder, "raw_customer_profile_history", **load_options
    )
    build_models(warehouse, ["dim_customer_profile_scd2"], upstream=True)
    staged_rows = read_model(warehouse, "stg_customer_profile_history").count()
    return read_model(warehouse, "dim_customer_profile_scd2").agg(
        lit(load_result.loaded_rows).cast("bigint").alias("loaded_rows"),
        lit(staged_rows).cast("bigint").alias("staged_rows"),
        count("*").alias("row_count"),
        count_if("is_current").alias("current_rows"),
    )


def normalize_prices_if_mixed(warehouse: Warehouse) -> DataFrame:
    """Publish ``stg_product2`` if any raw price is already in dollars; report ``built`` or ``skipped``."""
    if not has_matching_row(warehouse.read("raw_products2"), col("is_dollar")):
        schema = f"outcome STRING, product_rows BIGINT, total_dollars {DOLLARS_TYPE}"
        return create_report_df(warehouse.spark, [("skipped", None, None)], schema)
    build_models(warehouse, ["stg_product2"])
    return read_model(warehouse, "stg_product2").agg(
        lit("built").alias("outcome"),
        count("*").alias("product_rows"),
        sum_dollars("price_dollars").alias("total_dollars"),
    )


def _run_and_log_checks(
    warehouse: Warehouse, checks: Sequence[Check]
) -> list[CheckResult]:
    results = run_checks(warehouse.spark, partial(read_model, warehouse), checks)
    for result in results:
        warehouse.run_log.add("test", result.check.id, result.status, result.failures)
    return results
