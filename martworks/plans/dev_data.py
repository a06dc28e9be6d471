"""Sample the raw tables for development."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from martworks.operators.filters import sample_by_key
from martworks.session import run_concurrently
from martworks.warehouse import Warehouse


def write_customer_sample(
    warehouse: Warehouse,
    tables: Mapping[str, DataFrame],
    fraction: float = 0.1,
    layer: str = "sample",
) -> dict[str, DataFrame]:
    """Write each table's rows for the same deterministic sample of customers, preserving referential integrity."""

    def write_sample(name: str) -> DataFrame:
        return warehouse.table(name, layer).replace(
            sample_by_key(tables[name], "customer_id", fraction)
        )

    return dict(zip(tables, run_concurrently(warehouse.spark, write_sample, tables)))
