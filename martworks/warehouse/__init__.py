"""The storage layer: schemas, views and Parquet tables in the session catalog."""

from martworks.warehouse.layers import Warehouse
from martworks.warehouse.revisions import RevisedTable
from martworks.warehouse.tables import (
    Partitioning,
    Table,
    by_batch,
    by_bucket,
    by_day,
    by_month,
)

__all__ = [
    "Partitioning",
    "RevisedTable",
    "Table",
    "Warehouse",
    "by_batch",
    "by_bucket",
    "by_day",
    "by_month",
]
