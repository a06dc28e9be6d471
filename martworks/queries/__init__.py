"""Expose each job and report as a ``(spark, data_dir) -> DataFrame`` function over a directory of raw Parquet tables.

Jobs that write data run in a temporary warehouse that starts empty. Incremental and streaming jobs process
the directory's batches in arrival order. Each query with an exact result has a matching
``*_SQL`` constant: an independent DuckDB SQL implementation that the tests use as a reference.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from martworks.queries import (
    builds,
    customers,
    estimates,
    history,
    marts,
    predictions,
    quality,
    runs,
    sales,
    staging,
    streams,
    upkeep,
)

JOB_MODULES = (staging, marts, history, builds, upkeep, quality, streams)
QUERY_MODULES = (*JOB_MODULES, sales, customers, runs, estimates, predictions)


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
