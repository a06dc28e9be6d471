"""High-cardinality aggregations whose task size stays bounded as the table grows.

Spark partially aggregates everything a task reads or generates in a hash table. When few rows share a group, that
table holds them all, and a task sized by its compressed input needs gigabytes of memory. To avoid this, the rows are
repartitioned before aggregating, with the task count derived from the row count.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from martworks.functions.columns import Names, as_name_list
from martworks.operators.skew import find_hot_keys
from martworks.session import get_shuffle_partitions

ROWS_PER_TASK_CONF = "spark.martworks.taskRows"
DEFAULT_ROWS_PER_TASK = 500_000


def compute_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the task count at ``spark.martworks.taskRows`` rows each. Small inputs are still spread across cores."""
    rows_per_task = int(spark.conf.get(ROWS_PER_TASK_CONF, str(DEFAULT_ROWS_PER_TASK)))
    return max(
        math.ceil(row_count / rows_per_task),
        min(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism),
    )


def repartition_and_aggregate(
    df: DataFrame,
    key: Names,
    aggregate: Callable[[DataFrame], DataFrame],
    row_count: int | None = None,
    like: DataFrame | None = None,
) -> DataFrame:
    """Repartition ``df`` by ``key`` and apply ``aggregate``, which must never combine rows with different keys.

    Null is treated as a regular key. ``row_count`` estimates the rows aggregated, for when ``aggregate`` expands its
    input first. ``like`` is a proxy table with similar keys that is cheaper to count and sample. Hot keys skip the
    repartition, which would send each to a single task, and use regular map-side aggregation instead.
    """
    key = as_name_list(key)
    like = df if like is None else like
    num_tasks = compute_task_count(
        df.sparkSession, like.count() if row_count is None else row_count
    )
    hot_keys = find_hot_keys(like, key, num_tasks)
    if not hot_keys:
        return aggregate(df.repartition(num_tasks, *key))
    is_hot = hot_keys.contains(*key)
    return aggregate(df.where(~is_hot).repartition(num_tasks, *key)).unionByName(
        aggregate(df.where(is_hot))
    )
