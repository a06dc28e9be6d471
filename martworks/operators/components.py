"""Connected components of an undirected graph stored as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from martworks.functions.columns import Names, as_name_list, all_not_null
from martworks.operators.grouping import repartition_and_aggregate, compute_task_count
from martworks.operators.skew import lookup_join
from martworks.session import materialize


def build_star_edges(df: DataFrame, node_column: str, group_key: Names) -> DataFrame:
    """Link each node to the minimum node with the same ``group_key``, in column ``linked_to``, omitting self-loops.

    A star gives the same connectivity as all pairwise edges, with at most one edge per member.
    """
    group_key = as_name_list(group_key)
    members = df.where(all_not_null(node_column, *group_key)).select(
        node_column, *group_key
    )
    min_max_aggs = F.min(node_column).alias("linked_to"), F.max(node_column).alias(
        "_greatest"
    )
    member_count = members.count()
    hubs = repartition_and_aggregate(
        members,
        group_key,
        lambda part: part.groupBy(*group_key).agg(*min_max_aggs),
        member_count,
    )
    hubs = hubs.where(col("linked_to") < col("_greatest")).drop("_greatest")
    edges = lookup_join(
        members,
        hubs,
        group_key,
        "inner",
        tasks=compute_task_count(df.sparkSession, member_count),
    )
    return edges.where(col(node_column) != col("linked_to"))


def connected_components(
    input_edges: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    """Return each linked integer ``node`` with its ``component`` (the minimum reachable node) and component ``size``.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The iteration count grows logarithmically with path length, and the edge
    count never grows. Each iteration is materialized, so losing an executor costs at most one iteration.
    """
    edges = input_edges.select(
        greatest(src_column, dst_column).alias("high"),
        least(src_column, dst_column).alias("low"),
    )
    edges = materialize(edges.where("high > low").distinct())
    while not _has_converged(edges):
        edges = materialize(_contract_edges(edges))

    component_sizes = edges.groupBy("low").agg((count("*") + 1).alias("size"))
    members = lookup_join(edges, component_sizes, "low", "inner").select(
        "high", "low", "size"
    )
    return members.union(component_sizes.select("low", "low", "size")).toDF(
        "node", "component", "size"
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return True if every node with a smaller neighbour has degree one."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        (bool_or("is_high") & (count("*") > 1)).alias("unsettled")
    )
    return not nodes.where("unsettled").count()


def _contract_edges(edges: DataFrame) -> DataFrame:
    def find_min_neighbours(df: DataFrame) -> DataFrame:
        return df.groupBy("high").agg(F.min("low").alias("least"))

    with_min_neighbour = lookup_join(
        edges,
        materialize(find_min_neighbours(edges).toDF("low", "least")),
        "low",
        "left",
    )
    large_star = with_min_neighbour.select(
        "high", coalesce("least", "low").alias("low")
    )
    relinked_node = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    small_star = lookup_join(
        large_star, find_min_neighbours(large_star), "high", "inner", like=edges
    )
    return small_star.select(
        relinked_node.alias("high"), col("least").alias("low")
    ).distinct()
