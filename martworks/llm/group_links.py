"""Link similar members of each group without enumerating all pairs or loading a large group into one task.

A task processes a tile of members and links each to the smallest node of its connected component in that tile. A
small group is a single tile. A large group is split into blocks, and a few sampled members (``hub``) are replicated to
every block. Members connected to the largest hub component are linked transitively and need no further comparison, so
a group of near-duplicates takes linear time. Only the unmatched members (``stray``) are replicated to the remaining
blocks, salted by ``visit``. A pair is skipped only if it is already connected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from martworks.llm.arrays import (
    bounded_slices,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
)
from martworks.llm.frames import map_batches, store
from martworks.operators.skew import lookup_join
from martworks.session import get_shuffle_partitions

BLOCK_MEMBERS = 1024
BLOCK_BYTES = 4 << 20
HUBS = 8

SimilarityPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]
TILE = ["group", "block", "visit"]


def compute_group_sizes(members_df: DataFrame, payload_bytes: Column) -> DataFrame:
    """Return the ``size`` and required number of ``blocks`` for each ``group`` with at least two members."""
    num_blocks = greatest(
        F.count("*") / BLOCK_MEMBERS, F.sum(payload_bytes) / BLOCK_BYTES
    )
    sizes_df = members_df.groupBy("group").agg(
        F.count("*").alias("size"), ceil(num_blocks).alias("blocks")
    )
    return sizes_df.where("size > 1")


def link_within_groups(
    members_df: DataFrame, predicate_factory: Callable[[pa.Array], SimilarityPredicate]
) -> DataFrame:
    """Return (node, root) links with the same connected components as all similar pairs within the groups.

    ``members_df`` has an integer ``group`` and ``node``, a binary ``payload``, and the ``compute_group_sizes`` columns.
    ``predicate_factory`` takes an array of payloads and returns a similarity predicate over pairs of indices into it.
    """
    members_df = store(members_df.withColumn("block", _draw("block", col("blocks"))))
    is_hub = (col("blocks") > 1) & (_draw("hub", col("size")) < HUBS)
    target_blocks = when(is_hub, _index_sequence("blocks")).otherwise(array("block"))
    tiles_df = members_df.withColumns({"hub": is_hub, "visit": lit(0)}).withColumn(
        "block", explode(target_blocks)
    )
    block_links_df = store(_link_tiles(tiles_df, predicate_factory))
    links_df = block_links_df.where("node != root").select("node", "root")
    unmatched_df = block_links_df.where("stray").select("group", "node").distinct()
    if block_links_df.where("stray").isEmpty():
        return links_df

    large_groups_df = members_df.where("blocks > 1")
    unmatched_df = large_groups_df.join(unmatched_df, ["group", "node"], "left_semi")
    salt_counts_df = store(
        unmatched_df.groupBy("group").agg(
            ceil(F.sum(col("blocks") / col("size"))).alias("visits")
        )
    )
    block_replicas_df = lookup_join(
        large_groups_df, salt_counts_df, "group", "inner"
    ).withColumn("visit", explode(_index_sequence("visits")))
    probes_df = lookup_join(
        unmatched_df, salt_counts_df, "group", "inner", like=large_groups_df
    )
    probes_df = probes_df.withColumn("visit", _draw("visit", col("visits")))
    probes_df = probes_df.withColumn(
        "block", explode(array_remove(_index_sequence("blocks"), col("block")))
    )
    tiles_df = block_replicas_df.unionByName(probes_df).withColumns(
        {"hub": lit(False), "blocks": lit(1)}
    )
    return links_df.union(
        _link_tiles(tiles_df, predicate_factory).select("node", "root")
    )


def _draw(seed: str, choices: Column) -> Column:
    return pmod(xxhash64(lit(seed), "group", "node"), choices)


def _index_sequence(count: str) -> Column:
    return sequence(lit(0), col(count) - 1)


def _link_tiles(
    tiles_df: DataFrame, predicate_factory: Callable[[pa.Array], SimilarityPredicate]
) -> DataFrame:
    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for rows in _rebatch_by_tile(batches):
            tile_ids = offsets_to_row_indices(_tile_offsets(rows))
            is_similar = predicate_factory(rows["payload"])
            group, node, num_blocks, is_hub = (
                np.asarray(rows[name]) for name in ("group", "node", "blocks", "hub")
            )
            roots = _find_component_roots(tile_ids, np.arange(len(rows)), is_similar)
            anchors = _find_anchors(tile_ids, np.flatnonzero(is_hub), is_similar)[
                tile_ids
            ]
            is_unmatched = (num_blocks > 1) & (
                (anchors < 0) | (roots != roots[anchors])
            )
            output_mask = is_unmatched | (node != node[roots])
            yield {
                "group": group[output_mask],
                "node": node[output_mask],
                "root": node[roots][output_mask],
                "stray": is_unmatched[output_mask],
            }

    partitioned_df = tiles_df.select(*TILE, "node", "blocks", "hub", "payload")
    partitioned_df = partitioned_df.repartition(
        get_shuffle_partitions(tiles_df.sparkSession), *TILE
    ).sortWithinPartitions(*TILE, "node")
    return map_batches(
        partitioned_df,
        "group BIGINT, node BIGINT, root BIGINT, stray BOOLEAN",
        link_partition,
    )


def _tile_offsets(rows: pa.RecordBatch) -> np.ndarray:
    return run_offsets(*(rows[name].to_numpy() for name in TILE))


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input at tile boundaries into batches of roughly one block."""
    remainder = []
    for batch in batches:
        rows = pa.concat_batches([*remainder, batch])
        tile_starts = _tile_offsets(rows)[:-1]
        payload_offsets = lengths_to_offsets(
            pc.binary_length(rows["payload"]).to_numpy()
        )
        for start, end in bounded_slices(payload_offsets[tile_starts], BLOCK_BYTES):
            yield rows[tile_starts[start] : tile_starts[end]]
        remainder = [rows[tile_starts[-1] :]]
    yield from remainder


def _find_component_roots(
    tile_ids: np.ndarray, pending: np.ndarray, is_similar: SimilarityPredicate
) -> np.ndarray:
    """For each ``pending`` index, find the smallest index in its connected component within the tile.

    The traversal is vectorized across tiles. In each iteration, every tile picks a visited member as its pivot, or
    starts a new component from its first pending member, and compares the pivot with its unvisited members.
    """
    roots = np.full(len(tile_ids), -1)
    while len(pending):
        runs = run_offsets(tile_ids[pending])
        sizes = np.diff(runs)
        is_unvisited = roots[pending] < 0
        pivots = np.minimum.reduceat(
            pending + is_unvisited * len(tile_ids), runs[:-1]
        ) % len(tile_ids)
        roots[pivots] = np.where(roots[pivots] < 0, pivots, roots[pivots])
        row_pivots = np.repeat(pivots, sizes)
        is_candidate = is_unvisited & (pending != row_pivots)
        left = row_pivots[is_candidate]
        right = pending[is_candidate]
        is_match = is_similar(left, right)
        roots[right[is_match]] = roots[left[is_match]]
        pending = pending[
            (pending != row_pivots)
            & np.repeat(row_sums(roots[pending] < 0, runs) > 0, sizes)
        ]
    return roots


def _find_anchors(
    tile_ids: np.ndarray, hubs: np.ndarray, is_similar: SimilarityPredicate
) -> np.ndarray:
    """Return the root of each tile's largest hub component, or -1. It is the same node in all blocks of a group."""
    roots, sizes = np.unique(
        _find_component_roots(tile_ids, hubs, is_similar)[hubs], return_counts=True
    )
    roots = roots[np.lexsort((roots, -sizes, tile_ids[roots]))]
    largest_component_roots = roots[run_offsets(tile_ids[roots])[:-1]]
    anchors = np.full(tile_ids[-1] + 1, -1)
    anchors[tile_ids[largest_component_roots]] = largest_component_roots
    return anchors
