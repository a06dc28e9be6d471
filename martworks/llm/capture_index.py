"""Sort captures from many archives by URL key and time using an external merge sort.

Each task sorts its captures into runs of bounded size and range-partitions them on splitters shared by all tasks.
Each partition then merges its run segments with a loser tree. Splitters are full sort keys to handle skew: even a URL
with a third of all captures is spread over many partitions, and its captures are numbered consecutively across them.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    lpad,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    when,
)

from martworks.llm.arrays import run_offsets
from martworks.llm.frames import (
    ddl_to_arrow_schema,
    bounded_sample,
    map_batches,
    map_groups,
    store,
)
from martworks.llm.warc import CAPTURE_SCHEMA
from martworks.session import get_shuffle_partitions

Item = TypeVar("Item")

CAPTURES_PER_PARTITION = 200_000
MAX_PARTITIONS = 1 << 16
SAMPLES_PER_PARTITION = 16
SEPARATOR = b"\0"

ENTRY_SCHEMA = f"url_key STRING, {CAPTURE_SCHEMA}"
RUN_SEGMENT_SCHEMA = f"part BIGINT, size BIGINT, continued BIGINT, entries ARRAY<STRUCT<sort_key BINARY, {ENTRY_SCHEMA}>>"


def url_key(url: Column) -> Column:
    """The key that web archives sort by: ``https://www.Example.com/a?y=2&x=1#top`` is ``com,example)/a?x=1&y=2``."""
    stripped_url = regexp_replace(
        lower(coalesce(url, lit(""))),
        r"(?s)^[a-z][a-z0-9+.-]*://([^/?#]*@)?|#.*|\x00",
        "",
    )
    pattern = (
        r"(?s)^(?:www\d*\.)?([^/?]*?)(?::(?:80|443)|(:\d+))?(/[^?]*)?(?:\?(.*))?\z"
    )
    host, port, path, query = (
        regexp_extract(stripped_url, pattern, group) for group in (1, 2, 3, 4)
    )
    sorted_query = array_join(sort_array(split(query, "&")), "&")
    return concat(
        array_join(reverse(split(host, r"\.")), ","),
        port,
        lit(")"),
        when(path == "", "/").otherwise(path),
        when(query == "", "").otherwise(concat(lit("?"), sorted_query)),
    )


def build_capture_index(
    captures_df: DataFrame, part_captures: int = CAPTURES_PER_PARTITION
) -> DataFrame:
    """Return the rows of ``read_archives`` with their ``url_key``, global ``position`` and ``capture_no``.

    Both numbers are 1-based; ``capture_no`` restarts for each URL key. Ties on key and time are broken by page id,
    then by storage location. Nulls sort first. Duplicate rows are numbered consecutively. Payloads and other columns
    are dropped.
    """
    spark = captures_df.sparkSession
    capture_cols = ddl_to_arrow_schema(CAPTURE_SCHEMA).names
    entries_df = captures_df.select(url_key(col("url")).alias("url_key"), *capture_cols)
    entries_df = store(entries_df.select(_sort_key().alias("sort_key"), "*"))
    row_count = entries_df.count()
    num_partitions = min(
        max(get_shuffle_partitions(spark), math.ceil(row_count / part_captures)),
        MAX_PARTITIONS,
    )
    sample = bounded_sample(
        entries_df.select("sort_key"), num_partitions * SAMPLES_PER_PARTITION, row_count
    ).toArrow()["sort_key"]
    splitters = sorted(set(sample.to_pylist()))[
        SAMPLES_PER_PARTITION::SAMPLES_PER_PARTITION
    ]
    splitters_broadcast = spark.sparkContext.broadcast(splitters)

    segments_df = store(
        map_batches(
            entries_df,
            RUN_SEGMENT_SCHEMA,
            lambda batches: (
                _sort_and_partition_batch(batch, splitters_broadcast.value)
                for batch in batches
            ),
        )
    )
    partition_counts = {
        partition: counts
        for partition, *counts in segments_df.groupBy("part")
        .sum("size", "continued")
        .collect()
    }
    offsets_broadcast = spark.sparkContext.broadcast(
        _compute_partition_offsets(splitters, partition_counts)
    )

    def merge_segments(group: pa.Table) -> dict:
        return _merge_partition(
            group["entries"].combine_chunks(),
            *offsets_broadcast.value[group["part"][0].as_py()],
        )

    return map_groups(
        segments_df,
        "part",
        f"position BIGINT, capture_no BIGINT, {ENTRY_SCHEMA}",
        merge_segments,
    )


def merge_sorted_runs(runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """Merge sorted runs, which must not contain None. The merge is stable: ties go to the earlier run.

    The runs are the leaves of a loser tree, where each internal node stores the loser of its comparison. The winning
    run's next item is compared only with the losers on its path to the root: one comparison per level.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]
    num_runs = len(iterators)

    def precedes(a: int, b: int) -> bool:
        if heads[a] is None or heads[b] is None:
            return heads[a] is not None
        return heads[a] <= heads[b] if a < b else heads[a] < heads[b]

    losers = [0] * num_runs
    winners = [0] * num_runs + list(range(num_runs))
    for node in range(num_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (left, right) if precedes(left, right) else (right, left)
        )
    winner = winners[1] if num_runs else None
    while num_runs and heads[winner] is not None:
        yield heads[winner]
        heads[winner], node = next(iterators[winner], None), winner + num_runs
        while node := node // 2:
            if precedes(losers[node], winner):
                winner, losers[node] = losers[node], winner


def _sort_key() -> Column:
    """Build an order-preserving binary composite key that sorts identically in Spark, Arrow and Python."""

    def to_sortable_hex(name: str) -> Column:
        return lpad(F.hex(col(name).bitwiseXOR(-(2**63))), 16, "0")

    fields = (
        "url_key",
        col("captured_at").cast("string"),
        to_sortable_hex("page_id"),
        "path",
        to_sortable_hex("offset"),
    )
    return concat_ws(
        SEPARATOR.decode(), *(coalesce(field, lit("")) for field in fields)
    ).cast("binary")


def _extract_url_key(sort_key: bytes) -> bytes:
    return sort_key.partition(SEPARATOR)[0]


def _sort_and_partition_batch(batch: pa.RecordBatch, splitters: list[bytes]) -> dict:
    """Sort and range-partition a batch. ``continued`` counts captures whose URL key may extend into the next partition."""
    run = batch.sort_by("sort_key")
    keys = run["sort_key"].to_pylist()
    partitions = np.array([bisect_left(splitters, key) for key in keys])
    offsets = run_offsets(partitions)
    carryover_counts = [
        (
            end
            - bisect_left(
                keys, _extract_url_key(splitters[partitions[start]]), start, end
            )
            if partitions[start] < len(splitters)
            else 0
        )
        for start, end in pairwise(offsets)
    ]
    entries = pa.ListArray.from_arrays(offsets, run.to_struct_array())
    return {
        "part": partitions[offsets[:-1]],
        "size": np.diff(offsets),
        "continued": carryover_counts,
        "entries": entries,
    }


def _compute_partition_offsets(
    splitters: list[bytes], partition_counts: dict[int, list[int]]
) -> list[tuple[int, bytes | None, int]]:
    """Return (preceding capture count, lower boundary URL key, preceding count for that key) for each partition."""
    offsets = [(0, None, 0)]
    for partition, splitter in enumerate(splitters):
        (row_offset, boundary_url, url_offset), (size, carryover_count) = offsets[
            -1
        ], partition_counts.get(partition, (0, 0))
        offsets.append(
            (
                row_offset + size,
                _extract_url_key(splitter),
                carryover_count
                + url_offset * (boundary_url == _extract_url_key(splitter)),
            )
        )
    return offsets


def _merge_partition(
    segments: pa.Array, row_offset: int, boundary_url: bytes | None, url_offset: int
) -> dict:
    entries = pa.RecordBatch.from_struct_array(segments.flatten())
    keys = entries["sort_key"].to_pylist()
    runs = [
        zip(keys[start:end], range(start, end))
        for start, end in pairwise(segments.offsets.to_pylist())
    ]
    merged = entries.take([index for _, index in merge_sorted_runs(runs)])
    urls = merged["url_key"].to_numpy(zero_copy_only=False)
    row_numbers = np.arange(1, len(merged) + 1)
    url_runs = run_offsets(urls)
    capture_no = row_numbers - np.repeat(url_runs[:-1], np.diff(url_runs))
    capture_no[: url_runs[1]] += url_offset * (urls[0].encode() == boundary_url)
    return {"position": row_offset + row_numbers, "capture_no": capture_no} | dict(
        zip(merged.schema.names, merged.columns)
    )
