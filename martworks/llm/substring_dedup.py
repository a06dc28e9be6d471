"""Remove passages that occur in an earlier document, using Rabin-Karp hashes of all sliding word windows.

Each window has two independent hashes. One selects its bucket, and the other, its fingerprint, distinguishes it from
the million or so windows in that bucket. The bucket count scales with the corpus, so the collision probability per
window stays at about 1 in 10**13 at any corpus size.

A corpus has about as many windows as words, so they are packed into binary rows (parcels) for the shuffle, at about
nine bytes per window. Each block of documents is first deduplicated map-side and emits each distinct window once.
Even a very frequent passage therefore reaches its bucket only once per block, which limits skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, struct

from martworks.llm.arrays import (
    MIX_MULTIPLIERS,
    RaggedArray,
    merge_intervals,
    mix64,
    run_offsets,
)
from martworks.llm.frames import (
    annotate,
    clean_text,
    map_batches,
    map_groups,
    store,
    unique_column_name,
)
from martworks.llm.texts import TextBatch, iter_text_slices
from martworks.operators.skew import lookup_join
from martworks.session import get_shuffle_partitions

BUCKET_TEXT_BYTES = 6 << 20
BLOCK_WINDOWS = 1 << 20
FAN_OUT = 4096

PARCEL = "route BIGINT, fingerprints BINARY, labels BINARY"
RESULT = "n_words BIGINT, n_removed BIGINT, removed ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, kept_text STRING"


class HashedWindows(NamedTuple):
    """A columnar batch of hashed windows. ``repeated`` flags those already known to occur in an earlier document."""

    fingerprint: np.ndarray
    bucket: np.ndarray
    doc_id: np.ndarray
    repeated: np.ndarray

    def take(self, selection: np.ndarray) -> HashedWindows:
        return HashedWindows(*(column[selection] for column in self))


def remove_repeated_passages(
    docs: DataFrame, width: int = 13, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Remove every word in a window of ``width`` words that also occurs in a document with a smaller integer id.

    Words are split on ASCII whitespace and compared exactly. Adds ``n_words``, ``n_removed``, ``removed`` (the maximal
    half-open intervals of word indices) and ``kept_text`` (the remaining text with its original spacing).

    Nothing is removed from texts that are null, empty or shorter than ``width`` words. Rows with a null id are excluded
    from matching. Repeats within a text, or between rows that share an id (including duplicate rows), are ignored.
    """
    docs_with_id = docs.select(
        col(doc_id).cast("long").alias("id"), clean_text(text).alias("text")
    ).dropna(subset="id")
    join_key = unique_column_name(docs, "key")
    repeated_col = unique_column_name(docs, "repeated")
    repeated_windows = store(_find_repeated_windows(docs_with_id, width)).toDF(
        join_key, repeated_col
    )
    keyed_docs = docs.select(
        col(doc_id).cast("long").alias(join_key), struct("*").alias("row")
    )
    joined = lookup_join(keyed_docs, repeated_windows, join_key).select(
        "row.*", repeated_col
    )
    return annotate(
        joined,
        text,
        RESULT,
        lambda texts, repeated: _remove_repeated_windows(texts, repeated, width),
        col(repeated_col),
    ).drop(repeated_col)


def _find_repeated_windows(docs: DataFrame, width: int) -> DataFrame:
    """Return, per id, the fingerprints of windows that also occur under a smaller id. Ids with none are omitted."""
    text_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    buckets = max(
        get_shuffle_partitions(docs.sparkSession),
        math.ceil(text_bytes / BUCKET_TEXT_BYTES),
    )
    buckets_per_route = math.ceil(buckets / FAN_OUT)

    def deduplicate_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        slices = (
            part
            for batch in batches
            for part in iter_text_slices(batch["text"], batch["id"])
        )
        for block in _rebatch_windows(
            _hash_windows(texts, ids.to_numpy(), width, buckets)
            for texts, ids in slices
        ):
            yield _serialize_windows(
                _concat_windows(_split_first_and_repeated(block, buckets)),
                buckets_per_route,
            )

    def find_repeats_in_bucket(parcels: pa.Table) -> dict:
        windows = _deserialize_windows(parcels)
        _, repeated = _split_first_and_repeated(
            windows.take(~windows.repeated), buckets
        )
        return _serialize_windows(
            _concat_windows([repeated, windows.take(windows.repeated)]),
            buckets_per_route,
        )

    parcels = _route_to_buckets(
        map_batches(docs, PARCEL, deduplicate_blocks), buckets_per_route
    )
    repeated = _route_to_buckets(
        map_groups(parcels, "route", PARCEL, find_repeats_in_bucket), buckets_per_route
    )
    return map_groups(
        repeated, "route", "id BIGINT, fingerprints BINARY", _group_by_document
    )


def _hash_windows(
    texts: TextBatch, ids: np.ndarray, width: int, buckets: int
) -> HashedWindows:
    words = texts.words()
    starts = words.window_starts(width)
    bucket = _hash_to_bucket(
        words.rolling_hashes(starts, width, MIX_MULTIPLIERS[0]), buckets
    )
    return HashedWindows(
        words.rolling_hashes(starts, width),
        bucket,
        ids[words.owners[starts]],
        np.zeros(len(starts), bool),
    )


def _hash_to_bucket(values: np.ndarray, buckets: int) -> np.ndarray:
    return (
        (mix64(values) >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    ).view(np.int64)


def _split_first_and_repeated(
    windows: HashedWindows, buckets: int
) -> tuple[HashedWindows, HashedWindows]:
    """Split windows into first occurrences (smallest id) and repeats (one per larger id, rebucketed by that id)."""
    windows = windows.take(np.argsort(windows.fingerprint))
    group_offsets = run_offsets(windows.fingerprint, windows.bucket)
    min_doc_ids = np.minimum.reduceat(windows.doc_id, group_offsets[:-1])
    repeats = _deduplicate_per_document(
        windows.take(windows.doc_id > np.repeat(min_doc_ids, np.diff(group_offsets)))
    )
    repeats = repeats._replace(
        bucket=_hash_to_bucket(repeats.doc_id, buckets),
        repeated=np.ones_like(repeats.repeated),
    )
    return windows.take(group_offsets[:-1])._replace(doc_id=min_doc_ids), repeats


def _deduplicate_per_document(windows: HashedWindows) -> HashedWindows:
    windows = windows.take(np.lexsort((windows.fingerprint, windows.doc_id)))
    return windows.take(run_offsets(windows.doc_id, windows.fingerprint)[:-1])


def _group_by_document(parcels: pa.Table) -> dict:
    windows = _deduplicate_per_document(_deserialize_windows(parcels))
    doc_offsets = run_offsets(windows.doc_id)
    return {
        "id": windows.doc_id[doc_offsets[:-1]],
        "fingerprints": RaggedArray(windows.fingerprint, doc_offsets).to_binary(),
    }


def _remove_repeated_windows(texts: TextBatch, repeated: pa.Array, width: int) -> dict:
    words = texts.words()
    repeated_fingerprints = RaggedArray.from_binary(repeated, np.uint64)
    starts = words.window_starts(width)
    fingerprints = RaggedArray(
        words.rolling_hashes(starts, width), np.searchsorted(starts, words.offsets)
    )
    kept_text = texts.array.to_pylist()
    removed = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(repeated_fingerprints.lengths):
        match_starts = np.flatnonzero(
            np.isin(fingerprints.row(row), repeated_fingerprints.row(row))
        )
        intervals = np.column_stack(merge_intervals(match_starts, match_starts + width))
        removed[row] = list(map(tuple, intervals.tolist()))
        first_byte = texts.lines.offsets[row]
        end_byte = texts.lines.offsets[row + 1] - 1
        word_starts = np.append(
            words.starts[words.offsets[row] : words.offsets[row + 1]], end_byte
        )
        boundaries = [first_byte, *word_starts[intervals.ravel()], end_byte]
        kept_text[row] = b"".join(
            words.data[start:end]
            for start, end in zip(boundaries[::2], boundaries[1::2])
        ).decode()
    n_removed = [sum(end - start for start, end in intervals) for intervals in removed]
    return {
        "n_words": words.counts,
        "n_removed": n_removed,
        "removed": removed,
        "kept_text": kept_text,
    }


def _concat_windows(batches: Iterable[HashedWindows]) -> HashedWindows:
    return HashedWindows(*map(np.concatenate, zip(*batches)))


def _rebatch_windows(batches: Iterable[HashedWindows]) -> Iterator[HashedWindows]:
    buffer, size = [], 0
    for batch in batches:
        buffer.append(batch)
        size += len(batch.bucket)
        if size >= BLOCK_WINDOWS:
            block = _concat_windows(buffer)
            buffer = []
            size = 0
            yield block
    if size:
        yield _concat_windows(buffer)


def _serialize_windows(windows: HashedWindows, buckets_per_route: int) -> dict:
    """Serialize windows into one parcel per route. Sorting by id lets delta-encoded labels compress to a few bits."""
    order = np.argsort(windows.doc_id)
    routes = windows.bucket[order] // buckets_per_route
    windows = windows.take(
        order[
            np.argsort(
                routes.astype(np.min_scalar_type(routes.max(initial=0))), kind="stable"
            )
        ]
    )
    routes = windows.bucket // buckets_per_route
    compress = zstandard.ZstdCompressor(level=1).compress
    route_offsets = run_offsets(routes)
    labels = np.stack([windows.doc_id, windows.bucket * 2 + windows.repeated])
    return {
        "route": routes[route_offsets[:-1]],
        "fingerprints": RaggedArray(windows.fingerprint, route_offsets).to_binary(),
        "labels": [
            compress(np.diff(labels[:, start:end], prepend=0).tobytes())
            for start, end in pairwise(route_offsets)
        ],
    }


def _deserialize_windows(parcels: pa.Table) -> HashedWindows:
    decompress = zstandard.ZstdDecompressor().decompress
    deltas = (
        np.frombuffer(decompress(labels), np.int64).reshape(2, -1)
        for labels in parcels["labels"].to_pylist()
    )
    doc_id, bucket_and_flag = np.concatenate(
        [delta.cumsum(axis=1) for delta in deltas], axis=1
    )
    fingerprints = RaggedArray.from_binary(
        parcels["fingerprints"].combine_chunks(), np.uint64
    )
    return HashedWindows(
        fingerprints.values,
        bucket_and_flag >> 1,
        doc_id,
        (bucket_and_flag & 1).astype(bool),
    )


def _route_to_buckets(parcels: DataFrame, buckets_per_route: int) -> DataFrame:
    """Repack parcels so that each route corresponds to a single bucket.

    With more than ``FAN_OUT`` buckets, a block has too few windows per bucket to pack efficiently. Parcels are then
    shuffled by bucket range first, so that windows from many blocks can be merged and repacked per bucket.
    """
    if buckets_per_route == 1:
        return parcels

    def repack(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        return (
            _serialize_windows(block, 1)
            for block in _rebatch_windows(
                _deserialize_windows(pa.table(batch)) for batch in batches
            )
        )

    return map_batches(
        parcels.hint("rebalance", "route").sortWithinPartitions("route"), PARCEL, repack
    )
