"""Find benchmark passages in documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Each window of ``width`` words is fingerprinted by its n-gram with the minimum hash. Two texts that share a window
select the same n-gram, so joining on fingerprints has no false negatives. Each fingerprint is stored with its context
words, and matches are verified and extended word by word, so hash collisions cause no false positives.

A size-bounded Bloom filter prunes document fingerprints that occur in no benchmark item. The join itself is a
regular join, so the benchmark can be any size.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_position,
    coalesce,
    col,
    collect_set,
    flatten,
    get,
    inline,
    least,
    lit,
    reverse,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)

from martworks.llm.arrays import mix64, lengths_to_offsets, concat_ranges, run_offsets
from martworks.llm.bloom import BloomFilter, split_by_bloom_filter
from martworks.llm.frames import annotate, row_key, store
from martworks.llm.texts import ALPHANUMERIC_OR_NOT_ASCII, TextBatch, WordSpans
from martworks.operators.skew import lookup_join

SEEDS_SCHEMA = """n_words BIGINT, seeds ARRAY<STRUCT<
    fingerprint: BIGINT, position: BIGINT, gram: ARRAY<STRING>, before: ARRAY<STRING>, after: ARRAY<STRING>>>"""


class NGrams(NamedTuple):
    start: np.ndarray
    length: np.ndarray
    fingerprint: np.ndarray

    def take(self, selection: np.ndarray) -> NGrams:
        return NGrams(*(column[selection] for column in self))


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    width: int = 10,
    gram: int = 7,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Find the words in each document covered by a run of ``width`` consecutive words shared with a benchmark item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Items shorter than ``width``
    must match in full. ``gram`` trades fingerprint count against false candidates and does not affect the result.

    Returns only the id, ``n_words``, ``n_hit``, ``spans`` (maximal half-open intervals of word positions), the sorted
    distinct ``item_ids`` and ``contaminated``. Null and empty texts in either input have no words. Each row is checked
    on its own text, even if its id is null or duplicated. Items with a null id still match but are omitted from
    ``item_ids``. If the benchmark is empty, every document is clean.
    """
    items_df = benchmark_df.select(
        col(item_id).alias("item_id"), col(item_text).alias("text")
    )
    scanned_df, overlaps_df = _find_overlaps(
        docs_df, items_df, width, gram, doc_id, text
    )
    doc_hits_df = overlaps_df.groupBy("key").agg(
        collect_set(struct("start", "end")).alias("spans"),
        sort_array(collect_set("item_id")).alias("items"),
    )
    hit_positions = flatten(
        transform("spans", lambda span: sequence(span["start"], span["end"] - 1))
    )
    doc_hits_df = store(
        doc_hits_df.select(
            "key", "items", sort_array(array_distinct(hit_positions)).alias("hit")
        )
    )
    joined_df = lookup_join(scanned_df.drop("seeds"), doc_hits_df, "key").withColumn(
        "hit", coalesce("hit", array())
    )
    return joined_df.select(
        col("id").alias(doc_id),
        "n_words",
        size("hit").cast("long").alias("n_hit"),
        _collapse_to_intervals(col("hit")).alias("spans"),
        coalesce("items", array()).alias("item_ids"),
        (size("hit") > 0).alias("contaminated"),
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    width: int = 10,
    gram: int = 7,
    doc_id: str = "doc_id",
    text: str = "text",
    item_text: str = "text",
) -> DataFrame:
    """Return the rows that ``find_contamination`` does not flag, preserving all columns and duplicates."""
    items_df = benchmark_df.select(
        lit(0).alias("item_id"), col(item_text).alias("text")
    )
    scanned_df, overlaps_df = _find_overlaps(
        docs_df, items_df, width, gram, doc_id, text
    )
    keyed_df = docs_df.select(
        row_key(doc_id, text).alias("key"), struct("*").alias("row")
    )
    contaminated_keys_df = store(overlaps_df.select("key").distinct())
    candidates_df, clean_df = split_by_bloom_filter(
        keyed_df, contaminated_keys_df, "key"
    )
    return clean_df.union(
        lookup_join(
            candidates_df, contaminated_keys_df, "key", "left_anti", like=scanned_df
        )
    ).select("row.*")


def _find_overlaps(
    docs_df: DataFrame,
    items_df: DataFrame,
    width: int,
    gram: int,
    doc_id: str,
    text: str,
) -> tuple[DataFrame, ...]:
    """Scan the documents once. Return one row per document, and the (key, item_id, start, end) of every overlap."""
    if not 1 <= gram <= width:
        raise ValueError(f"A gram has 1 to {width} words, not {gram}.")
    item_seeds_df = store(_build_benchmark_seeds(items_df, width, gram))
    short_lengths = [
        row.needed
        for row in item_seeds_df.select("needed").distinct().collect()
        if row.needed < width
    ]
    bloom_broadcast = docs_df.sparkSession.sparkContext.broadcast(
        BloomFilter.of(item_seeds_df.select("fingerprint"))
    )

    def extract_seeds(texts: TextBatch) -> dict:
        words = texts.words(ALPHANUMERIC_OR_NOT_ASCII, lower=True)
        short_ngrams = (
            _hash_ngrams(words, words.window_starts(length), length)
            for length in short_lengths
        )
        ngram_sets = chain([_winnow(words, width, gram)], short_ngrams)
        return _build_seeds(
            words,
            [
                ngrams.take(bloom_broadcast.value.might_hold(ngrams.fingerprint))
                for ngrams in ngram_sets
            ],
            width - gram,
        )

    keyed_df = docs_df.select(
        row_key(doc_id, text).alias("key"),
        col(doc_id).alias("id"),
        col(text).alias("text"),
    )
    scanned_df = store(
        annotate(keyed_df, "text", SEEDS_SCHEMA, extract_seeds).drop("text")
    )
    candidates_df = lookup_join(
        scanned_df.select("key", inline("seeds")), item_seeds_df, "fingerprint", "inner"
    )
    start = col("position") - _common_prefix_length(
        reverse("before"), reverse("item.before")
    )
    end = (
        col("position")
        + size("gram")
        + _common_prefix_length(col("after"), col("item.after"))
    )
    extended_df = candidates_df.where("gram = item.gram").withColumns(
        {"start": start, "end": end}
    )
    return scanned_df, extended_df.where("end - start >= needed").select(
        "key", "item_id", "start", "end"
    )


def _build_benchmark_seeds(items_df: DataFrame, width: int, gram: int) -> DataFrame:
    """Return each item's distinct fingerprints with their words and the minimum match length (``needed``)."""

    def extract_seeds(texts: TextBatch) -> dict:
        words = texts.words(ALPHANUMERIC_OR_NOT_ASCII, lower=True)
        is_short = (words.counts > 0) & (words.counts < width)
        short_ngrams = _hash_ngrams(
            words, words.offsets[:-1][is_short], words.counts[is_short]
        )
        return _build_seeds(
            words, [_winnow(words, width, gram), short_ngrams], width - gram
        )

    min_match_length = least("n_words", lit(width)).alias("needed")
    seeds_df = annotate(items_df, "text", SEEDS_SCHEMA, extract_seeds).select(
        "item_id", min_match_length, inline("seeds")
    )
    item = struct("gram", "before", "after").alias("item")
    return seeds_df.select("fingerprint", "item_id", "needed", item).distinct()


def _hash_ngrams(
    words: WordSpans, starts: np.ndarray, length: int | np.ndarray
) -> NGrams:
    return NGrams(
        starts,
        np.broadcast_to(length, starts.shape),
        mix64(words.rolling_hashes(starts, length)).view("i8"),
    )


def _winnow(words: WordSpans, width: int, gram: int) -> NGrams:
    """Select the n-gram with the minimum hash in each window, taking the rightmost on ties."""
    ngrams = _hash_ngrams(words, np.arange(max(len(words.starts) - gram + 1, 0)), gram)
    window_starts = words.window_starts(width)
    min_indices = window_starts
    min_hashes = ngrams.fingerprint[window_starts]
    for step in range(1, width - gram + 1):
        hashes = ngrams.fingerprint[window_starts + step]
        min_indices = np.where(hashes <= min_hashes, window_starts + step, min_indices)
        min_hashes = np.minimum(hashes, min_hashes)
    return ngrams.take(min_indices[run_offsets(min_indices)[:-1]])


def _build_seeds(
    words: WordSpans, ngram_sets: Iterable[NGrams], context_size: int
) -> dict:
    """Return each text's n-grams with up to ``context_size`` words per side, enough to cover any enclosing window."""
    ngrams = NGrams(*map(np.concatenate, zip(*ngram_sets)))
    order = np.argsort(ngrams.start, kind="stable")
    starts = ngrams.start[order]
    ends = (ngrams.start + ngrams.length)[order]
    text_starts = words.offsets[words.owners[starts]]
    text_ends = words.offsets[words.owners[starts] + 1]

    def slice_words(start: np.ndarray, end: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(
            lengths_to_offsets(end - start),
            words.strings(concat_ranges(start, end - start)),
        )

    fields = {
        "fingerprint": ngrams.fingerprint[order],
        "position": starts - text_starts,
        "gram": slice_words(starts, ends),
        "before": slice_words(np.maximum(starts - context_size, text_starts), starts),
        "after": slice_words(ends, np.minimum(ends + context_size, text_ends)),
    }
    seeds = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return {
        "n_words": words.counts,
        "seeds": pa.ListArray.from_arrays(
            np.searchsorted(starts, words.offsets), seeds
        ),
    }


def _common_prefix_length(left_words: Column, right_words: Column) -> Column:
    """Return the number of leading words that two arrays share."""
    matches = zip_with(
        left_words, right_words, lambda left, right: coalesce(left == right, lit(False))
    )
    return array_position(array_append(matches, False), False) - 1


def _collapse_to_intervals(numbers: Column) -> Column:
    """Collapse sorted distinct integers into maximal half-open intervals."""
    starts = F.filter(
        numbers, lambda number, index: ~get(numbers, index - 1).eqNullSafe(number - 1)
    )
    inclusive_ends = F.filter(
        numbers, lambda number, index: ~get(numbers, index + 1).eqNullSafe(number + 1)
    )
    return zip_with(
        starts,
        inclusive_ends,
        lambda start, last: struct(start.alias("start"), (last + 1).alias("end")),
    )
