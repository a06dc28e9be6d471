"""Group near-duplicate documents using MinHash LSH, odd-sketch filtering and exact Jaccard verification.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) compresses a document's MinHash signature into a bitmap in which
each sample flips one bit. Shared samples cancel in the XOR of two bitmaps, so its population count estimates how many
differ, and is most accurate when few do. The steps are:

1. Sketch every document, and keep one representative per distinct shingle set.
2. Within each LSH bucket, link the sets whose odd sketches could meet the threshold. These are the candidates.
3. Re-read the candidates' texts, and link those whose exact Jaccard similarity meets the threshold.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from martworks.llm.arrays import (
    RaggedArray,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    run_offsets,
)
from martworks.llm.bloom import split_by_bloom_filter
from martworks.llm.frames import annotate, row_key, store
from martworks.llm.group_links import (
    SimilarityPredicate,
    compute_group_sizes,
    link_within_groups,
)
from martworks.llm.texts import TextBatch
from martworks.operators.components import connected_components
from martworks.operators.skew import lookup_join

SKETCH_SLICE_BYTES = 1 << 19
SKETCH_DEVIATIONS = 5.5


@dataclass(frozen=True)
class MinHashConfig:
    """Settings for linking documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    Uses the largest band size whose false negative rate for a pair at the threshold is at most ``miss_rate``.
    """

    threshold: float = 0.8
    width: int = 5
    samples: int = 384
    sketch_bits: int = 1024
    miss_rate: float = 1e-6

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.width < 1 or self.sketch_bits % 64:
            raise ValueError(
                "The threshold lies in (0, 1], a shingle has words, and a sketch has 64 bits a cell."
            )

    @property
    def band_rows(self) -> int:
        miss_rates = {
            rows: (1 - self.threshold**rows) ** (self.samples // rows)
            for rows in range(1, self.samples + 1)
        }
        return max(
            (rows for rows, rate in miss_rates.items() if rate <= self.miss_rate),
            default=1,
        )

    @property
    def least_estimate(self) -> float:
        """Lower confidence bound on the similarity estimate for a pair at the threshold.

        Accounts for MinHash sampling and odd-sketch variance. Only one such pair in millions falls below it.
        """
        flips = 2 * self.samples * (1 - self.threshold)
        load = 4 * flips / self.sketch_bits
        sampling_variance = self.threshold * (1 - self.threshold) / self.samples
        sketch_variance = (
            self.sketch_bits * (math.expm1(load) - load) / (4 * self.samples) ** 2
        )
        return self.threshold - SKETCH_DEVIATIONS * math.sqrt(
            sampling_variance + sketch_variance
        )

    def shingle_sets(self, texts: TextBatch) -> RaggedArray:
        """Return the sorted, distinct 64-bit shingle hashes of each text."""
        words = texts.words(lower=True)
        counts = np.maximum(words.counts - self.width + 1, words.counts > 0)
        widths = np.repeat(np.minimum(words.counts, self.width), counts)
        shingles = RaggedArray(
            mix64(
                words.rolling_hashes(concat_ranges(words.offsets[:-1], counts), widths)
            ),
            lengths_to_offsets(counts),
        )
        for row in shingles.rows():
            row.sort()
        distinct_indices = run_offsets(
            offsets_to_row_indices(shingles.offsets), shingles.values
        )[:-1]
        return RaggedArray(
            shingles.values[distinct_indices],
            np.searchsorted(distinct_indices, shingles.offsets),
        )

    def min_hashes(self, sets: RaggedArray) -> np.ndarray:
        """Return one MinHash signature per set, with each minimum hashed together with its permutation id."""
        permutation_ids = np.arange(1, self.samples + 1, dtype=np.uint64)
        hashes = sets.values.astype(np.uint32)
        non_empty = sets.lengths > 0
        starts = sets.offsets[:-1][non_empty]
        permuted = np.empty_like(hashes)
        signatures = np.zeros((len(non_empty), self.samples), np.uint64)
        multipliers = mix64(permutation_ids).astype(np.uint32) | np.uint32(1)
        columns = [
            np.minimum.reduceat(np.multiply(hashes, multiplier, out=permuted), starts)
            for multiplier in multipliers
        ]
        signatures[non_empty] = np.column_stack(columns)
        return mix64(signatures | permutation_ids << np.uint64(32))

    def odd_sketches(self, signatures: np.ndarray) -> np.ndarray:
        """Return one uint64-packed bitmap per set, where each bit is the parity of the samples that hash to it."""
        bits = (signatures % np.uint64(self.sketch_bits)).astype(np.int64)
        bits += np.arange(len(bits))[:, None] * self.sketch_bits
        parity = np.bincount(bits.ravel(), minlength=len(bits) * self.sketch_bits) & 1
        return np.packbits(parity.astype(bool)).view(np.uint64).reshape(len(bits), -1)

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity from each pair of odd sketches. A saturated XOR gives 0."""
        hamming_distance = np.bitwise_count(left ^ right).sum(axis=1, dtype=np.int64)
        parity_bias = np.maximum(1 - 2 * hamming_distance / self.sketch_bits, 1e-300)
        return np.maximum(
            1 + self.sketch_bits / (4 * self.samples) * np.log(parity_bias), 0
        )

    def sketch(self, texts: TextBatch) -> dict:
        sets = self.shingle_sets(texts)
        signatures = self.min_hashes(sets)
        band_rows = self.band_rows
        bands = (
            signatures[:, : self.samples // band_rows * band_rows]
            .reshape(len(texts), -1, band_rows)
            .sum(axis=2)
            .view(np.int64)
        )
        packed = np.column_stack(
            [sets.lengths.astype(np.uint64), self.odd_sketches(signatures)]
        )
        return {
            "n_shingles": sets.lengths,
            "digest": [xxhash.xxh3_128_digest(row.tobytes()) for row in sets.rows()],
            "bands": RaggedArray(
                bands.ravel(), np.arange(len(texts) + 1) * bands.shape[1]
            ).to_arrow(),
            "sketch": [row.tobytes() for row in packed],
        }

    def compare_sketches(self, payloads: pa.Array) -> SimilarityPredicate:
        packed = RaggedArray.from_binary(payloads, np.uint64).values.reshape(
            len(payloads), -1
        )
        sizes = packed[:, 0].astype(np.int64)
        sketches = packed[:, 1:].copy()
        min_estimate = self.least_estimate

        def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            is_candidate = self._sizes_allow(sizes[left], sizes[right])
            is_candidate[is_candidate] = (
                self.estimate(
                    sketches[left[is_candidate]], sketches[right[is_candidate]]
                )
                >= min_estimate
            )
            return is_candidate

        return is_similar

    def compare_sets(self, payloads: pa.Array) -> SimilarityPredicate:
        hashes = RaggedArray.from_binary(payloads, np.uint64)
        sets = RaggedArray(
            np.unique(hashes.values, return_inverse=True)[1], hashes.offsets
        )
        sizes = sets.lengths
        in_left_set = np.zeros(len(sets.values), bool)

        def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            candidates = np.flatnonzero(self._sizes_allow(sizes[left], sizes[right]))
            intersection_sizes = np.zeros(len(left), np.int64)
            for pairs in RaggedArray(candidates, run_offsets(left[candidates])).rows():
                left_set = sets.row(left[pairs[0]])
                right_sets = sets.take(right[pairs])
                in_left_set[left_set] = True
                intersection_sizes[pairs] = row_sums(
                    in_left_set[right_sets.values], right_sets.offsets
                )
                in_left_set[left_set] = False
            return self._reaches(
                intersection_sizes, sizes[left] + sizes[right] - intersection_sizes
            )

        return is_similar

    def _sizes_allow(
        self, left_sizes: np.ndarray, right_sizes: np.ndarray
    ) -> np.ndarray:
        return self._reaches(
            np.minimum(left_sizes, right_sizes), np.maximum(left_sizes, right_sizes)
        )

    def _reaches(self, numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        threshold = Fraction(round(self.threshold * 10**6), 10**6)
        return numerator * threshold.denominator >= denominator * threshold.numerator


def find_near_duplicate_groups(
    docs: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each document's id, ``n_shingles``, ``component_id`` (its connected component's minimum id) and ``kept``.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle width is one shingle. A
    null, empty or blank text has no shingles and is never linked. Matching uses only the text: duplicate rows get the
    same result, but rows that share an id may not. Null ids sort last, so such a row is kept only if every id in its
    group is null. No other columns are returned.
    """
    return _assign_components(docs, config, doc_id, text).select(
        col("id").alias(doc_id), "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return exactly one row per group, with all its columns, from those ``find_near_duplicate_groups`` keeps.

    Ties on a group's minimum id are broken by hash. Rows without words are kept, deduplicated by id and text.
    """
    assignments = _assign_components(docs, config, doc_id, text)
    assignments = store(
        assignments.select(
            "key",
            "kept",
            coalesce(col("component").cast("string"), "key").alias("group"),
        )
    )
    canonical_key = F.min(when(col("kept"), col("key"))).alias("winner")
    duplicate_groups = store(
        assignments.groupBy("group")
        .agg(canonical_key, count("*").alias("size"))
        .where("size > 1")
    )
    keep_flags = lookup_join(assignments, duplicate_groups, "group", "inner").select(
        "key", expr("key = winner").alias("wins")
    )
    keep_flags = store(keep_flags.distinct())

    keyed_docs = docs.select(
        row_key(doc_id, text).alias("key"), struct("*").alias("row")
    )
    candidates, unique_docs = split_by_bloom_filter(keyed_docs, keep_flags, "key")
    deduplicated = candidates.groupBy("key").agg(
        min_by("row", xxhash64(col("row").cast("string"))).alias("row")
    )
    return unique_docs.union(
        deduplicated.join(keep_flags.where(~col("wins")), "key", "left_anti")
    ).select("row.*")


def _assign_components(
    docs: DataFrame, config: MinHashConfig, doc_id: str, text: str
) -> DataFrame:
    keyed_docs = docs.select(
        row_key(doc_id, text).alias("key"),
        col(doc_id).alias("id"),
        col(text).alias("text"),
    )
    schema = "n_shingles BIGINT, digest BINARY, bands ARRAY<BIGINT>, sketch BINARY"
    sketches = store(
        annotate(
            keyed_docs, "text", schema, config.sketch, size=SKETCH_SLICE_BYTES
        ).drop("text")
    )
    first_aggs = (
        first(name).alias(name) for name in ("key", "n_shingles", "bands", "sketch")
    )
    distinct_sets = (
        sketches.where("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("id").alias("least_id"), *first_aggs)
    )
    distinct_sets = store(
        distinct_sets.withColumn("node", monotonically_increasing_id())
    )

    edges = _verify_candidates(
        _find_candidates(distinct_sets, config), keyed_docs, config
    )
    components = distinct_sets.join(
        connected_components(edges, "node", "root"), "node", "left"
    )
    components = store(
        components.select(
            "digest", "least_id", coalesce("component", "node").alias("component")
        )
    )
    min_ids = components.groupBy("component").agg(
        F.min("least_id").alias("component_id")
    )
    groups = lookup_join(components.drop("least_id"), min_ids, "component")

    assignments = lookup_join(
        sketches.select("key", "id", "n_shingles", "digest"), groups, "digest"
    )
    assignments = assignments.withColumn("component_id", coalesce("component_id", "id"))
    return assignments.withColumn("kept", col("id").eqNullSafe(col("component_id")))


def _find_candidates(distinct_sets: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return the sets that match another by LSH band and odd sketch, with their candidate cluster as ``group``."""
    buckets = distinct_sets.select("node", explode("bands").alias("group"))
    collisions = lookup_join(
        buckets,
        store(compute_group_sizes(buckets, lit(config.sketch_bits // 8))),
        "group",
        "inner",
    )
    members = collisions.join(
        distinct_sets.select("node", col("sketch").alias("payload")), "node"
    )
    clusters = connected_components(
        link_within_groups(members, config.compare_sketches), "node", "root"
    )
    return store(
        clusters.join(distinct_sets, "node").select(
            "node", "key", "n_shingles", col("component").alias("group")
        )
    )


def _verify_candidates(
    candidates: DataFrame, keyed_docs: DataFrame, config: MinHashConfig
) -> DataFrame:
    with_group_sizes = lookup_join(
        candidates,
        compute_group_sizes(candidates, col("n_shingles") * 8),
        "group",
        "inner",
    )
    candidate_docs, _ = split_by_bloom_filter(
        keyed_docs.select("key", "text"), candidates, "key"
    )
    texts = candidate_docs.dropDuplicates(["key"]).join(with_group_sizes, "key")
    members = annotate(
        texts,
        "text",
        "payload BINARY",
        lambda batch: {"payload": config.shingle_sets(batch).to_binary()},
    )
    return link_within_groups(
        members.select("group", "node", "size", "blocks", "payload"),
        config.compare_sets,
    )
