"""Identify languages with interpolated Kneser-Ney character n-gram models (Chen and Goodman, 1998).

Text is normalized to lowercase letters and single spaces, and each character is predicted from the previous three.
Characters use 16 bits, so an n-gram packs into one 64-bit integer with its first character in the lowest bits: a right
shift drops the first character, and a mask drops the last. Spark counts n-grams across all labelled documents. The
predicted language is the one with the lowest cross-entropy per character.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    lit,
    log2,
    median,
    percentile,
    pmod,
    try_divide,
    xxhash64,
)

from martworks.llm.arrays import (
    RaggedArray,
    SortedHashMap,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)
from martworks.llm.frames import annotate, clean_text, map_batches, store
from martworks.llm.texts import NUM_CODE_POINTS, TextBatch, iter_text_slices
from martworks.operators.skew import lookup_join

UNDETERMINED = "und"
ORDER, CHARACTER_BITS = 4, 16
SPACE = ord(" ")
MAX_BUFFERED_COUNTS = 1 << 20

CALIBRATION_MODULUS = 10
SHARPNESS_GRID = tuple(2.0**power for power in range(-4, 3))
MIN_REJECTION_EXCESS = 1.25


class KneserNeyModel:
    """N-gram model for one language. Stores discounted probabilities and context backoff weights for each order."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray):
        self.orders = []
        for order in range(ORDER, 0, -1):
            n1 = np.count_nonzero(counts == 1)
            n2 = np.count_nonzero(counts == 2)
            discount = n1 / (n1 + 2 * n2) if n1 and n2 else 0.75
            contexts, context_indices, num_successors = np.unique(
                _ngram_context(ngrams, order), return_inverse=True, return_counts=True
            )
            totals = np.bincount(context_indices, counts)
            discounted_probs = SortedHashMap(
                ngrams,
                ((counts - discount) / totals[context_indices]).astype(np.float32),
                0,
            )
            backoff_weights = SortedHashMap(
                contexts, (discount * num_successors / totals).astype(np.float32), 1
            )
            self.orders.insert(0, (order, discounted_probs, backoff_weights))
            # Lower orders use continuation counts: the number of distinct characters that precede each n-gram.
            ngrams, counts = np.unique(
                ngrams >> np.uint64(CHARACTER_BITS), return_counts=True
            )

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last character given its context."""
        probability = np.full(len(ngrams), 0.5**CHARACTER_BITS)
        for order, discounted_probs, backoff_weights in self.orders:
            suffixes = ngrams >> np.uint64(CHARACTER_BITS * (ORDER - order))
            probability = (
                discounted_probs[suffixes]
                + backoff_weights[_ngram_context(suffixes, order)] * probability
            )
        return probability


@dataclass(frozen=True)
class LanguageModels:
    """Per-language models and their calibration parameters.

    ``sharpness`` scales cross-entropy differences when converting them to probabilities. A text is rejected if its
    cross-entropy exceeds the predicted language's threshold in ``limits``.
    """

    languages: tuple[str, ...]
    models: tuple[KneserNeyModel, ...]
    limits: tuple[float, ...]
    sharpness: float = 1.0

    def cross_entropies(self, ngrams: RaggedArray) -> np.ndarray:
        """Return cross-entropies in bits per character, with one row per text and one column per language."""
        encoded = pa.array(ngrams.values).dictionary_encode()
        distinct = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy().astype(np.int64)
        bits = [
            row_sums(
                -np.log2(model.probabilities(distinct))[indices], ngrams.offsets, float
            )
            for model in self.models
        ]
        return np.column_stack(bits) / np.maximum(ngrams.lengths, 1)[:, None]

    def predict(self, texts: TextBatch) -> dict:
        ngrams = extract_char_ngrams(texts)
        entropies = self.cross_entropies(ngrams)
        has_ngrams = ngrams.lengths > 0
        best_indices = entropies.argmin(axis=1)
        min_entropies = entropies.min(axis=1)
        predictions = np.where(
            has_ngrams, np.array(self.languages, object)[best_indices], UNDETERMINED
        )
        is_known = predictions != UNDETERMINED
        return {
            "lang_pred": predictions,
            "score": _compute_posteriors(entropies, ngrams.lengths, self.sharpness).max(
                axis=1
            )
            * is_known,
            "cross_entropy": pa.array(min_entropies, mask=~is_known),
            "rejected": ~is_known
            | (min_entropies > np.array(self.limits)[best_indices]),
        }


def train_language_models(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    max_grams: int = 2_000_000,
    false_rejection_rate: float = 0.002,
) -> LanguageModels:
    """Train n-gram models on all labelled documents and calibrate them on a 10% holdout set.

    The holdout set is scored by models trained without it or its exact duplicates. Calibration picks the sharpness
    that minimizes log loss, and thresholds that target ``false_rejection_rate``. The final models use all documents.

    ``max_grams`` caps the total model size, at about 50 bytes per n-gram: each language keeps its most frequent
    n-grams within an equal budget. Rows with no language or no letters are ignored, and duplicate rows are counted
    each time. With no usable training data, every text is predicted as ``und``.
    """
    labelled = docs.select(
        clean_text(text).alias("text"), col(lang).cast("string").alias("lang")
    ).dropna()
    labelled = labelled.withColumn(
        "aside", pmod(xxhash64("text"), lit(CALIBRATION_MODULUS)) == 0
    )
    counts = map_batches(
        labelled, "lang STRING, gram BIGINT, uses BIGINT, aside BIGINT", _count_ngrams
    )
    counts = store(
        counts.groupBy("lang", "gram").agg(
            F.sum("uses").alias("uses"), F.sum("aside").alias("aside")
        )
    )
    top_ngrams = _select_top_ngrams(counts, max_grams).toArrow()
    ngrams, total_counts, holdout_counts = (
        top_ngrams[name].to_numpy().astype(np.int64)
        for name in ("gram", "uses", "aside")
    )
    languages = tuple(sorted(top_ngrams["lang"].unique().to_pylist())) or (
        UNDETERMINED,
    )
    lang_indices = pc.index_in(top_ngrams["lang"], pa.array(languages)).to_numpy()

    def build_models(weights: np.ndarray) -> LanguageModels:
        lang_masks = (
            (lang_indices == index) & (weights > 0) for index in range(len(languages))
        )
        models = tuple(
            KneserNeyModel(ngrams[mask].view(np.uint64), weights[mask])
            for mask in lang_masks
        )
        return LanguageModels(languages, models, (np.inf,) * len(languages))

    holdout = labelled.where(col("aside") & col("lang").isin(*languages))
    return replace(
        build_models(total_counts),
        **_fit_calibration(
            build_models(total_counts - holdout_counts), holdout, false_rejection_rate
        ),
    )


def identify_languages(
    docs: DataFrame, models: LanguageModels, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, its probability ``score`` among the known languages, ``cross_entropy`` and ``rejected``.

    A text above the cross-entropy threshold is rejected but still labelled with its closest language. A text that is
    null or has no letters is ``und``, has score 0 and is rejected. Ties are broken alphabetically by language. Rows
    are scored independently.
    """
    broadcast_models = docs.sparkSession.sparkContext.broadcast(models)
    schema = "lang_pred STRING, score DOUBLE, cross_entropy DOUBLE, rejected BOOLEAN"
    return annotate(
        docs, text, schema, lambda texts: broadcast_models.value.predict(texts)
    )


def extract_char_ngrams(texts: TextBatch) -> RaggedArray:
    """Return the n-grams ending at each letter and at each space after a word. Texts without letters yield none."""
    (code_points, offsets), (codes, is_letter) = texts.characters, _build_char_tables()
    has_letters = row_sums(is_letter.take(code_points), offsets, bool)
    chars = np.insert(codes.take(code_points), offsets[1:], SPACE)
    keep_mask = (chars != SPACE) | (np.roll(chars, 1) != SPACE)
    lengths = row_sums(keep_mask, offsets + np.arange(len(offsets)))
    starts = lengths_to_offsets(lengths)[:-1]
    padding = [0] * (ORDER - 2) + [SPACE]
    padded = np.insert(
        np.append(chars[keep_mask], chars[:1]),
        np.repeat(starts, len(padding)),
        padding * len(texts),
    )
    ngrams = np.ndarray(
        len(padded) - len(padding), "<u8", padded, strides=padded.strides
    )
    lengths *= has_letters
    return RaggedArray(
        ngrams[concat_ranges(starts + len(padding) * np.arange(len(texts)), lengths)],
        lengths_to_offsets(lengths),
    )


@cache
def _build_char_tables() -> tuple[np.ndarray, np.ndarray]:
    """Map each code point to a 16-bit code and an is-letter flag. Non-BMP letters share the surrogate range."""
    codes = np.full(NUM_CODE_POINTS, SPACE, "<u2")
    is_letter = np.zeros(NUM_CODE_POINTS, bool)
    for character in filter(str.isprintable, map(chr, range(NUM_CODE_POINTS))):
        if character.isalpha() or unicodedata.category(character)[0] == "M":
            lower = ord(character.lower()[0])
            codes[ord(character)] = lower if lower < 0x10000 else 0xD800 + lower % 0x800
            is_letter[ord(character)] = character.isalpha()
    return codes, is_letter


def _ngram_context(ngrams: np.ndarray, order: int) -> np.ndarray:
    return ngrams & np.uint64(2 ** (CHARACTER_BITS * (order - 1)) - 1)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Count n-grams per slice and pre-aggregate the counts within the task before the shuffle."""

    def merge_counts(tables: list[pa.Table]) -> dict:
        sums = pa.concat_tables(tables).group_by(["lang", "gram"], use_threads=False)
        sums = sums.aggregate([("uses", "sum"), ("aside", "sum")])
        return {
            name.removesuffix("_sum"): sums[name].combine_chunks()
            for name in sums.column_names
        }

    buffer = []
    for batch in batches:
        for texts, langs, holdout_flags in iter_text_slices(
            batch["text"], batch["lang"], batch["aside"]
        ):
            ngrams = extract_char_ngrams(texts)
            rows_by_key = defaultdict(list)
            for row, key in enumerate(
                zip(langs.to_pylist(), holdout_flags.to_pylist())
            ):
                rows_by_key[key].append(row)
            for (lang, is_holdout), rows in rows_by_key.items():
                distinct, counts = np.unique(
                    ngrams.take(np.array(rows)).values.view(np.int64),
                    return_counts=True,
                )
                columns = {
                    "lang": pa.repeat(lang, len(distinct)),
                    "gram": distinct,
                    "uses": counts,
                    "aside": counts * is_holdout,
                }
                buffer.append(pa.table(columns))
            if sum(map(len, buffer)) > MAX_BUFFERED_COUNTS:
                yield merge_counts(buffer)
                buffer = []
    if buffer:
        yield merge_counts(buffer)


def _select_top_ngrams(counts: DataFrame, max_grams: int) -> DataFrame:
    """Keep each language's most frequent n-grams, using the lowest count cutoff that fits its budget.

    Counts are bucketed on a log scale, four buckets per doubling, so a language has only a few dozen buckets
    regardless of corpus size.
    """
    bucket = floor(4 * log2("uses")).alias("level")
    histogram = counts.groupBy("lang", bucket).count()
    budget = max_grams // max(counts.select("lang").distinct().count(), 1)
    cumulative = histogram.withColumn(
        "above", F.sum("count").over(Window.partitionBy("lang").orderBy(desc("level")))
    )
    cutoffs = (
        cumulative.where(col("above") <= budget)
        .groupBy("lang")
        .agg(F.min("level").alias("floor"))
    )
    return (
        lookup_join(counts, store(cutoffs), "lang", "inner")
        .where(bucket >= col("floor"))
        .drop("floor")
    )


def _compute_posteriors(
    entropies: np.ndarray, lengths: np.ndarray, sharpness: float
) -> np.ndarray:
    """Convert cross-entropies to posteriors, scaling by sqrt(length) because characters are not independent."""
    odds = np.exp2(
        -sharpness
        * np.sqrt(lengths)[:, None]
        * (entropies - entropies.min(axis=1, keepdims=True))
    )
    return odds / odds.sum(axis=1, keepdims=True)


def _fit_calibration(
    models: LanguageModels, holdout: DataFrame, false_rejection_rate: float
) -> dict:
    broadcast_models = holdout.sparkSession.sparkContext.broadcast(models)

    def score_batch(texts: TextBatch, langs: pa.Array) -> dict:
        ngrams = extract_char_ngrams(texts)
        entropies = broadcast_models.value.cross_entropies(ngrams)
        label_indices = (
            np.arange(len(texts)),
            pc.index_in(langs, pa.array(broadcast_models.value.languages)).to_numpy(),
        )
        label_probs = [
            _compute_posteriors(entropies, ngrams.lengths, sharpness)[label_indices]
            for sharpness in SHARPNESS_GRID
        ]
        return {
            "entropy": entropies[label_indices],
            "losses": list(-np.log(np.maximum(np.column_stack(label_probs), 1e-6))),
        }

    scored = annotate(
        holdout,
        "text",
        "entropy DOUBLE, losses ARRAY<DOUBLE>",
        score_batch,
        col("lang"),
    )
    scored = store(
        scored.where("entropy > 0").select(
            "lang", F.round("entropy", 2).alias("entropy"), "losses"
        )
    )
    medians = store(scored.groupBy("lang").agg(median("entropy").alias("typical")))
    rejection_ratio, *losses = (
        lookup_join(scored, medians, "lang")
        .agg(
            percentile(
                F.round(try_divide("entropy", "typical"), 2), 1 - false_rejection_rate
            ),
            *(F.sum(col("losses")[index]) for index in range(len(SHARPNESS_GRID))),
        )
        .first()
    )
    if rejection_ratio is None:
        return {}
    median_by_lang, rejection_ratio = dict(medians.collect()), max(
        rejection_ratio, MIN_REJECTION_EXCESS
    )
    limits = tuple(
        median_by_lang.get(language, np.inf) * rejection_ratio
        for language in models.languages
    )
    return {"limits": limits, "sharpness": SHARPNESS_GRID[np.round(losses, 3).argmin()]}
