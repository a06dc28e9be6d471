"""Score toxicity by comparing how well a text compresses with a toxic and a non-toxic dictionary.

Abuse is usually a word or two in a hundred, so its effect on a whole text is smaller than the noise between two
dictionaries. Texts are therefore compressed in one-word windows. A window's gain is the number of bytes that the
toxic zstandard dictionary saves over the non-toxic (``ordinary``) one.

For the same reason, most of a toxic text is not useful training data. The toxic dictionary is trained only on windows
characteristic of toxic texts, and the non-toxic one on windows from non-toxic texts. A logistic regression, fitted on
out-of-fold features, converts the window counts at each gain threshold into a probability.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    bool_or,
    broadcast,
    col,
    concat,
    count_if,
    desc,
    explode,
    lit,
    log,
    pmod,
    substring,
    when,
    xxhash64,
)

from martworks.llm.arrays import (
    DirectMappedCache,
    RaggedArray,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from martworks.llm.frames import (
    annotate,
    bounded_sample,
    clean_text,
    map_batches,
    store,
)
from martworks.llm.near_dedup import MinHashConfig
from martworks.llm.texts import (
    ALPHANUMERIC_OR_NOT_ASCII,
    TextBatch,
    WordSpans,
    iter_text_slices,
)
from martworks.operators.skew import lookup_join

WINDOW_BYTES = 32
GAIN_THRESHOLDS = (2, 3, 4, 5)
NUM_FOLDS = 4
NEAR_DEDUP_CONFIG = MinHashConfig(samples=64, miss_rate=0.05)

DICTIONARY_BYTES = 1 << 16
TRAINING_WINDOWS = 50_000
STEM_BYTES = (4, 5, 6, 7, 8)
MIN_TOXIC_ODDS = 25
MIN_LOG_LIKELIHOOD_RATIO = 11.0

# Zstandard stores a block raw unless it compresses well enough, which would hide small gains. This padding ensures it does.
TAIL_PADDING = bytes(24)
ZSTD_FRAME_PARAMS = {
    "format": zstandard.FORMAT_ZSTD1_MAGICLESS,
    "write_content_size": 0,
    "write_dict_id": 0,
}
ZSTD_SEARCH_PARAMS = {
    "strategy": zstandard.STRATEGY_LAZY2,
    "min_match": 4,
    "search_log": 6,
    "target_length": WINDOW_BYTES,
}
ZSTD_TABLE_PARAMS = {"window_log": 18, "chain_log": 17, "hash_log": 17}


@dataclass(frozen=True)
class CompressionDictionaries:
    toxic: bytes
    ordinary: bytes

    def gains(self, windows: Sequence[bytes]) -> np.ndarray:
        """Return the bytes saved per window by the toxic dictionary over the non-toxic one, floored at 0."""
        compress_toxic, compress_non_toxic = self._compressors
        overhead = len(_make_compressor(b"")(b" ab " + TAIL_PADDING)) - len(b"ab")
        gains = np.zeros(len(windows), np.int8)
        for i, window in enumerate(windows):
            padded = b" " + window + b" " + TAIL_PADDING
            # Most windows have no match in the toxic dictionary and so no gain. Skip the second compression for those.
            if (toxic_size := len(compress_toxic(padded))) < len(window) + overhead:
                gains[i] = max(len(compress_non_toxic(padded)) - toxic_size, 0)
        return gains

    def evidence(self, texts: TextBatch) -> np.ndarray:
        """Return one row per text: its distinct window count, followed by the count meeting each gain threshold."""
        windows = _extract_distinct_windows(texts)
        gains = self._known.get(
            windows.hashes,
            lambda cache_misses: self.gains(windows.binaries(cache_misses).to_pylist()),
        )
        rows_by_threshold = [
            windows.owners[gains >= threshold] for threshold in (0, *GAIN_THRESHOLDS)
        ]
        return np.column_stack(
            [np.bincount(rows, minlength=len(texts)) for rows in rows_by_threshold]
        )

    @cached_property
    def _compressors(self) -> tuple[Callable[[bytes], bytes], ...]:
        return _make_compressor(self.toxic), _make_compressor(self.ordinary)

    @cached_property
    def _known(self) -> DirectMappedCache:
        return DirectMappedCache(np.int8)


@dataclass(frozen=True)
class ToxicityModel:
    """The toxic (up to 64 KB) and non-toxic (up to 128 KB) dictionaries, and the logistic calibration weights."""

    dictionaries: CompressionDictionaries
    weights: np.ndarray

    def predict(self, texts: TextBatch) -> dict:
        window_counts = self.dictionaries.evidence(texts)
        score = _sigmoid(_build_features(window_counts) @ self.weights)
        return {
            "score": score,
            "predicted": (score >= 0.5).astype(np.int32),
            "toxic_windows": window_counts[:, -2],
        }


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    rows_per_class: int = 10_000,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Train a model on up to ``rows_per_class`` distinct, untruncated texts per class, sampled by hash.

    The label column comes from ``labels``, joined by id, or from ``docs`` if ``labels`` is omitted. Any nonzero value
    means toxic, and conflicting labels resolve to toxic. Rows with a null label are ignored. Scores reflect the class
    priors of all labelled texts. With only one class, all scores are biased towards it; with no rows they stay
    below 0.5.
    """
    key = xxhash64(clean_text(text)).alias("key")
    is_toxic = bool_or(col(label).cast("int") != 0)
    if labels is None:
        labelled = docs.select(key, label)
    else:
        doc_labels = labels.groupBy(doc_id).agg(is_toxic.alias(label))
        labelled = lookup_join(docs.select(key, doc_id), doc_labels, doc_id, "inner")
    labelled_keys = store(labelled.groupBy("key").agg(is_toxic.alias("toxic")).dropna())
    class_counts = {False: 0, True: 0} | dict(
        labelled_keys.groupBy("toxic").count().collect()
    )
    class_samples = [
        bounded_sample(
            labelled_keys.where(col("toxic") == class_label),
            rows_per_class,
            class_counts[class_label],
        )
        for class_label in class_counts
    ]
    sample = docs.select(key, clean_text(text).alias("text")).join(
        broadcast(DataFrame.union(*class_samples)), "key"
    )
    sample = _deduplicate_sample(sample.dropDuplicates(["key"])).withColumn(
        "fold", pmod("key", lit(NUM_FOLDS))
    )

    *fold_dictionaries, final_dictionaries = _train_dictionaries(sample)
    window_counts, classes = _compute_out_of_fold_evidence(sample, fold_dictionaries)
    sample_weights = (
        np.where(classes, class_counts[True], class_counts[False])
        / np.bincount(classes, minlength=2)[classes]
    )
    return ToxicityModel(
        final_dictionaries,
        _fit_logistic(_build_features(window_counts), classes, sample_weights),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add ``score`` (toxicity probability), ``predicted`` (1 if score >= 0.5) and a ``toxic_windows`` count.

    Each row is scored independently from its full text alone, without a shuffle. Null or empty text has no windows
    and gets the same score as any text with no window meeting a gain threshold.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = "score DOUBLE, predicted INT, toxic_windows BIGINT"
    return annotate(
        docs, text, schema, lambda texts: broadcast_model.value.predict(texts)
    )


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Remove near-duplicates, keeping the texts that have the smallest key in all of their MinHash bands.

    Otherwise every word of a duplicated text would appear characteristic of its class.
    """
    banded = store(
        annotate(sample, "text", "bands ARRAY<BIGINT>", NEAR_DEDUP_CONFIG.sketch)
    )
    band_min_keys = (
        banded.select("key", explode("bands").alias("band"))
        .groupBy("band")
        .agg(F.min("key").alias("key"))
    )
    canonical_keys = (
        band_min_keys.groupBy("key")
        .count()
        .where(col("count") == NEAR_DEDUP_CONFIG.samples // NEAR_DEDUP_CONFIG.band_rows)
    )
    return banded.drop("bands").join(
        broadcast(store(canonical_keys)), "key", "left_semi"
    )


def _extract_distinct_windows(texts: TextBatch) -> WordSpans:
    """Return each text's distinct lowercase words, splitting any over ``WINDOW_BYTES`` into windows with 50% overlap."""
    words = TextBatch(pc.utf8_lower(texts.array)).words(ALPHANUMERIC_OR_NOT_ASCII)
    stride = WINDOW_BYTES // 2
    windows_per_word = np.maximum((words.ends - words.starts - 1) // stride, 1)
    starts = np.repeat(words.starts, windows_per_word) + stride * concat_ranges(
        np.zeros_like(windows_per_word), windows_per_word
    )
    ends = np.minimum(starts + WINDOW_BYTES, np.repeat(words.ends, windows_per_word))
    windows = WordSpans(
        words.data, starts, ends, lengths_to_offsets(windows_per_word)[words.offsets]
    )
    keys = windows.hashes ^ mix64(windows.owners)
    order = np.argsort(keys)
    unique_idx = np.sort(order[run_offsets(keys[order])[:-1]])
    return WordSpans(
        words.data,
        starts[unique_idx],
        ends[unique_idx],
        np.searchsorted(unique_idx, windows.offsets),
    )


def _train_dictionaries(sample: DataFrame) -> list[CompressionDictionaries]:
    """Train one dictionary pair with each fold held out, followed by a final pair on the full sample."""

    def explode_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for texts, labels, folds in iter_text_slices(
                batch["text"], batch["toxic"], batch["fold"]
            ):
                windows = _extract_distinct_windows(texts)
                window_values = windows.binaries(np.arange(len(windows.starts)))
                yield {
                    "window": window_values,
                    "toxic": labels.take(windows.owners),
                    "fold": folds.take(windows.owners),
                }

    splits = range(NUM_FOLDS + 1)
    count_exprs = {
        f"{name}{split}": count_if(
            (col("toxic") == class_label) & (col("fold") != split)
        )
        for split in splits
        for name, class_label in (("toxic", True), ("ordinary", False))
    }
    windows = map_batches(
        sample, "window BINARY, toxic BOOLEAN, fold BIGINT", explode_windows
    )
    counts = store(
        windows.groupBy("window").agg(
            *(expr.alias(name) for name, expr in count_exprs.items())
        )
    )
    sum_exprs = [F.sum(name).alias(name) for name in count_exprs]
    totals = counts.agg(*sum_exprs).fillna(0).first()

    # Toxic words often share a stem, so also flag a window if any of its stems is toxic in aggregate.
    stems = array(
        concat("window", lit(b" ")),
        *(substring("window", 1, length) for length in STEM_BYTES),
    )
    stemmed = counts.withColumn("stem", explode(array_distinct(stems)))
    toxic_flags = array(*(_is_toxic_stem(split, totals) for split in splits)).alias(
        "typical"
    )
    toxic_stems = (
        stemmed.groupBy("stem")
        .agg(*sum_exprs)
        .select("stem", toxic_flags)
        .where(array_contains("typical", True))
    )
    flagged = lookup_join(
        stemmed.where(f"toxic{NUM_FOLDS} > 0"), store(toxic_stems), "stem", "inner"
    ).groupBy("window", *count_exprs)
    flagged = flagged.agg(
        *(bool_or(col("typical")[split]).alias(f"typical{split}") for split in splits)
    )
    toxic_pdf = (
        flagged.orderBy(desc(f"toxic{NUM_FOLDS}"), "window")
        .limit(TRAINING_WINDOWS)
        .toArrow()
        .to_pandas()
    )
    non_toxic_pdf = (
        counts.orderBy(desc(f"ordinary{NUM_FOLDS}"), "window")
        .limit(TRAINING_WINDOWS)
        .toArrow()
        .to_pandas()
    )

    def train_on_split(split: int) -> CompressionDictionaries:
        toxic_windows = list(
            toxic_pdf.query(f"typical{split} and toxic{split} > ordinary{split}")[
                "window"
            ]
        )
        non_toxic_windows = non_toxic_pdf.query(f"ordinary{split} > 0").sort_values(
            [f"ordinary{split}", "window"]
        )["window"]
        non_toxic_windows = list(
            non_toxic_windows[~non_toxic_windows.isin(toxic_windows)]
        )
        initial = CompressionDictionaries(
            _build_dictionary(toxic_windows), _build_dictionary(non_toxic_windows)
        )
        false_positives = [
            window
            for window, gain in zip(non_toxic_windows, initial.gains(non_toxic_windows))
            if gain
        ]
        return CompressionDictionaries(
            initial.toxic, initial.ordinary + _build_dictionary(false_positives)
        )

    return list(map(train_on_split, splits))


def _is_toxic_stem(split: int, totals: dict) -> Column:
    """Check that a stem is far more frequent in toxic texts, with a significant log-likelihood ratio."""
    toxic_count = col(f"toxic{split}")
    non_toxic_count = col(f"ordinary{split}")
    toxic_prior = (totals[f"toxic{split}"] + 1) / (
        totals[f"toxic{split}"] + totals[f"ordinary{split}"] + 2
    )
    log_likelihood_ratio = sum(
        when(
            count > 0,
            count * (log(count / (toxic_count + non_toxic_count)) - math.log(expected)),
        ).otherwise(0)
        for count, expected in (
            (toxic_count, toxic_prior),
            (non_toxic_count, 1 - toxic_prior),
        )
    )
    return (
        toxic_count * (1 - toxic_prior)
        >= MIN_TOXIC_ODDS * non_toxic_count * toxic_prior
    ) & (log_likelihood_ratio >= MIN_LOG_LIKELIHOOD_RATIO)


def _build_dictionary(windows: list[bytes]) -> bytes:
    """Concatenate the windows into a dictionary, falling back to zstandard's trainer if they exceed the size limit."""
    content = b" ".join([b"", *windows, b""])
    if len(content) <= DICTIONARY_BYTES:
        return content
    samples = [content[start : start + 1024] for start in range(0, len(content), 1024)]
    return zstandard.train_dictionary(
        DICTIONARY_BYTES, samples, k=WINDOW_BYTES, d=6, split_point=1.0
    ).as_bytes()


def _make_compressor(dictionary: bytes) -> Callable[[bytes], bytes]:
    """Build a compressor with a raw-content dictionary, as its entropy tables would obscure gains of a few bytes."""
    parameters = zstandard.ZstdCompressionParameters(
        **ZSTD_FRAME_PARAMS, **ZSTD_SEARCH_PARAMS, **ZSTD_TABLE_PARAMS
    )
    zstd_dict = zstandard.ZstdCompressionDict(
        b"\n" * 8 + dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    zstd_dict.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=parameters
    ).compress


def _compute_out_of_fold_evidence(
    sample: DataFrame, fold_dictionaries: list[CompressionDictionaries]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sampled text's window counts and label, using the dictionaries trained with its fold held out."""
    broadcast_dictionaries = sample.sparkSession.sparkContext.broadcast(
        fold_dictionaries
    )

    def count_windows(texts: TextBatch, folds: pa.Array) -> dict:
        window_counts = np.zeros((len(texts), len(GAIN_THRESHOLDS) + 1), np.int64)
        folds = folds.to_numpy()
        for fold in np.unique(folds):
            window_counts[folds == fold] = broadcast_dictionaries.value[fold].evidence(
                TextBatch(texts.array.filter(folds == fold))
            )
        return {"evidence": list(window_counts)}

    annotated = annotate(
        sample, "text", "evidence ARRAY<BIGINT>", count_windows, col("fold")
    )
    table = annotated.select("key", "toxic", "evidence").toArrow().sort_by("key")
    window_counts = RaggedArray.from_arrow(
        table["evidence"].combine_chunks()
    ).values.reshape(-1, len(GAIN_THRESHOLDS) + 1)
    return window_counts, table["toxic"].to_numpy().astype(np.int64)


def _build_features(window_counts: np.ndarray) -> np.ndarray:
    """Build the feature matrix: an intercept plus the log-scaled window count and density at each gain threshold."""
    num_windows = window_counts[:, :1]
    threshold_counts = window_counts[:, 1:]
    return np.column_stack(
        [
            np.ones(len(window_counts)),
            np.log1p(threshold_counts),
            np.log1p(300 * threshold_counts / (num_windows + 30)),
        ]
    )


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit a weighted logistic regression using Newton's method.

    L2 regularization shrinks the weights towards a prior where toxicity increases with gain and zero gain is non-toxic.
    """
    prior = np.append(-1.0, np.full(features.shape[1] - 1, 0.25))
    weights = prior.copy()
    sample_weights = sample_weights * len(labels) / max(sample_weights.sum(), 1)
    for _ in range(100):
        probabilities = _sigmoid(features @ weights)
        gradient = features.T @ (sample_weights * (labels - probabilities)) - (
            weights - prior
        )
        hessian = (
            features.T * sample_weights * probabilities * (1 - probabilities)
        ) @ features + np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        weights += step / max(1.0, np.linalg.norm(step))
        if np.linalg.norm(step) < 1e-9:
            break
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
