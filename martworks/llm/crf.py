"""A linear-chain conditional random field (CRF) for BIO (begin, inside, outside) span tagging.

Each token has one active feature per template, so the features of a batch are an integer array of shape (templates,
tokens). Sequences are implicitly padded with an OUTSIDE token at both ends. Emission scores are relative to the
OUTSIDE tag, whose score is fixed at 0.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from martworks.llm.arrays import (
    RaggedArray,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
)

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)
FORBIDDEN_SCORE = -1e4


@dataclass(frozen=True)
class Crf:
    """``weights[feature]`` holds the BEGIN and INSIDE scores; ``transitions[a, b]`` scores tag b following tag a."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: Iterable[np.ndarray]) -> np.ndarray:
        return sum(self.weights.take(template, axis=0) for template in features)

    def decode(self, emissions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the tags on the highest-scoring path through each sequence."""
        tags = np.full(len(emissions), OUTSIDE, np.int8)
        candidates = np.flatnonzero(self._may_be_in_span(emissions))
        sequence_ids = np.searchsorted(offsets, candidates, "right")
        segment_offsets = run_offsets(
            candidates - np.arange(len(candidates)), sequence_ids
        )
        tags[candidates] = self.viterbi(emissions[candidates], segment_offsets)
        return tags

    def viterbi(self, emissions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Run batched Viterbi decoding. Sequences are sorted longest first, so the active ones always form a prefix."""
        lengths = np.diff(offsets)
        scores = _add_outside_emissions(emissions)
        order = np.argsort(-lengths)
        starts = offsets[order]
        active_counts = np.searchsorted(
            -lengths[order], -np.arange(lengths.max(initial=0))
        )
        best_scores = np.tile([0, -np.inf, -np.inf], (len(order), 1))
        backpointers = np.zeros(scores.shape, np.int8)
        tags = np.zeros(len(scores), np.int8)
        for step, count in enumerate(active_counts):
            tokens = starts[:count] + step
            path_scores = best_scores[:count, :, None] + self.transitions
            backpointers[tokens], best_scores[:count] = (
                path_scores.argmax(axis=1),
                path_scores.max(axis=1) + scores[tokens],
            )
        current_tags = (best_scores + self.transitions[:, OUTSIDE]).argmax(axis=1)
        for step, count in reversed(list(enumerate(active_counts))):
            tokens = starts[:count] + step
            tags[tokens] = current_tags[:count]
            current_tags[:count] = backpointers[tokens, current_tags[:count]]
        return tags

    def _may_be_in_span(self, emissions: np.ndarray) -> np.ndarray:
        """Return a mask of the tokens that could belong to a span on the best path.

        Such a span must score at least as high as tagging its tokens OUTSIDE, so few tokens qualify. The rest are
        always OUTSIDE and split a long text into short segments that can be decoded independently.
        """
        gains = self.transitions - self.transitions[OUTSIDE, OUTSIDE]
        upper_bounds = np.maximum(
            emissions[:, 0] + gains[:, BEGIN].max(),
            emissions[:, 1] + gains[:, INSIDE].max(),
        )
        prefix_sums = np.append(0, np.cumsum(upper_bounds, dtype=float))
        max_span_gains = np.maximum.accumulate(prefix_sums[:0:-1])[
            ::-1
        ] - np.minimum.accumulate(prefix_sums[:-1])
        return max_span_gains + gains[BEGIN:, OUTSIDE].max() >= 0

    def expectations(
        self, emissions: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-token tag marginals and expected transition counts with the forward-backward algorithm."""
        lengths = np.diff(offsets)
        rows = offsets_to_row_indices(offsets)
        positions = np.arange(len(rows)) - offsets[rows] + 1
        potentials = np.tile([1.0, 0, 0], (lengths.max() + 2, len(lengths), 1))
        potentials[positions, rows] = np.exp(_add_outside_emissions(emissions))
        exp_transitions = np.exp(self.transitions)
        forward = potentials.copy()
        backward = potentials.copy()
        for step in range(1, len(potentials)):
            forward[step] = _normalize(
                forward[step] * (forward[step - 1] @ exp_transitions), -1
            )
            backward[-1 - step] = _normalize(
                backward[-1 - step] * (backward[-step] @ exp_transitions.T), -1
            )
        pair_marginals = _normalize(
            forward[:-1, :, :, None] * exp_transitions * backward[1:, :, None, :],
            (2, 3),
        )
        return pair_marginals[positions, rows].sum(axis=2), pair_marginals[
            np.arange(len(pair_marginals))[:, None] <= lengths
        ].sum(axis=0)


def fit_crf(
    features: np.ndarray,
    tags: RaggedArray,
    feature_count: int,
    epochs: int = 5,
    batch_size: int = 64,
    learning_rate: float = 0.3,
) -> Crf:
    """Fit a CRF by maximising the conditional likelihood of ``tags`` with AdaGrad. Training is deterministic."""
    crf = Crf(
        np.zeros((feature_count, 2), np.float32), np.zeros((len(TAGS), len(TAGS)))
    )
    crf.transitions[OUTSIDE, INSIDE] = FORBIDDEN_SCORE
    accumulators = np.ones_like(crf.weights), np.ones_like(crf.transitions)
    length_order = np.argsort(tags.lengths, kind="stable")
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for start in rng.permutation(range(0, len(length_order), batch_size)):
            rows = length_order[start : start + batch_size]
            batch_features, batch_tags = features[
                :, concat_ranges(tags.offsets[rows], tags.lengths[rows])
            ], tags.take(rows)
            tag_marginals, expected_transitions = crf.expectations(
                crf.emissions(batch_features), batch_tags.offsets
            )
            errors = np.eye(len(TAGS))[batch_tags.values] - tag_marginals
            weight_gradients = [
                np.bincount(
                    batch_features.ravel(),
                    np.tile(error, len(batch_features)),
                    feature_count,
                )
                for error in errors.T[1:]
            ]
            gradients = (
                np.column_stack(weight_gradients),
                _count_transitions(batch_tags) - expected_transitions,
            )
            for parameters, accumulator, gradient in zip(
                (crf.weights, crf.transitions), accumulators, gradients
            ):
                accumulator += gradient**2
                parameters += learning_rate * gradient / np.sqrt(accumulator)
    return crf


def _count_transitions(tags: RaggedArray) -> np.ndarray:
    path = np.insert(tags.values.astype(np.int64), tags.offsets, OUTSIDE)
    return np.bincount(
        path[:-1] * len(TAGS) + path[1:], minlength=len(TAGS) ** 2
    ).reshape(len(TAGS), -1)


def _add_outside_emissions(emissions: np.ndarray) -> np.ndarray:
    return np.column_stack([np.zeros(len(emissions)), emissions])


def _normalize(weights: np.ndarray, axis: int | tuple[int, ...]) -> np.ndarray:
    return weights / weights.sum(axis=axis, keepdims=True)
