"""Tag secrets with a conditional random field (CRF) using token shape, context word and document-level features."""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from martworks.llm.arrays import RaggedArray, SortedHashMap, row_sums
from martworks.llm.crf import BEGIN, INSIDE, OUTSIDE, Crf, fit_crf
from martworks.llm.secret_examples import Example
from martworks.llm.texts import (
    ALPHANUMERIC_OR_NOT_ASCII,
    NOT_WHITE_SPACE,
    TextBatch,
    WordSpans,
    byte_class,
    in_byte_class,
)

LEXICON_SIZE = 1024
MIN_WORD_COUNT = 8
WORD_CONTEXT_OFFSETS = (-4, -3, -2, -1, 0, 1, 2)
SHAPE_CONTEXT_OFFSETS = (-2, -1, 1, 2)

# Character class bit flags for token shapes, and the bin edges used to discretize lengths, counts and ratios.
LOWER = 1
UPPER = 2
DIGIT = 4
NOT_ASCII = 8
NOT_HEX = 16
LENGTH_BINS = (2, 4, 6, 8, 12, 20, 32)
CLASS_CHANGE_BINS = (1, 2, 3, 5, 8, 12, 16)
RATIO_BINS = (0.002, 0.02, 0.08)
KINDS, STEPS, SHARES = 32, 8, 4
NUM_SHAPES = KINDS * STEPS * STEPS

_CHAR_CLASS_MEMBERS = {
    LOWER: string.ascii_lowercase.encode(),
    UPPER: string.ascii_uppercase.encode(),
    DIGIT: string.digits.encode(),
    NOT_ASCII: bytes(range(128, 256)),
    NOT_HEX: bytes(set(string.ascii_letters.encode()) - set(string.hexdigits.encode())),
}
_BYTE_TO_CHAR_CLASS = bytes(
    sum(flag for flag, members in _CHAR_CLASS_MEMBERS.items() if byte in members)
    for byte in range(256)
)
_JOINERS, _ASSIGNERS = (
    np.frombuffer(byte_class(chars), bool) for chars in (b"+/_.-", b"=:")
)
_LENGTH_STEP, _CHANGE_STEP = (
    np.searchsorted(bins, range(64), "right")
    for bins in (LENGTH_BINS, CLASS_CHANGE_BINS)
)


@dataclass(frozen=True)
class SecretTagger:
    """A trained CRF and its lexicon. The model size is well under a megabyte."""

    lexicon: SortedHashMap
    crf: Crf

    @classmethod
    def fit(cls, examples: Sequence[Example]) -> SecretTagger:
        """Train on texts labelled with (start, end) secret spans, given as code point offsets."""
        texts = TextBatch([text for text, _ in examples])
        tokens = _tokenize(texts)
        word_hashes, word_counts = np.unique(tokens.hashes, return_counts=True)
        most_common = np.argsort(-word_counts, kind="stable")[
            : min(LEXICON_SIZE - 1, np.count_nonzero(word_counts >= MIN_WORD_COUNT))
        ]
        lexicon = SortedHashMap(
            word_hashes[most_common], np.arange(1, len(most_common) + 1), 0
        )

        tags = np.full(len(tokens.starts), OUTSIDE)
        for first_byte, (text, spans) in zip(texts.lines.offsets, examples):
            for span in spans:
                start, end = np.searchsorted(
                    tokens.starts,
                    [first_byte + len(text[:offset].encode()) for offset in span],
                )
                tags[start:end] = np.where(
                    np.arange(start, end) == start, BEGIN, INSIDE
                )
        templates = list(_extract_template_features(texts, tokens, lexicon))
        features = np.stack(list(_assign_feature_ids(templates)))
        num_features = sum(size for _, size in templates)
        return cls(
            lexicon, fit_crf(features, RaggedArray(tags, tokens.offsets), num_features)
        )

    def spans(self, texts: TextBatch) -> Iterator[tuple[int, int, int]]:
        """Return (text index, start, end) for each detected secret, with offsets in code points."""
        tokens = _tokenize(texts)
        tags = self.crf.decode(
            self.crf.emissions(
                _assign_feature_ids(
                    _extract_template_features(texts, tokens, self.lexicon)
                )
            ),
            tokens.offsets,
        )
        first_tokens = np.flatnonzero(tags == BEGIN)
        last_tokens = np.flatnonzero(
            (tags != OUTSIDE) & (np.append(tags, OUTSIDE)[1:] != INSIDE)
        )
        rows = tokens.owners[first_tokens]
        continuation_offsets = np.flatnonzero(texts.lines.values & 0xC0 == 0x80)
        text_starts, starts, ends = (
            byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
            for byte_offsets in (
                texts.lines.offsets[rows],
                tokens.starts[first_tokens],
                tokens.ends[last_tokens],
            )
        )
        return zip(
            rows.tolist(),
            (starts - text_starts).tolist(),
            (ends - text_starts).tolist(),
        )


def _tokenize(texts: TextBatch) -> WordSpans:
    """Split texts into runs of alphanumeric or non-ASCII characters, and single other non-whitespace characters."""
    data = texts.lines.values.tobytes()
    is_word_byte = in_byte_class(data, ALPHANUMERIC_OR_NOT_ASCII)
    is_non_space = in_byte_class(data, NOT_WHITE_SPACE)
    same_token = np.pad(is_word_byte[:-1] & is_word_byte[1:], 1)
    starts = np.flatnonzero(is_non_space & ~same_token[:-1])
    ends = np.flatnonzero(is_non_space & ~same_token[1:]) + 1
    return WordSpans(
        data.lower(), starts, ends, np.searchsorted(starts, texts.lines.offsets)
    )


def _extract_template_features(
    texts: TextBatch, tokens: WordSpans, lexicon: SortedHashMap
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield (per-token values, cardinality) for each feature template."""
    byte_classes = np.frombuffer(
        texts.lines.values.tobytes().translate(_BYTE_TO_CHAR_CLASS), np.uint8
    )
    alnum_classes = byte_classes & (LOWER | UPPER | DIGIT)
    change_offsets = np.flatnonzero(
        (alnum_classes[:-1] != alnum_classes[1:])
        & (alnum_classes[:-1] > 0)
        & (alnum_classes[1:] > 0)
    )
    class_changes = np.bincount(
        np.searchsorted(tokens.starts, change_offsets, "right") - 1,
        minlength=len(tokens.starts),
    )
    class_masks = np.bitwise_or.reduceat(byte_classes, tokens.starts)
    lengths = tokens.ends - tokens.starts
    word_ids = lexicon[tokens.hashes]
    shapes = _encode_token_shapes(class_masks, lengths, class_changes)
    first_bytes = texts.lines.values[tokens.starts]
    yield shapes, NUM_SHAPES
    for offset in WORD_CONTEXT_OFFSETS:
        yield _neighbours(word_ids, tokens, offset), LEXICON_SIZE
    for offset in SHAPE_CONTEXT_OFFSETS:
        yield _neighbours(shapes, tokens, offset), NUM_SHAPES

    is_adjacent = np.zeros(len(word_ids) + 1, bool)
    is_adjacent[1:-1] = tokens.starts[1:] == tokens.ends[:-1]
    spacing = is_adjacent[:-1] * 2 + is_adjacent[1:]
    yield spacing * 2 + (class_masks > 0), 4 * 2
    yield word_ids * 4 + spacing, LEXICON_SIZE * 4

    # A key such as ab1-Cd2/e3F spans several tokens, so each gets the shape of the whole compound as a feature.
    is_joinable = (class_masks > 0) | _JOINERS[first_bytes]
    is_compound_start = ~(is_adjacent[:-1] & is_joinable & np.roll(is_joinable, 1))
    compound_offsets = np.append(np.flatnonzero(is_compound_start), len(word_ids))
    compound_shapes = _encode_token_shapes(
        np.bitwise_or.reduceat(class_masks, compound_offsets[:-1]),
        row_sums(lengths, compound_offsets),
        row_sums(class_changes, compound_offsets),
    )
    yield np.repeat(
        compound_shapes, np.diff(compound_offsets)
    ) * 2 + is_compound_start, NUM_SHAPES * 2

    assignment_bins, digit_bins = (
        np.searchsorted(
            RATIO_BINS, row_sums(flags, tokens.offsets) / np.maximum(tokens.counts, 1)
        )
        for flags in (_ASSIGNERS[first_bytes], class_masks & DIGIT > 0)
    )
    yield np.repeat(
        (assignment_bins * SHARES + digit_bins) * KINDS, tokens.counts
    ) + class_masks, SHARES * SHARES * KINDS


def _assign_feature_ids(
    templates: Iterator[tuple[np.ndarray, int]],
) -> Iterator[np.ndarray]:
    """Map each template's values to a disjoint range of feature ids."""
    offset = 0
    for values, size in templates:
        yield values + offset
        offset += size


def _encode_token_shapes(
    class_masks: np.ndarray, lengths: np.ndarray, class_changes: np.ndarray
) -> np.ndarray:
    """Encode character classes, binned length and binned count of lower/upper/digit transitions as a shape id."""
    bins = _LENGTH_STEP.take(lengths, mode="clip") * STEPS + _CHANGE_STEP.take(
        class_changes, mode="clip"
    )
    return bins * KINDS + class_masks


def _neighbours(values: np.ndarray, tokens: WordSpans, offset: int) -> np.ndarray:
    """Return the value at a relative ``offset`` from each token, or 0 if that falls outside the token's text."""
    shifted = np.roll(values, -offset)
    padding_indices = tokens.offsets[:, None] + (
        np.arange(-offset, 0) if offset > 0 else np.arange(-offset)
    )
    shifted[
        padding_indices[(padding_indices >= 0) & (padding_indices < len(values))]
    ] = 0
    return shifted
