"""Language-agnostic statistics for detecting short, symbol-heavy or repetitive text."""

from __future__ import annotations

import numpy as np

from martworks.llm.arrays import mix64, row_sums
from martworks.llm.texts import (
    WHITE_SPACE,
    TextBatch,
    WordSpans,
    byte_class,
    hash_spans,
    in_byte_class,
)

STATISTICS_SCHEMA = "n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, n_repeat_words BIGINT"
REPEAT_WIDTH = 3

SYMBOLS = byte_class(b"#*$%&|<>")
WORD_CHAR_LEAD_BYTES = bytes(
    byte not in WHITE_SPACE and not 0x80 <= byte < 0xC0 for byte in range(256)
)


def compute_text_statistics(texts: TextBatch) -> dict:
    """Count each text's words, non-whitespace code points, symbols, duplicate lines and words in repeated n-grams."""
    words = texts.words()
    return {
        "n_words": words.counts,
        "word_chars": row_sums(
            in_byte_class(words.data, WORD_CHAR_LEAD_BYTES), texts.lines.offsets
        ),
        "n_symbols": row_sums(in_byte_class(words.data, SYMBOLS), texts.lines.offsets),
        "n_dup_lines": _count_duplicate_lines(texts, words),
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_duplicate_lines(texts: TextBatch, words: WordSpans) -> np.ndarray:
    """Count the non-blank lines that duplicate an earlier line in the same text."""
    ends = np.flatnonzero(texts.lines.values == ord("\n"))
    starts = np.append(0, ends[:-1] + 1)
    has_words = np.searchsorted(words.starts, starts) < np.searchsorted(
        words.starts, ends
    )
    row_indices = np.searchsorted(texts.lines.offsets, starts[has_words], "right") - 1
    _, duplicates = _find_equal_hash_pairs(
        hash_spans(words.data, starts[has_words], ends[has_words]), row_indices
    )
    return np.bincount(row_indices[duplicates], minlength=len(texts))


def _count_repeated_words(words: WordSpans) -> np.ndarray:
    """Count the words covered by n-grams that repeat within a text, including their first occurrence."""
    window_starts = words.window_starts(REPEAT_WIDTH)
    is_repeated = np.zeros(len(window_starts), bool)
    is_repeated[
        np.concatenate(
            _find_equal_hash_pairs(
                words.rolling_hashes(window_starts, REPEAT_WIDTH),
                words.owners[window_starts],
            )
        )
    ] = True
    is_covered = np.zeros(len(words.starts), bool)
    for offset in range(REPEAT_WIDTH):
        is_covered[window_starts[is_repeated] + offset] = True
    return row_sums(is_covered, words.offsets)


def _find_equal_hash_pairs(
    hashes: np.ndarray, row_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs linking equal hashes within a row. A group of n equal hashes yields n - 1 pairs."""
    keys = hashes ^ mix64(row_indices)
    order = np.argsort(keys)
    matches = np.flatnonzero(np.diff(keys[order]) == 0)
    return order[matches], order[matches + 1]
