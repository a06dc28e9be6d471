"""Count BPE tokens by merging the pre-tokens of many texts in one vectorized pass over a ragged array."""

from __future__ import annotations

import heapq
from functools import cached_property, partial

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from martworks.llm.arrays import (
    DirectMappedCache,
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
)
from martworks.llm.frames import annotate
from martworks.llm.texts import TextBatch
from martworks.llm.vocabulary import (
    DEFAULT_MODEL,
    NO_PIECE,
    Vocabulary,
    load_vocabulary,
)

MAX_VECTORIZED_LENGTH = 128
POSITION_BITS = 40


class BpeEncoder:
    """Encodes texts with a SentencePiece BPE model."""

    def __init__(self, model: str):
        self.vocabulary = load_vocabulary(model)
        if not self.vocabulary.is_bpe:
            raise ValueError(f"{model} is not a BPE model.")

    def encode(self, texts: TextBatch) -> RaggedArray:
        merge_fn = partial(merge_in_step, self.vocabulary)
        return self.vocabulary.by_pre_token(
            self.vocabulary.symbols(texts), merge_fn, self._recent
        )

    @cached_property
    def _recent(self) -> DirectMappedCache:
        return self.vocabulary.new_memo()


def count_tokens(
    docs: DataFrame, model: str = DEFAULT_MODEL, text: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` columns, matching SentencePiece exactly for the given BPE ``model``.

    No BOS or EOS token is added, and a literal ``<s>`` is treated as plain text. Both counts are 0 for null or empty
    text. Each row is counted independently and in full, regardless of ids, duplicates or other columns. No shuffle
    is required.
    """
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(BpeEncoder(model))

    def count_batch(texts: TextBatch) -> dict:
        return {
            "n_bytes": pc.binary_length(texts.array),
            "n_tokens": broadcast_encoder.value.encode(texts).lengths,
        }

    return annotate(docs, text, "n_bytes BIGINT, n_tokens BIGINT", count_batch)


def merge_in_step(vocabulary: Vocabulary, sequences: RaggedArray) -> RaggedArray:
    """Apply BPE merges to each symbol sequence and return the resulting piece ids.

    Each iteration merges the lowest-ranked pair of every sequence (leftmost on ties) and recomputes only the two
    adjacent pairs. Sequences with no merges left are dropped from the working array. The cost is quadratic in
    sequence length, so the rare long sequences use an equivalent heap-based algorithm.
    """
    pieces = sequences.values.copy()
    lengths = sequences.lengths
    for row in np.flatnonzero(lengths > MAX_VECTORIZED_LENGTH):
        pieces[sequences.offsets[row] : sequences.offsets[row + 1]] = _merge_by_heap(
            vocabulary, sequences.row(row)
        )

    is_vectorized = (lengths > 1) & (lengths <= MAX_VECTORIZED_LENGTH)
    positions = concat_ranges(
        sequences.offsets[:-1][is_vectorized], lengths[is_vectorized]
    )
    lengths = lengths[is_vectorized]
    pairs = vocabulary.merged(
        pieces[positions], pieces.take(positions + 1, mode="clip")
    )
    pairs[np.cumsum(lengths) - 1] = NO_PIECE
    priorities = vocabulary.ranks << POSITION_BITS
    while len(lengths):
        offsets = lengths_to_offsets(lengths)
        min_priorities = np.minimum.reduceat(
            priorities[pairs] | np.arange(len(pairs)), offsets[:-1]
        )
        has_merge = min_priorities < priorities[NO_PIECE]
        merge_idx = min_priorities[has_merge] & (2**POSITION_BITS - 1)
        starts = offsets[:-1][has_merge]
        ends = offsets[1:][has_merge]
        pieces[positions[merge_idx]], pieces[positions[merge_idx + 1]] = (
            pairs[merge_idx],
            NO_PIECE,
        )

        pairs[merge_idx] = NO_PIECE
        idx_with_prev = merge_idx[merge_idx > starts]
        idx_with_next = merge_idx[merge_idx + 2 < ends]
        left = np.concatenate([idx_with_prev - 1, idx_with_next])
        right = np.concatenate([idx_with_prev, idx_with_next + 2])
        pairs[left] = vocabulary.merged(
            pieces[positions[left]], pieces[positions[right]]
        )

        is_active = np.repeat(has_merge, lengths)
        is_active[merge_idx + 1] = False
        active_idx = np.flatnonzero(is_active)
        positions = positions[active_idx]
        pairs = pairs[active_idx]
        lengths = lengths[has_merge] - 1
    is_piece = pieces != NO_PIECE
    return RaggedArray(
        pieces[is_piece], lengths_to_offsets(is_piece)[sequences.offsets]
    )


def _merge_by_heap(vocabulary: Vocabulary, symbols: np.ndarray) -> list[int]:
    """Apply BPE merges to one sequence, storing each piece at its first symbol's index and ``NO_PIECE`` elsewhere."""
    pieces = symbols.tolist()
    end = len(symbols)
    heap = []
    prev_pos = list(range(-1, end))
    next_pos = list(range(1, end + 1))

    def lookup_merge(pos: int) -> int | None:
        if pos < 0 or pieces[pos] == NO_PIECE or next_pos[pos] == end:
            return None
        return vocabulary.merges.get(
            pieces[pos] * vocabulary.size + pieces[next_pos[pos]]
        )

    def push_candidate(pos: int) -> None:
        if (piece := lookup_merge(pos)) is not None:
            heapq.heappush(
                heap,
                (int(vocabulary.ranks[piece]) * end + pos) * vocabulary.size + piece,
            )

    for pos in range(end):
        push_candidate(pos)
    while heap:
        pos, piece = divmod(
            heapq.heappop(heap) % (end * vocabulary.size), vocabulary.size
        )
        if lookup_merge(pos) == piece:
            pieces[pos], pieces[next_pos[pos]] = piece, NO_PIECE
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            push_candidate(prev_pos[pos])
            push_candidate(pos)
    return pieces
