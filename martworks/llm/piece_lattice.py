"""SentencePiece segmentation as a Viterbi search over a lattice of pieces, in the max-plus semiring.

A path's score is the sum of its piece scores and the transition scores between adjacent pieces. In a unigram model
every transition scores 0. In a BPE model a transition scores 0 if running BPE on the two pieces' characters reproduces
those two pieces, and minus infinity otherwise. Exactly one path then has a finite score, and it matches the BPE
output: the first merge to cross a boundary between two pieces would also cross it for that pair in isolation.

Because only adjacent pieces interact, a text can be split anywhere. The state at a boundary is the piece containing
the last symbol before it. A chunk's transfer matrix holds the best score from each entry state to each exit state.
"""

from __future__ import annotations

from functools import cached_property, lru_cache, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from martworks.llm.arrays import (
    DirectMappedCache,
    RaggedArray,
    SortedHashMap,
    bounded_slices,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_offsets,
)
from martworks.llm.token_counts import merge_in_step
from martworks.llm.vocabulary import NO_PIECE, Vocabulary, load_vocabulary

SYMBOLS_PER_BATCH = 1 << 17
SCORES_PER_BATCH = 1 << 21


class BoundaryStates(NamedTuple):
    """Candidate pieces at a boundary, with their symbol counts before (``behind``) and after (``ahead``) it."""

    piece: np.ndarray
    behind: np.ndarray
    ahead: np.ndarray


class Lattice:
    """Vectorized Viterbi search over batches of symbol sequences."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        # No piece contains the unknown piece, so it serves as a sentinel for the start of a text or a gap in one.
        self.gap = np.array([vocabulary.unknown], np.int32)
        self.widths = vocabulary.spellings.lengths
        nodes = {
            tuple(symbols.tolist()): piece
            for piece, symbols in enumerate(vocabulary.spellings.rows())
        }
        for symbols in list(nodes):
            for length in range(2, len(symbols)):
                nodes.setdefault(symbols[:length], len(nodes))
        trie_edges = {
            nodes[prefix[:-1]] * vocabulary.size + prefix[-1]: node
            for prefix, node in nodes.items()
            if prefix[1:]
        }
        self._trie = SortedHashMap(
            np.array(list(trie_edges)), np.array(list(trie_edges.values())), NO_PIECE
        )

    def segment(self, sequences: RaggedArray) -> RaggedArray:
        """Return each sequence's best-path pieces. All paths meet at forced cuts, so each pre-token is solved once."""
        return self.vocabulary.by_pre_token(sequences, self._best_paths, self._recent)

    def states(
        self, lefts: list[np.ndarray], rights: list[np.ndarray]
    ) -> list[BoundaryStates]:
        """Return the boundary states between each left and right sequence. Their order depends only on the text."""
        max_piece_length = self.vocabulary.longest
        lefts = [left[-max_piece_length:] if len(left) else self.gap for left in lefts]
        windows = RaggedArray.from_rows(
            [
                np.concatenate([left, right[:max_piece_length]])
                for left, right in zip(lefts, rights)
            ]
        )
        starts, pieces = self._edges(windows)
        ends, states = starts + self.widths[pieces], []
        for boundary in windows.offsets[:-1] + list(map(len, lefts)):
            at_boundary = (starts < boundary) & (boundary <= ends)
            states.append(
                BoundaryStates(
                    pieces[at_boundary],
                    boundary - starts[at_boundary],
                    ends[at_boundary] - boundary,
                )
            )
        return states

    def transfers(
        self,
        chunks: list[np.ndarray],
        entry_states: list[BoundaryStates],
        exit_states: list[BoundaryStates],
    ) -> list[np.ndarray]:
        """Compute each chunk's transfer matrix, up to an additive constant.

        Each chunk must be at least twice as long as the longest piece.
        """
        trimmed = RaggedArray.from_rows(
            [self._without_middle(chunk) for chunk in chunks]
        )
        num_states = max(len(entries.piece) for entries in entry_states)
        matrices = []
        for start, end in bounded_slices(
            trimmed.offsets, min(SYMBOLS_PER_BATCH, SCORES_PER_BATCH // num_states)
        ):
            sequences = trimmed.take(np.arange(start, end))
            best_scores, backpointers, origins = self._blank(sequences, num_states)
            for origin, entries in zip(origins, entry_states[start:end]):
                entry_indices = origin + entries.ahead, np.arange(len(entries.piece))
                best_scores[entry_indices], backpointers[entry_indices] = (
                    0,
                    entries.piece,
                )
            self._forward(sequences, best_scores, backpointers)
            for chunk_end, entries, exits in zip(
                origins + sequences.lengths,
                entry_states[start:end],
                exit_states[start:end],
            ):
                exit_indices = (
                    chunk_end - exits.behind[None, :],
                    np.arange(len(entries.piece))[:, None],
                )
                pieces = np.tile(exits.piece, len(entries.piece))
                matrices.append(
                    best_scores[exit_indices]
                    + self._weights(backpointers[exit_indices].ravel(), pieces).reshape(
                        best_scores[exit_indices].shape
                    )
                )
        return matrices

    def _without_middle(self, chunk: np.ndarray) -> np.ndarray:
        """Replace the chunk's interior, between two forced cuts, with the gap sentinel.

        The best path through that span is the same from every state, so it only adds a constant to every score.
        """
        cuts = self.vocabulary.forced_cuts(RaggedArray.from_rows([chunk]))
        max_piece_length = self.vocabulary.longest
        cuts = cuts[
            (cuts >= max_piece_length) & (cuts <= len(chunk) - max_piece_length)
        ]
        return (
            np.concatenate([chunk[: cuts[0]], self.gap, chunk[cuts[-1] :]])
            if len(cuts)
            else chunk
        )

    def _edges(self, sequences: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and id of every piece match, traversing the trie from all positions at once."""
        starts = np.arange(len(sequences.values))
        nodes = sequences.values.astype(np.int64)
        matches = []
        row_ends = np.repeat(sequences.offsets[1:], sequences.lengths)
        while len(starts):
            is_piece = nodes < self.vocabulary.size
            matches.append((starts[is_piece], nodes[is_piece]))
            in_bounds = np.flatnonzero(starts + len(matches) < row_ends[starts])
            nodes = self._trie[
                nodes[in_bounds] * self.vocabulary.size
                + sequences.values[starts[in_bounds] + len(matches)]
            ]
            active = np.flatnonzero(nodes != NO_PIECE)
            starts = starts[in_bounds[active]]
            nodes = nodes[active]
        return tuple(map(np.concatenate, zip(*matches)))

    def _blank(
        self, sequences: RaggedArray, num_states: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return initial score and backpointer tables (prefix by entry state) and each sequence's offset into them."""
        origins = sequences.offsets + np.arange(len(sequences.offsets))
        return (
            np.full((origins[-1], num_states), -np.inf),
            np.full((origins[-1], num_states), self.gap[0]),
            origins[:-1],
        )

    def _forward(
        self, sequences: RaggedArray, best_scores: np.ndarray, backpointers: np.ndarray
    ) -> None:
        """Run the Viterbi forward pass in place, processing all prefixes of the same length in one step."""
        starts, pieces = self._edges(sequences)
        rows = offsets_to_row_indices(sequences.offsets)[starts]
        lengths = starts + self.widths[pieces] - sequences.offsets[rows]
        order = np.argsort(
            lengths.astype(np.min_scalar_type(lengths.max())), kind="stable"
        )
        sources = (starts + rows)[order]
        pieces = pieces[order]
        state_indices = np.arange(best_scores.shape[1])
        best_scores = best_scores.ravel()
        backpointers = backpointers.ravel()
        for start, end in pairwise(run_offsets(lengths[order])):
            source = (
                sources[start:end, None] * len(state_indices) + state_indices
            ).ravel()
            piece = pieces[start:end].repeat(len(state_indices))
            target = source + self.widths[piece] * len(state_indices)
            score = best_scores[source] + self._weights(backpointers[source], piece)
            np.maximum.at(best_scores, target, score)
            best_edges = np.flatnonzero(score == best_scores[target])
            backpointers[target[best_edges]] = piece[best_edges]

    def _best_paths(self, sequences: RaggedArray) -> RaggedArray:
        slices = bounded_slices(sequences.offsets, SYMBOLS_PER_BATCH)
        paths = [
            self._backtrace(sequences.take(np.arange(start, end)))
            for start, end in slices
        ] or [sequences]
        lengths = np.concatenate([path.lengths for path in paths])
        return RaggedArray(
            np.concatenate([path.values for path in paths]), lengths_to_offsets(lengths)
        )

    def _backtrace(self, sequences: RaggedArray) -> RaggedArray:
        best_scores, backpointers, origins = self._blank(sequences, 1)
        best_scores[origins] = 0
        self._forward(sequences, best_scores, backpointers)
        backpointers, on_path = backpointers.ravel(), np.zeros(len(backpointers), bool)
        positions = origins + sequences.lengths
        stops = origins
        while len(positions):
            on_path[positions] = True
            positions = positions - self.widths[backpointers[positions]]
            positions, stops = positions[positions > stops], stops[positions > stops]
        return RaggedArray(
            backpointers[on_path],
            lengths_to_offsets(on_path)[np.append(origins, len(backpointers))],
        )

    def _weights(self, previous: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Return each piece's score plus the transition score from the previous piece."""
        scores = self.vocabulary.scores[pieces]
        if not self.vocabulary.is_bpe:
            return scores

        def is_valid_transition(pairs: np.ndarray) -> np.ndarray:
            symbols = self.vocabulary.spellings.take(
                np.column_stack([previous[pairs], pieces[pairs]]).ravel()
            )
            merged = merge_in_step(
                self.vocabulary, RaggedArray(symbols.values, symbols.offsets[::2])
            )
            return (merged.lengths == 2) & (
                merged.values[merged.offsets[:-1]] == previous[pairs]
            )

        is_valid = self._links.get(
            previous.astype(np.int64) * self.vocabulary.size + pieces,
            is_valid_transition,
        )
        return np.where(is_valid, scores, -np.inf)

    @cached_property
    def _links(self) -> DirectMappedCache:
        return DirectMappedCache(bool, bits=20)

    @cached_property
    def _recent(self) -> DirectMappedCache:
        return self.vocabulary.new_memo()


@lru_cache(maxsize=4)
def load_lattice(model: str) -> Lattice:
    return Lattice(load_vocabulary(model))


def max_plus(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left[:, :, None] + right[None, :, :]).max(axis=1)


def find_best_states(transfers: list[np.ndarray]) -> list[int]:
    """Return the best path's state at the start of a text and at the end of each chunk.

    The max-plus product is associative, so an up-sweep multiplies adjacent matrices level by level until one remains.
    The down-sweep then uses each product's entry and exit states to determine the state between its two factors.
    """
    levels = [transfers]
    while len(level := levels[-1]) > 1:
        levels.append(
            [
                reduce(max_plus, level[index : index + 2])
                for index in range(0, len(level), 2)
            ]
        )
    states = [0, int(levels.pop()[0][0].argmax())]
    for level in reversed(levels):
        level_states = states[:1]
        for index, (entry_state, exit_state) in zip(
            range(0, len(level), 2), pairwise(states)
        ):
            if index + 1 < len(level):
                level_states.append(
                    int(
                        (
                            level[index][entry_state] + level[index + 1][:, exit_state]
                        ).argmax()
                    )
                )
            level_states.append(exit_state)
        states = level_states
    return states
