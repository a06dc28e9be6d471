"""Load a SentencePiece model into arrays and split texts into pre-tokens at boundaries that no piece can span."""

from __future__ import annotations

import os
import struct
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np

from martworks.llm.arrays import (
    DirectMappedCache,
    RaggedArray,
    SortedHashMap,
    lengths_to_offsets,
    concat_ranges,
)
from martworks.llm.texts import NUM_CODE_POINTS, TextBatch, hash_spans

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"
NO_PIECE = -1
PAIR_HASH_SLOTS = 1 << 22
MAX_CACHED_PIECES = 8

# Constants from SentencePiece's protobuf schema: piece types, model types, and the field numbers used here.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
UNIGRAM, BPE = 1, 2
PIECES, TRAINER, NORMALIZER = 1, 2, 3
PIECE_TEXT, PIECE_SCORE, PIECE_KIND = 1, 2, 3
MODEL_KIND, SPACE_AS_SUFFIX, BYTE_FALLBACK, UNKNOWN_SURFACE = 3, 24, 35, 44
CHARACTER_MAP, DUMMY_PREFIX, SQUEEZE_SPACES, ESCAPE_SPACES = 2, 3, 4, 5


class Vocabulary:
    """The vocabulary of a SentencePiece model with identity normalization and byte fallback.

    A symbol is the id of a single-character or single-byte piece. Unsupported models raise ``ValueError``.
    """

    def __init__(self, model: bytes):
        model_fields = defaultdict(list)
        for field_number, value in _fields(model):
            model_fields[field_number].append(value)
        entries = [dict(_fields(entry)) for entry in model_fields[PIECES]]
        trainer, normalizer = (
            dict(_fields(b"".join(model_fields[field_number])))
            for field_number in (TRAINER, NORMALIZER)
        )
        pieces = [entry[PIECE_TEXT].decode() for entry in entries]
        piece_types = [entry.get(PIECE_KIND, NORMAL) for entry in entries]
        piece_to_id = {
            piece: piece_id
            for piece_id, piece in enumerate(pieces)
            if piece_types[piece_id] == NORMAL
        }
        _check_supported(trainer, normalizer, piece_types, piece_to_id)

        self.size = len(pieces)
        self.is_bpe = trainer.get(MODEL_KIND, UNIGRAM) == BPE
        self.dummy_prefix = bool(normalizer.get(DUMMY_PREFIX, True))
        self.longest = max(map(len, piece_to_id))
        self.scores = np.array([entry.get(PIECE_SCORE, 0.0) for entry in entries])
        self.is_byte = np.array(piece_types) == BYTE
        self.starts_word = np.array([piece.startswith(SPACE_MARK) for piece in pieces])
        self.unknown = piece_types.index(UNKNOWN)
        self.byte_symbols = np.array(
            [pieces.index(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )

        unknown_surface = trainer.get(UNKNOWN_SURFACE, " ⁇ ".encode())
        surfaces = [
            _piece_to_bytes(piece, piece_type, unknown_surface)
            for piece, piece_type in zip(pieces, piece_types)
        ]
        self.surfaces = RaggedArray(
            np.frombuffer(b"".join(surfaces), np.uint8),
            lengths_to_offsets(list(map(len, surfaces))),
        )
        piece_symbols = [
            (
                [piece_to_id[char] for char in piece]
                if piece in piece_to_id
                else [piece_id]
            )
            for piece_id, piece in enumerate(pieces)
        ]
        self.spellings = RaggedArray(
            np.concatenate(piece_symbols).astype(np.int32),
            lengths_to_offsets(list(map(len, piece_symbols))),
        )

        self._narrow = np.min_scalar_type(-self.size)
        self._symbols = np.full(NUM_CODE_POINTS, NO_PIECE, np.int32)
        code_point_to_id = {
            ord(piece): piece_id
            for piece, piece_id in piece_to_id.items()
            if len(piece) == 1
        } | {ord(" "): piece_to_id[SPACE_MARK]}
        self._symbols[list(code_point_to_id)] = list(code_point_to_id.values())
        self._neighbours = np.zeros(PAIR_HASH_SLOTS, bool)
        self._neighbours[
            np.delete(
                _hash_adjacent_pairs(self.spellings.values),
                self.spellings.offsets[1:-1] - 1,
            )
        ] = True

        merges = {
            piece_to_id[piece[:split]] * self.size
            + piece_to_id[piece[split:]]: piece_id
            for piece, piece_id in piece_to_id.items()
            for split in range(1, len(piece))
            if piece[:split] in piece_to_id and piece[split:] in piece_to_id
        }
        self.merges = merges
        self._merges = SortedHashMap(
            np.array(list(merges)), np.array(list(merges.values()), np.int32), NO_PIECE
        )
        # Equal scores share a rank. The extra rank at the end is for NO_PIECE.
        self.ranks = np.append(
            np.unique(-self.scores, return_inverse=True)[1], self.size
        )

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged piece id for each pair of pieces, or ``NO_PIECE`` if there is none."""
        return self._merges[left.astype(np.int64) * self.size + right]

    def symbols(
        self, texts: TextBatch, is_text_start: np.ndarray | bool = True
    ) -> RaggedArray:
        """Convert texts to symbols, adding the model's dummy prefix to non-empty rows where ``is_text_start`` is true."""
        code_points, offsets = texts.characters
        needs_prefix = (np.diff(offsets) > 0) & is_text_start & self.dummy_prefix
        code_points = np.insert(code_points, offsets[:-1][needs_prefix], ord(" "))
        offsets = offsets + lengths_to_offsets(needs_prefix)
        symbols = self._symbols.take(code_points)
        unknown_idx = np.flatnonzero(symbols == NO_PIECE)
        fallback_symbols = self.byte_symbols[
            np.frombuffer(
                code_points[unknown_idx].tobytes().decode("utf-32-le").encode(),
                np.uint8,
            )
        ]
        num_extra_bytes = np.searchsorted(
            [0x80, 0x800, 0x10000], code_points[unknown_idx], "right"
        )
        lead_byte_idx = lengths_to_offsets(num_extra_bytes + 1)[:-1]
        symbols[unknown_idx] = fallback_symbols[lead_byte_idx]
        symbols = np.insert(
            symbols,
            np.repeat(unknown_idx + 1, num_extra_bytes),
            fallback_symbols[concat_ranges(lead_byte_idx + 1, num_extra_bytes)],
        )
        return RaggedArray(
            symbols,
            offsets
            + lengths_to_offsets(num_extra_bytes)[
                np.searchsorted(unknown_idx, offsets)
            ],
        )

    def forced_cuts(self, symbols: RaggedArray) -> np.ndarray:
        """Return pre-token boundaries: row boundaries and positions between symbols never adjacent within a piece."""
        is_boundary = np.ones(len(symbols.values) + 1, bool)
        is_boundary[1:-1] = ~self._neighbours.take(_hash_adjacent_pairs(symbols.values))
        is_boundary[symbols.offsets] = True
        return np.flatnonzero(is_boundary)

    def new_memo(self) -> DirectMappedCache:
        """Create a cache for ``by_pre_token`` that holds the pieces of about a million pre-tokens."""
        return DirectMappedCache((self._narrow, MAX_CACHED_PIECES), bits=20)

    def by_pre_token(
        self,
        symbols: RaggedArray,
        segment_fn: Callable[[RaggedArray], RaggedArray],
        cache: DirectMappedCache,
    ) -> RaggedArray:
        """Tokenize each row by applying ``segment_fn`` to its pre-tokens and concatenating the pieces.

        Most pre-tokens have been seen recently, so results with up to ``MAX_CACHED_PIECES`` pieces are cached.
        """
        pre_tokens = RaggedArray(symbols.values, self.forced_cuts(symbols))

        def build_cache_entries(rows: np.ndarray) -> np.ndarray:
            entries = np.full((len(rows), MAX_CACHED_PIECES), NO_PIECE)
            candidate_idx = np.flatnonzero(
                pre_tokens.lengths[rows] <= MAX_CACHED_PIECES * self.longest
            )
            pieces = segment_fn(pre_tokens.take(rows[candidate_idx]))
            cacheable_idx = np.flatnonzero(pieces.lengths <= MAX_CACHED_PIECES)
            entries.ravel()[
                concat_ranges(
                    candidate_idx[cacheable_idx] * MAX_CACHED_PIECES,
                    pieces.lengths[cacheable_idx],
                )
            ] = pieces.take(cacheable_idx).values
            return entries

        byte_offsets = pre_tokens.offsets * self._narrow.itemsize
        keys = hash_spans(
            symbols.values.astype(self._narrow).tobytes(),
            byte_offsets[:-1],
            byte_offsets[1:],
        )
        entries = cache.get(keys, build_cache_entries)
        filled_cells = np.flatnonzero(entries != NO_PIECE)
        uncached_rows = np.flatnonzero(entries[:, 0] == NO_PIECE)
        _, unique_idx, inverse_idx = np.unique(
            keys[uncached_rows], return_index=True, return_inverse=True
        )
        uncached_pieces = segment_fn(pre_tokens.take(uncached_rows[unique_idx])).take(
            inverse_idx
        )
        insert_idx = np.repeat(
            np.searchsorted(filled_cells, uncached_rows * MAX_CACHED_PIECES),
            uncached_pieces.lengths,
        )
        row_starts = np.searchsorted(pre_tokens.offsets, symbols.offsets)
        offsets = (
            np.searchsorted(filled_cells, row_starts * MAX_CACHED_PIECES)
            + uncached_pieces.offsets[np.searchsorted(uncached_rows, row_starts)]
        )
        return RaggedArray(
            np.insert(
                entries.ravel()[filled_cells].astype(np.int32),
                insert_idx,
                uncached_pieces.values,
            ),
            offsets,
        )


def resolve_tokenizer_path(model: str) -> str:
    """Return ``model`` if the path exists, otherwise resolve it relative to ``$TOKENIZER_DIR``."""
    return (
        model
        if os.path.exists(model)
        else os.path.join(os.environ.get("TOKENIZER_DIR", ""), model)
    )


@lru_cache(maxsize=4)
def load_vocabulary(model: str = DEFAULT_MODEL) -> Vocabulary:
    """Load a vocabulary (about 15 MB per 32,000 pieces). Callers broadcast it, so executors don't need the model file."""
    return Vocabulary(Path(resolve_tokenizer_path(model)).read_bytes())


def _hash_adjacent_pairs(symbols: np.ndarray) -> np.ndarray:
    """Hash each adjacent symbol pair to a slot. A collision only skips a pre-token boundary, which is always safe."""
    unsigned = symbols.view(np.uint32)
    return (unsigned[:-1] * np.uint32(40_503) + unsigned[1:]) & np.uint32(
        PAIR_HASH_SLOTS - 1
    )


def _piece_to_bytes(piece: str, piece_type: int, unknown_surface: bytes) -> bytes:
    if piece_type == BYTE:
        return bytes([int(piece[1:-1], 16)])
    return {CONTROL: b"", UNKNOWN: unknown_surface}.get(
        piece_type, piece.replace(SPACE_MARK, " ").encode()
    )


def _check_supported(
    trainer: dict, normalizer: dict, piece_types: list[int], piece_to_id: dict[str, int]
) -> None:
    checks = {
        "is neither BPE nor unigram": trainer.get(MODEL_KIND, UNIGRAM)
        not in (UNIGRAM, BPE),
        "has no byte fallback": not trainer.get(BYTE_FALLBACK),
        "rewrites its input": normalizer.get(CHARACTER_MAP)
        or normalizer.get(SQUEEZE_SPACES, True),
        "does not mark spaces before words": trainer.get(SPACE_AS_SUFFIX)
        or not normalizer.get(ESCAPE_SPACES, True),
        "has user-defined or unused pieces": set(piece_types)
        - {NORMAL, UNKNOWN, CONTROL, BYTE},
        "has characters that occur only within longer pieces": set("".join(piece_to_id))
        - set(piece_to_id),
    }
    if errors := [message for message, failed in checks.items() if failed]:
        raise ValueError(
            f"This SentencePiece model is not supported: it {' and '.join(errors)}."
        )


def _fields(message: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    """Yield (field number, value) pairs from a protobuf message of varint, float and length-delimited fields."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        start = position
        while message[position] & 0x80:
            position += 1
        position += 1
        return sum(
            (byte & 0x7F) << 7 * i for i, byte in enumerate(message[start:position])
        )

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type not in (0, 2, 5):
            raise ValueError("This is not a SentencePiece model.")
        if wire_type == 0:
            yield field_number, read_varint()
            continue
        length = read_varint() if wire_type == 2 else 4
        value, position = message[position : position + length], position + length
        yield field_number, value if wire_type == 2 else struct.unpack("<f", value)[0]
