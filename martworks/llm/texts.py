"""Flat array representations of a text column slice: bytes, code points, word spans and rolling hashes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from martworks.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    bounded_slices,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)

SLICE_BYTES = 1 << 20
ROW_BYTES = 64
NUM_CODE_POINTS = 0x110000
WHITE_SPACE = b" \t\n\v\f\r"
MAX_VECTORIZED_HASH_BYTES = 48

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def byte_class(members: bytes) -> bytes:
    """Build a translation table that maps bytes in ``members`` to 1 and all others to 0."""
    return bytes(byte in members for byte in range(256))


NOT_WHITE_SPACE = bytes(byte not in WHITE_SPACE for byte in range(256))
ALPHANUMERIC_OR_NOT_ASCII = bytes(
    bytes([byte]).isalnum() or byte > 127 for byte in range(256)
)


def in_byte_class(data: bytes, table: bytes) -> np.ndarray:
    return np.frombuffer(data.translate(table), bool)


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ``data[start:end]``. Short spans use a vectorized path, eight bytes at a time."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    lengths = ends - starts
    hashes = mix64(
        lengths.astype(np.uint64) * GOLDEN_GAMMA
        ^ (uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, MAX_VECTORIZED_HASH_BYTES, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ (
                uint64_view[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
        )
        pending = pending[remaining > 8]
    spans = zip(starts[pending].tolist(), ends[pending].tolist())
    hashes[pending] = np.fromiter(
        (xxhash.xxh3_64_intdigest(data[start:end]) for start, end in spans), np.uint64
    )
    return hashes


@dataclass(frozen=True)
class WordSpans:
    """Byte spans of the words in ``data``. Text ``i`` contains words ``offsets[i]`` up to ``offsets[i + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        return offsets_to_row_indices(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def binaries(self, word_indices: np.ndarray) -> pa.Array:
        lengths = self.ends[word_indices] - self.starts[word_indices]
        word_bytes = np.frombuffer(self.data, np.uint8)[
            concat_ranges(self.starts[word_indices], lengths)
        ]
        return RaggedArray(word_bytes, lengths_to_offsets(lengths)).to_binary()

    def strings(self, word_indices: np.ndarray) -> pa.Array:
        return self.binaries(word_indices).cast(pa.string())

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words that fits within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def rolling_hashes(
        self,
        starts: np.ndarray,
        width: int | np.ndarray,
        base: np.uint64 = GOLDEN_GAMMA,
    ) -> np.ndarray:
        """Return each window's Rabin-Karp hash: the polynomial of its word hashes at an odd ``base``, modulo 2**64.

        Each hash is a difference of two prefix sums times an inverse power, so the cost is independent of ``width``.
        """
        powers = np.cumprod(np.full(len(self.starts), base))
        inverse_powers = np.cumprod(
            np.full(len(self.starts), np.uint64(pow(int(base), -1, 2**64)))
        )
        prefix_sums = np.zeros(len(self.starts) + 1, np.uint64)
        np.cumsum(self.hashes * powers, out=prefix_sums[1:])
        return (prefix_sums[starts + width] - prefix_sums[starts]) * inverse_powers[
            starts
        ]


class TextBatch:
    """A batch of texts, with nulls treated as empty strings."""

    def __init__(self, texts: pa.Array | list[str | None]):
        array = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())
        self.array = array.cast(pa.large_string()).fill_null("")

    def __len__(self) -> int:
        return len(self.array)

    @cached_property
    def lines(self) -> RaggedArray:
        """The UTF-8 bytes of each text, with a trailing line feed so that words and lines never span two texts."""
        empty, line_feed = (pa.scalar(text, pa.large_string()) for text in ("", "\n"))
        return RaggedArray.from_binary(
            pc.binary_join_element_wise(self.array, empty, line_feed), np.uint8
        )

    @cached_property
    def characters(self) -> RaggedArray:
        """The code points of each text."""
        joined = str(RaggedArray.from_binary(self.array, np.uint8).values.data, "utf-8")
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<i4")
        return RaggedArray(
            code_points, lengths_to_offsets(pc.utf8_length(self.array).to_numpy())
        )

    def words(
        self, word_byte_class: bytes = NOT_WHITE_SPACE, lower: bool = False
    ) -> WordSpans:
        """Tokenize into maximal runs of bytes in ``word_byte_class``. ``lower`` lowercases ASCII A-Z only."""
        data = self.lines.values.tobytes()
        boundaries = np.flatnonzero(
            np.diff(in_byte_class(data, word_byte_class), prepend=False)
        )
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return WordSpans(
            data.lower() if lower else data,
            starts,
            ends,
            np.searchsorted(starts, self.lines.offsets),
        )


def iter_text_slices(
    texts: pa.Array, *columns: pa.Array, size: int = SLICE_BYTES
) -> Iterator[tuple]:
    """Yield (TextBatch, *columns) slices of about ``size`` bytes, so memory use is independent of the batch size."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    for start, end in bounded_slices(lengths_to_offsets(lengths + ROW_BYTES), size):
        yield TextBatch(texts[start:end]), *(column[start:end] for column in columns)
