"""Encode text to SentencePiece ids and decode it back, distributing large documents across tasks.

A document longer than one chunk is split at fixed offsets, ignoring word boundaries. Each chunk yields a small
transfer matrix; a max-plus scan over a document's matrices finds the piece spanning each boundary; and each chunk then
backtraces its part of the best path. A shorter document is a single chunk with known boundaries and needs no shuffle.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    flatten,
    inline,
    length,
    lit,
    octet_length,
    posexplode,
    sha2,
    size,
    sort_array,
    struct,
    when,
)

from martworks.llm.arrays import RaggedArray, bounded_slices
from martworks.llm.frames import add_columns, annotate, clean_text, unique_column_name
from martworks.llm.piece_lattice import Lattice, find_best_states, load_lattice
from martworks.llm.texts import TextBatch
from martworks.llm.vocabulary import DEFAULT_MODEL, Vocabulary, load_vocabulary

CHUNK_CHARACTERS = 16_384
IDS_PER_BATCH = 1 << 19

PIECE_IDS_SCHEMA = "piece_ids ARRAY<INT>"
CHUNKS_SCHEMA = "chunks ARRAY<STRUCT<before: STRING, body: STRING, after: STRING>>"
INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def encode_pieces(
    docs: DataFrame,
    model: str = DEFAULT_MODEL,
    text: str = "text",
    chunk_characters: int = CHUNK_CHARACTERS,
) -> DataFrame:
    """Add ``piece_ids``, matching SentencePiece output without BOS and EOS tokens, and ``n_chunks``.

    The ids don't depend on ``chunk_characters``. A null or empty text is one chunk with no ids. No id column is
    required. Duplicate rows are preserved, but identical large texts are encoded only once.
    """
    lattice = load_lattice(model)
    if chunk_characters < 4 * lattice.vocabulary.longest:
        raise ValueError(
            f"A chunk needs at least {4 * lattice.vocabulary.longest} characters for this model."
        )
    broadcast_lattice = docs.sparkSession.sparkContext.broadcast(lattice)

    def encode(texts: TextBatch) -> dict:
        return {
            "piece_ids": broadcast_lattice.value.segment(
                broadcast_lattice.value.vocabulary.symbols(texts)
            ).to_arrow()
        }

    docs, join_key = docs.drop("piece_ids", "n_chunks"), unique_column_name(
        docs, "digest"
    )
    is_large = when(
        octet_length(text) > chunk_characters, length(text) > chunk_characters
    ).otherwise(False)
    encoded_small = annotate(docs.where(~is_large), text, PIECE_IDS_SCHEMA, encode)
    large_docs = docs.where(is_large).withColumn(join_key, sha2(clean_text(text), 256))
    chunks = _split_into_chunks(
        large_docs.select(col(join_key).alias("key"), col(text).alias("text")),
        chunk_characters,
        lattice,
    )
    encoded_large = large_docs.join(
        _encode_chunks(chunks, broadcast_lattice).withColumnRenamed("key", join_key),
        join_key,
    ).drop(join_key)
    return encoded_small.withColumn("n_chunks", lit(1)).unionByName(encoded_large)


def decode_pieces(
    df: DataFrame, model: str = DEFAULT_MODEL, piece_ids: str = "piece_ids"
) -> DataFrame:
    """Add ``decoded``, the text for each list of ids, matching SentencePiece output.

    Encoded text round-trips, except that U+2581 decodes to a space. A null or empty list decodes to an empty string,
    and control ids are skipped. A null or out-of-vocabulary id decodes to the unknown piece, and each invalid UTF-8
    byte to U+FFFD.
    """
    broadcast_vocabulary = df.sparkSession.sparkContext.broadcast(
        load_vocabulary(model)
    )

    def decode(id_lists: pa.Array) -> Iterator[dict]:
        for start, end in bounded_slices(
            id_lists.offsets.to_numpy().astype(np.int64), IDS_PER_BATCH
        ):
            yield {
                "decoded": _decode_ids(
                    broadcast_vocabulary.value,
                    RaggedArray.from_arrow(id_lists[start:end]),
                )
            }

    return add_columns(df, "decoded STRING", decode, col(piece_ids))


def _decode_ids(vocabulary: Vocabulary, ids: RaggedArray) -> list[str]:
    pieces = np.where(
        (ids.values >= 0) & (ids.values < vocabulary.size),
        ids.values,
        vocabulary.unknown,
    ).astype("i4")
    piece_bytes = RaggedArray.from_binary(
        vocabulary.surfaces.to_binary().take(pieces), np.uint8
    )
    data = piece_bytes.values.tobytes()
    offsets = piece_bytes.offsets[ids.offsets]
    starts = offsets[:-1].copy()
    non_empty = offsets[:-1] < offsets[1:]
    first_pieces = pieces[
        np.searchsorted(piece_bytes.offsets, starts[non_empty], "right") - 1
    ]
    starts[non_empty] += vocabulary.starts_word[first_pieces] & vocabulary.dummy_prefix
    return [
        _decode_utf8(data[start:end])
        for start, end in zip(starts.tolist(), offsets[1:].tolist())
    ]


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return INVALID_BYTE_PATTERN.sub(
            "\N{REPLACEMENT CHARACTER}", data.decode(errors="surrogateescape")
        )


def _split_into_chunks(
    large_docs: DataFrame, chunk_characters: int, lattice: Lattice
) -> DataFrame:
    """Split each distinct text into evenly sized chunks, with one maximum piece length of context on either side."""
    max_piece_length = lattice.vocabulary.longest

    def split_text(text: str) -> list[tuple[str, str, str]]:
        num_chunks = math.ceil(len(text) / chunk_characters)
        spans = pairwise(
            len(text) * index // num_chunks for index in range(num_chunks + 1)
        )
        return [
            (
                text[max(start - max_piece_length, 0) : start],
                text[start:end],
                text[end : end + max_piece_length],
            )
            for start, end in spans
        ]

    chunked_docs = annotate(
        large_docs,
        "text",
        CHUNKS_SCHEMA,
        lambda texts: {"chunks": list(map(split_text, texts.array.to_pylist()))},
    )
    chunks = chunked_docs.select(
        "key", posexplode("chunks").alias("number", "chunk")
    ).select("key", "number", "chunk.*")
    return chunks.dropDuplicates(["key", "number"])


def _encode_chunks(chunks: DataFrame, broadcast_lattice: Broadcast) -> DataFrame:
    """Encode the chunks and return ``piece_ids`` and ``n_chunks`` for each ``key``."""

    def to_symbols(
        body: pa.Array, before: pa.Array, after: pa.Array
    ) -> list[list[np.ndarray]]:
        is_first_chunk = pc.binary_length(before).to_numpy() == 0
        parts = (
            (TextBatch(before), False),
            (TextBatch(body), is_first_chunk),
            (TextBatch(after), False),
        )
        return [
            broadcast_lattice.value.vocabulary.symbols(*part).rows() for part in parts
        ]

    def compute_transfers(body: TextBatch, before: pa.Array, after: pa.Array) -> dict:
        # Deduplicate first: chunks with no forced cut cost the most, and are identical in a long run of one character.
        windows = list(
            zip(*(column.to_pylist() for column in (body.array, before, after)))
        )
        distinct = list(dict.fromkeys(windows))
        lefts, bodies, rights = to_symbols(
            *(pa.array(column) for column in zip(*distinct))
        )
        exit_states = broadcast_lattice.value.states(bodies, rights)
        matrices = broadcast_lattice.value.transfers(
            bodies, broadcast_lattice.value.states(lefts, bodies), exit_states
        )
        transfer_by_window = {
            window: (matrix.ravel(), exits.ahead)
            for window, matrix, exits in zip(distinct, matrices, exit_states)
        }
        return dict(
            zip(("scores", "overhangs"), zip(*map(transfer_by_window.get, windows)))
        )

    def resolve_boundaries(documents: pa.Array) -> Iterator[dict]:
        yield {
            "cuts": [
                _compute_boundary_overlaps(transfers.as_py()) for transfers in documents
            ]
        }

    def backtrace(
        body: TextBatch,
        before: pa.Array,
        after: pa.Array,
        start_overlaps: pa.Array,
        end_overlaps: pa.Array,
    ) -> dict:
        _, bodies, rights = to_symbols(body.array, before, after)
        spans = zip(
            bodies, rights, start_overlaps.to_pylist(), end_overlaps.to_pylist()
        )
        aligned = RaggedArray.from_rows(
            [
                np.concatenate([chunk[start:], right[:end]])
                for chunk, right, start, end in spans
            ]
        )
        return {"piece_ids": broadcast_lattice.value.segment(aligned).to_arrow()}

    context = col("before"), col("after")
    transfers = annotate(
        chunks,
        "body",
        "scores ARRAY<DOUBLE>, overhangs ARRAY<INT>",
        compute_transfers,
        *context,
    )
    sorted_transfers = sort_array(
        collect_list(struct("number", "scores", "overhangs"))
    ).alias("transfers")
    schema = "cuts ARRAY<STRUCT<number: INT, skipped: INT, borrowed: INT>>"
    overlaps = add_columns(
        transfers.groupBy("key").agg(sorted_transfers),
        schema,
        resolve_boundaries,
        col("transfers"),
    )
    with_overlaps = chunks.join(
        overlaps.select("key", inline("cuts")), ["key", "number"]
    )
    encoded = annotate(
        with_overlaps,
        "body",
        PIECE_IDS_SCHEMA,
        backtrace,
        *context,
        col("skipped"),
        col("borrowed"),
    )
    sorted_chunks = sort_array(collect_list(struct("number", "piece_ids")))
    return encoded.groupBy("key").agg(
        flatten(sorted_chunks["piece_ids"]).alias("piece_ids"),
        size(sorted_chunks).alias("n_chunks"),
    )


def _compute_boundary_overlaps(transfers: list[dict]) -> list[tuple[int, int, int]]:
    """Return each chunk's index, the number of leading symbols to skip, and the number to take from the next chunk."""
    states = find_best_states(
        [
            np.reshape(chunk["scores"], (-1, len(chunk["overhangs"])))
            for chunk in transfers
        ]
    )
    overlaps = [
        0,
        *(chunk["overhangs"][state] for chunk, state in zip(transfers, states[1:])),
    ]
    return [(index, *pair) for index, pair in enumerate(pairwise(overlaps))]
