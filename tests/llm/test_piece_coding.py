"""Test max-plus scan encoding and piece decoding against the SentencePiece library."""

import itertools
import random
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from martworks.llm.piece_coding import decode_pieces, encode_pieces
from martworks.llm.piece_lattice import find_best_states, load_lattice
from martworks.llm.texts import TextBatch
from martworks.llm.vocabulary import DEFAULT_MODEL, resolve_tokenizer_path
from tests.helpers import to_multiset, create_df
from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, documents, generate_text


def make_edge_case_texts():
    """Build texts with long-range tokenization dependencies and chunk boundaries inside words and characters."""
    rng = random.Random(0)
    alphabets = ["er", "acgt", " ", " a", "=-", "日本🙂é", "ingtio "]
    random_texts = [
        "".join(rng.choices(alphabet, k=size))
        for alphabet in alphabets
        for size in (64, 65, 129, 500)
    ]
    return [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *(generate_text(1, 200, language) for language in SYLLABLES),
    ]


@settings(deadline=None, max_examples=100)
@given(
    st.lists(st.text() | st.text("aeinrst =.\r▁", max_size=100), min_size=1, max_size=5)
)
def test_lattice_segmentation_matches_bpe_encoding(library, texts):
    lattice = load_lattice(DEFAULT_MODEL)
    assert lattice.segment(
        lattice.vocabulary.symbols(TextBatch(texts))
    ).to_arrow().to_pylist() == library.encode(texts)


@pytest.mark.parametrize("chunks", range(1, 8))
def test_find_best_states_matches_brute_force(chunks):
    rng = np.random.default_rng(chunks)
    sizes = [1, *rng.integers(1, 4, chunks)]
    transfer_matrices = [rng.normal(size=shape) for shape in itertools.pairwise(sizes)]

    def score_path(states):
        return sum(
            matrix[transition]
            for matrix, transition in zip(transfer_matrices, itertools.pairwise(states))
        )

    assert tuple(find_best_states(transfer_matrices)) == max(
        itertools.product(*map(range, sizes)), key=score_path
    )


def test_encoding_with_small_chunks_matches_sentencepiece(spark, library):
    rows = [
        *enumerate(make_edge_case_texts()),
        (None, "no id " * 50),
        (1, "no id " * 50),
        (1, "no id " * 50),
    ]
    encoded = encode_pieces(documents(spark, rows), chunk_characters=64).collect()
    expected = [
        (doc_id, tuple(library.encode(text or "")), -(-len(text or "x") // 64))
        for doc_id, text in rows
    ]
    assert to_multiset(
        (row.doc_id, tuple(row.piece_ids), row.n_chunks) for row in encoded
    ) == to_multiset(expected)


def test_large_documents_round_trip(spark, library):
    texts = [generate_text("giant", 200_000, "fr"), "a" * 200_001]
    for row in decode_pieces(
        encode_pieces(documents(spark, enumerate(texts)))
    ).collect():
        assert (
            row.n_chunks > 2
            and row.piece_ids == library.encode(row.text)
            and row.decoded == row.text
        )


def test_unigram_encoding_scores_at_least_as_high_as_sentencepiece(spark, tmp_path):
    unigram_override = bytes([0x12, 2, 0x18, 1])
    model_path = tmp_path / "unigram.model"
    model_path.write_bytes(
        Path(resolve_tokenizer_path(DEFAULT_MODEL)).read_bytes() + unigram_override
    )
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=str(model_path))
    texts = [text for text in make_edge_case_texts() if text and "▁" not in text]
    for row in encode_pieces(
        documents(spark, enumerate(texts)), str(model_path), chunk_characters=64
    ).collect():
        assert tokenizer.decode(row.piece_ids) == row.text
        actual_score, reference_score = (
            sum(map(tokenizer.get_score, ids))
            for ids in (row.piece_ids, tokenizer.encode(row.text))
        )
        assert actual_score >= reference_score and actual_score == pytest.approx(
            reference_score, rel=1e-4
        )


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, library):
    rng = random.Random(2)
    id_sequences = [
        rng.choices([*range(300), 28705, 28705, 31999], k=rng.randrange(8))
        for _ in range(500)
    ]
    id_sequences += [[1, 264, 2], [0, 264], [28705, 264], [35, 264]]
    rows = [*enumerate(id_sequences), (-1, None), (-2, [None, -5, 32000])]
    decoded_df = decode_pieces(
        create_df(spark, "key INT, piece_ids ARRAY<INT>", rows)
    ).select("key", "decoded")
    expected = [
        *enumerate(map(library.decode, id_sequences)),
        (-1, ""),
        (-2, library.decode([0, 0, 0])),
    ]
    assert dict(decoded_df.collect()) == {key: text or "" for key, text in expected}
