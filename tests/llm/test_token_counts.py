"""Test token counts against the SentencePiece library."""

from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martworks.llm.texts import TextBatch
from martworks.llm.token_counts import BpeEncoder, count_tokens
from martworks.llm.vocabulary import DEFAULT_MODEL, Vocabulary, resolve_tokenizer_path
from tests.helpers import to_multiset, explain_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, documents, generate_text


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.text() | st.text("aeinrst =.\r▁", max_size=200), min_size=1, max_size=5)
)
def test_batched_bpe_encoding_matches_sentencepiece(library, texts):
    assert BpeEncoder(DEFAULT_MODEL).encode(
        TextBatch(texts)
    ).to_arrow().to_pylist() == library.encode(texts)


def test_counts_match_sentencepiece_for_edge_case_long_and_duplicate_rows(
    spark, library
):
    unspaced_text = generate_text("unbroken", 20_000).replace(" ", "")
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(1, 300, language) for language in SYLLABLES),
        generate_text(2, 200_000),
        unspaced_text,
    ]
    rows = [*enumerate(texts), (None, "no id"), (7, "same id"), (7, "same id")]
    expected = [
        (doc_id, text, len((text or "").encode()), len(library.encode(text or "")))
        for doc_id, text in rows
    ]
    assert to_multiset(count_tokens(documents(spark, rows))) == to_multiset(expected)


def test_invalid_utf8_bytes_count_as_replacement_characters(spark, library):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    corrupt_df = spark.sql("SELECT cast(X'61FF62' AS STRING) AS text")
    assert count_tokens(corrupt_df).select("n_tokens").first()[0] == len(
        library.encode("a�b")
    )


def test_filter_on_token_count_evaluates_udf_once_without_shuffle(spark):
    plan = explain_plan(
        count_tokens(spark.range(9).selectExpr("string(id) AS text")).where(
            "n_tokens > 1"
        )
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_rejects_model_that_normalizes_input():
    whitespace_normalizer = bytes([0x1A, 2, 0x20, 1])
    with pytest.raises(ValueError, match="rewrites its input"):
        Vocabulary(
            Path(resolve_tokenizer_path(DEFAULT_MODEL)).read_bytes()
            + whitespace_normalizer
        )
