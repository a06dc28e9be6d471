"""Test Kneser-Ney models against the textbook recursion, and language identification on held-out texts."""

from collections import Counter

import numpy as np
import pytest

from martworks.llm.language_id import (
    KneserNeyModel,
    extract_char_ngrams,
    identify_languages,
    train_language_models,
)
from martworks.llm.texts import TextBatch
from tests.helpers import to_multiset, create_df
from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, documents, generate_text

LABELLED_SCHEMA = "text STRING, lang STRING"
TRAINING_ROWS = [
    (generate_text(seed, 80, language), language)
    for language in ("en", "de", "fr")
    for seed in range(100)
]


def spelt(grams):
    return [gram.tobytes().decode("utf-16-le") for gram in grams]


def reference_probability(counts, gram):
    if not gram:
        return 2**-16
    lower_order_prob = reference_probability(
        Counter(observed[1:] for observed in counts), gram[1:]
    )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == gram[:-1]
    ]
    n1, n2 = (list(counts.values()).count(frequency) for frequency in (1, 2))
    discount = n1 / (n1 + 2 * n2) if n1 and n2 else 0.75
    if not successor_counts:
        return lower_order_prob
    return (
        max(counts[gram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


@pytest.fixture(scope="module")
def models(spark):
    return train_language_models(
        create_df(
            spark,
            LABELLED_SCHEMA,
            [*TRAINING_ROWS, (None, "xx"), ("12 + 3", "yy"), ("words", None)],
        )
    )


def test_normalizes_text_to_lowercase_letters_and_single_spaces():
    grams = extract_char_ngrams(TextBatch(["Ab, 1É", None, "12 ́", " c"]))
    expected = [
        ["\0\0 a", "\0 ab", " ab ", "ab é", "b é "],
        [],
        [],
        ["\0\0 c", "\0 c "],
    ]
    assert list(map(spelt, grams.rows())) == expected


def test_probabilities_match_reference_and_sum_to_one():
    train_grams = extract_char_ngrams(TextBatch([generate_text(1, 300)])).values
    model = KneserNeyModel(*np.unique(train_grams, return_counts=True))
    query_grams = extract_char_ngrams(
        TextBatch([generate_text(2, 20), generate_text(3, 5, "de"), "жи"])
    ).values
    expected = [
        reference_probability(Counter(spelt(train_grams)), gram)
        for gram in spelt(query_grams)
    ]
    assert model.probabilities(query_grams) == pytest.approx(expected, rel=1e-5)
    for gram in query_grams[::25]:
        all_successors = gram & np.uint64(2**48 - 1) | np.arange(
            2**16, dtype=np.uint64
        ) << np.uint64(48)
        assert model.probabilities(all_successors).sum() == pytest.approx(1, rel=1e-5)


def test_identifies_known_languages_and_rejects_unknown(spark, models):
    rows = [
        (generate_text(f"new {size}", size, language), language)
        for language in SYLLABLES
        for size in range(10, 60)
    ]
    predictions = identify_languages(
        create_df(spark, LABELLED_SCHEMA, [*rows, (generate_text(0, 200_000), "en")]),
        models,
    ).collect()
    assert all(row.rejected for row in predictions if row.lang == "ru")
    known_rows = [row for row in predictions if row.lang != "ru"]
    assert all(
        row.lang_pred == row.lang and row.score > 0.5 and not row.rejected
        for row in known_rows
    )


def test_only_texts_without_letters_are_undetermined(spark, models):
    assert models.languages == ("de", "en", "fr")
    for row in identify_languages(
        documents(spark, enumerate(EDGE_CASE_TEXTS)), models
    ).collect():
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in models.languages and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.cross_entropy, row.rejected) == (
                "und",
                0,
                None,
                True,
            )


def test_pruned_models_identify_languages_and_break_ties_alphabetically(spark):
    relabelled_rows = [
        (text, "aa") for text, language in TRAINING_ROWS if language == "en"
    ]
    pruned_models = train_language_models(
        create_df(spark, LABELLED_SCHEMA, TRAINING_ROWS + relabelled_rows),
        max_grams=1200,
    )
    assert (
        sum(len(model.orders[-1][1].hashes) - 1 for model in pruned_models.models)
        <= 1200
    )
    predictions_df = identify_languages(
        documents(
            spark, [(1, generate_text(-1, 50)), (2, generate_text(-2, 50, "de"))]
        ),
        pruned_models,
    )
    assert to_multiset(predictions_df.select("doc_id", "lang_pred")) == to_multiset(
        [(1, "aa"), (2, "de")]
    )


def test_empty_training_set_predicts_undetermined(spark):
    empty_models = train_language_models(create_df(spark, LABELLED_SCHEMA, []))
    prediction = identify_languages(
        documents(spark, [(1, "words")]), empty_models
    ).first()
    assert (prediction.lang_pred, prediction.score) == ("und", 0)
