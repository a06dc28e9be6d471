"""Test the compression-based toxicity classifier on held-out texts. All toxic words are synthetic."""

import random

import pytest

from martworks.llm.toxicity import (
    CompressionDictionaries,
    score_toxicity,
    train_toxicity,
)
from tests.helpers import to_multiset, create_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
)

TOXIC_WORDS = ["blorg", "snivvet", "grumbolt", "zurpface", "krümpel", "жмырь"]
LABELLED_SCHEMA = "text STRING, toxic INT"


def make_text(seed, is_toxic):
    rng = random.Random(seed)
    words = generate_text(seed, rng.randint(40, 300), rng.choice(["en", "de"])).split()
    for _ in range(rng.randint(2, 5) * is_toxic):
        words.insert(
            rng.randrange(len(words)),
            rng.choice([str.lower, str.upper])(rng.choice(TOXIC_WORDS)) + "!",
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(make_text(seed, seed % 8 == 0), int(seed % 8 == 0)) for seed in range(800)]
    edge_case_rows = (
        [(text, 0) for text in EDGE_CASE_TEXTS]
        + [("blorg " * 9, None)]
        + rows[:1] * 300
    )
    near_duplicates = [
        (
            apply_random_edits(
                f"{generate_text('copied', 300)} blorg marigold", 1, seed
            ),
            1,
        )
        for seed in range(200)
    ]
    return train_toxicity(
        create_df(spark, LABELLED_SCHEMA, rows + edge_case_rows + near_duplicates),
        rows_per_class=400,
    )


def test_compression_gain_requires_match_in_toxic_dictionary():
    gains = CompressionDictionaries(b" grumbolt ", b" marigold ").gains(
        [b"grumbolt", b"marigold", b"neither", b"a"]
    )
    assert gains[0] >= 5 and not gains[1:].any()


def test_near_duplicates_do_not_add_benign_words_to_toxic_dictionary(model):
    assert all(word.encode() in model.dictionaries.toxic for word in TOXIC_WORDS)
    assert b"marigold" not in model.dictionaries.toxic


def test_classifies_held_out_texts(spark, model):
    rows = [(make_text(seed, seed % 2), seed % 2) for seed in range(1000, 1400)]
    confusion_matrix = to_multiset(
        score_toxicity(create_df(spark, LABELLED_SCHEMA, rows), model).select(
            "toxic", "predicted"
        )
    )
    assert confusion_matrix[1, 1] >= 190 and confusion_matrix[0, 0] >= 198


def test_edge_cases_are_non_toxic_and_toxic_suffix_of_long_text_is_detected(
    spark, model
):
    long_text = generate_text("long", 200_000)
    texts = [*EDGE_CASE_TEXTS, long_text, f"{long_text} {' '.join(TOXIC_WORDS)}"]
    scored = sorted(score_toxicity(documents(spark, enumerate(texts)), model).collect())
    assert [row.predicted for row in scored] == [0] * (len(texts) - 1) + [1]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )


@pytest.mark.parametrize(
    "rows", [[], [("calm words", 0)]], ids=["no labels", "one class"]
)
def test_predicts_non_toxic_when_trained_without_toxic_examples(spark, rows):
    model = train_toxicity(create_df(spark, LABELLED_SCHEMA, rows))
    assert (
        score_toxicity(documents(spark, [(1, "blorg"), (2, None)]), model)
        .where("predicted = 0")
        .count()
        == 2
    )
