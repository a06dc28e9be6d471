"""Test substring deduplication against a brute-force reference implementation."""

import random

import pytest

from martworks.llm import substring_dedup
from martworks.llm.substring_dedup import remove_repeated_passages
from tests.helpers import to_multiset
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, split_words


def brute_force_substring_dedup(rows, width):
    def get_ngrams(text):
        words = split_words(text)
        return [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]

    min_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_doc_ids.update(dict.fromkeys(get_ngrams(text), doc_id))
    for doc_id, text in rows:
        duplicate_starts = [
            pos
            for pos, ngram in enumerate(get_ngrams(text))
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        removed_positions = {
            pos + offset for pos in duplicate_starts for offset in range(width)
        }
        words = split_words(text)
        yield doc_id, len(words), len(removed_positions), tuple(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )


def outcome(spark, rows, width):
    deduplicated = remove_repeated_passages(documents(spark, rows), width).collect()
    return to_multiset(
        (row.doc_id, row.n_words, row.n_removed, tuple(split_words(row.kept_text)))
        for row in deduplicated
    )


def test_merges_overlapping_windows_and_preserves_remaining_whitespace(spark):
    rows = [
        (1, "a b c d"),
        (2, "x\n a b\tc d  y a b c"),
        (3, "A b c"),
        (0, "p q r p q r"),
    ]
    results = {
        row.doc_id: row
        for row in remove_repeated_passages(documents(spark, rows), width=3).collect()
    }
    assert (results[2].removed, results[2].n_removed, results[2].kept_text) == (
        [(1, 5), (6, 9)],
        7,
        "x\n y ",
    )
    assert all(
        results[doc_id].kept_text == results[doc_id].text
        and not results[doc_id].removed
        for doc_id in (0, 1, 3)
    )


@pytest.mark.parametrize("fan_out", [4096, 2])
def test_handles_dense_repeats_with_null_duplicate_and_extreme_ids(
    spark, monkeypatch, tiny_slices, fan_out
):
    monkeypatch.setattr(substring_dedup, "FAN_OUT", fan_out)
    rng = random.Random(1)
    doc_ids = [None, -(2**63), 2**63 - 1, *range(-5, 40)]
    rows = [
        (rng.choice(doc_ids), " ".join(rng.choices("abcé", k=rng.randrange(30))))
        for _ in range(120)
    ]
    rows += [(17, "a b c a b c a b c é é a")] * 60
    assert outcome(spark, rows, 5) == to_multiset(brute_force_substring_dedup(rows, 5))


def test_handles_edge_case_texts_shared_passage_and_long_duplicate(spark):
    passage = generate_text("passage", 60)
    long_text = generate_text("long", 200_000)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, long_text, f"new {long_text} end"]
    texts += [
        f"{generate_text(seed, 20)} {passage} {generate_text(-seed, 12)}"
        for seed in range(1, 50)
    ]
    rows = list(enumerate(texts))
    assert outcome(spark, rows, 13) == to_multiset(
        brute_force_substring_dedup(rows, 13)
    )
