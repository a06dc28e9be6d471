"""Test winnowing-based benchmark decontamination against a brute-force search of every window."""

import random
import re

import pytest

from martworks.llm.decontamination import drop_contaminated, find_contamination
from tests.helpers import to_multiset, create_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, fold, generate_text


def benchmark(spark, items):
    return create_df(spark, "item_id BIGINT, text STRING", items)


def brute_force_overlaps(rows, items, width):
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold(text)))

    ngram_index = {}
    for item_id, words in (
        (item_id, tokenize(text)) for item_id, text in items if tokenize(text)
    ):
        for start in range(max(len(words) - width + 1, 1)):
            ngram_index.setdefault(words[start : start + width], set()).add(item_id)
    for doc_id, text in rows:
        words = tokenize(text)
        positions = set()
        matched_ids = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(words[start : start + length]):
                    positions.update(range(start, start + length))
                    matched_ids |= item_ids - {None}
        yield doc_id, len(words), len(positions), tuple(sorted(positions)), tuple(
            sorted(matched_ids)
        ), bool(positions)


def outcome(spark, rows, items, **options):
    for row in find_contamination(
        documents(spark, rows), benchmark(spark, items), **options
    ).collect():
        assert all(
            span.end < next_span.start
            for span, next_span in zip(row.spans, row.spans[1:])
        )
        positions = tuple(position for span in row.spans for position in range(*span))
        yield row.doc_id, row.n_words, row.n_hit, positions, tuple(
            row.item_ids
        ), row.contaminated


@pytest.mark.parametrize("gram", [1, 4, 6])
def test_finds_all_overlaps_with_frequent_hash_ties(spark, tiny_slices, gram):
    rng = random.Random(gram)
    rows = [
        (
            rng.choice([None, *range(50)]),
            " ".join(rng.choices("abC", k=rng.randrange(40))),
        )
        for _ in range(80)
    ]
    items = [
        (
            rng.choice([None, *range(9)]),
            ",".join(rng.choices("Abc", k=rng.randint(4, 14))),
        )
        for _ in range(12)
    ]
    assert to_multiset(outcome(spark, rows, items, width=6, gram=gram)) == to_multiset(
        brute_force_overlaps(rows, items, 6)
    )


def test_default_minimum_overlap_is_ten_words(spark):
    item_words = generate_text("item", 40).split()
    texts = [
        f"before {' '.join(item_words[i : i + size]).upper()} after"
        for i in range(31)
        for size in (9, 10)
    ]
    hit_counts = {
        row[0]: row[2]
        for row in outcome(spark, enumerate(texts), [(1, " ".join(item_words))])
    }
    assert [hit_counts[doc_id] for doc_id in range(len(texts))] == [0, 10] * 31


def test_edge_case_and_long_texts_match_brute_force(spark):
    items = [
        *enumerate(EDGE_CASE_TEXTS),
        (99, generate_text("item", 30)),
        (99, generate_text("item", 30)),
    ]
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                f"{generate_text('long', 200_000)} {generate_text('item', 30)}",
            ]
        )
    )
    assert to_multiset(outcome(spark, rows, items)) == to_multiset(
        brute_force_overlaps(rows, items, 10)
    )


def test_rows_with_duplicate_ids_are_filtered_independently(spark):
    leaked_text = generate_text("item", 12)
    clean_rows = [(1, "clean"), (1, "clean"), (None, "clean"), (2, None)]
    docs_df = documents(
        spark,
        [*clean_rows, (1, leaked_text), (None, leaked_text), (3, f"x {leaked_text}")],
    )
    assert to_multiset(
        drop_contaminated(docs_df, benchmark(spark, [(None, leaked_text)]))
    ) == to_multiset(clean_rows)
    assert to_multiset(drop_contaminated(docs_df, benchmark(spark, []))) == to_multiset(
        docs_df
    )
