"""Test near-duplicate grouping against brute-force pairwise comparison."""

import itertools
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import lit

from martworks.llm import group_links
from martworks.llm.group_links import compute_group_sizes, link_within_groups
from martworks.llm.near_dedup import (
    MinHashConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from martworks.llm.texts import TextBatch
from tests.helpers import to_multiset, create_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    fold,
    generate_text,
    split_words,
)


def shingles(text):
    words = split_words(fold(text))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return components


def brute_force_near_dedup(rows, threshold):
    sets = [shingles(text) for _, text in rows]
    pairs = itertools.combinations(
        [i for i, shingle_set in enumerate(sets) if shingle_set], 2
    )
    overlaps = ((a, b, len(sets[a] & sets[b])) for a, b in pairs)
    edges = [
        (a, b)
        for a, b, overlap in overlaps
        if overlap >= Fraction(str(threshold)) * (len(sets[a]) + len(sets[b]) - overlap)
    ]
    for i, component in find_connected_components(range(len(rows)), edges).items():
        min_id = min(
            (rows[member][0] for member in component if rows[member][0] is not None),
            default=None,
        )
        yield rows[i][0], len(sets[i]), min_id, rows[i][0] == min_id


def test_odd_sketches_accurately_estimate_high_jaccard_similarity():
    config = MinHashConfig(0.85)
    originals = [generate_text(seed, 400) for seed in range(300)]
    copies = [apply_random_edits(text, i % 8, i) for i, text in enumerate(originals)]
    left, right = (
        config.odd_sketches(config.min_hashes(config.shingle_sets(TextBatch(texts))))
        for texts in (originals, copies)
    )
    jaccard = np.array(
        [
            len(a & b) / len(a | b)
            for a, b in zip(map(shingles, originals), map(shingles, copies))
        ]
    )
    errors = config.estimate(left, right) - jaccard
    assert (
        abs(errors.mean()) < 0.004
        and errors.std() < 0.02
        and not errors[jaccard == 1].any()
    )
    assert np.abs(errors).max() < config.threshold - config.least_estimate


def test_threshold_is_exact_and_grouping_is_transitive(spark):
    words = [f"w{i}" for i in range(400)]
    rows = [
        (1, " ".join(words[:104])),
        (2, " ".join(words[:89])),
        (3, " ".join(words[16:104])),
    ]
    rows += [
        (100 - step, " ".join(words[120 + 5 * step : 220 + 5 * step]))
        for step in range(30)
    ]
    groups_df = find_near_duplicate_groups(documents(spark, rows), MinHashConfig(0.85))
    expected = [(1, 1), (2, 1), (3, 3), *((doc_id, 71) for doc_id in range(71, 101))]
    assert to_multiset(groups_df.select("doc_id", "component_id")) == to_multiset(
        expected
    )


@pytest.mark.parametrize("block_members", [1024, 16])
def test_large_groups_and_edge_cases_match_brute_force(
    spark, monkeypatch, block_members
):
    monkeypatch.setattr(group_links, "BLOCK_MEMBERS", block_members)
    original = generate_text("original", 150)
    long_text = generate_text("long", 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b",
        "a B",
        long_text,
        apply_random_edits(long_text, 500, 0),
        *[original.upper()] * 40,
    ]
    texts += [apply_random_edits(original, i % 6, i) for i in range(90)]
    texts += [f"{original} {generate_text(i, 25 + i % 20)}" for i in range(40)]
    rows = [
        *enumerate(texts),
        (None, original),
        (None, "alone"),
        (3, "shares an id"),
        (50, original),
        (50, original),
    ]
    assert to_multiset(
        find_near_duplicate_groups(documents(spark, rows), MinHashConfig(0.8))
    ) == to_multiset(brute_force_near_dedup(rows, 0.8))


def test_keeps_exactly_one_row_per_group(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    rows = [
        (1, text),
        (1, text),
        (2, apply_random_edits(text, 1, 0)),
        (None, text),
        (3, None),
        (4, None),
        (None, "no id"),
    ]
    deduplicated = drop_near_duplicates(
        documents(
            spark, [*rows, (5, other_text), (5, apply_random_edits(other_text, 1, 0))]
        )
    ).collect()
    assert to_multiset((row.doc_id,) for row in deduplicated) == to_multiset(
        [(1,), (3,), (4,), (None,), (5,)]
    )


def link_adjacent_numbers(spark, members, comparison_count):
    """Link (group, node, number) rows within a group whose numbers differ by at most 1, counting comparisons."""

    def make_comparator(payloads):
        numbers = np.array([int(payload) for payload in payloads.to_pylist()])
        return lambda left, right: (
            comparison_count.add(len(left)),
            abs(numbers[left] - numbers[right]) <= 1,
        )[1]

    df = create_df(
        spark,
        "group BIGINT, node BIGINT, payload BINARY",
        [(*ids, b"%d" % n) for *ids, n in members],
    )
    return link_within_groups(
        df.join(compute_group_sizes(df, lit(1)), "group"), make_comparator
    ).collect()


def test_splitting_groups_into_blocks_preserves_connected_components(
    spark, monkeypatch
):
    monkeypatch.setattr(group_links, "BLOCK_MEMBERS", 20)
    rng = random.Random(0)
    members = [
        (node % 3, node, rng.randrange(300) * (node % 4 > 0)) for node in range(400)
    ]
    expected_edges = [
        (a[1], b[1])
        for a, b in itertools.combinations(members, 2)
        if a[0] == b[0] and abs(a[2] - b[2]) <= 1
    ]
    edges = link_adjacent_numbers(spark, members, spark.sparkContext.accumulator(0))
    assert find_connected_components(range(400), edges) == find_connected_components(
        range(400), expected_edges
    )


def test_comparisons_scale_linearly_with_near_duplicate_group_size(spark, monkeypatch):
    monkeypatch.setattr(group_links, "BLOCK_MEMBERS", 100)
    comparison_count = spark.sparkContext.accumulator(0)
    edges = link_adjacent_numbers(
        spark,
        [(0, 0, 99), *((0, node, node % 2) for node in range(1, 3000))],
        comparison_count,
    )
    assert len(find_connected_components(range(3000), edges)[1]) == 2999
    assert comparison_count.value < 6 * 3000 and len(edges) < 3 * 3000
