"""Test the array helpers against plain Python equivalents."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from martworks.llm.arrays import (
    DirectMappedCache,
    SortedHashMap,
    bounded_slices,
    merge_intervals,
    lengths_to_offsets,
    row_sums,
)
from martworks.llm.texts import TextBatch
from tests.llm.corpus import EDGE_CASE_TEXTS, split_words

KEYS = st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 5))


@settings(deadline=None)
@given(KEYS, KEYS)
def test_sorted_hash_map_matches_dict_lookup(keys, probe_keys):
    expected = {key: i for i, key in enumerate(keys)}
    hash_map = SortedHashMap(
        np.array(list(expected), np.uint64),
        np.array(list(expected.values()), np.int64),
        -1,
    )
    assert hash_map[np.array(keys + probe_keys, np.uint64)].tolist() == [
        expected.get(key, -1) for key in keys + probe_keys
    ]


@settings(deadline=None)
@given(st.lists(KEYS))
def test_direct_mapped_cache_handles_collisions(batches):
    cache = DirectMappedCache(np.int64, bits=2)
    for batch in batches:
        keys = np.array(batch, np.uint64)
        values = (keys % np.uint64(1000)).astype(np.int64) + 1
        assert cache.get(keys, values.take).tolist() == values.tolist()


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 9), max_size=5)))
def test_row_sums_and_bounded_slices_respect_row_boundaries(rows):
    offsets = lengths_to_offsets(np.array(list(map(len, rows)), np.int64))
    assert row_sums(np.array(sum(rows, []), np.int64), offsets).tolist() == list(
        map(sum, rows)
    )
    slices = list(bounded_slices(offsets, 3))
    assert [row for start, end in slices for row in range(start, end)] == list(
        range(len(rows))
    )
    assert all(
        end == start + 1 or offsets[end] - offsets[start] <= 3 for start, end in slices
    )


def test_merges_adjacent_and_nested_intervals():
    starts, ends = merge_intervals(np.array([0, 1, 9, 13]), np.array([9, 2, 12, 14]))
    assert list(zip(starts, ends)) == [(0, 12), (13, 14)]


def test_rolling_hashes_match_only_for_equal_windows():
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c",
        "c b a",
        "a b c",
        "a\x00 b c",
        " ".join("y" * size + "z" for size in range(70)),
    ]
    words = TextBatch(texts).words()
    expected = [word for text in texts for word in split_words(text)]
    assert words.strings(np.arange(len(expected))).to_pylist() == expected
    for width in (1, 3):
        starts = words.window_starts(width)
        windows = [tuple(expected[i : i + width]) for i in starts]
        hashes = words.rolling_hashes(starts, width)
        assert len(set(zip(windows, hashes))) == len(set(windows)) == len(set(hashes))
