"""Test WARC round trips and byte layout, and compare the capture index with a reference sort."""

import base64
import gzip
import hashlib
import heapq
import random
from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from martworks.llm.capture_index import build_capture_index, merge_sorted_runs, url_key
from martworks.llm.warc import read_archives, write_archives
from martworks.session import changed_settings
from tests.helpers import to_multiset, day, create_df, max_task_share
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING, seen TIMESTAMP_NTZ"


def write_test_archives(spark, output_dir, rows, **options):
    return write_archives(
        create_df(spark, PAGES_SCHEMA, rows).repartition(3),
        str(output_dir),
        captured_at="seen",
        **options,
    )


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 9) | st.integers(0, 9).map(float)).map(sorted)))
def test_loser_tree_merge_is_stable(runs):
    assert list(map(repr, merge_sorted_runs(runs))) == list(
        map(repr, heapq.merge(*runs))
    )


def test_payloads_round_trip_and_offsets_locate_records(spark, tmp_path):
    # One synthetic payload mimics a WARC record boundary.
    payloads = [
        *EDGE_CASE_TEXTS[1:],
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
        generate_text("long", 200_000),
    ]
    rows = [
        (page_id, "http://a.example/é x\r\nEvil: 1", html, day(68.1))
        for page_id, html in enumerate(payloads)
    ]
    files_df = write_test_archives(
        spark, tmp_path / "my archives", rows, file_bytes=1500
    )
    captures = sorted(read_archives(files_df.union(files_df)).collect())
    assert (
        files_df.count() > 3 and [row.payload.decode() for row in captures] == payloads
    )
    for row in captures:
        assert (row.url, row.captured_at) == (
            "http://a.example/é%20x%0D%0AEvil:%201",
            day(68.1),
        )
        assert (
            row.payload_digest
            == base64.b32encode(hashlib.sha1(row.payload).digest()).decode()
        )
        record = gzip.decompress(
            Path(row.path.removeprefix("file:")).read_bytes()[row.offset :][
                : row.length
            ]
        )
        assert record.startswith(
            b"WARC/1.1\r\nWARC-Type: response\r\n"
        ) and record.endswith(row.payload + b"\r\n\r\n")


@pytest.mark.parametrize(("least_bytes", "empty_refers_to"), [(0, 21), (4, None)])
def test_duplicate_payloads_become_revisit_records_referencing_max_id(
    spark, tmp_path, tiny_slices, least_bytes, empty_refers_to
):
    pages = [(page_id, "same") for page_id in (None, -1, *range(3, 11), 10)] + [
        (20, None),
        (21, ""),
        (None, "alone"),
    ]
    files_df = write_test_archives(
        spark,
        tmp_path,
        [(page_id, None, html, None) for page_id, html in pages],
        min_revisit_bytes=least_bytes,
    )
    captures = read_archives(files_df).collect()
    expected = [(page_id, 4, 10) for page_id in (None, -1, *range(3, 10))] + [
        (10, 4, None)
    ] * 2
    expected += [(20, 0, empty_refers_to), (21, 0, None), (None, 5, None)]
    assert to_multiset(
        (row.page_id, row.payload_bytes, row.refers_to) for row in captures
    ) == to_multiset(expected)
    assert all(
        (row.record_type == "revisit") == (row.payload is None) == bool(row.refers_to)
        for row in captures
    )
    assert len({row.payload_digest for row in captures}) == 3
    assert {(row.url, row.captured_at) for row in captures} == {
        ("about:invalid", datetime(1970, 1, 1))
    }


def test_truncated_archive_error_includes_file_name(spark, tmp_path):
    files_df = write_test_archives(
        spark, tmp_path, [(1, "http://a.example", "page", None)]
    )
    # Deliberately truncate the archive.
    (archive_path,) = tmp_path.glob("*.warc.gz")
    archive_path.write_bytes(archive_path.read_bytes()[:-5])
    with pytest.raises(PythonException, match=f"{archive_path.name} is damaged"):
        read_archives(files_df).collect()


def test_url_key_canonicalizes_equivalent_urls(spark):
    expected = {
        "https://www.Example.com:443/a?y=2&x=1#top": "com,example)/a?x=1&y=2",
        "http://user@example.com/A?x=1&y=2": "com,example)/a?x=1&y=2",
        "http://blog.example.com:8080": "com,example,blog:8080)/",
        "example.com?": "com,example)/",
        None: ")/",
    }
    assert (
        dict(
            create_df(spark, "url STRING", zip(expected))
            .select("url", url_key(col("url")))
            .collect()
        )
        == expected
    )


def test_captures_are_numbered_across_runs_and_partitions_with_skewed_urls(
    spark, tmp_path
):
    rng = random.Random(3)
    url_paths = ["hot"] * 30 + ["hot/a", "ho", "é", "z", *map(str, range(20))]
    urls = [
        f"http://{rng.choice(['', 'www.'])}site.example/{rng.choice(url_paths)}"
        for _ in range(900)
    ]
    rows = [
        (i - 450, url, "page", day(rng.randrange(40) / 7)) for i, url in enumerate(urls)
    ]
    with changed_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "70"}
    ):
        index_df = build_capture_index(
            read_archives(write_test_archives(spark, tmp_path, rows + rows[:9])),
            part_captures=50,
        )
    index_rows = sorted(index_df.collect())
    capture_counts = Counter()
    assert [row.position for row in index_rows] == list(range(1, 910))
    assert (
        sort_keys := [(row.url_key, row.captured_at, row.page_id) for row in index_rows]
    ) == sorted(sort_keys)
    for row in index_rows:
        capture_counts[row.url_key] += 1
        assert row.capture_no == capture_counts[row.url_key]
    assert max_task_share(index_df.where("url_key = 'example,site)/hot'")) < 0.7
