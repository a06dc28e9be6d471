"""Tests for CSV, run log and database sources. All malformed records are synthetic."""

import csv
import json
import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from martworks.reports.runs import failure_streaks, run_failures, run_timings
from martworks.session import use_default_settings
from martworks.sources.csv_files import read_csv
from martworks.sources.run_logs import read_log_files
from tests.helpers import to_multiset, create_df, explain_plan

NOTES_SCHEMA = "id INT, note STRING"


def read_rejected_rows(warehouse, feed):
    return to_multiset(warehouse.read(f"{feed}_rejects", "audit").drop("file_name"))


@pytest.mark.parametrize(
    ("line_end", "encoding"), [("\n", "utf-8"), ("\r\n", "utf-8-sig")]
)
def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path, line_end, encoding):
    rng = random.Random(5)
    tokens = ["a", " ", ",", '"', "\n", "\r\n", "\n\n", "\\", "é", "😀", "\t", "#"]
    rows = [
        (n, "".join(rng.choices(tokens, k=rng.choice([0, 1, 2, 5, 9]))) or None)
        for n in range(3_000)
    ]
    rows.append((3_000, '"long, " ' * 50_000))
    with open(tmp_path / "notes.csv", "w", newline="", encoding=encoding) as file:
        csv.writer(file, lineterminator=line_end).writerows([("id", "note"), *rows])
    assert to_multiset(read_csv(spark, str(tmp_path), NOTES_SCHEMA)) == to_multiset(
        rows
    )


@pytest.mark.parametrize(
    ("kind", "accepted", "rejected"),
    [
        (
            "INT",
            {"+7": 7, "-007": -7, '"8"': 8, "2147483647": 2**31 - 1},
            ["2147483648", "12.50", " 1", "1e3", "١"],
        ),
        (
            "BOOLEAN",
            {"TRUE": True, "false": False, '""': None},
            ["1", "yes", "t", "true "],
        ),
        ("DATE", {"2024-02-29": date(2024, 2, 29)}, ["2025-02-29", "2025-1-1", "2025"]),
        ("DECIMAL(9,2)", {"12.50": Decimal("12.50")}, ["N/A"]),
        (
            "TIMESTAMP_NTZ",
            {
                "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
                "2025-03-04T05:06:07Z": datetime(2025, 3, 4, 5, 6, 7),
                "2025-03-04T05:06:07.25+07:00": datetime(2025, 3, 4, 5, 6, 7, 250_000),
            },
            [
                "2025-02-30 00:00:00",
                "2025-03-04",
                "2025-03-04 24:00:00",
                "2025-03-04 05:06:07.1234567",
                "now",
            ],
        ),
    ],
)
def test_read_csv_casts_valid_values_and_rejects_invalid_records(
    spark, tmp_path, kind, accepted, rejected
):
    lines = ["id,value", *[f"1,{text}" for text in [*accepted, *rejected]]]
    (tmp_path / "values.csv").write_text("\n".join(lines), encoding="utf-8")
    df = read_csv(spark, str(tmp_path), f"id INT, value {kind}")
    assert to_multiset(df) == to_multiset((1, value) for value in accepted.values())


def test_multiline_csv_is_split_across_tasks(spark, tmp_path, tiny_slices):
    rng = random.Random(6)
    rows = [
        (
            n,
            "".join(
                rng.choices(["a", ",", '"', "\n", '",', ',"'], k=rng.randint(1, 12))
            ),
        )
        for n in range(300)
    ]
    with open(tmp_path / "notes.csv", "w", newline="") as file:
        csv.writer(file, lineterminator="\n").writerows([("id", "note"), *rows])
    with use_default_settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        df = read_csv(spark, str(tmp_path), NOTES_SCHEMA)
        assert "_slice" in explain_plan(df) and to_multiset(df) == to_multiset(rows)


def test_run_log_with_trailing_json_content_is_unreadable(spark):
    payloads = [
        '{"results":[]},"x":1',
        '{"results":[{"unique_id":"a","status":"error"}]}, "elapsed_time": 2.3',
    ]
    logs_df = create_df(
        spark,
        "run_logs",
        [
            (run_id, datetime(2025, 1, 1), payload)
            for run_id, payload in enumerate(payloads)
        ],
    )
    assert to_multiset(
        run_failures(logs_df).select("run_id", "problem")
    ) == to_multiset([(0, "unreadable_log"), (1, "unreadable_log")])
    assert run_timings(logs_df).isEmpty() and failure_streaks(logs_df).isEmpty()


def test_read_csv_rejects_reserved_column_names(spark, tmp_path):
    with pytest.raises(ValueError, match="body"):
        read_csv(spark, str(tmp_path), "id INT, Body STRING")


def test_run_logs_are_read_from_multiline_json_files(spark, tmp_path):
    log_json = json.dumps(
        {"results": [{"status": "pass"}, {"unique_id": "model.a", "status": "error"}]},
        indent=2,
    )
    (tmp_path / "site").mkdir()
    for name, text in {
        "site/whole.json": log_json,
        "cut_off.json": log_json[:-2],
        "notes.txt": "no log",
    }.items():
        (tmp_path / name).write_text(text)
    failures_df = run_failures(read_log_files(spark, str(tmp_path))).select(
        "entry_no", "unique_id", "problem"
    )
    assert to_multiset(failures_df) == to_multiset(
        [(2, "model.a", "error"), (0, None, "unreadable_log")]
    )
