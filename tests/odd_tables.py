"""Small raw tables with common data quality issues. All names, addresses and malformed records are synthetic."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from martworks.sources.raw import FEED_SCHEMAS, TABLE_SCHEMAS

ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "BOOLEAN": pa.bool_(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}
CUSTOMER_IDS = [7] * 12 + [-3, 0, 2**40, *range(10, 30)]
PRODUCT_IDS = [5] * 8 + [-1, 2**35, *range(100, 115)]
NAMES = ["Ada", "Ada", "ada", " Ada", "", "NULL", "a||b", 'O"Neil, Jr', "back\\slash"]
NAMES += ["é", "é", "～", "😀", "a\nb"]
EMAILS = [
    "none",
    "",
    "unknown@shop.example",
    " A1@SHOP.example ",
    "É@x.example",
    "é@x.example",
]
EMAILS += [f"a{i}@shop.example" for i in range(150)]
CATEGORIES = ["Toys", "Toys", "Toys", "toys", " Toys", "", "Garden, Patio"]
AMOUNTS_CENTS = [0, -25, 25, 150, 1999, 1999, 5000, 2**31 - 1, -(2**31)]
ORDER_STATUSES = (
    ["completed"] * 6
    + ["pending"] * 3
    + ["cancelled", "cancelled", "Completed", " pending", ""]
)
# Run cutoffs, month boundaries, and a timestamp in New York's DST gap.
EDGE_CASE_TIMESTAMPS = [
    datetime(1970, 1, 1),
    datetime(2024, 2, 29, 23, 59, 59, 999999),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 6, 2),
    datetime(2024, 12, 25),
    datetime(2025, 1, 1),
    datetime(2025, 6, 1),
    datetime(2025, 7, 1),
    datetime(2025, 9, 23),
    datetime(2025, 12, 31),
    datetime(2026, 1, 1),
]
TIME_OFFSETS = (
    [timedelta(0)] * 3
    + [timedelta(microseconds=n) for n in (-1, 1)]
    + [timedelta(n) for n in range(-14, 8)]
)
EXTRACT_TIMESTAMPS = [
    datetime(2025, 4, 1),
    datetime(2025, 7, 1),
    datetime(2025, 7, 1, 12, 0, 0, 500),
    datetime(2026, 1, 1),
]
BAD_FIELDS = [
    "12.50",
    "N/A",
    " 1",
    "١٢",
    "9" * 20,
    "2025-02-30 00:00:00",
    "2025-01-01",
    "yes",
    "+7",
    "TRUE",
]


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every raw table as Parquet. Tables missing from ``tables`` are written with no rows."""
    for name, ddl in TABLE_SCHEMAS.items():
        schema = pa.schema(
            [
                (column, ARROW_TYPES[data_type])
                for column, data_type in map(str.split, ddl.split(", "))
            ]
        )
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def generate_edge_case_rows(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows with nulls, ties, extreme values and a hot key. Duplicates of one row make up 20% of each table."""
    rng = random.Random(seed)

    def sample_or_null(values: list):
        return None if rng.random() < 0.08 else rng.choice(values)

    def generate_rows(count: int, row_factory) -> list[tuple]:
        rows = [row_factory() for _ in range(count)]
        rows += [next(row for row in rows if None not in row)] * (count // 4)
        rng.shuffle(rows)
        return rows

    timestamps = [ts + offset for ts in EDGE_CASE_TIMESTAMPS for offset in TIME_OFFSETS]
    flags = [True, True, False]
    account_statuses = ["active", "active", "inactive", "Active", ""]

    def make_order() -> tuple:
        ordered_at = sample_or_null(timestamps)
        loaded_at = (
            ordered_at + rng.choice(TIME_OFFSETS)
            if ordered_at and rng.random() < 0.7
            else rng.choice(timestamps)
        )
        ids = (
            sample_or_null([1] * 40 + list(range(400))),
            sample_or_null(CUSTOMER_IDS + [99]),
            sample_or_null(PRODUCT_IDS),
        )
        return (
            *ids,
            sample_or_null(AMOUNTS_CENTS),
            sample_or_null(ORDER_STATUSES),
            ordered_at,
            loaded_at,
        )

    def make_product() -> tuple:
        return (
            sample_or_null(PRODUCT_IDS),
            sample_or_null(NAMES),
            sample_or_null(CATEGORIES),
            sample_or_null(AMOUNTS_CENTS),
            sample_or_null(flags),
        )

    def make_profile() -> tuple:
        if rng.random() < 0.5:
            return (
                sample_or_null(CUSTOMER_IDS),
                "Ada",
                "none",
                "active",
                sample_or_null(EDGE_CASE_TIMESTAMPS),
            )
        return (
            sample_or_null(CUSTOMER_IDS),
            sample_or_null(NAMES),
            sample_or_null(EMAILS),
            sample_or_null(account_statuses),
            sample_or_null(timestamps),
        )

    def make_customer() -> tuple:
        customer_id = sample_or_null(CUSTOMER_IDS + [50, 51, 52])
        return (
            customer_id,
            sample_or_null(NAMES),
            sample_or_null(NAMES),
            sample_or_null(EMAILS),
            sample_or_null(timestamps),
            sample_or_null(account_statuses),
        )

    tables = {
        "raw_orders": generate_rows(900, make_order),
        "raw_customers": generate_rows(40, make_customer),
        "raw_products": generate_rows(40, make_product),
        "raw_products2": generate_rows(
            40, lambda: (*make_product(), sample_or_null(flags))
        ),
        "raw_product_history": generate_rows(
            100,
            lambda: (
                *make_product(),
                sample_or_null([ts.date() for ts in EDGE_CASE_TIMESTAMPS]),
            ),
        ),
        "raw_customer_profile_history": generate_rows(
            200, lambda: (*make_profile(), rng.choice(timestamps))
        ),
        "raw_customer_snapshot": generate_rows(
            150, lambda: (*make_profile(), rng.choice(EXTRACT_TIMESTAMPS))
        ),
    }
    invalid_snapshot_row = (None, "Ada", None, None, None, datetime(2025, 9, 1))
    tables["raw_customer_snapshot"].append(invalid_snapshot_row)
    return {
        **tables,
        "csv_records": _generate_csv_records(rng, tables),
        "run_logs": _generate_run_logs(rng),
    }


def _generate_csv_records(
    rng: random.Random, tables: dict[str, list[tuple]]
) -> list[tuple]:
    def format_field(value) -> str:
        if isinstance(value, date):
            value = value.isoformat(rng.choice(" T")) + rng.choice(["", "Z", "+07:00"])
        text = (
            rng.choice(BAD_FIELDS)
            if rng.random() < 0.03
            else "" if value is None else str(value)
        )
        needs_quotes = (
            any(character in text for character in ',"\n') or rng.random() < 0.2
        )
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    records = [("another_feed", "other.csv", 2, "1,2")]
    for feed, ddl in FEED_SCHEMAS.items():
        columns = [column.split()[0] for column in ddl.split(", ")]
        field_counts = [len(columns)] * 20 + [1, len(columns) - 1, len(columns) + 1]
        data_lines = [
            ",".join(map(format_field, (*row, None)[: rng.choice(field_counts)]))
            for row in tables[feed]
        ]
        header = ",".join(columns)
        files = {
            "first part.csv": [header, *data_lines[::2], header, ""],
            "a/b=c.csv": [header, *data_lines[1::2]],
            "bare.csv": [header],
        }
        records += [
            (feed, name, line_number, line)
            for name, lines in files.items()
            for line_number, line in enumerate(lines, 1)
        ]
    rng.shuffle(records)
    return [(record_id, *record) for record_id, record in enumerate(records)]


def _generate_run_logs(rng: random.Random) -> list[tuple]:
    def make_result() -> dict:
        fields = {
            "unique_id": rng.choice(
                ["model.a"] * 4 + ["model.b", "Model.b", "test.c", "", None]
            ),
            "status": rng.choice(
                [
                    "success",
                    "pass",
                    "warn",
                    "error",
                    "error",
                    "fail",
                    "skipped",
                    "Error",
                    "",
                    None,
                ]
            ),
            "execution_time": rng.choice(
                [None, 0, 0.25, 1.5, 3, rng.randrange(800) / 8]
            ),
            "adapter_response": rng.choice(
                [None, {}, {"rows_affected": 2**40, "_message": "ok"}]
            ),
            "message": rng.choice([None, "", 'line\n"two" \\ é 😀', "long " * 3000]),
        }
        return {name: value for name, value in fields.items() if rng.random() < 0.93}

    logs = [
        {"metadata": {}, "results": [make_result() for _ in range(rng.randrange(9))]}
        for _ in range(50)
    ]
    payloads = [
        json.dumps(log, indent=rng.choice([None, 2]), ensure_ascii=rng.random() < 0.5)
        for log in logs
    ]
    valid_json = '{"results": [{"unique_id": "model.a", "status": "error"}], "elapsed_time": "soon"}'
    payloads += [
        valid_json,
        valid_json,
        f" {valid_json}\n",
        valid_json[:-1],
        valid_json[:57],
        valid_json[:30],
    ]
    payloads += [valid_json + "}", valid_json + " x", valid_json * 2, f"[{valid_json}]"]
    payloads += [
        "",
        "null",
        "{}",
        '{"results": null}',
        '{"results": {}}',
        '{"results": "x"}',
        valid_json.replace('"', "'"),
    ]
    return [
        (run_id, rng.choice(EDGE_CASE_TIMESTAMPS), payload)
        for run_id, payload in enumerate(payloads)
    ]
