"""Shared fixtures: a local Spark session, test datasets and warehouses."""

from __future__ import annotations

import os
import uuid

import pytest

from martworks import Warehouse, build_session
from martworks.operators import keys
from martworks.operators.grouping import ROWS_PER_TASK_CONF
from martworks.operators.skew import MIN_SLICE_ROWS_CONF
from martworks.session import changed_settings
from tests.odd_tables import generate_edge_case_rows, write_tables
from tests.small_shop import FEEDS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir}",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "4",
        # A time zone with daylight saving time exposes expressions that treat wall-clock times as instants.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(
        spark,
        str(tmp_path / "ware house"),
        prefix=f"t{uuid.uuid4().hex[:8]}_",
        buckets=4,
    )


@pytest.fixture
def tiny_slices(spark, monkeypatch):
    """Lower the hot key threshold to a few rows and disable broadcasts, which would hide a skewed shuffle."""
    monkeypatch.setattr(keys, "MAX_BROADCAST_BYTES", 0)
    settings = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with changed_settings(spark, {MIN_SLICE_ROWS_CONF: "4", **settings}):
        yield


@pytest.fixture
def task_rows(spark, monkeypatch):
    """Lower the rows-per-task target, disable broadcasts, and yield the target."""
    monkeypatch.setattr(keys, "MAX_BROADCAST_BYTES", 0)
    with changed_settings(
        spark, {ROWS_PER_TASK_CONF: "20", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield 20


@pytest.fixture(params=["broadcast", "shuffled"])
def either_match(request, monkeypatch):
    """Run a test with each strategy for joining batch keys to a table: broadcast and shuffle."""
    if request.param == "shuffled":
        monkeypatch.setattr(keys, "MAX_BROADCAST_BYTES", 0)


@pytest.fixture
def csv_folder(tmp_path):
    feeds_dir = tmp_path / "feeds"
    feeds_dir.mkdir()
    for feed, text in FEEDS.items():
        (feeds_dir / f"{feed}.csv").write_text(text)
    return str(feeds_dir)


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return lambda scale_factor: os.path.join(
        os.environ["TEST_DATA_DIR"], f"sf{scale_factor}"
    )


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})
