"""Write a JSON log of each run under the warehouse root, in the format that the run reports read."""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from martworks.sources.run_logs import write_log_file
from martworks.warehouse import Warehouse
from martworks.warehouse.run_log import Result


def get_log_dir(warehouse: Warehouse) -> str:
    return f"{warehouse.root}/run_logs"


@contextmanager
def archived_run(warehouse: Warehouse, command: str) -> Iterator[None]:
    """Archive the steps run inside the block, even if it raises. No log is written if there are no steps.

    Each run writes to its own directory, so runs on different tables can execute concurrently.
    """
    results = warehouse.run_log.results
    started_at = datetime.now(timezone.utc)
    timer_start = time.perf_counter()
    results.clear()
    try:
        yield
    finally:
        if results:
            log = {
                "metadata": {
                    "command": command,
                    "target": warehouse.target,
                    "started_at": started_at.isoformat(),
                },
                "elapsed_time": time.perf_counter() - timer_start,
                "results": [_entry(result) for result in results],
            }
            run_dir = f"{get_log_dir(warehouse)}/{started_at:%Y-%m-%d/%H%M%S}-{uuid.uuid4().hex[:8]}"
            write_log_file(warehouse.spark, log, run_dir)


def _entry(result: Result) -> dict:
    entry = dict(vars(result))
    count_rows = entry.pop("count_rows")
    return entry | {
        "adapter_response": {"rows_affected": count_rows() if count_rows else None}
    }
