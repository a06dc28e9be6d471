"""The in-memory log of a run, with one result for each feed loaded, model built and check run."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

log = logging.getLogger(__name__)


@dataclass
class Result:
    """The outcome of one step. ``count_rows`` may trigger a scan, so it is called only if the log is archived."""

    unique_id: str
    status: str
    execution_time: float | None = None
    message: str | None = None
    failures: int | None = None
    count_rows: Callable[[], int] | None = None


@dataclass
class RunLog:
    """The results of one run, each identified by ``<resource_type>.<site>.<name>``."""

    site: str
    results: list[Result] = field(default_factory=list)

    def add(
        self, resource_type: str, name: str, status: str, failures: int | None = None
    ) -> Result:
        result = Result(
            f"{resource_type}.{self.site}.{name}", status, failures=failures
        )
        self.results.append(result)
        return result

    @contextmanager
    def step(self, resource_type: str, name: str) -> Iterator[Result]:
        """Time the block and record ``success``, or ``error`` with the exception message if it raises."""
        result = self.add(resource_type, name, "error")
        start_time = time.perf_counter()
        try:
            yield result
            result.status = "success"
        except Exception as error:
            result.message = str(error)
            raise
        finally:
            result.execution_time = time.perf_counter() - start_time
            log.info(
                "%s: %s after %.1f s",
                result.unique_id,
                result.status,
                result.execution_time,
            )
