"""Job run reports and metrics collection."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation

log = logging.getLogger("waitlens")


@dataclass(frozen=True)
class Report:
    """A job's metrics (`figures`) and lazily built, potentially large tables (`details`), such as skipped files."""

    job: str
    figures: dict[str, Any]
    details: dict[str, Callable[[], DataFrame]] = field(default_factory=dict)

    def detail(self, name: str) -> DataFrame:
        """Build and return the named detail table."""
        return self.details[name]()

    def summary(self) -> str:
        """Return the job name and metrics as a single line of JSON."""
        return json.dumps(
            {"job": self.job, **self.figures}, default=str, ensure_ascii=False
        )

    def save_details(self, output_dir: str) -> None:
        """Write each detail table as JSON Lines to a new subdirectory of `output_dir`."""
        for name in self.details:
            self.detail(name).write.json(f"{output_dir}/{name}", ignoreNullFields=False)


def report(
    job: str, metrics: dict[str, Any], **details: Callable[[], DataFrame]
) -> Report:
    """Create a report and log its metrics."""
    job_report = Report(job, metrics, details)
    log.info(job_report.summary())
    return job_report


class ObservedMetrics:
    """Collects aggregate metrics during another action on `rows`, avoiding an extra pass over the data."""

    def __init__(self, rows: DataFrame, **metrics: Column):
        self._unobserved = rows
        self._metrics = [metric.alias(name) for name, metric in metrics.items()]
        self._observation = Observation()
        self.rows = rows.observe(self._observation, *self._metrics)

    def result(self) -> dict[str, Any]:
        """Return the metrics by name. Call this only after an action has consumed `rows`."""
        try:
            return self._observation.get
        except Py4JJavaError:
            # Spark prunes a plan branch that feeds an empty join or shuffle, so its metrics must be recomputed.
            return self._unobserved.agg(*self._metrics).first().asDict()
