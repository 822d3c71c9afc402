"""The result type returned by jobs."""

import logging
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

logger = logging.getLogger("tillcast")


@dataclass(frozen=True)
class JobResult:
    """A job's main table, read from storage, and summary metrics for the run."""

    table: DataFrame
    report: dict[str, Any]


def finish(job_name: str, table: DataFrame, **report: Any) -> JobResult:
    """Log a job's metrics and return them with its table."""
    logger.info("%s: %s", job_name, report)
    return JobResult(table, report)
