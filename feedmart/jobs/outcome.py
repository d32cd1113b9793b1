"""Job results and metrics."""

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if

log = logging.getLogger("feedmart")


@dataclass(frozen=True)
class Outcome:
    """A job's metrics and the rows it wrote. The rows are read lazily from storage."""

    job: str
    counts: Mapping[str, float | None]
    rows: DataFrame | None = None


def count_by_value(column: str, values: Iterable[str]) -> list[Column]:
    """Return a row count expression for each value. Observing these during a write avoids an extra scan."""
    return [count_if(col(column) == value).alias(value) for value in values]


def finish_job(
    job: str, rows: DataFrame | None = None, **counts: float | None
) -> Outcome:
    """Log a job's metrics and return them in a `Outcome`."""
    log.info(
        "%s: %s", job, ", ".join(f"{name}={value}" for name, value in counts.items())
    )
    return Outcome(job, counts, rows)
