"""Collect metrics that operators observe during execution, for the caller writing the result."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation

from widelogit.storage.written import observed_row

_observations: ContextVar[list[Observation] | None] = ContextVar(
    "observations", default=None
)


def observe_metrics(df: DataFrame, **aggregates: Column) -> DataFrame:
    """Attach the aggregates as observed metrics if ``reporting`` is active. Rows are unchanged."""
    if (observations := _observations.get()) is None:
        return df
    observations.append(Observation())
    metric_columns = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return df.observe(observations[-1], *metric_columns)


@contextmanager
def reporting() -> Iterator[dict[str, Any]]:
    """Yield a dict that is populated on exit with metrics from DataFrames executed in the block."""
    report, observations = {}, []
    reset_token = _observations.set(observations)
    try:
        yield report
    finally:
        _observations.reset(reset_token)
    for row in filter(None, map(observed_row, observations)):
        report.update(row.asDict())
