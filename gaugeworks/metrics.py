"""Collect metrics such as counts and min/max values during a write, avoiding extra Spark jobs.

Metrics must be aggregates without ``DISTINCT``. They are observed just before the write, in its
final stage, where Spark counts each task once regardless of retries.
"""

from __future__ import annotations

from collections.abc import Callable
from types import SimpleNamespace
from typing import TypeVar

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from gaugeworks.lineage import materialize

Result = TypeVar("Result")
Metrics = SimpleNamespace


def write_with_metrics(
    rows: DataFrame, write: Callable[[DataFrame], Result], **metrics: Column
) -> tuple[Result, Metrics]:
    """Return ``write(rows)`` and the observed metrics. ``write`` must consume every row."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return write(rows.observe(observation, *metric_exprs)), Metrics(**observation.get)


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` in the shared directory and return the table and its row count."""
    table, metrics = write_with_metrics(rows, materialize, n_rows=F.count("*"))
    return table, metrics.n_rows


def compute_metrics(rows: DataFrame, **metrics: Column) -> Metrics:
    """Compute metrics using a no-op write. Unlike ``agg``, this needs no shuffle."""

    def write_noop(observed_df: DataFrame) -> None:
        observed_df.select().write.format("noop").mode("append").save()

    return write_with_metrics(rows, write_noop, **metrics)[1]
