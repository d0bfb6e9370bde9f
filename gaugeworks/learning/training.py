"""Helpers for reproducible model training."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from gaugeworks.lineage import checkpoint

SEED = 7
_MIN_PARTITIONS = 4
_ROWS_PER_PARTITION = 200_000


def repartition_deterministically(df: DataFrame, key: str) -> tuple[DataFrame, int]:
    """Return ``df`` deterministically partitioned and sorted by ``key``, and its row count.

    Spark ML draws random numbers per partition and row, so a seed by itself does not give the same
    model on another cluster or after a reshuffle.
    """
    checkpointed = checkpoint(df)
    n_rows = checkpointed.count()
    n_partitions = max(_MIN_PARTITIONS, math.ceil(n_rows / _ROWS_PER_PARTITION))
    return (
        checkpoint(
            checkpointed.repartition(n_partitions, key).sortWithinPartitions(key)
        ),
        n_rows,
    )
