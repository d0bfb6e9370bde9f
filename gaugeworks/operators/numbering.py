"""Consecutive global row numbers without shuffling the table to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.lineage import checkpoint
from gaugeworks.operators.frames import create_local_df


def assign_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> tuple[DataFrame, int]:
    """Return ``df`` with 1-based row numbers in the given order, along with its row count.

    The rows are globally sorted and checkpointed, so the numbers are stable across reads. Only
    one summary row per partition is collected to the driver.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumns(
            {
                "_part": F.spark_partition_id(),
                output_col: F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = (
        sorted_df.groupBy("_part").agg(F.min(output_col), F.count("*")).collect()
    )
    offsets, n_rows = [], 0
    for partition_id, first_id, partition_size in sorted(partition_stats):
        offsets.append({"_part": partition_id, "_shift": n_rows + 1 - first_id})
        n_rows += partition_size
    offsets_df = create_local_df(df.sparkSession, offsets, "_part int, _shift long")
    joined_df = sorted_df.join(F.broadcast(offsets_df), "_part", "left")
    return (
        joined_df.select(
            *df.columns, (F.col(output_col) + F.col("_shift")).alias(output_col)
        ),
        n_rows,
    )
