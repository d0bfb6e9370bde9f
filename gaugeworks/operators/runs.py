"""Run detection (gaps and islands): maximal sequences of consecutive rows with the same value."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gaugeworks.operators.groups import SLICE_COLUMN, SkewAwareGroups


def with_runs(
    groups: SkewAwareGroups, value_col: str, sequence_col: str
) -> SkewAwareGroups:
    """Add the 1-based ``run_position`` and ``run_start``, the run's first ``sequence_col`` value.

    ``sequence_col`` must increase in the groups' sort order. Nulls never compare equal, so a null
    value ends the previous run and forms a run of length one.
    """
    return groups.extend(
        lambda df: _with_runs_in_window(df, groups.in_group, value_col, sequence_col),
        lambda df: _with_runs_across_slices(df, groups, value_col, sequence_col),
    )


def _with_runs_in_window(
    df: DataFrame, window: WindowSpec, value_col: str, sequence_col: str
) -> DataFrame:
    continues_run = F.coalesce(
        F.lag(value_col).over(window) == F.col(value_col), F.lit(False)
    )
    flagged_df = df.withColumns(
        {"_row": F.row_number().over(window), "_opens": ~continues_run}
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run_start_row = F.max(F.when(F.col("_opens"), F.col("_row"))).over(running_window)
    return flagged_df.withColumns(
        {
            "run_position": (F.col("_row") - run_start_row + 1).cast("long"),
            "run_start": F.max(F.when(F.col("_opens"), F.col(sequence_col))).over(
                running_window
            ),
        }
    ).drop("_row", "_opens")


def _with_runs_across_slices(
    df: DataFrame, groups: SkewAwareGroups, value_col: str, sequence_col: str
) -> DataFrame:
    """Detect runs within each slice, then merge those that span slice boundaries."""
    summary_df = (
        _with_runs_in_window(groups.hot_input, groups.in_slice, value_col, sequence_col)
        .groupBy(*groups.keys, SLICE_COLUMN)
        .agg(
            F.count("*").alias("size"),
            F.min(sequence_col).alias("_head_start"),
            F.min_by(value_col, sequence_col).alias("head_value"),
            F.max_by(value_col, sequence_col).alias("tail_value"),
            F.max_by("run_position", sequence_col).alias("tail_size"),
            F.max("run_start").alias("tail_start"),
        )
    )
    summary_window = groups.across_slices
    continues_previous_slice = F.lag("tail_value").over(summary_window) == F.col(
        "head_value"
    )
    boundaries_df = summary_df.withColumns(
        {
            "joined": F.coalesce(continues_previous_slice, F.lit(False)),
            "end": F.sum("size").over(summary_window),
        }
    )
    # A run that continues into a slice is the latest run that started in any preceding slice.
    tail_starts_in_slice = ~F.col("joined") | (F.col("tail_size") < F.col("size"))
    tail_run = F.struct(
        (F.col("end") - F.col("tail_size")).alias("offset"), "tail_start"
    )
    preceding_window = summary_window.rowsBetween(Window.unboundedPreceding, -1)
    incoming_run = F.when(
        F.col("joined"),
        F.max(F.when(tail_starts_in_slice, tail_run)).over(preceding_window),
    )
    joined_df = groups.attach_to_slices(
        _with_runs_in_window(df, groups.in_slice, value_col, sequence_col),
        boundaries_df.withColumn("reaching", incoming_run),
        F.when(F.col("joined"), F.col("_head_start")).alias("_head_start"),
        (F.col("end") - F.col("size") - F.col("reaching.offset")).alias(
            "_earlier_rows"
        ),
        F.col("reaching.tail_start").alias("_true_start"),
    )
    is_continued_run = F.col("run_start") == F.col("_head_start")
    return joined_df.withColumns(
        {
            "run_position": F.col("run_position")
            + F.when(is_continued_run, F.col("_earlier_rows")).otherwise(0),
            "run_start": F.when(is_continued_run, F.col("_true_start")).otherwise(
                F.col("run_start")
            ),
        }
    ).drop("_head_start", "_earlier_rows", "_true_start")
