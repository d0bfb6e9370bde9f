"""Exact medians and order statistics for groups of any size.

Spark's exact ``median`` keeps all of a group's values in one task's memory, so it is used only
for groups measured to be small. Larger groups are reduced to a histogram, whose cumulative
counts locate the value at any rank.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeworks.lineage import checkpoint, materialize
from gaugeworks.operators.groups import SkewAwareGroups
from gaugeworks.operators.joins import attach

# Maps a group's value count to a 1-based rank in ascending order.
RankFunction = Callable[[Column], Column]

_MEDIAN_RANKS: Mapping[str, RankFunction] = {
    "low": lambda n: F.shiftright(n + 1, 1),
    "high": lambda n: F.shiftright(n, 1) + 1,
}


def percentile_rank(percent: int) -> RankFunction:
    """Return the nearest-rank function for a percentile, using exact integer arithmetic."""
    return lambda n: F.call_function("div", n * percent + 99, F.lit(100))


def histogram(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the row count (``weight``) per group and distinct ``value``, including null."""
    grouped = df.groupBy(*keys, F.col(column).alias("value"))
    return checkpoint(grouped.agg(F.count("*").alias("weight")))


def order_statistics(
    histogram_df: DataFrame, keys: Sequence[str], ranks: Mapping[str, RankFunction]
) -> DataFrame:
    """Return each group's values at the given ranks from a histogram, ignoring nulls."""
    cumulative_df = (
        SkewAwareGroups.of(histogram_df.filter(F.isnotnull("value")), keys, ["value"])
        .with_sum_before("below", "weight")
        .with_aggregates(total=F.sum("weight"))
        .rows
    )
    first_rank = F.col("below") + 1
    last_rank = F.col("below") + F.col("weight")
    return cumulative_df.groupBy(*keys).agg(
        *[
            F.max(
                F.when(
                    rank_fn(F.col("total")).between(first_rank, last_rank),
                    F.col("value"),
                )
            ).alias(name)
            for name, rank_fn in ranks.items()
        ]
    )


def compute_middle_values(
    df: DataFrame, keys: Sequence[str], value: Column
) -> DataFrame:
    """Return each group's middle values ``low`` and ``high``, which are equal for an odd count.

    Approximate percentiles bound the median with a margin of fifty times their guaranteed error.
    Clamping to those bounds preserves the middle values and leaves only about 1% of the values
    to shuffle.
    """
    values_df = df.select(*keys, value.alias("value")).filter(F.isnotnull("value"))
    approx_bounds = F.percentile_approx("value", [0.495, 0.505], accuracy=10_000)
    bounds_df = materialize(
        values_df.groupBy(*keys).agg(approx_bounds.alias("bracket"))
    )
    clamped_value = F.expr("least(greatest(value, bracket[0]), bracket[1])")
    clamped_df = attach(values_df, bounds_df, keys).withColumn("value", clamped_value)
    return order_statistics(histogram(clamped_df, keys, "value"), keys, _MEDIAN_RANKS)


def compute_exact_medians(
    df: DataFrame, keys: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Compute each group's exact median without a full sort. All-null groups are omitted."""
    middle_values_df = compute_middle_values(df, keys, value)
    return middle_values_df.select(
        *keys, (F.col("low") / 2 + F.col("high") / 2).alias(output_col)
    )


def compute_median_and_mad(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return per-group ``n_rows``, ``median_value`` and ``mad``; see :func:`with_median_and_mad`."""
    medians_df = materialize(
        compute_exact_medians(df, keys, F.col(value_col), "median_value")
    )
    mads_df = compute_exact_medians(
        attach(df, medians_df, keys), keys, _absolute_deviation(value_col), "mad"
    )
    group_sizes_df = df.groupBy(*keys).agg(F.count("*").alias("n_rows"))
    return materialize(attach(attach(group_sizes_df, medians_df, keys), mads_df, keys))


def with_median_and_mad(groups: SkewAwareGroups, value_col: str) -> SkewAwareGroups:
    """Add the group's ``n_rows``, exact ``median_value`` and median absolute deviation ``mad``.

    Null values are counted in ``n_rows`` but excluded from both medians.
    """
    group_window = Window.partitionBy(*groups.keys)

    def transform_ordinary(df: DataFrame) -> DataFrame:
        with_median_df = df.withColumns(
            {
                "n_rows": F.count("*").over(group_window),
                "median_value": F.median(value_col).over(group_window),
            }
        )
        return with_median_df.withColumn(
            "mad", F.median(_absolute_deviation(value_col)).over(group_window)
        )

    def transform_hot(df: DataFrame) -> DataFrame:
        values_df = materialize(groups.hot_input.select(*groups.keys, value_col))
        return groups.hot_keys.attach(
            df, compute_median_and_mad(values_df, groups.keys, value_col)
        )

    return groups.extend(transform_ordinary, transform_hot)


def with_lower_median(
    groups: SkewAwareGroups, output_col: str, value: Column
) -> SkewAwareGroups:
    """Add the group's lower median. ``value`` may reference columns added by earlier steps."""
    group_window = Window.partitionBy(*groups.keys)

    def transform_ordinary(df: DataFrame) -> DataFrame:
        lower_median = F.expr(
            f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {output_col})"
        )
        return df.withColumn(output_col, value).withColumn(
            output_col, lower_median.over(group_window)
        )

    def transform_hot(df: DataFrame) -> DataFrame:
        df = checkpoint(df)
        middle_values_df = compute_middle_values(df, groups.keys, value.cast("double"))
        return groups.hot_keys.attach(
            df, middle_values_df.select(*groups.keys, F.col("low").alias(output_col))
        )

    return groups.extend(transform_ordinary, transform_hot)


def _absolute_deviation(value_col: str) -> Column:
    return F.abs(F.col(value_col) - F.col("median_value"))
