"""Skew-aware window operations over groups of any size.

A standard window processes a whole group in one task, which stalls a job when one sensor or batch
holds much of the data. ``SkewAwareGroups`` estimates group sizes first. Ordinary groups use
standard windows and share a single shuffle. Hot groups are range-partitioned into sorted slices,
processed in parallel, then adjusted using one summary row per slice. Both paths give the same
exact result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import compress

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from gaugeworks.lineage import checkpoint, materialize
from gaugeworks.metrics import compute_metrics
from gaugeworks.operators.frames import with_columns_evaluated_once
from gaugeworks.operators.joins import attach, broadcast_if_small

MAX_GROUP_ROWS_SETTING = "spark.gaugeworks.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 250_000
TASK_ROWS_SETTING = "spark.gaugeworks.taskRows"
DEFAULT_TASK_ROWS = 750_000

SLICE_COLUMN = "_slice"
_ROW_ID = "_row_id"
_MAX_SLICES = 100_000
# Above this partition count, Spark sorts each map task's shuffle output. Running tasks up to
# twice the target size is cheaper than that sort.
_MAX_UNSORTED_PARTITIONS = 200
# Expected number of sampled rows for a group at the size limit. This is enough to reliably
# distinguish it from a group twice as large. The estimate only selects a group's execution
# strategy; every row is processed either way.
_EXPECTED_SAMPLES_AT_LIMIT = 400

Transform = Callable[[DataFrame], DataFrame]


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task may process."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


def get_target_task_rows(spark: SparkSession) -> int:
    """Return the target number of rows per task, across all of its groups."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def get_partition_count_override(spark: SparkSession, n_rows: int) -> int | None:
    """Return the shuffle partition count for ``n_rows``, or None if Spark will already use enough.

    Adaptive query execution (AQE) never splits the partitions of a window or aggregate. Without an
    explicit count, it coalesces them by compressed size, which is far below their size in memory.
    """
    n_partitions = math.ceil(n_rows / get_target_task_rows(spark))
    n_partitions = min(
        n_partitions,
        max(_MAX_UNSORTED_PARTITIONS, math.ceil(n_partitions / 2)),
        _MAX_SLICES,
    )
    return n_partitions if n_partitions > _min_coalesced_partitions(spark) else None


def _min_coalesced_partitions(spark: SparkSession) -> int:
    """Return the fewest partitions AQE may coalesce a large shuffle to (default: one per core)."""
    parallelism_first = (
        spark.conf.get("spark.sql.adaptive.coalescePartitions.parallelismFirst")
        == "true"
    )
    min_partitions = spark.sparkContext.defaultParallelism if parallelism_first else 1
    return min(min_partitions, int(spark.conf.get("spark.sql.shuffle.partitions")))


@dataclass(frozen=True)
class HotKeys:
    """The keys of the groups that are too large for one task.

    ``n_rows`` is the estimated row count of the hot groups, and ``n_all_rows`` that of all groups,
    if sampled. ``constant_keys`` are the key columns with only one value in the sample.
    """

    keys: tuple[str, ...]
    table: DataFrame
    n_groups: int
    n_rows: int
    n_all_rows: int = 0
    constant_keys: tuple[str, ...] = ()

    @classmethod
    def find(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        add_keys: Transform | None = None,
        at_most: float = math.inf,
    ) -> HotKeys:
        """Detect hot keys by sampling ``df``, reading only the key columns.

        If the keys come from an expensive step such as a join, pass it as ``add_keys``. ``at_most``
        is a known upper bound on group size; if it is within the limit, no data is read.
        """
        max_group_rows = get_max_group_rows(df.sparkSession)
        if at_most <= max_group_rows:
            return cls(
                tuple(keys), (add_keys(df) if add_keys else df)[keys].limit(0), 0, 0
            )
        fraction = min(1.0, _EXPECTED_SAMPLES_AT_LIMIT / max_group_rows)
        if add_keys:
            sample_df = add_keys(df.sample(fraction, seed=0))
        else:
            sample_df = df.select(*keys).sample(fraction, seed=0)
        group_sizes_df = sample_df.groupBy(*keys).count()
        is_hot = F.col("count") > max_group_rows * fraction
        metrics = compute_metrics(
            group_sizes_df,
            n_hot=F.count_if(is_hot),
            n_sampled=F.zeroifnull(F.sum("count")),
            is_constant=F.array(*[F.min(key).eqNullSafe(F.max(key)) for key in keys]),
        )
        hot_df = group_sizes_df.filter(is_hot)
        n_all_rows = int(metrics.n_sampled / fraction)
        constant_keys = tuple(compress(keys, metrics.is_constant))
        if not metrics.n_hot or (hot_df := checkpoint(hot_df)).isEmpty():
            return cls(
                tuple(keys),
                hot_df.drop("count").limit(0),
                0,
                0,
                n_all_rows,
                constant_keys,
            )
        n_groups, n_sampled = hot_df.agg(F.count("*"), F.sum("count")).first()
        hot_keys_df = broadcast_if_small(hot_df.drop("count"), n_groups)
        return cls(
            tuple(keys),
            hot_keys_df,
            n_groups,
            int(n_sampled / fraction),
            n_all_rows,
            constant_keys,
        )

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition by the group keys, scaling the partition count with the row count."""
        n_partitions = get_partition_count_override(df.sparkSession, self.n_all_rows)
        if not n_partitions:
            return df.repartition(*self.keys)
        # Hide literal keys from the optimizer, which would otherwise group by the remaining keys
        # and add another shuffle.
        for key in self.constant_keys:
            df = (
                with_columns_evaluated_once(df, _key=F.col(key))
                .withColumn(key, F.col("_key"))
                .drop("_key")
            )
        return df.repartition(n_partitions, *self.keys)

    def gather_if_many(self, df: DataFrame) -> DataFrame:
        """Repartition large inputs only; small ones rely on the next step's own shuffle by key."""
        partition_override = get_partition_count_override(
            df.sparkSession, self.n_all_rows
        )
        return self.gather(df) if partition_override else df

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split ``df`` into ordinary and hot rows; the latter is None if there are no hot keys."""
        if not self.n_groups:
            return df, None
        return (
            attach(df, self.table, self.keys, "left_anti"),
            attach(df, self.table, self.keys, "left_semi"),
        )

    def attach(self, df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Left-join a lookup with at most one row per hot group, broadcasting it if small."""
        return attach(df, broadcast_if_small(lookup_df, self.n_groups), self.keys)


def aggregate_in_one_shuffle(
    df: DataFrame, hot_keys: HotKeys, aggregations: Transform
) -> DataFrame:
    """Apply a chain of aggregations whose grouping keys all include ``hot_keys.keys``.

    Spark would shuffle for each aggregation, although the first ones barely reduce the data.
    Ordinary groups are repartitioned once instead. Hot groups rely on Spark's partial aggregation.
    """
    ordinary_df, hot_df = hot_keys.split(df)
    aggregated_df = aggregations(hot_keys.gather(ordinary_df))
    return (
        aggregated_df
        if hot_df is None
        else aggregated_df.unionByName(aggregations(hot_df))
    )


@dataclass(frozen=True)
class SkewAwareGroups:
    """Rows grouped by ``keys``. Each ``with_`` method adds columns; ``rows`` is the result.

    ``hot`` holds the rows of hot groups with the columns added so far, and ``hot_input`` the same
    rows without them. Summaries are built from ``hot_input``, so a step can reference only input
    columns, not those added by an earlier step.
    """

    hot_keys: HotKeys
    order: tuple[Column | str, ...]
    ordinary: DataFrame
    hot: DataFrame | None
    hot_input: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str] | HotKeys,
        order_by: Sequence[Column | str] = (),
    ) -> SkewAwareGroups:
        """Group ``df``, including null keys. ``order_by`` must have no ties within a group.

        ``df`` is read more than once, so checkpoint it if it is expensive to compute, or pass hot
        keys detected on a cheaper table with the same keys.
        """
        hot_keys = keys if isinstance(keys, HotKeys) else HotKeys.find(df, keys)
        ordinary_df, hot_df = hot_keys.split(df)
        ordinary_df = hot_keys.gather_if_many(ordinary_df)
        if hot_df is not None and order_by:
            hot_df = _range_partition_into_slices(
                hot_df, [*hot_keys.keys, *order_by], hot_keys.n_rows
            )
        return cls(hot_keys, tuple(order_by), ordinary_df, hot_df, hot_df)

    @property
    def keys(self) -> tuple[str, ...]:
        """The grouping key columns."""
        return self.hot_keys.keys

    @property
    def rows(self) -> DataFrame:
        """All rows with the columns added so far."""
        if self.hot is None:
            return self.ordinary
        return self.ordinary.unionByName(self.hot.drop(SLICE_COLUMN, _ROW_ID))

    @property
    def in_group(self) -> WindowSpec:
        """Ordered window over the rows of an ordinary group."""
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    @property
    def in_slice(self) -> WindowSpec:
        """Ordered window over the rows in one slice of a hot group."""
        return Window.partitionBy(*self.keys, SLICE_COLUMN).orderBy(_ROW_ID)

    @property
    def across_slices(self) -> WindowSpec:
        """Ordered window over the slice summaries of a hot group."""
        return Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN)

    def extend(
        self, ordinary_transform: Transform, hot_transform: Transform
    ) -> SkewAwareGroups:
        """Add the same columns to ordinary and hot groups, using a separate transform for each."""
        hot_df = None if self.hot is None else hot_transform(self.hot)
        return replace(self, ordinary=ordinary_transform(self.ordinary), hot=hot_df)

    def attach_to_slices(
        self, df: DataFrame, summary_df: DataFrame, *columns: Column
    ) -> DataFrame:
        """Evaluate ``columns`` on the per-slice ``summary_df`` and join them to the hot rows."""
        slice_keys = [*self.keys, SLICE_COLUMN]
        return attach(
            df, materialize(summary_df.select(*slice_keys, *columns)), slice_keys
        )

    def with_aggregates(self, **aggregates: Column) -> SkewAwareGroups:
        """Add aggregates over the whole group."""
        window = Window.partitionBy(*self.keys)

        def transform_hot(df: DataFrame) -> DataFrame:
            agg_exprs = [
                aggregate.alias(name) for name, aggregate in aggregates.items()
            ]
            return self.hot_keys.attach(
                df, self.hot_input.groupBy(*self.keys).agg(*agg_exprs)
            )

        window_exprs = {
            name: aggregate.over(window) for name, aggregate in aggregates.items()
        }
        return self.extend(lambda df: df.withColumns(window_exprs), transform_hot)

    def with_aggregates_of(
        self, other_df: DataFrame, **aggregates: Column
    ) -> SkewAwareGroups:
        """Add aggregates from another large table, joined on the non-null group keys."""

        def aggregate_by_key(df: DataFrame) -> DataFrame:
            agg_exprs = [
                aggregate.alias(name) for name, aggregate in aggregates.items()
            ]
            return df.dropna(subset=self.keys).groupBy(*self.keys).agg(*agg_exprs)

        aggregated_df = self.hot_keys.gather_if_many(aggregate_by_key(other_df))
        # A sort-merge join reuses the windows' shuffle and sort. The hint also keeps Spark from
        # broadcasting a table that only looks small because it compresses well.
        return self.extend(
            lambda df: df.join(aggregated_df.hint("merge"), list(self.keys), "left"),
            lambda df: self.hot_keys.attach(
                df, aggregate_by_key(self.hot_keys.split(other_df)[1])
            ),
        )

    def with_repeats(
        self, output_col: str, column: str, sequence_col: str
    ) -> SkewAwareGroups:
        """Flag rows whose ``column`` duplicates a row in the group with lower ``sequence_col``."""
        dedup_keys = [*self.keys, column]

        def flag_duplicates(df: DataFrame) -> DataFrame:
            is_duplicate = F.coalesce(
                F.col(sequence_col) > F.col("_first"), F.lit(False)
            )
            return df.withColumn(output_col, is_duplicate).drop("_first")

        def transform_hot(df: DataFrame) -> DataFrame:
            # Most values are unique. Dropping them often makes the table small enough to broadcast.
            min_sequence = F.when(F.count("*") > 1, F.min(sequence_col)).alias("_first")
            duplicates_df = (
                self.hot_input.groupBy(*dedup_keys)
                .agg(min_sequence)
                .dropna(subset="_first")
            )
            return flag_duplicates(attach(df, materialize(duplicates_df), dedup_keys))

        min_sequence = F.min(sequence_col).over(Window.partitionBy(*dedup_keys))
        return self.extend(
            lambda df: flag_duplicates(df.withColumn("_first", min_sequence)),
            transform_hot,
        )

    def with_position(self, output_col: str) -> SkewAwareGroups:
        """Add a 1-based row number within each group."""

        def transform_hot(df: DataFrame) -> DataFrame:
            summary_df = self._slices().agg(
                F.max(_ROW_ID).alias("last"), F.count("*").alias("size")
            )
            offset = F.sum("size").over(self.across_slices) - F.col("last")
            joined_df = self.attach_to_slices(df, summary_df, offset.alias(output_col))
            return joined_df.withColumn(output_col, F.col(output_col) + F.col(_ROW_ID))

        row_number = F.row_number().over(self.in_group).cast("long")
        return self.extend(
            lambda df: df.withColumn(output_col, row_number), transform_hot
        )

    def with_sum_before(self, output_col: str, column: str) -> SkewAwareGroups:
        """Add the running sum of ``column`` over the group's preceding rows, or 0 if none."""

        def null_safe_sum(*partials: Column) -> Column:
            return sum(F.zeroifnull(partial) for partial in partials)

        return self._with_running(output_col, column, F.sum, null_safe_sum)

    def with_max_before(self, output_col: str, column: str) -> SkewAwareGroups:
        """Add the running max of ``column`` over the group's preceding rows, or null if none."""

        def greatest(*partials: Column) -> Column:
            return F.greatest(*partials) if len(partials) > 1 else partials[0]

        return self._with_running(output_col, column, F.max, greatest)

    def with_next_filled(self, output_col: str, column: str) -> SkewAwareGroups:
        """Add the first non-null ``column`` among the group's following rows, or null if none."""

        def next_non_null(input_col: str, window: WindowSpec) -> Column:
            return F.expr(f"lead({input_col}) IGNORE NULLS").over(window)

        def transform_hot(df: DataFrame) -> DataFrame:
            non_null_row_id = F.when(F.isnotnull(column), F.col(_ROW_ID))
            summary_df = self._slices().agg(
                F.min_by(column, non_null_row_id).alias("_part")
            )
            later_slice_value = next_non_null("_part", self.across_slices).alias(
                "_beyond"
            )
            partial_df = df.withColumn(output_col, next_non_null(column, self.in_slice))
            joined_df = self.attach_to_slices(partial_df, summary_df, later_slice_value)
            return joined_df.withColumn(
                output_col, F.coalesce(output_col, "_beyond")
            ).drop("_beyond")

        return self.extend(
            lambda df: df.withColumn(output_col, next_non_null(column, self.in_group)),
            transform_hot,
        )

    def _slices(self) -> GroupedData:
        return self.hot_input.groupBy(*self.keys, SLICE_COLUMN)

    def _with_running(
        self,
        output_col: str,
        column: str,
        aggregate: Callable[[str], Column],
        combine: Callable[..., Column],
    ) -> SkewAwareGroups:
        def aggregate_preceding(input_col: str, window: WindowSpec) -> Column:
            return aggregate(input_col).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )

        def transform_hot(df: DataFrame) -> DataFrame:
            summary_df = self._slices().agg(aggregate(column).alias("_part"))
            prior_slices_agg = aggregate_preceding("_part", self.across_slices).alias(
                "_carried"
            )
            partial_df = df.withColumn(
                output_col, aggregate_preceding(column, self.in_slice)
            )
            joined_df = self.attach_to_slices(partial_df, summary_df, prior_slices_agg)
            return joined_df.withColumn(
                output_col, combine(F.col("_carried"), F.col(output_col))
            ).drop("_carried")

        return self.extend(
            lambda df: df.withColumn(
                output_col, combine(aggregate_preceding(column, self.in_group))
            ),
            transform_hot,
        )


def _range_partition_into_slices(
    df: DataFrame, order_by: Sequence[Column | str], n_rows: int
) -> DataFrame:
    """Range-partition and sort ``df``, then checkpoint it so later steps see the same slices."""
    spark = df.sparkSession
    n_slices = max(
        math.ceil(n_rows / get_max_group_rows(spark)),
        spark.sparkContext.defaultParallelism,
    )
    sorted_df = df.repartitionByRange(
        min(n_slices, _MAX_SLICES), *order_by
    ).sortWithinPartitions(*order_by)
    return checkpoint(
        sorted_df.withColumns(
            {
                SLICE_COLUMN: F.spark_partition_id(),
                _ROW_ID: F.monotonically_increasing_id(),
            }
        )
    )
