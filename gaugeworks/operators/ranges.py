"""Range filters for predicate pushdown on large tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.operators.groups import SkewAwareGroups

# Parquet tests every range against every row group, so above this limit the closest are merged.
MAX_RANGES = 16
_N_BINS = 4096

Range = tuple[int, int]


def in_ranges(
    column: str, ranges: Sequence[Range], to_literal: Callable = F.lit
) -> Column:
    """Build a predicate covering at least the given sorted, disjoint, inclusive ranges."""
    indices_by_gap = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )
    split_indices = sorted({0, *indices_by_gap[: MAX_RANGES - 1], len(ranges)})
    merged_ranges = [
        (ranges[start][0], ranges[stop - 1][1])
        for start, stop in pairwise(split_indices)
    ]
    return reduce(
        or_,
        [F.col(column).between(*map(to_literal, bounds)) for bounds in merged_ranges],
        F.lit(False),
    )


def compute_covering_ranges(df: DataFrame, column: str) -> list[Range]:
    """Return at most a few thousand sorted ranges covering all values of an integer column."""
    min_max_exprs = F.min(column), F.max(column)
    min_value, max_value = df.agg(*min_max_exprs).first()
    if min_value is None:
        return []
    bin_id = F.shiftright(column, ((max_value - min_value) // _N_BINS).bit_length())
    return sorted(
        row[1:]
        for row in df.dropna(subset=column)
        .groupBy(bin_id)
        .agg(*min_max_exprs)
        .collect()
    )


def split_ranges_by_weight(
    df: DataFrame, order_col: str, weight_col: str, target_weight: int
) -> list[Range]:
    """Split the unique ``order_col`` into ranges exceeding ``target_weight`` by at most one row."""
    min_max_exprs = F.min(order_col), F.max(order_col)
    min_value, max_value, total_weight = df.agg(
        *min_max_exprs, F.zeroifnull(F.sum(weight_col))
    ).first()
    if total_weight <= target_weight:
        return [] if min_value is None else [(min_value, max_value)]
    global_group = SkewAwareGroups.of(
        df.select(order_col, weight_col, F.lit(0).alias("_queue")),
        ["_queue"],
        [order_col],
    )
    cumulative_df = global_group.with_sum_before("_before", weight_col).rows
    ranges_df = cumulative_df.groupBy(F.expr(f"_before div {target_weight}")).agg(
        *min_max_exprs
    )
    return sorted(row[1:] for row in ranges_df.collect())
