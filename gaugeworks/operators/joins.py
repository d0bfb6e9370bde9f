"""Lookup joins that handle skewed keys and large lookup tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.metrics import compute_metrics

MAX_BROADCAST_ROWS = 500_000


def broadcast_if_small(keys: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if its row count is within the threshold."""
    return F.broadcast(keys) if n_rows <= MAX_BROADCAST_ROWS else keys


def attach(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup table with at most one row per key, using null-safe equality.

    Use this when join keys may be skewed. Adaptive query execution splits a skewed partition only
    if the join does not share its partitioning with an upstream or downstream aggregate. A plain
    join on the same keys would share it, whereas null-safe keys give the join its own shuffles.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return rows.join(
        lookup_df.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())


def with_first_matching_rule(
    rows: DataFrame, rules_df: DataFrame, scope: str, text: Column, by_prefix: Column
) -> DataFrame:
    """Add the lowest ``rule`` in each row's scope whose ``pattern`` matches ``text``.

    ``rows`` must be distinct. Matching is by prefix where ``by_prefix`` is true, and exact
    otherwise. For prefix matching, each text is exploded into one prefix per pattern length, which
    allows an equi-join instead of testing every rule against every text. ``rule`` is null for
    unmatched rows.
    """
    pattern_lengths = compute_metrics(
        rules_df, found=F.collect_set(F.length("pattern"))
    ).found
    lengths_array = F.expr(
        f"CAST(array({', '.join(map(str, pattern_lengths))}) AS array<int>)"
    )
    prefixes = F.transform(
        F.filter(lengths_array, lambda n: n <= F.length(text)),
        lambda n: F.left(text, n),
    )
    candidate_patterns = F.explode_outer(
        F.when(by_prefix, prefixes).otherwise(F.array(text))
    )
    rules_by_pattern = rules_df.dropna(subset="pattern").groupBy(
        scope, F.col("pattern").alias("_pattern")
    )
    rules_by_pattern = rules_by_pattern.agg(F.min("rule").alias("rule"))
    matches_df = attach(
        rows.withColumn("_pattern", candidate_patterns),
        rules_by_pattern,
        [scope, "_pattern"],
    )
    return matches_df.groupBy(*rows.columns).agg(F.min("rule").alias("rule"))
