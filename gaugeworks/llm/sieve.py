"""Semi and anti joins against a key table that avoid shuffling wide rows.

A small key table is broadcast directly. A larger one is broadcast as a size-bounded Bloom filter
along with its false positives, which keeps the result exact. Finding the false positives takes a
second scan and a key-only shuffle. Full rows are shuffled, once, only if the Bloom filter is too
saturated. All three strategies return the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.lineage import materialize
from gaugeworks.operators.bloom import CROWDED_KEYS_PER_BLOCK, BloomFilter
from gaugeworks.operators.joins import MAX_BROADCAST_ROWS, attach


def filter_by_keys(
    df: DataFrame,
    keys: Sequence[Column | str],
    keys_df: DataFrame,
    *,
    keep_listed: bool,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Keep the rows whose ``keys`` are in ``keys_df`` if ``keep_listed``; otherwise drop them.

    ``keys_df`` must have a column named after each key and may contain duplicates. Matching is
    null-safe and preserves duplicate rows. No broadcast table exceeds ``max_broadcast_rows`` rows.
    """
    keyed_df = df.select(*keys, F.struct("*").alias("row"))
    key_names = keyed_df.columns[:-1]
    join_type = "left_semi" if keep_listed else "left_anti"
    keys_df = keys_df.select(*key_names)
    n_keys = keys_df.count()
    if n_keys <= max_broadcast_rows:
        return attach(keyed_df, F.broadcast(keys_df), key_names, join_type).select(
            "row.*"
        )
    if n_keys <= max_broadcast_rows * CROWDED_KEYS_PER_BLOCK:
        # Align key types, since equal numbers of different types hash differently.
        cast_keys = [
            F.col(name).try_cast(keyed_df.schema[name].dataType) for name in key_names
        ]
        bloom = BloomFilter.of(keys_df, cast_keys, max_broadcast_rows)
        flagged_df = bloom.mark(keyed_df, key_names, "is_suspect")
        candidate_keys = flagged_df.filter("is_suspect").select(*key_names).distinct()
        false_positives = materialize(
            attach(candidate_keys, keys_df, key_names, "left_anti")
        )
        if false_positives.count() <= max_broadcast_rows:
            false_positive_flags = F.broadcast(
                false_positives.withColumn("is_cleared", F.lit(True))
            )
            is_match = F.col("is_suspect") & F.isnull("is_cleared")
            return (
                attach(flagged_df, false_positive_flags, key_names)
                .filter(is_match == keep_listed)
                .select("row.*")
            )
    return attach(keyed_df, keys_df, key_names, join_type).select("row.*")
