"""A DataFrame-backed Bloom filter to drop rows before a shuffle when keys are too many to list.

This is a split-block filter (Putze et al., 2007): each key hashes to a row of eight longs and sets
one bit in each. It is built with one aggregation, probed with one broadcast join, and runs entirely
in the JVM.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.lineage import materialize
from gaugeworks.metrics import compute_metrics
from gaugeworks.operators.joins import MAX_BROADCAST_ROWS

# These load factors give false positive rates of 0.06% and 3%, respectively.
KEYS_PER_BLOCK, CROWDED_KEYS_PER_BLOCK = 32, 64

_LANES = [f"_lane_{lane}" for lane in range(8)]


@dataclass(frozen=True)
class BloomFilter:
    """Key membership filter with occasional false positives and no false negatives."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[Column | str], n_blocks: int
    ) -> BloomFilter:
        """Build a filter from the rows' keys. Exceeding capacity only adds false positives."""
        lanes = [
            F.bit_or(_lane_bit_mask(i)).alias(lane) for i, lane in enumerate(_LANES)
        ]
        blocks = _with_bloom_hashes(rows, keys, n_blocks).groupBy("_block").agg(*lanes)
        return cls(materialize(blocks), n_blocks)

    def mark(
        self, rows: DataFrame, keys: Sequence[Column | str], name: str
    ) -> DataFrame:
        """Flag possible matches in column ``name``. Key types must match those in the filter."""
        probed = _with_bloom_hashes(rows, keys, self.n_blocks).join(
            F.broadcast(self.blocks), "_block", "left"
        )
        hits = [
            F.zeroifnull(lane).bitwiseAND(_lane_bit_mask(i)) != 0
            for i, lane in enumerate(_LANES)
        ]
        return probed.withColumn(name, F.least(*hits)).drop("_block", "_draws", *_LANES)

    def screen(self, rows: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
        """Return the rows whose keys might be in the filter."""
        return self.mark(rows, keys, "_passes").filter("_passes").drop("_passes")


def bloom_prefilter(
    rows: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all rows with a null-safe key match in ``build_df``, plus a few false positives.

    ``rows`` is not shuffled. ``build_df`` is read twice and must yield the same keys both times.
    """
    n_build_rows = compute_metrics(build_df, n_rows=F.count("*")).n_rows
    if not n_build_rows:
        return rows.limit(0)
    # Cast to the probe side's types, since equal numbers of different types hash differently.
    cast_keys = [F.col(key).try_cast(rows.schema[key].dataType) for key in keys]
    return BloomFilter.of(build_df, cast_keys, get_block_count(n_build_rows)).screen(
        rows, keys
    )


def get_block_count(n_keys: int) -> int:
    """Return the number of blocks needed for ``n_keys`` keys, capped at the broadcast limit."""
    return min(math.ceil(n_keys / KEYS_PER_BLOCK), MAX_BROADCAST_ROWS)


def _with_bloom_hashes(
    rows: DataFrame, keys: Sequence[Column | str], n_blocks: int
) -> DataFrame:
    block_index = F.pmod(F.xxhash64(*keys), F.lit(n_blocks))
    return rows.withColumns(
        {"_block": block_index, "_draws": F.xxhash64(*keys, F.lit(1))}
    )


def _lane_bit_mask(lane: int) -> Column:
    return F.expr(f"shiftleft(1L, int(shiftright(_draws, {6 * lane}) & 63))")
