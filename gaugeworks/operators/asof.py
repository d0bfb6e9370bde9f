"""As-of joins: match each row to the row of another table with the nearest timestamp."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions.times import MICROS_PER_SECOND, micros_between
from gaugeworks.lineage import checkpoint
from gaugeworks.operators.frames import union_all
from gaugeworks.operators.groups import SkewAwareGroups


def join_nearest(
    rows: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    time_col: str,
    id_col: str,
    seconds_before: int,
    seconds_after: int,
) -> DataFrame:
    """Add a ``partner`` struct holding the candidate nearest in time with the same join keys.

    The match may be up to ``seconds_before`` earlier or ``seconds_after`` later, inclusive, and is
    null if there is none. Ties are broken by the earlier timestamp, then the lower ``id_col``.

    Both tables are unioned into one timeline per key, and each row is compared only with the
    previous and next candidate. This avoids a many-to-many join, however dense the timeline.
    """
    payload_cols = [c for c in candidates.columns if c not in (*keys, time_col, id_col)]
    deduplicated = candidates.groupBy(*keys, time_col).agg(
        F.min(F.struct(time_col, id_col, *payload_cols)).alias("_offer")
    )
    # Candidates have a null ID after the union, so they sort before rows with the same timestamp.
    timeline = (
        SkewAwareGroups.of(
            checkpoint(union_all([rows, deduplicated])), keys, [time_col, id_col]
        )
        .with_max_before("_before", "_offer")
        .with_next_filled("_after", "_offer")
        .rows.filter(F.isnull("_offer"))
    )
    gap_before = micros_between(f"_before.{time_col}", time_col)
    gap_after = micros_between(time_col, f"_after.{time_col}")
    gap_before = F.when(gap_before <= seconds_before * MICROS_PER_SECOND, gap_before)
    gap_after = F.when(gap_after <= seconds_after * MICROS_PER_SECOND, gap_after)
    nearest = F.when(
        gap_before <= F.coalesce(gap_after, gap_before), F.col("_before")
    ).when(gap_after.isNotNull(), F.col("_after"))
    return timeline.select(*rows.columns, nearest.alias("partner"))
