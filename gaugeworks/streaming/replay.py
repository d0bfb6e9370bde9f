"""Replay an archived table through a streaming job, for backfills and restart testing."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gaugeworks.lineage import checkpoint, new_checkpoint_path
from gaugeworks.operators.groups import SkewAwareGroups


def run_until_caught_up(writer: DataStreamWriter) -> None:
    """Start or resume a streaming job, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay(
    batches: Sequence[DataFrame], job: Callable[[DataFrame], DataStreamWriter]
) -> None:
    """Feed batches to a streaming job one at a time, restarting the job for each."""
    spark = batches[0].sparkSession
    source_path = new_checkpoint_path(spark, "inbox")
    for batch_df in batches:
        batch_df.write.mode("append").parquet(source_path)
        run_until_caught_up(
            job(spark.readStream.schema(batch_df.schema).parquet(source_path))
        )


def split_in_two(
    df: DataFrame, order_col: str, whole: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split a DataFrame by ``order_col`` into earlier and later parts of similar size.

    Rows with the same value in the column ``whole`` stay together; the later part is empty only if
    no such split point exists.
    """
    if whole is None:
        split_point = df.agg(F.percentile_approx(order_col, 0.5)).first()[0]
    else:
        split_point = _find_split_point(df, order_col, whole)
    if split_point is None:
        return df, df.limit(0)
    return df.filter(F.col(order_col) <= split_point), df.filter(
        F.col(order_col) > split_point
    )


def _find_split_point(df: DataFrame, order_col: str, whole: str) -> int | None:
    """Find the split point nearest the median where a group starts after all earlier ones end."""
    bounds = [F.min(order_col).alias("first"), F.max(order_col).alias("last")]
    spans = checkpoint(df.groupBy(whole).agg(*bounds).withColumn("_line", F.lit(0)))
    median = spans.agg(F.percentile_approx("last", 0.5)).first()[0]
    with_prior_max = (
        SkewAwareGroups.of(spans, ["_line"], ["first", whole])
        .with_max_before("cut", "last")
        .rows
    )
    distance_to_median = F.abs(
        F.col("cut").cast("double") - F.lit(median).cast("double")
    )
    candidates = with_prior_max.filter(F.col("cut") < F.col("first"))
    return candidates.agg(F.min_by("cut", F.struct(distance_to_median, "cut"))).first()[
        0
    ]
