"""Jobs that rewrite the whole store to a new folder, leaving the original unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions.numbers import finite_or_null
from gaugeworks.functions.times import utc_month, utc_month_start
from gaugeworks.lineage import checkpoint
from gaugeworks.quality.rules import READING_KEY, QualityRules, quality_label
from gaugeworks.quality.validation import flag_within_batches


def compact(store: DataFrame, folder: str) -> DataFrame:
    """Deduplicate by sensor and timestamp, keeping the first stored row and an ``n_copies`` count.

    Readings without a sensor have no deduplication key and are all kept. Returns the new store.
    """
    other_columns = [
        name for name in store.columns if name not in (*READING_KEY, "reading_id")
    ]
    fallback_key = F.when(F.isnull("tag_id"), F.col("reading_id"))
    deduplicated = store.groupBy(*READING_KEY, fallback_key).agg(
        F.min(F.struct("reading_id", *other_columns)).alias("first"),
        F.count("*").alias("n_copies"),
    )
    rows = deduplicated.select(*READING_KEY, "first.*", "n_copies")
    return write_by_month(
        rows.select("reading_id", *READING_KEY, *other_columns, "n_copies"), folder
    )


def with_recomputed_labels(store: DataFrame, rules: QualityRules) -> DataFrame:
    """Add a ``new_quality`` label by revalidating each month of the store in timestamp order."""
    readings = store.withColumns(
        {
            "batch_id": utc_month_start("ts"),
            "row_seq": F.struct("ts", "reading_id"),
            "stored_value": F.col("value"),
            "value": finite_or_null(F.col("value")),
        }
    )
    flagged = flag_within_batches(readings, rules).withColumns(
        {"is_known": F.lit(False), "value": F.col("stored_value")}
    )
    return flagged.select(*store.columns, quality_label().alias("new_quality"))


def relabel(store: DataFrame, rules: QualityRules, folder: str) -> DataFrame:
    """Rewrite the store with recomputed quality labels, and return the readings that changed."""
    labelled = checkpoint(with_recomputed_labels(store, rules))
    corrected = labelled.withColumn("quality", F.col("new_quality")).drop("new_quality")
    write_by_month(corrected, folder)
    changed = labelled.filter(~F.col("quality").eqNullSafe(F.col("new_quality")))
    return changed.selectExpr(
        "reading_id", *READING_KEY, "quality AS old_quality", "new_quality"
    )


def write_by_month(readings: DataFrame, folder: str) -> DataFrame:
    """Write readings as Parquet in the warehouse's partition layout, and read them back."""
    with_month = readings.withColumn("month", utc_month("ts"))
    partition_columns = [
        name for name in ("segment", "month") if name in with_month.columns
    ]
    sorted_rows = with_month.hint("rebalance", *partition_columns).sortWithinPartitions(
        *partition_columns, *READING_KEY
    )
    sorted_rows.write.partitionBy(*partition_columns).parquet(folder)
    return (
        readings.sparkSession.read.schema(with_month.schema)
        .parquet(folder)
        .select(*readings.columns)
    )
