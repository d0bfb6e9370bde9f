"""Count cells dropped during conversion, which are not reported as quality findings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.catalog.lookups import Catalog
from gaugeworks.catalog.placement import is_unresolved, resolve_channels
from gaugeworks.lineage import materialize
from gaugeworks.sources import layouts
from gaugeworks.sources.conversion import convert_to_cells
from gaugeworks.tenants import Tenants

_CELL_OUTCOMES = ("bad_time", "missing", "zero", "unplaced", "kept")


def count_dropped_cells(
    files: DataFrame, tenants: Tenants, catalog: Catalog
) -> DataFrame:
    """Count each multi-sensor file's cells by first matching drop reason, and its skipped lines."""
    outcome = (
        F.when(F.col("too_long"), "long_line")
        .when(F.isnull("col_no"), None)
        .when(F.isnull("ts"), "bad_time")
        .when(F.col("kept"), "kept")
        .when(F.col("value") == 0, "zero")
        .otherwise("missing")
    )
    outcome_counts = (
        convert_to_cells(files, layouts.MULTI_SENSOR)
        .groupBy(
            "upload_id",
            "layout",
            F.col("channel").alias("tag_name"),
            outcome.alias("fate"),
        )
        .agg(F.count("*").alias("n"), F.lit(None).cast("string").alias("alias"))
        .join(files.select("upload_id", "tenant", "segment"), "upload_id")
    )
    resolved = resolve_channels(materialize(outcome_counts), tenants, catalog)
    is_unmatched = (F.col("fate") == "kept") & is_unresolved()
    reclassified = resolved.withColumn(
        "fate", F.when(is_unmatched, "unplaced").otherwise(F.col("fate"))
    )

    def sum_counts(*outcomes: str) -> Column:
        return F.sum(F.when(F.col("fate").isin(*outcomes), F.col("n")).otherwise(0))

    file_counts = reclassified.groupBy("upload_id").agg(
        sum_counts(*_CELL_OUTCOMES).alias("n_cells"),
        *[sum_counts(name).alias(f"n_{name}") for name in _CELL_OUTCOMES],
        sum_counts("long_line").alias("n_long_lines"),
    )
    return file_counts.filter(F.col("n_cells") > 0)
