"""Newest-first access to stored readings, for dashboards."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeworks.functions.times import timestamp_literal
from gaugeworks.operators.groups import SkewAwareGroups

PAGE_SIZE = 100


def build_page_index(store: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return one row per sensor and page (newest first), with the page's first and last reading.

    Pass a page's last timestamp and id to :func:`read_page` as the cursor for the next page.
    """
    readings = store.filter(F.isnotnull("tag_id")).select("tag_id", "ts", "reading_id")
    ranked = (
        SkewAwareGroups.of(readings, ["tag_id"], _newest_first())
        .with_position("place")
        .with_aggregates(total=F.count("*"))
        .rows
    )
    row_number = F.col("place")
    is_page_start = (row_number - 1) % page_size == 0
    is_page_end = (row_number % page_size == 0) | (row_number == F.col("total"))
    return ranked.groupBy(
        "tag_id", F.ceil(row_number / page_size).alias("page_no")
    ).agg(
        F.count("*").alias("n_rows"),
        *[
            F.max(F.when(is_boundary, F.col(name))).alias(f"{boundary}_{name}")
            for boundary, is_boundary in (
                ("first", is_page_start),
                ("last", is_page_end),
            )
            for name in ("ts", "reading_id")
        ],
        (F.max(row_number) < F.max("total")).alias("has_next"),
    )


def read_page(
    store: DataFrame,
    tag_id: int,
    cursor: tuple[datetime, int] | None = None,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return a sensor's latest readings, or the page after a ``(ts, reading_id)`` keyset cursor."""
    readings = store.filter(F.col("tag_id") == tag_id)
    if cursor is not None:
        ts = timestamp_literal(cursor[0])
        reading_id = cursor[1]
        is_after_cursor = (F.col("ts") < ts) | (F.col("reading_id") < reading_id)
        readings = readings.filter((F.col("ts") <= ts) & is_after_cursor)
    return readings.orderBy(*_newest_first()).limit(page_size)


def get_latest_per_equipment(
    store: DataFrame, tags: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return the latest ``top_n`` readings for each piece of equipment, with signal labels."""
    # Spark applies the per-equipment limit within each task before shuffling for this window.
    window = Window.partitionBy("equipment_id").orderBy(*_newest_first())
    latest = (
        store.filter(F.isnotnull("equipment_id"))
        .withColumn("place", F.row_number().over(window))
        .filter(F.col("place") <= top_n)
    )
    return latest.join(tags.select("tag_id", "signal_label"), "tag_id", "left").select(
        "equipment_id", "place", "reading_id", "tag_id", "signal_label", "ts", "value"
    )


def _newest_first() -> list[Column]:
    return [F.desc("ts"), F.desc("reading_id")]
