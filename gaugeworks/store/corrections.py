"""Apply late-arriving tenant corrections, which validation otherwise rejects as duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.lineage import materialize
from gaugeworks.operators.joins import attach
from gaugeworks.quality.rules import READING_KEY, QualityRules, parse_staged
from gaugeworks.quality.validation import flag_within_batches, passes_batch_rules
from gaugeworks.schemas import HEALTHY
from gaugeworks.store.history import TimeCoverage
from gaugeworks.store.maintenance import write_by_month
from gaugeworks.store.tables import CORRECTIONS
from gaugeworks.store.warehouse import Warehouse
from gaugeworks.tenants import with_segment


def get_latest_corrections(
    staged: DataFrame, profiles: DataFrame, rules: QualityRules
) -> DataFrame:
    """Return the latest valid ``new_value`` from a known tenant for each sensor and timestamp."""
    segmented = with_segment(
        parse_staged(staged.filter(F.isnotnull("tag_id"))), profiles
    )
    flagged = flag_within_batches(segmented, rules, "ts_text")
    valid_readings = flagged.filter(passes_batch_rules() & F.isnotnull("segment"))
    correction = F.struct("batch_id", "row_seq", F.col("value").alias("new_value"))
    latest = valid_readings.groupBy(*READING_KEY).agg(F.max(correction).alias("offer"))
    return latest.select(*READING_KEY, "offer.*")


def write_corrected_store(
    store: DataFrame, updates: DataFrame, folder: str, audit: Warehouse
) -> DataFrame:
    """Write the store to ``folder`` with ``updates`` applied, and read it back.

    Every matching row whose value differs, including duplicates, is updated and marked healthy.
    Each change is first logged to ``audit`` with its old value. This logging is idempotent.
    """
    updates = materialize(updates)
    candidates = TimeCoverage.of(updates).narrow(store)
    old_columns = (
        "reading_id",
        *READING_KEY,
        "value AS old_value",
        "quality AS old_quality",
    )
    matched = attach(candidates.selectExpr(*old_columns), updates, READING_KEY, "inner")
    changes = materialize(matched.filter(F.col("old_value") != F.col("new_value")))
    audit.append_missing(CORRECTIONS, changes)
    joined = store.join(changes.select("reading_id", "new_value"), "reading_id", "left")
    quality = F.when(F.isnull("new_value"), F.col("quality")).otherwise(HEALTHY)
    corrected = joined.withColumns(
        {"value": F.coalesce("new_value", "value"), "quality": quality}
    )
    return write_by_month(corrected.select(*store.columns), folder)
