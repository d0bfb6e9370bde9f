"""Classification of a sensor's signal type from its values alone.

Sensors that measure the same quantity have a similar level and spread. These features are binned
on many randomly shifted grids, from coarse to fine, following the random binning of Rahimi and
Recht (2007). Each cell votes for its most frequent label, weighted by the cell's purity. Training
only aggregates counts, so it scales to any number of labels.
"""

from __future__ import annotations

from dataclasses import dataclass
from random import Random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.learning.training import SEED
from gaugeworks.lineage import checkpoint
from gaugeworks.operators.joins import attach
from gaugeworks.operators.numbering import assign_row_numbers
from gaugeworks.operators.quantiles import histogram, order_statistics, percentile_rank
from gaugeworks.series.sampling import filter_valid_readings
from gaugeworks.store.tables import Table

LABEL_ACCURACY = Table(
    "label_accuracy",
    "known_label string, n_tags long, accuracy double",
    ("known_label",),
)

MIN_VALUES = 10
N_FOLDS = 3
# Features are log-scaled, so the finest cells separate values that differ by about 2 percent.
_CELL_WIDTHS = [4 * 0.9**step for step in range(52)]
_PERCENTILES = (10, 25, 50, 75, 90)


@dataclass(frozen=True)
class LabelSuggestions:
    """One ``predicted_label`` per sensor, with its ``known_label`` if it has one."""

    tags: DataFrame

    def accuracy(self) -> float | None:
        """Return the cross-validated accuracy over all labelled sensors."""
        return self.tags.agg(_accuracy()).first()[0]

    def accuracy_by_label(self) -> DataFrame:
        """Return the accuracy per known label, which shows which labels are predicted reliably."""
        by_label = self.tags.filter(F.isnotnull("known_label")).groupBy("known_label")
        return by_label.agg(F.count("*").alias("n_tags"), _accuracy().alias("accuracy"))


def suggest_labels(store: DataFrame, tags: DataFrame) -> LabelSuggestions:
    """Predict a signal label for every sensor with enough values.

    Sensors are split into folds, and each fold is predicted from the other folds' votes.
    A prediction that differs from the known label is therefore evidence of mislabelling.
    """
    known_labels = tags.select(
        "tag_id", F.nullif("signal_label", "name").alias("known_label")
    )
    features = checkpoint(_extract_features(store).join(known_labels, "tag_id"))
    # Round-robin assignment in label order stratifies the folds by label.
    numbered, _ = assign_row_numbers(
        features, ["known_label", F.xxhash64("tag_id"), "tag_id"], "turn"
    )
    fold = (F.col("turn") % N_FOLDS).alias("fold")
    sensor_cells = numbered.select(
        "tag_id", "known_label", fold, F.explode(_grid_cells()).alias("cell")
    )
    votes = attach(
        sensor_cells,
        _compute_out_of_fold_votes(sensor_cells),
        ["cell", "fold"],
        "inner",
    )
    vote_totals = votes.groupBy("tag_id", "label").agg(F.sum("weight").alias("weight"))
    top_labels = vote_totals.groupBy("tag_id").agg(
        F.max(F.struct("weight", "label")).alias("winner")
    )
    predictions = numbered.join(top_labels, "tag_id", "left").selectExpr(
        "tag_id", "n_values", "known_label", "winner.label AS predicted_label"
    )
    return LabelSuggestions(checkpoint(predictions))


def _accuracy() -> Column:
    return F.avg((F.col("predicted_label") == F.col("known_label")).cast("double"))


def _extract_features(store: DataFrame) -> DataFrame:
    """Compute level, spread and distinct ratio per sensor, using outlier-robust exact percentiles."""
    value_counts = histogram(filter_valid_readings(store), ["tag_id"], "value")
    sensor_counts = value_counts.groupBy("tag_id").agg(
        F.sum("weight").alias("n_values"), F.count("*").alias("n_distinct")
    )
    ranks = {f"p{percent}": percentile_rank(percent) for percent in _PERCENTILES}
    sensor_stats = order_statistics(value_counts, ["tag_id"], ranks).join(
        sensor_counts, "tag_id"
    )

    def log_level(percent: int) -> Column:
        return F.signum(f"p{percent}") * F.log1p(F.abs(f"p{percent}"))

    def log_spread(low: int, high: int) -> Column:
        return F.log(log_level(high) - log_level(low) + 1e-4) / 4

    return sensor_stats.filter(F.col("n_values") >= MIN_VALUES).select(
        "tag_id",
        "n_values",
        F.array(*map(log_level, _PERCENTILES)).alias("levels"),
        F.array(
            log_spread(25, 75), log_spread(10, 90), F.expr("n_distinct / n_values")
        ).alias("shapes"),
    )


def _grid_cells() -> Column:
    """Return a sensor's cell id in each (level, shape) grid, plus one global fallback cell."""
    rng, cells = Random(SEED), ["0L"]
    for grid, width in enumerate(_CELL_WIDTHS):
        axes = f"levels[{grid} % size(levels)]", f"shapes[{grid} % size(shapes)]"
        bins = [f"floor({axis} / {width}D + {rng.random()}D)" for axis in axes]
        cells.append(f"xxhash64({grid}, {', '.join(bins)})")
    return F.expr(f"array({', '.join(cells)})")


def _compute_out_of_fold_votes(sensor_cells: DataFrame) -> DataFrame:
    """Return the most frequent out-of-fold ``label`` and its integer ``weight`` per cell and fold."""
    other_folds = F.array_remove(
        F.lit(list(range(N_FOLDS))).cast("array<long>"), F.col("fold")
    )
    training_df = sensor_cells.filter(F.isnotnull("known_label")).withColumn(
        "fold", F.explode(other_folds)
    )
    label_counts = training_df.groupBy("cell", "fold", "known_label").count()
    purity = F.max("count") / (F.sum("count") + 1)
    return label_counts.groupBy("cell", "fold").agg(
        F.max(F.struct("count", "known_label"))["known_label"].alias("label"),
        F.ceil(purity**2 * 1e6).alias("weight"),
    )
