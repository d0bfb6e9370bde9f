"""A soft sensor: each machine's outlet pressure as a linear function of its inlet pressure."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.lineage import checkpoint, materialize
from gaugeworks.operators.groups import SkewAwareGroups
from gaugeworks.operators.joins import attach
from gaugeworks.operators.quantiles import with_median_and_mad
from gaugeworks.quality.rules import QualityRules

MIN_PAIRS = 10


def fit_outlet_models(pressure_drops: DataFrame, rules: QualityRules) -> DataFrame:
    """Fit a least-squares regression per machine and return its coefficients and error metrics.

    Pairs whose pressure drop is an outlier for the machine are excluded, since one faulty reading
    would bias the fit. Machines with too few pairs or a constant inlet pressure get no model.
    """
    pairs = pressure_drops.filter(F.isnotnull("inlet_ts")).select(
        "equipment_id", "inlet_value", "outlet_value", "pressure_drop"
    )
    with_stats = with_median_and_mad(
        SkewAwareGroups.of(checkpoint(pairs), ["equipment_id"]), "pressure_drop"
    ).rows
    is_inlier = (F.col("mad") == 0) | F.col("pressure_drop").between(*rules.bounds())
    inliers = checkpoint(with_stats.filter(is_inlier).select(*pairs.columns))

    models = materialize(
        inliers.groupBy("equipment_id")
        .agg(
            F.count("*").alias("n_pairs"),
            F.regr_slope("outlet_value", "inlet_value").alias("slope"),
            F.regr_intercept("outlet_value", "inlet_value").alias("intercept"),
            (F.min("inlet_value") < F.max("inlet_value")).alias("varies"),
        )
        .filter((F.col("n_pairs") >= MIN_PAIRS) & F.col("varies"))
        .drop("varies")
    )
    residual = (
        F.col("outlet_value")
        - F.col("intercept")
        - F.col("slope") * F.col("inlet_value")
    )
    return (
        attach(inliers, models, ["equipment_id"], "inner")
        .groupBy(*models.columns)
        .agg(
            F.sqrt(F.avg(residual * residual)).alias("rmse"),
            F.max(F.abs(residual)).alias("max_error"),
        )
    )
