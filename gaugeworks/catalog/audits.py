"""Reports on the catalog's consistency, both internally and against the stored readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.catalog.lookups import Catalog
from gaugeworks.lineage import materialize
from gaugeworks.operators.components import connected_components
from gaugeworks.operators.joins import attach


def build_asset_inventory(catalog: Catalog, readings: DataFrame) -> DataFrame:
    """Summarize each asset's equipment, tags, tags without readings and reading time range."""
    tag_stats = readings.groupBy("tag_id").agg(
        F.count("*").alias("n_readings"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    reading_aggs = [
        F.sum("n_readings").alias("n_readings"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    ]
    equipment_stats = (
        catalog.tags.join(tag_stats, "tag_id", "left")
        .groupBy("equipment_id")
        .agg(
            F.count("*").alias("n_tags"),
            F.count_if(F.isnull("n_readings")).alias("n_silent_tags"),
            *reading_aggs,
        )
    )
    asset_stats = (
        catalog.equipment.join(equipment_stats, "equipment_id", "left")
        .groupBy("asset_id")
        .agg(
            F.count("*").alias("n_equipment"),
            F.sum("n_tags").alias("n_tags"),
            F.sum("n_silent_tags").alias("n_silent_tags"),
            *reading_aggs,
        )
    )
    industries = catalog.industries.withColumnRenamed("name", "industry_name")
    count_columns = ("n_equipment", "n_tags", "n_silent_tags", "n_readings")
    return (
        catalog.assets.join(industries, "industry_id", "left")
        .join(asset_stats, "asset_id", "left")
        .select(
            "asset_id",
            F.col("name").alias("asset_name"),
            "industry_name",
            *[F.zeroifnull(name).alias(name) for name in count_columns],
            "first_ts",
            "last_ts",
        )
    )


def find_misassigned_tags(catalog: Catalog, readings: DataFrame) -> DataFrame:
    """Find tags with readings whose equipment or asset id differs from the catalog's."""
    assignments = readings.groupBy("tag_id", "equipment_id", "asset_id").agg(
        F.count("*").alias("n"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    expected_ids = catalog.tags.join(
        catalog.equipment, "equipment_id", "left"
    ).selectExpr(
        "tag_id", "equipment_id AS catalog_equipment_id", "asset_id AS catalog_asset_id"
    )
    equipment_mismatch = F.col("equipment_id") != F.col("catalog_equipment_id")
    asset_mismatch = F.col("asset_id") != F.col("catalog_asset_id")
    any_mismatch = equipment_mismatch | asset_mismatch
    return (
        attach(assignments, expected_ids, ["tag_id"], "inner")
        .groupBy(*expected_ids.columns)
        .agg(
            F.sum("n").alias("n_readings"),
            F.sum(F.when(equipment_mismatch, F.col("n")).otherwise(0)).alias(
                "n_wrong_equipment"
            ),
            F.sum(F.when(asset_mismatch, F.col("n")).otherwise(0)).alias(
                "n_wrong_asset"
            ),
            F.min(F.when(any_mismatch, F.col("first_ts"))).alias("first_ts"),
            F.max(F.when(any_mismatch, F.col("last_ts"))).alias("last_ts"),
        )
        .filter(F.isnotnull("first_ts"))
    )


def find_suspected_typos(unknown_names: DataFrame, catalog: Catalog) -> DataFrame:
    """Suggest a catalog tag for each uncatalogued ``(segment, tag_name)`` that looks like a typo.

    Ingestion would register such a name as a new sensor, splitting one sensor's history. Names
    match if they differ only in case, whitespace and punctuation; the lowest id is suggested.
    """

    def normalize_name(column: str) -> Column:
        return F.regexp_replace(F.lower(column), r"[^\p{L}\p{N}]", "").alias("skeleton")

    suggestions = catalog.tags.groupBy("segment", normalize_name("name")).agg(
        F.min("tag_id").alias("suggested_tag_id"),
        F.min_by("name", "tag_id").alias("suggested_name"),
        F.count("*").alias("n_lookalikes"),
    )
    normalized = unknown_names.select("*", normalize_name("tag_name"))
    return attach(normalized, suggestions, ["segment", "skeleton"], "inner").drop(
        "skeleton"
    )


def group_equipment_by_identity(catalog: Catalog) -> DataFrame:
    """Group equipment rows into connected components by shared name or code.

    ``group_id`` is the group's lowest id. Rows that share an identifier are linked only to the
    lowest id among them, so the edge count for a very common name is linear, not quadratic.
    """
    join_keys = ["segment", "kind", "text"]
    identifiers = catalog.equipment.select(
        "equipment_id",
        "segment",
        F.posexplode(F.array("name", "code")).alias("kind", "text"),
    ).filter(F.isnotnull("text"))
    min_id = F.when(F.count("*") > 1, F.min("equipment_id")).alias("lowest")
    edges = attach(
        identifiers,
        identifiers.groupBy(*join_keys).agg(min_id).dropna(),
        join_keys,
        "inner",
    )
    components = connected_components(edges, "equipment_id", "lowest").toDF(
        "equipment_id", "root"
    )
    members = materialize(
        catalog.equipment.join(components, "equipment_id", "left")
        .join(catalog.tags.groupBy("equipment_id").count(), "equipment_id", "left")
        .select(
            "equipment_id",
            F.coalesce("root", "equipment_id").alias("group_id"),
            "count",
        )
    )
    group_sizes = members.groupBy("group_id").agg(
        F.count("*").alias("n_members"), F.zeroifnull(F.sum("count")).alias("n_tags")
    )
    return attach(members.drop("count"), group_sizes, ["group_id"])
