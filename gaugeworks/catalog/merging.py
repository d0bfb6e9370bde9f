"""Merge duplicate equipment records and reassign readings to the surviving records."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.catalog.audits import group_equipment_by_identity
from gaugeworks.catalog.lookups import Catalog
from gaugeworks.lineage import materialize
from gaugeworks.operators.joins import attach
from gaugeworks.session import run_concurrently
from gaugeworks.store.maintenance import write_by_month


@dataclass(frozen=True)
class EquipmentMerge:
    """A plan for merging duplicate equipment.

    ``members`` maps each ``equipment_id`` to its ``survivor_id`` and ``survivor_asset_id``.
    """

    catalog: Catalog
    members: DataFrame

    @classmethod
    def plan(cls, catalog: Catalog) -> EquipmentMerge:
        """Plan the merge of equipment rows linked by shared names or codes.

        The lowest id in each group survives and takes the first non-null asset in id order.
        """
        groups = group_equipment_by_identity(catalog).selectExpr(
            "equipment_id", "group_id AS survivor_id"
        )
        members = materialize(catalog.equipment.join(groups, "equipment_id"))
        first_asset = F.min_by(
            "asset_id", F.when(F.isnotnull("asset_id"), F.col("equipment_id"))
        )
        survivor_assets = members.groupBy("survivor_id").agg(
            first_asset.alias("survivor_asset_id")
        )
        return cls(
            catalog, materialize(attach(members, survivor_assets, ["survivor_id"]))
        )

    @property
    def equipment(self) -> DataFrame:
        """The deduplicated equipment table, containing only the surviving records."""
        survivors = self.members.filter(F.col("equipment_id") == F.col("survivor_id"))
        with_assets = survivors.withColumn("asset_id", F.col("survivor_asset_id"))
        return with_assets.select(*self.catalog.equipment.columns)

    @property
    def merged_records(self) -> DataFrame:
        """The id, name and code of each removed duplicate, with the id that replaces it."""
        duplicates = self.members.filter(F.col("equipment_id") != F.col("survivor_id"))
        return duplicates.select("equipment_id", "name", "code", "survivor_id")

    @property
    def tags(self) -> DataFrame:
        """The tag table with ``equipment_id`` remapped to the surviving record."""
        tags = self.catalog.tags
        survivor_lookup = self.members.select("equipment_id", "survivor_id")
        joined = tags.join(survivor_lookup, "equipment_id", "left")
        return joined.withColumn("equipment_id", F.nvl("survivor_id", "equipment_id"))[
            tags.columns
        ]

    def rebook(self, readings: DataFrame) -> DataFrame:
        """Reassign each reading to the surviving record of its tag's equipment.

        Falls back to the survivor of the reading's own equipment. The reading also takes the
        survivor's asset, if that asset is in the catalog.
        """
        assets = self.catalog.assets.selectExpr("asset_id AS known_id")
        equipment_lookup = self.members.join(
            assets, F.expr("survivor_asset_id = known_id"), "left"
        )
        target_expr = "struct(survivor_id AS equipment_id, known_id AS asset_id)"
        equipment_lookup = materialize(
            equipment_lookup.selectExpr("equipment_id", f"{target_expr} AS own")
        )
        tag_lookup = self.catalog.tags.join(
            equipment_lookup, "equipment_id"
        ).selectExpr("tag_id", "own AS of_tag")
        joined = readings.join(materialize(tag_lookup), "tag_id", "left")
        joined = joined.join(equipment_lookup, "equipment_id", "left")
        target = F.coalesce("of_tag", "own")
        id_columns = {
            name: F.coalesce(target[name], name)
            for name in ("equipment_id", "asset_id")
        }
        return joined.withColumns(id_columns).select(*readings.columns)

    def write(self, readings: DataFrame, folder: str) -> DataFrame:
        """Write all changed tables under a new folder and read back the reassigned readings."""
        reassigned_readings, *_ = run_concurrently(
            readings.sparkSession,
            lambda: write_by_month(self.rebook(readings), f"{folder}/sensor_readings"),
            lambda: self.equipment.write.parquet(f"{folder}/equipment"),
            lambda: self.merged_records.write.parquet(f"{folder}/merged_equipment"),
            lambda: self.tags.write.parquet(f"{folder}/sensor_tags"),
        )
        return reassigned_readings
