"""Catalog lookups from names to ids and from ids to their hierarchy.

The catalog grows with the number of sites, so no join here forces a broadcast. Spark broadcasts
a table only if it is small enough, and otherwise shuffles it and splits skewed partitions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.lineage import materialize
from gaugeworks.operators.frames import union_all

ID_COLUMNS = ("asset_id", "equipment_id", "tag_id")


@dataclass(frozen=True)
class Catalog:
    """The industry, asset, equipment and tag tables, each with a foreign key to the previous one.

    Ids are unique across segments; names are scoped to a segment.
    """

    industries: DataFrame
    assets: DataFrame
    equipment: DataFrame
    tags: DataFrame

    def name_index(self) -> DataFrame:
        """Return one entry per kind, segment and name, keeping the highest id among duplicates."""
        entries = union_all(
            table.select(
                F.lit(kind).alias("kind"),
                "segment",
                "name",
                F.col(f"{kind}_id").alias("entry_id"),
                F.col(parent_key).alias("parent_id"),
                *extra_columns,
            )
            for kind, table, parent_key, extra_columns in (
                ("asset", self.assets, "industry_id", []),
                ("equipment", self.equipment, "asset_id", []),
                ("tag", self.tags, "equipment_id", ["signal_label"]),
            )
        )
        return entries.groupBy("kind", "segment", "name").agg(
            F.max("entry_id").alias("entry_id"),
            F.count("*").alias("n_ids"),
            F.max_by("parent_id", "entry_id").alias("parent_id"),
            F.max_by("signal_label", "entry_id").alias("signal_label"),
        )

    def hierarchy(self) -> DataFrame:
        """Return each tag with its equipment, asset and industry; missing ancestors are null."""
        tags = self.tags.selectExpr(
            "tag_id", "name AS tag_name", "signal_label", "equipment_id"
        )
        equipment = self.equipment.selectExpr(
            "equipment_id", "name AS equipment_name", "asset_id"
        )
        assets = self.assets.selectExpr("asset_id", "name AS asset_name", "industry_id")
        industries = self.industries.selectExpr("industry_id", "name AS industry_name")
        return (
            tags.join(equipment, "equipment_id", "left")
            .join(assets, "asset_id", "left")
            .join(industries, "industry_id", "left")
            .select(
                *tags.columns,
                "equipment_name",
                "asset_id",
                "asset_name",
                "industry_name",
            )
        )

    def enrich(self, df: DataFrame) -> DataFrame:
        """Add the :meth:`hierarchy` columns for each row's ``tag_id``.

        The hierarchy is flattened first, so the large input is joined once instead of four times.
        """
        hierarchy = materialize(self.hierarchy())
        return df.join(hierarchy, "tag_id", "left").select(
            *df.columns, *hierarchy.drop("tag_id").columns
        )

    def ids(self) -> DataFrame:
        """Return every asset, equipment and tag ``id`` with its ``column_name`` in the readings."""
        return union_all(
            table.select(F.lit(name).alias("column_name"), F.col(name).alias("id"))
            for name, table in zip(ID_COLUMNS, (self.assets, self.equipment, self.tags))
        )

    def with_id_check(self, df: DataFrame) -> DataFrame:
        """Add ``ids_known``: whether the row's asset, equipment and tag ids are all catalogued."""
        for name, table in zip(ID_COLUMNS, (self.assets, self.equipment, self.tags)):
            known_ids = table.selectExpr(f"{name} AS _known_{name}")
            df = df.join(known_ids, F.expr(f"{name} = _known_{name}"), "left")
        lookup_columns = [f"_known_{name}" for name in ID_COLUMNS]
        all_ids_known = F.expr(
            " AND ".join(f"{name} IS NOT NULL" for name in lookup_columns)
        )
        return df.withColumn("ids_known", all_ids_known).drop(*lookup_columns)
