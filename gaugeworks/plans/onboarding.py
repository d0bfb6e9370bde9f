"""Onboard a tenant or change its profile, and summarize how its files were parsed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.plans.ingest import ingest
from gaugeworks.quality.rules import QualityRules
from gaugeworks.schemas import STORED
from gaugeworks.store.warehouse import Warehouse
from gaugeworks.tenants import TenantProfile, Tenants


def onboard_tenant(
    profile: TenantProfile,
    uploads: DataFrame,
    tenants: Tenants,
    warehouse: Warehouse,
    rules: QualityRules,
) -> DataFrame:
    """Ingest one tenant's backlog using ``profile`` and summarize it by file and quality label.

    The timestamp and value ranges are a quick check that the profile parses the files correctly.
    """
    backlog = uploads.filter(F.col("tenant") == profile.tenant)
    readings = ingest(backlog, tenants.with_profile(profile), warehouse, rules).readings
    return readings.groupBy("upload_id", "quality").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("tag_id").alias("n_tags"),
        *_min_max_aggregates(),
    )


def ingest_by_sensor(
    uploads: DataFrame, tenants: Tenants, warehouse: Warehouse, rules: QualityRules
) -> DataFrame:
    """Ingest all tenants' files and summarize them by file, sensor name and quality label.

    The ranges show how date formats and tenant steps affected each sensor. Rows that supply their
    own ids are grouped by the catalog name of their ``tag_id`` before the run, or null if none.
    """
    catalog_names = warehouse.catalog.tags.selectExpr("tag_id", "name AS catalog_name")
    readings = ingest(uploads, tenants, warehouse, rules).readings.join(
        catalog_names, "tag_id", "left"
    )
    tag_name = F.coalesce("tag_name", "catalog_name").alias("tag_name")
    return readings.groupBy("upload_id", tag_name, "quality", "tenant").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("outcome") == STORED).alias("n_loaded"),
        *_min_max_aggregates(),
    )


def _min_max_aggregates() -> list[Column]:
    return [
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    ]
