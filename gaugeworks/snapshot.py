"""A snapshot of the service's data: a directory of named Parquet tables.

Each package's ``queries`` module runs its jobs on a snapshot, given as ``(spark, data_dir)``.
Snapshots are read-only. Jobs that write get a new warehouse in the cluster's shared directory.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from gaugeworks import schemas
from gaugeworks.catalog.lookups import Catalog
from gaugeworks.lineage import new_checkpoint_path
from gaugeworks.quality.rules import QualityRules
from gaugeworks.sources.admission import get_accepted_uploads
from gaugeworks.store import tables
from gaugeworks.store.warehouse import Warehouse
from gaugeworks.tenants import Tenants

AS_OF_SETTING = "spark.gaugeworks.snapshot.asOf"
DEFAULT_AS_OF = datetime(2026, 1, 1, tzinfo=UTC)

TABLE_SCHEMAS = {
    "tenant_profiles": schemas.TENANT_PROFILES,
    "context_rules": schemas.CONTEXT_RULES,
    "industries": schemas.INDUSTRIES,
    "assets": schemas.ASSETS,
    "equipment": schemas.EQUIPMENT,
    "sensor_tags": schemas.SENSOR_TAGS,
    "sensor_readings": schemas.SENSOR_READINGS,
    "staged_readings": schemas.STAGED_READINGS,
    "uploads": schemas.UPLOADS,
    "load_requests": schemas.LOAD_REQUESTS,
    "job_events": schemas.JOB_EVENTS,
    "queue_messages": schemas.QUEUE_MESSAGES,
}


@dataclass(frozen=True)
class Snapshot:
    """The tables in ``folder``, each read with its declared schema."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read ``<folder>/<name>.parquet``."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    @property
    def tenants(self) -> Tenants:
        """The tenant profiles and context rules."""
        return Tenants(self.table("tenant_profiles"), self.table("context_rules"))

    @property
    def admitted_files(self) -> DataFrame:
        """The accepted uploads, joined with their tenant profiles."""
        return get_accepted_uploads(
            self.table("uploads"), self.table("tenant_profiles")
        )

    @property
    def catalog(self) -> Catalog:
        """The four catalog tables."""
        return Catalog(*[self.table(table.name) for table in tables.CATALOG])

    @property
    def rules(self) -> QualityRules:
        """The default quality rules at the snapshot's as-of time, so results are reproducible."""
        as_of = self.spark.conf.get(AS_OF_SETTING, DEFAULT_AS_OF.isoformat())
        return QualityRules(as_of=datetime.fromisoformat(as_of))

    def empty_warehouse(self) -> Warehouse:
        """Create an empty warehouse."""
        return Warehouse(self.spark, new_checkpoint_path(self.spark, "warehouse"))

    def new_warehouse(self) -> Warehouse:
        """Create a warehouse seeded with the snapshot's catalog and readings."""
        seed_tables = (*tables.CATALOG, tables.READINGS)
        return self.empty_warehouse().inheriting(
            {t: self.table(t.name) for t in seed_tables}
        )
