"""Restartable stream sinks. Each returns a writer; the caller sets the trigger and starts it."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gaugeworks.lineage import temporary_tables
from gaugeworks.operators.frames import union_all
from gaugeworks.operators.joins import attach
from gaugeworks.store.tables import Table
from gaugeworks.store.warehouse import Warehouse


def for_each_micro_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    handler: Callable[[DataFrame, int], object],
) -> DataStreamWriter:
    """Call ``handler(batch_df, version)`` for each micro-batch, retrying the last after a crash.

    The stream's checkpoint is stored under ``name`` in the warehouse, alongside its output tables.
    """

    def process_batch(batch_df: DataFrame, version: int) -> None:
        with temporary_tables(warehouse.spark):
            handler(batch_df, version)

    checkpoint_dir = warehouse.path(f"progress/{name}")
    return stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(
        process_batch
    )


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one current row per key, updated by a stream.

    An upsert appends only the changed rows under the micro-batch's version, and readers select the
    latest version of each key, so upserts are idempotent. All current rows are periodically
    compacted into a new generation so that readers can skip older generations.
    """

    name: str
    schema: str
    key: tuple[str, ...]
    versions_per_generation: int = 50

    @property
    def changes(self) -> Table:
        """The underlying changelog table, partitioned by generation."""
        schema = f"{self.schema}, version long, generation long"
        return Table(self.name, schema, (*self.key, "version"), ("generation",))

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Return the latest row for each key."""
        changes = warehouse.read(self.changes)
        latest_generation = changes.agg(F.max("generation")).first()[0] or 0
        # The latest generation may be partially written, so read the previous one too.
        return self._newest(
            changes.filter(F.col("generation") >= latest_generation - 1)
        )

    def read_before(
        self, warehouse: Warehouse, version: int, keys: DataFrame | None = None
    ) -> DataFrame:
        """Return the table snapshot before ``version``, optionally filtered to ``keys``."""
        generation = (version - 1) // self.versions_per_generation
        changes = warehouse.read(self.changes).filter(
            (F.col("generation") == generation) & (F.col("version") < version)
        )
        if keys is not None:
            changes = attach(
                changes, keys.select(*self.key).distinct(), self.key, "left_semi"
            )
        return self._newest(changes)

    def upsert(self, warehouse: Warehouse, df: DataFrame, version: int) -> None:
        """Insert or replace rows, one per key. Versions must arrive in order, without gaps."""
        generation, offset = divmod(version, self.versions_per_generation)
        if generation and not offset:
            current = self.read_before(warehouse, version)
            df = union_all(
                [df, attach(current, df.select(*self.key), self.key, "left_anti")]
            )
        metadata_cols = {"version": F.lit(version), "generation": F.lit(generation)}
        warehouse.append(self.changes, df.withColumns(metadata_cols))

    def _newest(self, changes: DataFrame) -> DataFrame:
        row = F.struct(*changes.drop("version", "generation").columns)
        return (
            changes.groupBy(*self.key)
            .agg(F.max_by(row, "version").alias("row"))
            .select("row.*")
        )
