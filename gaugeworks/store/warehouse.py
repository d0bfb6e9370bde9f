"""A directory of plain Parquet tables, one set per environment.

Tables are append-only and have a single writer at a time. Parquet has no transactions, so jobs
are idempotent instead: they record their result last, and a retry appends only the rows that the
interrupted attempt did not write. Withdrawn rows are soft-deleted: they stay in their files and
are filtered out on read.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.catalog.lookups import Catalog
from gaugeworks.metrics import compute_metrics
from gaugeworks.operators.bloom import bloom_prefilter
from gaugeworks.operators.frames import conform_to_schema, create_empty_df
from gaugeworks.operators.joins import attach
from gaugeworks.paths import has_glob_match, path_exists, size_on_disk
from gaugeworks.store.history import TimeCoverage
from gaugeworks.store.tables import CATALOG, WITHDRAWALS, Table

# Deployment stages: development, test, acceptance and production.
ENVIRONMENTS = ("dev", "test", "hom", "prod")

LONG_LEDGER_SETTING = "spark.gaugeworks.longLedgerBytes"
DEFAULT_LONG_LEDGER_BYTES = 2**26


@dataclass(frozen=True)
class Warehouse:
    """The tables under ``<root>/<environment>``, on any file system that Spark can write to."""

    spark: SparkSession
    root: str
    environment: str = "dev"
    inherited: Mapping[Table, DataFrame] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.environment not in ENVIRONMENTS:
            raise ValueError(
                f"environment must be one of {ENVIRONMENTS}, not {self.environment!r}"
            )

    def inheriting(self, base_rows: Mapping[Table, DataFrame]) -> Warehouse:
        """Return a warehouse that uses external rows as initial table data without copying them."""
        return replace(self, inherited={**self.inherited, **base_rows})

    @property
    def catalog(self) -> Catalog:
        """The current catalog."""
        return Catalog(*[self.read(table) for table in CATALOG])

    def path(self, name: str) -> str:
        """Return the path of a table or other directory in this environment."""
        return f"{self.root}/{self.environment}/{name}"

    def has_written(self, table: Table) -> bool:
        """Return whether the table has ever been appended to."""
        return path_exists(self.spark, self.path(table.name))

    def written(
        self, table: Table, prefilter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Read the rows appended so far. Later appends are not visible in the returned DataFrame.

        ``prefilter`` drops unneeded rows before the shuffle for the anti join with withdrawals.
        """
        if not self.has_written(table):
            return create_empty_df(self.spark, table.schema)
        df = self.spark.read.schema(table.schema).parquet(self.path(table.name))
        return self._without_withdrawn(table, prefilter(df) if prefilter else df)

    def read(self, table: Table) -> DataFrame:
        """Read the table's inherited and appended rows."""
        return self._after_inherited(table, self.written(table))

    def read_near(self, table: Table, coverage: TimeCoverage) -> DataFrame:
        """Read a month-partitioned table within ``coverage``, without listing other months."""
        partition_globs = {"month": "{" + ",".join(coverage.months) + "}"}
        partition_dirs = [
            f"{name}={partition_globs.get(name, '*')}" for name in table.partition_by
        ]
        pattern = "/".join([self.path(table.name), *partition_dirs])
        df = create_empty_df(self.spark, table.schema)
        if has_glob_match(self.spark, pattern):
            reader = self.spark.read.schema(table.schema).option(
                "basePath", self.path(table.name)
            )
            df = reader.parquet(pattern)
        return self._without_withdrawn(
            table, coverage.narrow(self._after_inherited(table, df))
        )

    def follow(self, table: Table, bytes_per_trigger: int = 2**33) -> DataFrame:
        """Stream the table's existing and future appends in size-limited micro-batches.

        A micro-batch may contain only part of an append, so consumers must be order-independent.
        """
        reader = self.spark.readStream.option("maxBytesPerTrigger", bytes_per_trigger)
        return reader.schema(table.schema).parquet(self.path(table.name))

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows, dropping columns not in the schema and filling missing ones with nulls."""
        (
            conform_to_schema(df, table.schema)
            .write.mode("append")
            # With Hadoop's default attempt id, this write would also commit any files that a
            # previously killed write left in the table's temporary directory.
            .option(
                "mapreduce.job.application.attempt.id",
                random.SystemRandom().getrandbits(31),
            )
            .partitionBy(*table.partition_by)
            .parquet(self.path(table.name))
        )

    def append_missing(self, table: Table, df: DataFrame) -> None:
        """Append the rows whose key is not in the table yet."""
        self.append(table, self.missing_from(table, df))

    def missing_from(
        self, table: Table, df: DataFrame, key_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Return the rows with no match in the table on ``key_cols`` (default: the table's key).

        Shuffle size scales with the input rather than the table: a serial key skips older files,
        and a large table without one is prefiltered with a Bloom filter of the input keys.
        """
        if table not in self.inherited and not self.has_written(table):
            return df
        key_cols = key_cols or table.key
        existing_keys = self.read(table).select(*key_cols)
        if table.serial in key_cols:
            min_serial = compute_metrics(df, least=F.min(table.serial)).least
            existing_keys = existing_keys.filter(
                (F.col(table.serial) >= F.lit(min_serial)) | F.isnull(table.serial)
            )
        elif self._is_long(table):
            existing_keys = bloom_prefilter(existing_keys, df, key_cols)
        return attach(df, existing_keys, key_cols, "left_anti")

    def _is_long(self, table: Table) -> bool:
        threshold_bytes = self.spark.conf.get(
            LONG_LEDGER_SETTING, str(DEFAULT_LONG_LEDGER_BYTES)
        )
        return size_on_disk(self.spark, self.path(table.name)) > int(threshold_bytes)

    def _without_withdrawn(self, table: Table, df: DataFrame) -> DataFrame:
        if not table.version_key or not self.has_written(WITHDRAWALS):
            return df
        withdrawn = self.written(WITHDRAWALS).filter(F.col("taken_from") == table.name)
        return attach(
            df, withdrawn.select(*table.version_key), table.version_key, "left_anti"
        )

    def _after_inherited(self, table: Table, df: DataFrame) -> DataFrame:
        if table not in self.inherited:
            return df
        return conform_to_schema(self.inherited[table], table.schema).unionByName(df)
