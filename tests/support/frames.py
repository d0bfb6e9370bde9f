"""Test helpers for building, reading and comparing tables. All timestamps are naive UTC."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugeworks.operators.frames import create_local_df
from gaugeworks.snapshot import TABLE_SCHEMAS


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    columns = StructType.fromDDL(schema).names
    return create_local_df(
        spark, [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def records(table: DataFrame | pa.Table) -> list[dict]:
    """Collect all rows as dictionaries."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return [
        {name: _to_naive_utc(value) for name, value in row.items()}
        for row in arrow_table.to_pylist()
    ]


def tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = records(df.select(*columns) if columns else df)
    return sorted((tuple(row.values()) for row in rows), key=_sort_key)


def read_snapshot(folder: Path) -> dict[str, list[dict]]:
    """Read every snapshot table without using Spark."""
    return {
        name: records(pq.read_table(folder / f"{name}.parquet"))
        for name in TABLE_SCHEMAS
    }


def write_snapshot(folder: Path, tables: Mapping[str, list[dict]]) -> Path:
    """Write a snapshot as Parquet files. Omitted tables are written with no rows."""
    for name, schema in TABLE_SCHEMAS.items():
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        table = pa.Table.from_pylist(tables.get(name, []), arrow_schema)
        pq.write_table(table, folder / f"{name}.parquet")
    return folder


def run_sql(folder: Path, sql: str) -> list[dict]:
    """Run DuckDB SQL on the tables of a snapshot."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        result = conn.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(actual: DataFrame | list[dict], expected: list[dict]) -> None:
    """Assert that columns and rows match, ignoring row order.

    Floats are compared with a tolerance because summation order affects rounding.
    """
    actual_rows = records(actual) if isinstance(actual, DataFrame) else actual
    if actual_rows and expected:
        assert list(actual_rows[0]) == list(expected[0])
    left, right = (
        sorted((tuple(row.values()) for row in rows), key=_sort_key)
        for rows in (actual_rows, expected)
    )
    for actual_row, expected_row in zip(left, right):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{list(actual_rows[0])}\n got {actual_row}\nwant {expected_row}"
    assert len(left) == len(
        right
    ), f"unmatched: {left[len(right) :][:3]} {right[len(left) :][:3]}"


def _to_naive_utc(value: object) -> object:
    is_aware = isinstance(value, datetime) and value.tzinfo
    return value.astimezone(UTC).replace(tzinfo=None) if is_aware else value


def _sort_key(row: tuple) -> tuple:
    def value_sort_key(value: object) -> tuple:
        if value is None or value != value:
            return (0 if value is None else 2, 0)
        return (1, repr(value) if isinstance(value, list | dict) else value)

    return tuple(map(value_sort_key, row))


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (a != a and b != b)
    return a == b
