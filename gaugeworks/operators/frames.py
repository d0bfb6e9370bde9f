"""Common DataFrame utilities."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that they are evaluated exactly once per row.

    With ``withColumn``, predicate pushdown inlines the whole expression into every filter that
    references the column. Wrapping the columns in a single-row generator prevents this.
    """
    struct_col = F.struct(*[column.alias(name) for name, column in columns.items()])
    return rows.select("*", F.inline(F.array(struct_col)))


def add_pushdown_barrier(rows: DataFrame, *col_names: str) -> DataFrame:
    """Prevent downstream filters from re-evaluating existing expensive columns.

    See :func:`with_columns_evaluated_once`.
    """
    other_cols = [name for name in rows.columns if name not in col_names]
    return rows.select(*other_cols, F.inline(F.array(F.struct(*col_names))))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_local_df(
    spark: SparkSession, records: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of settings or offsets, with size statistics for Spark."""
    spark_schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(list(records), schema=to_arrow_schema(spark_schema))
    return spark.createDataFrame(table, spark_schema)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    row = F.lit(None).cast(StructType.fromDDL(schema)).alias("row")
    return spark.range(0).select(row).select("row.*").limit(0)


def conform_to_schema(rows: DataFrame, schema: str) -> DataFrame:
    """Select and cast the columns in ``schema``, filling missing columns with nulls."""
    existing_cols = set(rows.columns)
    return rows.selectExpr(
        *[
            f"CAST({field.name if field.name in existing_cols else 'NULL'}"
            f" AS {field.dataType.simpleString()}) AS {field.name}"
            for field in StructType.fromDDL(schema)
        ]
    )
