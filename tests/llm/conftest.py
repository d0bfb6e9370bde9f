"""Fixtures that provide corpus directories."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support.frames import make_dataframe

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
}


@pytest.fixture(scope="session")
def sample(data_root: Path) -> Path:
    """Return the path to the sample corpus."""
    return data_root / "sf0.01"


@pytest.fixture
def write_corpus(spark: SparkSession, tmp_path: Path) -> Callable[..., str]:
    """Return a function that writes a corpus from rows by table name; omitted tables are empty."""

    def write(**tables: list[tuple]) -> str:
        for name, schema in SCHEMAS.items():
            make_dataframe(spark, schema, tables.get(name, [])).write.parquet(
                f"{tmp_path}/{name}.parquet"
            )
        return str(tmp_path)

    return write
