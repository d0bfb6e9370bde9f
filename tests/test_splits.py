"""Test reading text files as byte-range splits. All content, fuzzed or not, is synthetic."""

from __future__ import annotations

from pathlib import Path
from random import Random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks import schemas
from gaugeworks.sources import delimited, landing, logger
from gaugeworks.sources.admission import get_accepted_uploads
from gaugeworks.sources.splits import SplitTexts
from tests.support import plant
from tests.support.effort import sum_plan_metric
from tests.support.frames import make_dataframe, settings, tuples
from tests.test_sources import FUZZ_FRAGMENTS


def split_size_conf(n_bytes: int) -> dict[str, str]:
    limits = {"maxPartitionBytes": n_bytes, "openCostInBytes": 0, "maxPartitionNum": 16}
    return {f"spark.sql.files.{name}": str(value) for name, value in limits.items()}


def write_uploads(spark, folder: Path, files: dict[str, bytes]) -> DataFrame:
    """Write ``files`` to ``folder`` and return upload rows with their content and path (``name``)."""
    for name, content in files.items():
        (folder / name).write_bytes(content)
    rows = [
        (upload_id, plant.AS_OF, name, "WELLS", name, len(content), content, f"/{name}")
        for upload_id, (name, content) in enumerate(files.items())
    ]
    return make_dataframe(spark, f"{schemas.UPLOADS}, name string", rows)


def fetch_admitted_uploads(
    uploads_df: DataFrame, folder: Path
) -> tuple[DataFrame, SplitTexts]:
    fetched = landing.fetch(uploads_df.drop("content"), str(folder), long_bytes=1)
    return (
        get_accepted_uploads(
            fetched.uploads, plant.tenants(uploads_df.sparkSession).profiles
        ),
        fetched.split,
    )


@pytest.mark.parametrize(
    ("name", "lead", "cells_of"),
    [
        ("a.csv", b"\xef\xbb\xbf\r\nnumber;\n", delimited.csv_cells),
        ("a.txt", b"Reg;Data;Hora\r\n;\xb0C\r", logger.logger_cells),
    ],
)
def test_large_file_preserves_line_numbers_without_shuffle(
    spark, tmp_path, name, lead, cells_of
):
    rng, n_lines = Random(1), 60_000
    delimiter = b";" if name.endswith(".txt") else b""
    lines = [
        b"%d%s%s" % (n, delimiter, rng.choice([b"\n", b"\r\n", b"\r"]))
        for n in range(3, n_lines)
    ]
    uploads_df = write_uploads(spark, tmp_path, {name: lead + b"".join(lines)})
    with settings(spark, split_size_conf(20_000)):
        files_df, split_texts = fetch_admitted_uploads(uploads_df, tmp_path)
    cells_df = (
        cells_of(files_df, split_texts)
        .filter("col_no = 1")
        .withColumn("task", F.spark_partition_id())
    )
    rows = cells_df.collect()
    assert sorted(row.line_no for row in rows) == list(range(3, n_lines))
    assert all(row.cell == str(row.line_no) for row in rows)
    assert len({row.task for row in rows}) > 1
    assert all(
        sum_plan_metric(cells_df, "shuffleRecordsWritten", c) == 0
        for c in ("bytes", "line")
    )


def test_split_reads_match_whole_file_reads_on_fuzzed_files(spark, tmp_path):
    rng, stems = Random(2), ["a", "b c+%41é#", "_hidden", "[x]*", "a:b"]
    files = {
        f"{rng.choice(stems[:2] * 9 + stems)}{index}{extension}": b"".join(
            rng.choices([*FUZZ_FRAGMENTS[extension] * 9, b"\xff"], k=rng.randrange(40))
        )
        for index, extension in enumerate(list(FUZZ_FRAGMENTS) * 150)
    }
    uploads_df = write_uploads(
        spark, tmp_path, {**files, "mark.csv": b"\xef\xbb\xbf", "ends.csv": b"\r\n\n"}
    )
    whole_files_df = get_accepted_uploads(uploads_df, plant.tenants(spark).profiles)
    with settings(spark, split_size_conf(13)):
        files, split_texts = fetch_admitted_uploads(uploads_df, tmp_path)
    assert 200 < split_texts.upload_ids.distinct().count() < 290

    def read_csv_lines(*args) -> DataFrame:
        return delimited.read_file_lines(
            *args, delimited.layouts.DELIMITED, "layout", "time_col"
        )

    for read_lines in (read_csv_lines, logger.logger_lines):
        expected, actual = (
            tuples(read_lines(*args).filter("fields IS NOT NULL OR line_no = 1"))
            for args in ((whole_files_df, None), (files, split_texts))
        )
        assert len(expected) > 200 and actual == expected


def test_table_with_many_files_is_parsed_without_shuffle(spark, tmp_path):
    n_files = 2 * spark.sparkContext.defaultParallelism
    uploads_df = write_uploads(
        spark, tmp_path, {f"{n}.csv": b"a\n1\n" for n in range(n_files)}
    )
    uploads_df.write.option("maxRecordsPerFile", 1).parquet(str(tmp_path / "uploads"))
    parquet_df = spark.read.parquet(str(tmp_path / "uploads"))
    cells_df = delimited.csv_cells(
        get_accepted_uploads(parquet_df, plant.tenants(spark).profiles)
    )
    assert len(cells_df.collect()) == n_files
    assert sum_plan_metric(cells_df, "shuffleRecordsWritten", "block") == 0
