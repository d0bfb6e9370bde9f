"""Tests for tenant-specific date formats and custom processing steps."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks import schemas
from gaugeworks.plans.ingest import ingest
from gaugeworks.plans.onboarding import ingest_by_sensor
from gaugeworks.snapshot import Snapshot
from gaugeworks.store import tables
from gaugeworks.store.warehouse import Warehouse
from tests.support import plant
from tests.support.awkward import generate_edge_case_tables
from tests.support.expected import summarise_by_sensor
from tests.support.frames import (
    assert_same_rows,
    make_dataframe,
    read_snapshot,
    tuples,
    write_snapshot,
)
from tests.support.service_model import Service


def make_uploads_df(spark, first_id: int, **contents: bytes) -> DataFrame:
    rows = [
        (upload_id, plant.AS_OF, f"{tenant} {upload_id}", tenant, "a.csv", 9, content)
        for upload_id, (tenant, content) in enumerate(contents.items(), first_id)
    ]
    return make_dataframe(spark, schemas.UPLOADS, rows)


def test_custom_step_and_day_first_dates_match_reference_model_for_all_layouts(
    spark, tmp_path
):
    def calibrate(readings: DataFrame) -> DataFrame:
        scaled = F.expr(
            "if(contains(tag_name, 'T'), if(value < 9, value * 2, NULL), value)"
        )
        return readings.withColumn("value", scaled)

    snapshot = Snapshot(
        spark, str(write_snapshot(tmp_path, generate_edge_case_tables(seed=24)))
    )
    formats = ["yyyy-MM-dd", "d/M/yyyy", "M/d/yyyy"]
    rows = read_snapshot(tmp_path)
    baseline = summarise_by_sensor(Service(rows), "SEA", lambda _, value: value)
    next(p for p in rows["tenant_profiles"] if p["tenant"] == "SEA")[
        "date_formats"
    ] = formats
    expected = summarise_by_sensor(
        Service(rows),
        "SEA",
        lambda name, v: (v * 2 if v < 9 else None) if "T" in name else v,
    )
    tenants = snapshot.tenants.extended("SEA", formats, calibrate)
    actual = ingest_by_sensor(
        snapshot.table("uploads"), tenants, snapshot.new_warehouse(), snapshot.rules
    )
    assert expected != baseline
    assert_same_rows(actual, expected)


def test_custom_step_can_modify_drop_and_add_readings_only_for_its_tenant(
    spark, tmp_path
):
    def step(readings: DataFrame) -> DataFrame:
        """Shift timestamps by 40 days, drop the -1 sentinel, and try to add rows to the next upload."""
        shifted_df = readings.filter("value != -1").withColumns(
            {
                "ts": F.expr("ts + INTERVAL 960 HOURS"),
                "value": F.expr("exp(value) / exp(1)"),
            }
        )
        return shifted_df.unionByName(
            shifted_df.withColumn("upload_id", F.col("upload_id") + 1)
        )

    profile = replace(
        plant.PROFILES[0], tenant="RIG", date_formats=["dd.MM.yyyy"], step=step
    )
    tenants = plant.tenants(spark).with_profile(profile)
    warehouse = Warehouse(spark, str(tmp_path))
    ingest(
        make_uploads_df(spark, 1, WELLS=b"ts,A\n2024-02-11,5\n"),
        tenants,
        warehouse,
        plant.RULES,
    )
    content = b"ts,A\n02.01.2024,1\n03.01.2024,1\n04.01.2024,-1\n05.01.2024,1e9\n2024-01-06,7\n"
    run = ingest(
        make_uploads_df(spark, 2, RIG=content, WELLS=content),
        tenants,
        warehouse,
        plant.RULES,
    )
    assert tuples(run.readings, "job_id", "line_no", "value", "quality") == [
        ("RIG 2", 2, 1.0, "outlier"),
        ("RIG 2", 3, 1.0, "saudavel"),
        ("RIG 2", 5, None, "outlier"),
        ("WELLS 3", 6, 7.0, "saudavel"),
    ]
    assert tuples(
        warehouse.read(tables.READINGS), "job_id", "month", "ts", "value"
    ) == [
        ("RIG 2", "2024-02", datetime(2024, 2, 12), 1.0),
        ("WELLS 1", "2024-02", datetime(2024, 2, 11), 5.0),
        ("WELLS 3", "2024-01", datetime(2024, 1, 6), 7.0),
    ]


def test_custom_step_dropping_required_column_fails_without_writing(spark, tmp_path):
    tenants = plant.tenants(spark).extended(
        "WELLS", step=lambda readings: readings.drop("line_no")
    )
    warehouse = Warehouse(spark, str(tmp_path))
    with pytest.raises(ValueError, match="WELLS must keep the columns .'line_no'."):
        ingest(
            make_uploads_df(spark, 1, WELLS=b"ts,A\n2024-01-01,5\n"),
            tenants,
            warehouse,
            plant.RULES,
        )
    assert not any(map(warehouse.has_written, (tables.READINGS, tables.JOB_RESULTS)))


def test_replacing_profile_clears_date_formats_and_step(spark):
    extended = plant.tenants(spark).extended(
        "WELLS", ["d/M/yy"], lambda readings: readings
    )
    assert extended.date_formats == {"WELLS": ("d/M/yy",)} and list(extended.steps) == [
        "WELLS"
    ]
    restored = extended.with_profile(plant.PROFILES[0])
    assert not restored.date_formats and not restored.steps
    with pytest.raises(ValueError, match="no date format"):
        replace(plant.PROFILES[0], date_formats=["d/M"])
