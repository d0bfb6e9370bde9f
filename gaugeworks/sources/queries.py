"""Queries that validate, read and reshape the uploaded files in a snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.jobs.ledger import submit_jobs
from gaugeworks.jobs.outcomes import failure_findings
from gaugeworks.lineage import checkpoint
from gaugeworks.snapshot import Snapshot
from gaugeworks.sources import delimited, layouts, logger, workbook
from gaugeworks.sources.admission import ACCEPTED, with_admission_status
from gaugeworks.sources.conversion import extract_channels, convert_to_cells
from gaugeworks.sources.losses import count_dropped_cells
from gaugeworks.store import tables


def file_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run admission checks on every upload, and submit a job for each accepted file."""
    snapshot = Snapshot(spark, data_dir)
    checked_uploads = with_admission_status(
        snapshot.table("uploads"), snapshot.table("tenant_profiles")
    )
    submit_jobs(
        snapshot.empty_warehouse(), checked_uploads.filter(F.col("verdict") == ACCEPTED)
    )
    return checked_uploads.select(
        "upload_id", "job_id", "extension", "verdict", "segment"
    )


def layout_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the layout, time column and column count of every admitted file."""
    files = layouts.detect_layouts(Snapshot(spark, data_dir).admitted_files)
    return files.selectExpr(
        "upload_id", "layout", "time_col", "array_size(header) AS n_columns"
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cells of all admitted CSV files, using each file's own header and delimiter."""
    return delimited.csv_cells(Snapshot(spark, data_dir).admitted_files)


def logger_txt_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the record cells of all admitted data logger dumps."""
    return logger.logger_cells(Snapshot(spark, data_dir).admitted_files)


def xlsx_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read cells from each admitted workbook's first sheet; record unreadable files as findings."""
    snapshot = Snapshot(spark, data_dir)
    files = snapshot.admitted_files
    rows = checkpoint(workbook.read_sheet_rows(files))
    unreadable = rows.filter(F.isnotnull("failure")).join(files, "upload_id")
    findings = unreadable.select("job_id", "file_name", F.inline(failure_findings()))
    snapshot.empty_warehouse().append(tables.FINDINGS, findings)
    return workbook.explode_sheet_cells(rows)


def unpivot_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot all multi-sensor CSV files into a long table of sensor, time text and value text."""
    return delimited.unpivot(Snapshot(spark, data_dir).admitted_files)


def file_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sensor tag and equipment alias of each single-sensor file."""
    files = Snapshot(spark, data_dir).admitted_files
    channels = extract_channels(convert_to_cells(files, layouts.ONE_SENSOR), files)
    return channels.selectExpr(
        "upload_id", "layout", "tag_name", "alias AS equipment_alias"
    )


def conversion_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cells dropped from each multi-sensor file before validation, by reason."""
    snapshot = Snapshot(spark, data_dir)
    return count_dropped_cells(
        snapshot.admitted_files, snapshot.tenants, snapshot.catalog
    )
