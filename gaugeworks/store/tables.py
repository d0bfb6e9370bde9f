"""Warehouse table definitions."""

from __future__ import annotations

from dataclasses import dataclass

from gaugeworks import schemas


@dataclass(frozen=True)
class Table:
    """An append-only Parquet table. ``key`` identifies rows that have already been written.

    ``serial`` names a key column that increases over time, so lookups can skip older files.
    A ``version_key`` enables soft deletes: reads exclude rows matching ``WITHDRAWALS`` on that key.
    """

    name: str
    schema: str
    key: tuple[str, ...]
    partition_by: tuple[str, ...] = ()
    serial: str | None = None
    version_key: tuple[str, ...] = ()


INDUSTRIES = Table("industries", schemas.INDUSTRIES, ("industry_id",))
ASSETS = Table("assets", schemas.ASSETS, ("asset_id",))
EQUIPMENT = Table("equipment", schemas.EQUIPMENT, ("equipment_id",))
TAGS = Table("sensor_tags", schemas.SENSOR_TAGS, ("tag_id",))
CATALOG = (INDUSTRIES, ASSETS, EQUIPMENT, TAGS)

# Row lineage: the job, the source (upload, batch or request) and the position in that source.
_LINEAGE_SCHEMA = "job_id string, source_id long, source_row long"

READINGS = Table(
    "sensor_readings",
    f"{schemas.SENSOR_READINGS}, {_LINEAGE_SCHEMA}, segment string, month string, shard int",
    key=("tag_id", "ts"),
    partition_by=("segment", "month", "shard"),
    version_key=("reading_id",),
)
READING_IDS = Table("reading_ids", "last_id long", ("last_id",))
QUARANTINE = Table(
    "quarantine",
    f"""
    {_LINEAGE_SCHEMA}, ts_text string, value_text string, ts timestamp, value double,
    asset_id long, equipment_id long, tag_id long, quality string, outcome string,
    batch_id long, is_known boolean, own_quality string, ids_known boolean, blocks boolean,
    segment string
    """,
    key=("job_id", "source_id", "source_row"),
    partition_by=("segment",),
    version_key=("job_id", "source_id", "source_row", "is_known"),
)
# Tombstones: the original values of each withdrawn row and the change applied to it.
WITHDRAWALS = Table(
    "withdrawals",
    f"""
    reading_id long, {QUARANTINE.schema}, change string, new_quality string, new_outcome string,
    withdrawal_no long, withdrawn_at timestamp, taken_from string
    """,
    key=("taken_from", *QUARANTINE.version_key),
    partition_by=("taken_from",),
)
FINISHED_WITHDRAWALS = Table(
    "finished_withdrawals", "withdrawal_no long", ("withdrawal_no",)
)
UNPLACED_TAGS = Table(
    "unplaced_tags",
    "job_id string, tenant string, tag_name string",
    ("job_id", "tag_name"),
)
FINDINGS = Table(
    "findings",
    """
    job_id string, file_name string, batch_month date,
    rule_no int, stage string, n_rows long, reason string
    """,
    key=("job_id", "batch_month", "rule_no"),
)
BATCH_FINDINGS = Table(
    "batch_findings",
    "batch_id long, rule_no int, file_name string, stage string, n_rows long, reason string",
    key=("batch_id", "reason"),
)
LANDED_FILES = Table(
    "landed_files",
    """
    job_id string, upload_id long, submitted_at timestamp, tenant string, file_name string,
    size_bytes long, verdict string
    """,
    key=("job_id",),
)
FOLDER_MARKS = Table(
    "folder_marks",
    "name string, stamp long, marked_at timestamp, period string",
    key=("period", "name", "marked_at"),
    partition_by=("period",),
)
JOB_EVENTS = Table("job_events", schemas.JOB_EVENTS, ("job_id", "status"))
JOB_RESULTS = Table(
    "job_results",
    f"""
    job_id string, upload_id long, arrival long, tenant string, file_name string, layout string,
    problem string, records_processed long, records_loaded long, batches_loaded long,
    errors {schemas.ERRORS}, status string, duration_seconds double
    """,
    key=("job_id", "upload_id"),
    serial="upload_id",
)
VALIDATION_RESULTS = Table(
    "validation_results",
    f"""
    job_id string, tenant string, records_processed long, records_healthy long,
    n_batches long, loadable_batches long, errors {schemas.ERRORS}, status string
    """,
    key=("job_id", "tenant"),
)
LOAD_RESULTS = Table(
    "load_results",
    "request_id long, segment string, status string, n_loaded long, n_dropped long, n_healthy long",
    key=("request_id",),
    serial="request_id",
)
LOAD_REJECTIONS = Table(
    "load_rejections",
    "request_id long, line_no long, column_name string, status string, cause string, cell string",
    key=("request_id", "line_no", "column_name"),
)
CHUNK_FILES = Table(
    "chunk_files",
    """
    file string, digest long, segment string, status string, n_loaded long, n_dropped long,
    cause string, size_bytes long, modified_at timestamp
    """,
    key=("file", "digest", "status"),
)
CORRECTIONS = Table(
    "corrections",
    """
    reading_id long, old_value double, new_value double, old_quality string,
    batch_id long, row_seq long
    """,
    key=("reading_id", "batch_id", "row_seq"),
)
BATCH_LOG = Table(
    "batch_log",
    "batch_id long, job_id string, finished boolean",
    key=("batch_id", "finished"),
)
NOTICES = Table("notices", schemas.QUEUE_MESSAGES, ("message_id",), ("queue_name",))
QUALITY_EVENTS = Table("quality_events", schemas.QUEUE_MESSAGES, ("message_id",))
BAD_MESSAGES = Table(
    "bad_messages", schemas.QUEUE_MESSAGES, ("message_id",), serial="message_id"
)

# Auxiliary tables that are migrated along with a warehouse's readings.
SIDE_TABLES = (
    *CATALOG,
    *(READING_IDS, QUARANTINE, WITHDRAWALS, FINISHED_WITHDRAWALS, CORRECTIONS),
    *(LANDED_FILES, FOLDER_MARKS, JOB_EVENTS, JOB_RESULTS, FINDINGS, UNPLACED_TAGS),
    *(
        BATCH_LOG,
        BATCH_FINDINGS,
        VALIDATION_RESULTS,
        LOAD_RESULTS,
        LOAD_REJECTIONS,
        CHUNK_FILES,
    ),
    *(NOTICES, QUALITY_EVENTS, BAD_MESSAGES),
)
# Progress of consolidating the source warehouse at ``origin``, with its size at the time.
CONSOLIDATION_LOG = Table(
    "consolidation_log",
    "origin string, origin_bytes long, step string, finished boolean",
    key=("step", "finished"),
)
