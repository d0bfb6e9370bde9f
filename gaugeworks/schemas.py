"""Schemas of the library's input tables, and constants for their status and label values."""

# Job statuses, in lifecycle order.
PENDING = "PENDING"
RUNNING = "RUNNING"
DONE = "DONE"
FAILED = "FAILED"

# Pipeline stages that can produce a finding.
PARSE = "parse"
VALIDATE = "validate"
UPLOAD = "upload"

# Quality labels. 'saudavel' means healthy and 'congelado' frozen.
HEALTHY = "saudavel"
OUTLIER = "outlier"
SPIKE = "spike"
FROZEN = "congelado"
OUTLIER_SPIKE = "outlier_spike"
FROZEN_SPIKE = "congelado_spike"
OUTLIER_FROZEN = "outlier_congelado"

# Outcomes for a validated row: stored, or quarantined for one of four reasons.
STORED = "stored"
UNKNOWN_TENANT = "unknown_tenant"
UNHEALTHY = "unhealthy"
UNKNOWN_ID = "unknown_id"
REPEAT = "repeat"

TENANT_PROFILES = """
    tenant string, segment string, extensions array<string>, decimal_mark string,
    tag_mode string, time_columns array<string>, first_column_time boolean,
    default_asset string, default_equipment string, default_code string, new_tag_type string,
    signal_labels array<struct<tag: string, label: string>>,
    spike_alert_pct int, frozen_alert_pct int, date_formats array<string>
"""
CONTEXT_RULES = """
    rule_id long, tenant string, pattern string,
    asset_name string, equipment_name string, equipment_code string
"""
INDUSTRIES = "industry_id long, name string"
ASSETS = "asset_id long, segment string, name string, industry_id long, state string"
EQUIPMENT = "equipment_id long, segment string, name string, code string, asset_id long"
# auto_registered marks tags created by ingestion. A manually created catalog may lack the column.
SENSOR_TAGS = """
    tag_id long, segment string, name string, description string, signal_label string,
    tag_type string, unit string, equipment_id long, auto_registered boolean
"""
SENSOR_READINGS = """
    reading_id long, ts timestamp, value double,
    asset_id long, equipment_id long, tag_id long, quality string
"""
STAGED_READINGS = """
    batch_id long, row_seq long, job_id string, tenant string, file_name string,
    received_at timestamp, ts_text string, value_text string,
    asset_id long, equipment_id long, tag_id long
"""
UPLOADS = """
    upload_id long, submitted_at timestamp, job_id string, tenant string, file_name string,
    size_bytes long, content binary
"""
# File path relative to the landing directory. The first path component is the tenant.
MANIFEST = "path string"
LOAD_REQUESTS = """
    request_id long, received_at timestamp, tenant string, file_name string, body string
"""
ERRORS = "array<struct<file: string, stage: string, reason: string>>"
JOB_OUTCOME = f"""
    struct<
        records_processed: long, batches_loaded: long, errors: {ERRORS}, duration_seconds: double
    >
"""
JOB_EVENTS = f"""
    event_id long, job_id string, event_at timestamp, status string, tenant string,
    file_name string, outcome {JOB_OUTCOME}
"""
QUEUE_MESSAGES = (
    "message_id long, published_at timestamp, queue_name string, body string"
)
