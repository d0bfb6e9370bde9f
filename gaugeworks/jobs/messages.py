"""Encode and decode the service's two JSON message types: upload notices and quality events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions.text import base_name
from gaugeworks.operators.frames import with_columns_evaluated_once
from gaugeworks.sources.spool import spool_path

NOTICE, QUALITY, BAD = "notice", "quality", "bad"
UPLOAD_QUEUE_PREFIX = "upload."
QUALITY_QUEUE = "quality.events"

# Fields of each message type.
NOTICE_FIELDS = ("job_id", "tenant", "file_path", "filename")
EVENT_COUNTS = (
    "records_processed",
    "records_healthy",
    "records_outlier",
    "records_spike",
    "records_frozen",
    "records_duplicate",
)
EVENT_FIELDS = ("job_id", "tenant", "filename", *EVENT_COUNTS)

_FIELDS_BY_KIND = {NOTICE: NOTICE_FIELDS, QUALITY: EVENT_FIELDS}
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def decode(messages: DataFrame) -> DataFrame:
    """Add each message's ``kind`` and typed fields. Supports streaming DataFrames.

    A message is marked ``BAD``, with all fields null, unless its body is a single JSON object
    containing every field required for its queue, each with the correct JSON type.
    """
    parsed_df = with_columns_evaluated_once(
        messages, _json=_parse_object(F.col("body"))
    )
    typed_df = with_columns_evaluated_once(
        parsed_df,
        **{name: _get_typed_field(name, "STRING") for name in NOTICE_FIELDS},
        **{name: _get_typed_field(name, "BIGINT") for name in EVENT_COUNTS},
    )

    def has_required_fields(*names: str) -> Column:
        return F.expr(
            " AND ".join(f"{name} IS NOT NULL" for name in ("job_id", "tenant", *names))
        )

    is_notice = F.col("queue_name").startswith(
        UPLOAD_QUEUE_PREFIX
    ) & has_required_fields("file_path")
    is_event = (F.col("queue_name") == QUALITY_QUEUE) & has_required_fields(
        *EVENT_COUNTS
    )
    kind = F.when(is_notice, NOTICE).when(is_event, QUALITY).otherwise(BAD)

    def get_field_or_null(name: str) -> Column:
        kinds_with_field = [
            message_kind
            for message_kind, fields in _FIELDS_BY_KIND.items()
            if name in fields
        ]
        return F.when(F.col("kind").isin(kinds_with_field), F.col(name)).alias(name)

    fields = map(get_field_or_null, (*NOTICE_FIELDS, *EVENT_COUNTS))
    return typed_df.withColumn("kind", kind).select(*messages.columns, "kind", *fields)


def filter_by_kind(messages: DataFrame, *kinds: str) -> DataFrame:
    """Return the decoded messages of the given kinds, including redeliveries."""
    return decode(messages).filter(F.col("kind").isin(*kinds))


def build_notice_messages(files: DataFrame) -> DataFrame:
    """Build one notice per upload, routed to its tenant's queue."""
    body = F.struct(
        "job_id",
        "tenant",
        spool_path("job_id", "file_name").alias("file_path"),
        base_name("file_name").alias("filename"),
    )
    return files.select(
        F.col("upload_id").alias("message_id"),
        F.col("submitted_at").alias("published_at"),
        F.concat(F.lit(UPLOAD_QUEUE_PREFIX), F.lower("tenant")).alias("queue_name"),
        F.to_json(body).alias("body"),
    )


def build_quality_messages(events: DataFrame) -> DataFrame:
    """Build one message per quality event, with an id derived from the job for deduplication."""
    return events.select(
        F.xxhash64("job_id", "tenant").alias("message_id"),
        F.current_timestamp().alias("published_at"),
        F.lit(QUALITY_QUEUE).alias("queue_name"),
        F.to_json(F.struct(*EVENT_FIELDS), {"ignoreNullFields": "false"}).alias("body"),
    )


def _parse_object(body: Column) -> Column:
    """Parse the known fields of a JSON object as variants, preserving their JSON types.

    Spark's parser stops after the first value and returns partial results for truncated input.
    The body is therefore wrapped in an envelope whose last field is parsed only if the body is
    complete. It must also parse as a single array element, which rejects bodies that inject
    their own fields into the envelope.
    """
    fields = ", ".join(f"{name}: variant" for name in (*NOTICE_FIELDS, *EVENT_COUNTS))
    size = F.octet_length(body)
    envelope = F.from_json(
        F.concat(
            F.lit('{"body":'), body, F.lit(',"size":'), size.cast("string"), F.lit("}")
        ),
        f"body struct<{fields}>, size int",
        _STRICT_JSON_OPTIONS,
    )
    is_single_value = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    valid_envelopes = F.filter(
        F.array(envelope), lambda parsed: (parsed["size"] == size) & is_single_value
    )
    return F.get(valid_envelopes, 0)["body"]


def _get_typed_field(name: str, sql_type: str) -> Column:
    value = f"_json.{name}"
    return F.expr(
        f"if(schema_of_variant({value}) = '{sql_type}', {value}::{sql_type}, NULL)"
    )
