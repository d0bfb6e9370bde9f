"""Restore or migrate a store from a folder of exported CSV chunks.

All stored values round-trip unchanged, including reading ids. The target should therefore be
empty or contain only readings from the same source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.catalog.lookups import ID_COLUMNS, Catalog
from gaugeworks.functions.text import position_of, split_fields, decode_utf8
from gaugeworks.functions.times import parse_time
from gaugeworks.lineage import materialize
from gaugeworks.operators.frames import with_columns_evaluated_once
from gaugeworks.paths import qualified_path
from gaugeworks.plans.bulk_load import FAILED_CHUNK, LOADED
from gaugeworks.sources import landing, tree
from gaugeworks.store.readings import restore_readings
from gaugeworks.store.tables import CHUNK_FILES
from gaugeworks.store.warehouse import Warehouse

REQUIRED_COLUMNS = ("reading_id", "timestamp", "value", *ID_COLUMNS)

_FILE_VERSION_COLUMNS = ("file", "size_bytes", "modified_at")
_FILE_COLUMNS = (*_FILE_VERSION_COLUMNS, "digest", "segment")
_COUNT_COLUMNS = ("n_loaded", "n_dropped")
# A record ends at a line break outside quotes.
_RECORD_PATTERN = r'(?:[^"\r\n]++|"[^"]*+"|")++'
# Export formats for ids, numbers and timestamps.
_INTEGER_PATTERN = r"\A-?\d++\z"
_DOUBLE_PATTERN = (
    r"\A(?:NaN|[+-]?(?:Inf|Infinity|(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?))\z"
)
_TIMESTAMP_PATTERN = r"\A[+-]?\d{4,6}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{6}Z\z"


def load_chunk_files(folder: str, warehouse: Warehouse) -> DataFrame:
    """Load each file under ``<folder>/segment=<name>/`` all-or-nothing; return per-file results.

    Each file is parsed using its own header. Rows without a ``tag_id`` are dropped. A file fails if
    it lacks a segment or a required column, or if any remaining row has a malformed field or an id
    missing from the catalog. Failed files are retried on the next run. Loaded files are skipped
    without being opened if their size and modification time are unchanged, and otherwise skipped
    if their content hash matches.
    """
    files = _list_changed_files(folder, warehouse).withColumn(
        "digest", F.xxhash64("content")
    )
    records = materialize(_parse_records(files))
    file_statuses = materialize(_validate_files(records, warehouse.catalog))
    is_valid = F.col("status") == LOADED
    loaded = materialize(
        warehouse.missing_from(CHUNK_FILES, file_statuses.filter(is_valid))
    )
    results = loaded.unionByName(file_statuses.filter(~is_valid))
    restore_readings(
        warehouse, records.filter("kept").join(loaded, "file", "left_semi")
    )
    warehouse.append_missing(CHUNK_FILES, results)
    return results


def _list_changed_files(folder: str, warehouse: Warehouse) -> DataFrame:
    """Return new, modified and previously failed files with their content.

    Listing is distributed because a large store has too many chunks for one process to list.
    """
    listed = landing.filter_visible_files(tree.list_tree(warehouse.spark, folder).files)
    path = F.concat(F.lit(qualified_path(warehouse.spark, folder)), "name")
    # Spark percent-encodes partition values and writes empty ones as the Hive default partition.
    escaped = F.regexp_substr(path, F.lit(r"(?<=/segment=)[^/]*(?=/)"))
    unescaped = F.try_url_decode(F.replace(escaped, F.lit("+"), F.lit("%2B")))
    file_metadata = listed.select(
        "name",
        "modified_at",
        F.substr("name", F.lit(2)).alias("file"),
        F.col("length").alias("size_bytes"),
        F.lit(LOADED).alias("status"),
        F.replace(unescaped, F.lit("__HIVE_DEFAULT_PARTITION__")).alias("segment"),
    )
    changed = warehouse.missing_from(
        CHUNK_FILES, file_metadata, [*_FILE_VERSION_COLUMNS, "status"]
    )
    return tree.with_bytes(changed, folder).dropna(subset="content")


def _parse_records(files: DataFrame) -> DataFrame:
    """Return one row per CSV record, with any error in ``fault``. ``kept`` is null for headers."""
    comma = F.lit(",")
    decoded = with_columns_evaluated_once(files, text=decode_utf8(F.col("content")))
    decoded = with_columns_evaluated_once(
        decoded, records=F.regexp_extract_all("text", F.lit(_RECORD_PATTERN), 0)
    )
    decoded = with_columns_evaluated_once(
        decoded, header=split_fields(F.get("records", 0), comma)
    )
    missing_columns = F.array_except(
        F.lit(list(REQUIRED_COLUMNS)), F.coalesce("header", F.array())
    )
    header_error = F.concat(F.lit("missing_column: "), F.get(missing_columns, 0))
    file_error = F.when(F.isnull("segment"), "no_segment").otherwise(header_error)
    decoded = with_columns_evaluated_once(decoded, refusal=file_error)
    records = decoded.select(
        *_FILE_COLUMNS, "header", "refusal", F.posexplode_outer("records")
    )
    records = with_columns_evaluated_once(
        records, fields=split_fields(F.col("col"), comma)
    )

    def get_field(name: str) -> Column:
        return F.nullif(
            F.try_element_at("fields", position_of("header", name)), F.lit("")
        )

    def cast_if_matches(name: str, pattern: str, sql_type: str) -> Column:
        return F.when(F.col(name).rlike(pattern), F.col(name).try_cast(sql_type))

    raw_fields = with_columns_evaluated_once(
        records, **{name: get_field(name) for name in (*REQUIRED_COLUMNS, "quality")}
    )
    timestamp = F.coalesce(
        cast_if_matches("timestamp", _TIMESTAMP_PATTERN, "timestamp"),
        parse_time(F.col("timestamp")),
    )
    typed_fields = F.struct(
        *[
            cast_if_matches(name, _INTEGER_PATTERN, "long").alias(name)
            for name in ("reading_id", *ID_COLUMNS)
        ],
        timestamp.alias("timestamp"),
        cast_if_matches("value", _DOUBLE_PATTERN, "double").alias("value"),
    )
    has_tag_id = F.when(F.col("pos") > 0, F.isnotnull("tag_id"))

    def get_parse_error(name: str) -> Column:
        must_parse = F.isnotnull(name) if name in ID_COLUMNS else F.lit(True)
        return F.when(
            has_tag_id & must_parse & F.isnull(f"read.{name}"), f"malformed: {name}"
        )

    parsed = with_columns_evaluated_once(raw_fields, read=typed_fields)
    error = F.coalesce("refusal", *map(get_parse_error, REQUIRED_COLUMNS))
    result = parsed.select(
        *_FILE_COLUMNS,
        has_tag_id.alias("kept"),
        error.alias("fault"),
        "read.*",
        "quality",
    )
    return result.withColumnRenamed("timestamp", "ts")


def _validate_files(records: DataFrame, catalog: Catalog) -> DataFrame:
    """Return each file's status and counts. Ids are checked per file and sensor, not per row."""
    record_counts = materialize(
        records.groupBy(*_FILE_COLUMNS, "kept", "fault", *ID_COLUMNS).count()
    )
    used_ids = (
        record_counts.filter("kept")
        .unpivot("file", list(ID_COLUMNS), "column_name", "id")
        .dropna()
    )
    unknown_ids = used_ids.distinct().join(
        catalog.ids(), ["column_name", "id"], "left_anti"
    )
    unknown_id_error = F.min(F.format_string("unknown_id: %s %d", "column_name", "id"))
    totals = record_counts.groupBy(*_FILE_COLUMNS).agg(
        F.min("fault").alias("fault"),
        F.sum(F.when(F.col("kept"), F.col("count"))).alias("n_loaded"),
        F.sum(F.when(~F.col("kept"), F.col("count"))).alias("n_dropped"),
    )
    unknown_ids = unknown_ids.groupBy("file").agg(unknown_id_error.alias("unknown_id"))
    cause = F.coalesce("fault", "unknown_id")
    counts = [
        F.zeroifnull(F.when(cause.isNull(), F.col(name))).alias(name)
        for name in _COUNT_COLUMNS
    ]
    status = F.when(cause.isNull(), LOADED).otherwise(FAILED_CHUNK).alias("status")
    file_summaries = totals.join(unknown_ids, "file", "left")
    return file_summaries.select(*_FILE_COLUMNS, status, *counts, cause.alias("cause"))
