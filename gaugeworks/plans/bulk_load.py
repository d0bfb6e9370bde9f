"""Bulk load of CSV chunks that already contain catalog ids. Each chunk is all-or-nothing.

Chunks are trusted: their readings skip quality checks and keep their own quality label.

Parsing writes invalid lines to a separate partition, so reporting rejection reasons scans only
those few lines. Valid lines are scanned only if an id is missing from the catalog, and a clean
load needs no such scan.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.catalog.lookups import ID_COLUMNS, Catalog
from gaugeworks.functions.numbers import parse_id, parse_number
from gaugeworks.functions.text import cell_at, position_of
from gaugeworks.functions.times import parse_time
from gaugeworks.lineage import materialize
from gaugeworks.metrics import write_with_metrics
from gaugeworks.operators.frames import union_all, with_columns_evaluated_once
from gaugeworks.operators.joins import attach
from gaugeworks.quality.rules import is_healthy
from gaugeworks.schemas import HEALTHY
from gaugeworks.session import run_concurrently
from gaugeworks.sources.delimited import parse_csv_lines, read_chunks
from gaugeworks.store.readings import merge_readings, store_readings
from gaugeworks.store.tables import LOAD_REJECTIONS, LOAD_RESULTS
from gaugeworks.store.warehouse import Warehouse
from gaugeworks.tenants import with_segment

LOADED, FAILED_CHUNK = "loaded", "failed"
REQUIRED_COLUMNS = ("timestamp", "value", *ID_COLUMNS)


def load_chunks(
    requests: DataFrame, profiles: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Append the readings of valid requests, including duplicates; return each request's result."""
    return _load_requests(requests, profiles, warehouse, store_readings)


def merge_chunks(
    requests: DataFrame, profiles: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Like :func:`load_chunks`, but skip completed requests and existing (sensor, timestamp) keys.

    Requests are marked complete after their readings are written. If a run fails in between, the
    retry is idempotent because readings that already exist are skipped.
    """
    pending_df = warehouse.missing_from(LOAD_RESULTS, requests)
    return _load_requests(
        pending_df,
        profiles,
        warehouse,
        lambda target, df, _: merge_readings(target, df),
    )


def _load_requests(
    requests: DataFrame,
    profiles: DataFrame,
    warehouse: Warehouse,
    store: Callable[[Warehouse, DataFrame, int], object],
) -> DataFrame:
    """Load valid requests and record rejection reasons for the rest, then record all results."""
    catalog = warehouse.catalog
    is_faulty = F.col("is_faulty")
    is_loaded = F.col("status") == LOADED
    lines_df, parse_metrics = write_with_metrics(
        _parse_requests(with_segment(requests, profiles)),
        partial(materialize, partition_by=["is_faulty"]),
        n_faulty=F.count_if(is_faulty),
    )
    unknown_id_request = F.when(F.col("has_unknown_id"), F.col("request_id"))
    results_df, result_metrics = write_with_metrics(
        _summarise_requests(lines_df, catalog),
        materialize,
        n_readings=F.zeroifnull(F.sum("n_loaded")),
        n_failed=F.count_if(F.col("status") == FAILED_CHUNK),
        first_stranger=F.min(unknown_id_request),
        last_stranger=F.max(unknown_id_request),
    )
    valid_df = readings_df = lines_df.filter(~is_faulty & F.col("kept"))
    if result_metrics.n_failed:
        readings_df = valid_df.join(
            results_df.filter(~is_loaded), "request_id", "left_anti"
        )
    readings_df = readings_df.selectExpr(
        "*", "request_id AS source_id", "line_no AS source_row"
    )
    suspect_dfs = [lines_df.filter(is_faulty)] if parse_metrics.n_faulty else []
    if result_metrics.first_stranger is not None:
        in_request_range = F.col("request_id").between(
            result_metrics.first_stranger, result_metrics.last_stranger
        )
        unknown_id_requests_df = results_df.filter("has_unknown_id")
        suspect_dfs.append(
            valid_df.filter(in_request_range).join(
                unknown_id_requests_df, "request_id", "left_semi"
            )
        )

    def write_rejections() -> None:
        if suspect_dfs:
            warehouse.append_missing(
                LOAD_REJECTIONS, _faults(union_all(suspect_dfs), catalog)
            )

    run_concurrently(
        warehouse.spark,
        lambda: store(warehouse, readings_df, result_metrics.n_readings),
        write_rejections,
    )
    warehouse.append(LOAD_RESULTS, results_df)
    return results_df.drop("has_unknown_id")


def _summarise_requests(lines_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Return each request's status and counts, and whether any valid line ``has_unknown_id``."""
    is_kept = F.col("kept")
    is_faulty = F.col("is_faulty")
    # Pre-aggregate so ids are validated once per request and sensor, not once per line.
    counts_df = lines_df.groupBy(
        "request_id", "segment", "refusal", "is_faulty", *ID_COLUMNS
    ).agg(
        F.count_if(is_kept).alias("n_loaded"),
        F.count_if(~is_kept).alias("n_dropped"),
        F.count_if(is_kept & is_healthy()).alias("n_healthy"),
    )
    has_unknown_id = F.bool_or(
        ~is_faulty & (F.col("n_loaded") > 0) & ~F.col("ids_known")
    )
    has_errors = F.bool_or(is_faulty) | has_unknown_id
    status = F.coalesce("refusal", F.when(has_errors, FAILED_CHUNK).otherwise(LOADED))
    count_exprs = [
        F.when(status == LOADED, F.sum(name)).otherwise(0).alias(name)
        for name in ("n_loaded", "n_dropped", "n_healthy")
    ]
    per_request = catalog.with_id_check(counts_df).groupBy(
        "request_id", "segment", "refusal"
    )
    agg_exprs = (
        status.alias("status"),
        *count_exprs,
        has_unknown_id.alias("has_unknown_id"),
    )
    return per_request.agg(*agg_exprs).drop("refusal")


def _faults(suspect_lines: DataFrame, catalog: Catalog) -> DataFrame:
    """Return one row per missing column, invalid cell or other error in rejected requests."""
    rejected_df = suspect_lines.withColumn(
        "status", F.coalesce("refusal", F.lit(FAILED_CHUNK))
    )
    rejected_requests_df = rejected_df.filter(F.isnotnull("refusal")).select(
        "request_id", "status", "absent"
    )
    request_errors_df = rejected_requests_df.withColumn(
        "column_name", F.explode_outer("absent")
    ).withColumn(
        "cause",
        F.when(F.isnotnull("column_name"), "missing_column")
        .when(F.col("status") == "invalid", "no_header")
        .otherwise(F.col("status")),
    )

    def build_cell_struct(name: str) -> Column:
        raw_text = F.coalesce(f"{name}_text", F.col(name).cast("string"))
        parsed_id = F.col(name) if name in ID_COLUMNS else F.lit(None).cast("long")
        return F.struct(
            F.lit(name).alias("column_name"),
            raw_text.alias("cell"),
            parsed_id.alias("id"),
        )

    lines_df = rejected_df.filter(F.isnull("refusal"))
    cells_df = lines_df.select(
        "*", F.inline(F.array(*map(build_cell_struct, ("value", *ID_COLUMNS))))
    )
    is_value = F.col("column_name") == "value"
    suspect_cells_df = cells_df.filter(~is_value | F.isnull("value"))
    cell_errors_df = attach(
        suspect_cells_df, catalog.ids(), ["column_name", "id"], "left_anti"
    ).withColumn(
        "cause",
        F.when(is_value, "bad_value")
        .when(F.isnull("cell"), "null_id")
        .when(F.isnull("id"), "malformed_id")
        .otherwise("unknown_id"),
    )
    return union_all([request_errors_df, cell_errors_df])


def _parse_requests(requests: DataFrame) -> DataFrame:
    """Parse requests into one row per line, or a single row for a request-level rejection.

    ``kept`` is null for lines without data, and false for incomplete ones.
    """
    missing_columns = F.array_except(F.lit(list(REQUIRED_COLUMNS)), "header")
    rejection_reason = (
        F.when(F.isnull("segment"), "unknown_tenant")
        .when(F.isnull("header"), "invalid")
        .when(F.size(missing_columns) > 0, "missing_columns")
    )
    chunks_df = read_chunks(requests).withColumn("refusal", rejection_reason)

    def get_cell(name: str) -> Column:
        return cell_at("fields", position_of("header", name))

    lines_df = parse_csv_lines(chunks_df, "request_id", "segment", "refusal")
    raw_df = with_columns_evaluated_once(
        lines_df.filter(F.isnull("refusal") | (F.col("line_no") == 1)),
        **{f"{name}_text": get_cell(name) for name in REQUIRED_COLUMNS},
    )
    parsed_df = with_columns_evaluated_once(
        raw_df,
        ts=parse_time(F.col("timestamp_text")),
        value=parse_number(F.col("value_text")),
        **{name: parse_id(F.col(f"{name}_text")) for name in ID_COLUMNS},
    )
    is_complete = F.expr(
        "ts IS NOT NULL AND value_text IS NOT NULL AND tag_id_text IS NOT NULL"
    )
    is_kept = F.when(F.isnotnull("fields"), is_complete)
    has_null_field = F.greatest(*[F.isnull(name) for name in ("value", *ID_COLUMNS)])
    quality = F.when(
        F.array_contains("header", "quality"), get_cell("quality")
    ).otherwise(HEALTHY)
    return parsed_df.select(
        "request_id",
        "segment",
        "refusal",
        F.when(F.col("refusal") == "missing_columns", missing_columns).alias("absent"),
        "line_no",
        is_kept.alias("kept"),
        "ts",
        "value",
        *ID_COLUMNS,
        quality.alias("quality"),
        # Keep a cell's raw text only when it cannot be reconstructed from the parsed value.
        F.when(F.isnull("value"), F.col("value_text")).alias("value_text"),
        *[
            F.expr(f"nullif({name}_text, string({name})) AS {name}_text")
            for name in ID_COLUMNS
        ],
        (F.isnotnull("refusal") | (is_kept & has_null_field).eqNullSafe(True)).alias(
            "is_faulty"
        ),
    )
