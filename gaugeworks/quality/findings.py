"""Validation findings per batch and per job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.quality.rules import QualityRules, is_healthy
from gaugeworks.schemas import DONE, FAILED, VALIDATE

REQUIRED_COLUMNS = ("timestamp", "tag_id", "value")

# File-level findings sort before those of the numbered rules.
PRECHECK_RULE_NO = 0


def get_rule_messages(rules: QualityRules) -> dict[str, str]:
    """Return the finding message for each flag column, ordered by rule number."""
    return {
        "bad_time": "rows with invalid timestamp",
        "bad_value": "rows with non-numeric value",
        "is_duplicate": "duplicate rows by tag_id + timestamp",
        "too_old": f"rows with timestamp before {rules.earliest.year}",
        "in_future": "rows with timestamp in the future",
        "is_spike": f"rows with spike detected ({float(rules.deviations)} MAD deviations)",
        "is_frozen": f"rows with frozen sensor (threshold={rules.frozen_run})",
        "is_known": "rows already exist in database (historical duplicate)",
    }


def missing_column_reason(name: Column) -> Column:
    """Format the finding message for a missing required column."""
    return F.format_string("Required column missing: '%s'", name)


def missing_columns(files: DataFrame) -> DataFrame:
    """Return one finding for each required column missing from a file's ``header`` array."""
    required = F.lit(list(REQUIRED_COLUMNS))
    missing = F.coalesce(F.array_except(required, "header"), required)
    return files.withColumn("column_name", F.explode(missing)).withColumns(
        {
            "stage": F.lit(VALIDATE),
            "reason": missing_column_reason(F.col("column_name")),
        }
    )


def build_finding(rule_no: int, stage: str, n_rows: Column, reason: Column) -> Column:
    """Build a finding struct that sorts by rule number."""
    return F.struct(
        F.lit(rule_no).alias("rule_no"),
        F.lit(stage).alias("stage"),
        n_rows.cast("long").alias("n_rows"),
        reason.alias("reason"),
    )


def aggregate_finding(
    rule_no: int, stage: str, condition: Column | str, message: str
) -> Column:
    """Aggregate the rows matching ``condition`` into a finding, or null if none match."""
    n_rows = F.count_if(condition)
    reason = F.concat_ws(" ", n_rows, F.lit(message))
    return F.when(n_rows > 0, build_finding(rule_no, stage, n_rows, reason))


def batch_findings(rules: QualityRules, *extra_findings: Column) -> Column:
    """Aggregate a batch's flagged rows into findings in rule order, then ``extra_findings``."""
    numbered_rules = enumerate(get_rule_messages(rules).items(), start=1)
    findings = [
        aggregate_finding(rule_no, VALIDATE, flag, message)
        for rule_no, (flag, message) in numbered_rules
    ]
    return F.array_compact(F.array(*findings, *extra_findings))


def get_batch_metadata(df: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns from the first row of each batch.

    Joining these back afterwards avoids carrying string columns through the validation shuffles.
    """
    combinations = df.groupBy("batch_id", *columns).agg(
        F.min("row_seq").alias("row_seq")
    )
    return combinations.groupBy("batch_id").agg(
        *[F.min_by(c, "row_seq").alias(c) for c in columns]
    )


def build_rule_findings(
    labelled: DataFrame,
    batch_metadata: DataFrame,
    rules: QualityRules,
    absent_columns: Sequence[str] = (),
) -> DataFrame:
    """Return one row per batch and finding. A row that violates several rules counts under each."""
    schema_findings = [
        build_finding(
            PRECHECK_RULE_NO, VALIDATE, F.count("*"), missing_column_reason(F.lit(name))
        )
        for name in absent_columns
    ]
    findings = F.concat(F.array(*schema_findings), batch_findings(rules)).alias(
        "findings"
    )
    batches = (
        labelled.groupBy("batch_id").agg(findings).join(batch_metadata, "batch_id")
    )
    return batches.select("batch_id", "file_name", F.inline("findings")).select(
        "batch_id", "rule_no", "file_name", "stage", "n_rows", "reason"
    )


def findings_to_errors(findings: Column | str) -> Column:
    """Convert an array of findings to error structs for the row's ``file_name``."""
    return F.transform(
        findings,
        lambda finding: F.struct(
            F.col("file_name").alias("file"),
            finding["stage"].alias("stage"),
            finding["reason"].alias("reason"),
        ),
    )


def collect_ordered_errors(order_by: str) -> Column:
    """Aggregate ``findings`` and ``file_name`` into one error array, sorted by ``order_by``."""
    entry = F.when(
        F.size("findings") > 0,
        F.struct(order_by, findings_to_errors("findings").alias("errors")),
    )
    return F.flatten(F.sort_array(F.collect_list(entry))["errors"])


def job_status() -> Column:
    """Return the job status. Any entry in ``errors`` fails the job, even if some rows loaded."""
    return F.when(F.size("errors") == 0, DONE).otherwise(FAILED)


def compute_job_outcomes(
    labelled: DataFrame, batch_metadata: DataFrame, rules: QualityRules
) -> DataFrame:
    """Compute each job's row counts, total and loadable batch counts, errors and final status.

    ``batch_metadata`` provides each batch's ``job_id``, ``tenant`` and ``file_name``.
    """
    batches = labelled.groupBy("batch_id").agg(
        F.count("*").alias("n_rows"),
        F.count_if(is_healthy()).alias("n_healthy"),
        batch_findings(rules).alias("findings"),
    )
    jobs = batches.join(batch_metadata, "batch_id").groupBy("job_id", "tenant")
    return jobs.agg(
        F.sum("n_rows").alias("records_processed"),
        F.sum("n_healthy").alias("records_healthy"),
        F.count("*").alias("n_batches"),
        F.count_if(F.col("n_healthy") > 0).alias("loadable_batches"),
        collect_ordered_errors("batch_id").alias("errors"),
    ).withColumn("status", job_status())


def quality_event_aggregates() -> list[Column]:
    """Return the aggregates counting labelled rows for a quality event. Categories may overlap."""
    return [
        F.count("*").alias("records_processed"),
        F.count_if(is_healthy()).alias("records_healthy"),
        F.count_if(F.greatest("bad_time", "bad_value", "too_old", "in_future")).alias(
            "records_outlier"
        ),
        F.count_if("is_spike").alias("records_spike"),
        F.count_if("is_frozen").alias("records_frozen"),
        F.count_if(F.greatest("is_duplicate", "is_known")).alias("records_duplicate"),
    ]


def build_quality_events(labelled: DataFrame, staged: DataFrame) -> DataFrame:
    """Build one quality event per job and tenant, using the file name of its first staged row."""
    job_key = ["job_id", "tenant"]
    file_batches = staged.groupBy(*job_key, "file_name", "batch_id").agg(
        F.min("row_seq").alias("row_seq")
    )
    first_file = F.min_by("file_name", F.struct("batch_id", "row_seq")).alias(
        "filename"
    )
    counts = labelled.groupBy(*job_key).agg(*quality_event_aggregates())
    return file_batches.groupBy(*job_key).agg(first_file).join(counts, job_key)


def build_alerts(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return one row per event and ``rule`` whose violation rate exceeds the tenant's threshold."""
    checks = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.col(f"records_{rule}").alias("n_flagged"),
            F.col(f"{rule}_alert_pct").alias("threshold_pct"),
        )
        for rule in ("spike", "frozen")
    ]
    # Decimals keep the comparison exact and safe from overflow.
    flagged, processed = (
        F.col(n).cast("decimal(20)") for n in ("n_flagged", "records_processed")
    )
    return (
        events.join(profiles, "tenant")
        .select("*", F.inline(F.array(*checks)))
        .filter((processed > 0) & (flagged * 100 > processed * F.col("threshold_pct")))
    )
