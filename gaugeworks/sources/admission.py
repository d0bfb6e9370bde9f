"""Admission checks for uploaded files. Only metadata is checked; file content is not read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions.text import file_extension

MAX_FILE_BYTES = 200 * 1024 * 1024
ACCEPTED = "accepted"


def with_admission_status(
    uploads: DataFrame, profiles: DataFrame, max_bytes: int = MAX_FILE_BYTES
) -> DataFrame:
    """Add each upload's ``extension``, tenant profile and admission status (``verdict``)."""
    status = (
        F.when(F.isnull("segment"), "unknown_tenant")
        .when(F.array_position("extensions", F.col("extension")) == 0, "bad_extension")
        .when(F.col("size_bytes") > max_bytes, "too_large")
        .otherwise(ACCEPTED)
    )
    with_extension = uploads.withColumn("extension", file_extension("file_name"))
    return with_extension.join(profiles, "tenant", "left").withColumn("verdict", status)


def get_accepted_uploads(uploads: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return accepted uploads with their extension and profile, as input for the file readers."""
    return (
        with_admission_status(uploads, profiles)
        .filter(F.col("verdict") == ACCEPTED)
        .drop("verdict")
    )
