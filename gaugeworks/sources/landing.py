"""Read a landing folder, with one subfolder per tenant, as a table of uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.lineage import materialize
from gaugeworks.metrics import materialize_with_count
from gaugeworks.operators.frames import union_all
from gaugeworks.sources import spool, tree
from gaugeworks.sources.conversion import UploadContents
from gaugeworks.sources.splits import SplitTexts, is_splittable

LONG_TEXT_SETTING = "spark.gaugeworks.longTextBytes"
DEFAULT_LONG_TEXT_BYTES = 2**24

# Maximum files read in splits per run, largest first. The rest are read whole, one file per task.
_MAX_SPLIT_FILES = 20_000
# Temporary names that senders use while a transfer is in progress.
_HIDDEN_PATH_PATTERN = r"/[_.]|\._COPYING_\z"


def filter_visible_files(files: DataFrame) -> DataFrame:
    """Filter out empty files, hidden paths (``_`` or ``.`` prefix) and in-progress copies."""
    return files.filter(
        (F.col("length") > 0) & ~F.col("name").rlike(_HIDDEN_PATH_PATTERN)
    )


def resolve_manifest_files(manifest: DataFrame, folder: str) -> DataFrame:
    """Look up each manifest ``path`` relative to ``folder``, without listing directories.

    ``length`` is null for missing files and for paths outside the folder.
    """
    name = F.concat(F.lit("/"), F.regexp_replace("path", r"\A/", "")).alias("name")
    manifest_files = manifest.select(name).dropna().distinct()
    existing_files = tree.stat_files(
        manifest_files.filter(spool.is_valid_path(F.col("name"))), folder
    )
    return manifest_files.join(existing_files, "name", "left")


def extract_file_metadata(files: DataFrame) -> DataFrame:
    """Derive each file's job id, tenant, name, size and arrival time without opening it.

    The job id is a hash of path, size and modification time, so an unchanged file gets the same
    id in every run, regardless of how it was discovered.
    """
    relative_path = F.substr("name", F.lit(2))
    job_key = F.concat_ws("\n", relative_path, "length", F.unix_millis("modified_at"))
    return files.select(
        "name",
        F.col("modified_at").alias("submitted_at"),
        F.md5(job_key).alias("job_id"),
        F.regexp_substr(relative_path, F.lit(r"\A[^/]+(?=/)")).alias("tenant"),
        F.regexp_replace(relative_path, r"\A[^/]+/", "").alias("file_name"),
        F.col("length").alias("size_bytes"),
    )


def fetch(
    described: DataFrame, folder: str, long_bytes: int | None = None
) -> UploadContents:
    """Read each given file once: text files over ``long_bytes`` in splits, the rest whole."""
    configured_threshold = described.sparkSession.conf.get(
        LONG_TEXT_SETTING, str(DEFAULT_LONG_TEXT_BYTES)
    )
    is_large = F.col("size_bytes") > (long_bytes or int(configured_threshold))
    large_files = described.filter(is_large & is_splittable(F.col("name")))
    largest_files = large_files.orderBy(F.desc("size_bytes"), "name").limit(
        _MAX_SPLIT_FILES
    )
    existing_files = largest_files.join(
        tree.stat_files(largest_files, folder), "name", "left_semi"
    )
    split_files, n_split_files = materialize_with_count(existing_files)
    if not n_split_files:
        return UploadContents(
            materialize(tree.with_bytes(described, folder).drop("name"))
        )
    whole_files = tree.with_bytes(
        described.join(split_files, "name", "left_anti"), folder
    )
    uploads = materialize(union_all([whole_files, split_files]).drop("name"))
    return UploadContents(uploads, SplitTexts.read(split_files, folder))
