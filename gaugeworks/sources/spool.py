"""Spool directory layout: each job's file is at ``/spool/<job id>/<file name>`` under a root."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugeworks.functions.text import base_name

# File system limits on name and path length. The path limit leaves room for the root prefix.
_MAX_NAME_BYTES, _MAX_PATH_BYTES = 255, 3072


def spool_path(job_id: str, file_name: str) -> Column:
    """Build the spool path for a job's file, stripping any directories from the file name."""
    return F.concat(F.lit("/spool/"), job_id, F.lit("/"), base_name(file_name))


def is_valid_path(path: Column) -> Column:
    """Check that a path is within length limits, with no NUL or empty, ``.`` or ``..`` parts."""
    part_lengths_ok = F.forall(
        F.split(path, "/"), lambda part: F.octet_length(part) <= _MAX_NAME_BYTES
    )
    within_limits = part_lengths_ok & (F.octet_length(path) <= _MAX_PATH_BYTES)
    return within_limits & ~path.rlike(r"/\.{0,2}(/|\z)|\x00")
