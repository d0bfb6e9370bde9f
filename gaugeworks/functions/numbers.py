"""Strict parsing of measurements and ids. Invalid input yields null instead of failing the task."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain cast would also accept '1d', '0x1p3', 'NaN' and 'Infinity'.
_NUMBER_PATTERN = r"\A[ \t]*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?[ \t]*+\z"
# Tools that store ids in floating-point columns write 7 as '7.0'.
_ID_PATTERN = r"\A\d++(?:\.0)?\z"


def is_finite(value: Column | str) -> Column:
    """Return whether the value is neither NaN nor infinite, or null for null input."""
    return F.abs(value) <= sys.float_info.max


def finite_or_null(value: Column) -> Column:
    """Replace non-finite values with null and normalize negative zero to zero.

    Spark treats NaN as greater than every number and equal to itself, which would cause false
    positives when detecting spikes and runs of constant values.
    """
    return F.when(is_finite(value), value + 0.0)


def parse_number(text: Column, decimal_separator: Column | str = ".") -> Column:
    """Parse a finite decimal number. If the separator is ``,``, a point is also accepted."""
    normalized = F.replace(text, F.lit(","), F.lit("."))
    text = F.when(F.lit(decimal_separator).isin(","), normalized).otherwise(text)
    return F.when(text.rlike(_NUMBER_PATTERN), finite_or_null(text.cast("double")))


def parse_id(text: Column) -> Column:
    """Parse a catalog id as a 64-bit integer, returning null if invalid or out of range."""
    return F.when(
        text.rlike(_ID_PATTERN), F.substring_index(text, ".", 1).try_cast("long")
    )
