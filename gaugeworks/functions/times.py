"""Timestamp parsing and bucketing, independent of the session time zone."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400

_YEAR_PATTERN = r"(?!0000)\d{4}"
_TIME_OF_DAY_PATTERN = r"\d\d?:\d\d(?::\d\d(?:\.\d++)?)?"
_OFFSET_PATTERN = r"[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00)"
_PLAIN_ISO_PATTERN = rf"\A{_YEAR_PATTERN}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d++)?\z"
_TIME_SUFFIX_PATTERN = (
    rf"(?:[T ](?<clock>{_TIME_OF_DAY_PATTERN})(?:Z|{_OFFSET_PATTERN})?)?[ \t]*+\z"
)
_TIMESTAMP_PATTERN = rf"\A[ \t]*+(?:({_YEAR_PATTERN})-(\d\d)-(\d\d)|(\d\d?)/(\d\d?)/({_YEAR_PATTERN})){_TIME_SUFFIX_PATTERN}"
# Maps each supported date format field and separator to its regex.
_DATE_PART_PATTERNS = {
    "yyyy": f"(?<year>{_YEAR_PATTERN})",
    "yy": r"(?<year>\d\d)",
    "MM": r"(?<month>\d\d)",
    "M": r"(?<month>\d\d?)",
    "dd": r"(?<day>\d\d)",
    "d": r"(?<day>\d\d?)",
    **{separator: f"[{separator}]" for separator in "-/. "},
}
_DAY_FIRST_PATTERN = rf"\A(\d\d?)/(\d\d?)/(?:\d\d|{_YEAR_PATTERN})\z"

# Epochs of the two spreadsheet date systems, in days since 1970-01-01.
_SERIAL_EPOCH_1900 = -25_569
_SERIAL_EPOCH_1904 = -24_107
# 0001-01-01 and 9999-12-31, in days since 1970-01-01.
_FIRST_DAY = -719_162
_LAST_DAY = 2_932_896


def parse_time(text: Column, apply_offset: Column | bool = True) -> Column:
    """Parse an ISO or month-first date with an optional time and offset. Return null if invalid.

    Input without a time zone is treated as UTC. If ``apply_offset`` is false, any offset is
    ignored and the time is read as UTC. A plain cast would be too lenient: it resolves time-only
    input to today's date and falls back to the session time zone.
    """
    unadjusted_ts = _parse_as_utc(
        F.regexp_replace(text, _TIMESTAMP_PATTERN, "$1$6-$2$4-$3$5 $7")
    )
    plain_iso_ts = F.when(text.rlike(_PLAIN_ISO_PATTERN), _parse_as_utc(text))
    return plain_iso_ts.when(
        text.rlike(_TIMESTAMP_PATTERN), unadjusted_ts - _shift(text, apply_offset)
    )


def parse_time_with_formats(
    text: Column, date_formats: Sequence[str], apply_offset: Column | bool = True
) -> Column:
    """Parse like :func:`parse_time`, using the first format that yields a valid date."""

    def parse_with_format(date_format: str) -> Column:
        pattern = rf"\A[ \t]*+{date_pattern(date_format)}{_TIME_SUFFIX_PATTERN}"
        century = "" if "yyyy" in date_format else "20"
        iso_text = F.regexp_replace(
            text, pattern, century + "${year}-${month}-${day} ${clock}"
        )
        return F.when(text.rlike(pattern), _parse_as_utc(iso_text))

    return F.coalesce(*map(parse_with_format, date_formats)) - _shift(
        text, apply_offset
    )


def date_pattern(date_format: str) -> str:
    """Build the regex for a format such as ``d/M/yyyy``, ``dd.MM.yy`` (20yy) or ``yyyyMMdd``."""
    tokens = re.findall(r"(?s)y+|M+|d+|.", date_format or "")
    fields = sorted(token[0] for token in tokens if token.isalpha())
    if fields != ["M", "d", "y"] or not set(tokens) <= set(_DATE_PART_PATTERNS):
        allowed = ", ".join(map(repr, _DATE_PART_PATTERNS))
        raise ValueError(
            f"{date_format!r} is no date format of year, month and day from {allowed}"
        )
    return "".join(map(_DATE_PART_PATTERNS.get, tokens))


def parse_day_first(date: Column, time_of_day: Column) -> Column:
    """Parse a ``d/M/yyyy`` or ``d/M/yy`` (20yy) date and a time as UTC. Return null if invalid."""
    year = F.lpad(F.substring_index(date, "/", -1), 4, "20")
    iso_text = F.concat(
        year, F.regexp_replace(date, _DAY_FIRST_PATTERN, "-$2-$1 "), time_of_day
    )
    return F.when(
        date.rlike(_DAY_FIRST_PATTERN)
        & time_of_day.rlike(rf"\A{_TIME_OF_DAY_PATTERN}\z"),
        _parse_as_utc(iso_text),
    )


def from_serial_date(serial: Column, date1904: Column) -> Column:
    """Convert a spreadsheet serial date to a UTC timestamp, or null if out of range.

    The result is rounded to the nearest millisecond.
    """
    epoch = (
        F.when(date1904, _SERIAL_EPOCH_1904).otherwise(_SERIAL_EPOCH_1900).cast("long")
    )
    millis_per_day = SECONDS_PER_DAY * 1000
    millis = F.round(serial * millis_per_day).cast("long") + epoch * millis_per_day
    unix_days = serial + epoch
    return F.when(
        (unix_days >= _FIRST_DAY) & (unix_days < _LAST_DAY + 1),
        F.timestamp_millis(millis),
    )


def floor_time(ts: Column | str, seconds: int = 1) -> Column:
    """Round a timestamp down to a multiple of ``seconds`` since the Unix epoch."""
    unix_seconds = F.unix_seconds(ts)
    return F.timestamp_seconds(
        unix_seconds if seconds == 1 else F.floor(unix_seconds / seconds) * seconds
    )


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(date: Column | str) -> Column:
    """Return the timestamp for 00:00 UTC on the given date."""
    return F.timestamp_seconds(F.unix_date(date).cast("long") * SECONDS_PER_DAY)


def utc_month_start(ts: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_date(ts), "month")


def utc_month(ts: Column | str) -> Column:
    """Return the UTC month of a timestamp as ``yyyy-MM``."""
    return F.substring_index(utc_date(ts).cast("string"), "-", 2)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of seconds from ``start`` to ``end``, including the fractional part."""
    return micros_between(start, end) / MICROS_PER_SECOND


def as_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to UTC. Naive datetimes are assumed to be in UTC."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_literal(dt: datetime) -> Column:
    """Build a timestamp literal that is independent of the system time zone."""
    since_epoch = as_utc(dt) - datetime(1970, 1, 1, tzinfo=UTC)
    return F.timestamp_micros(F.lit(since_epoch // timedelta(microseconds=1)))


def _shift(text: Column, apply_offset: Column | bool) -> Column:
    offset = F.when(F.lit(apply_offset), F.regexp_substr(text, F.lit(_OFFSET_PATTERN)))
    return F.coalesce(offset, F.lit("+00:00")).cast("interval hour to minute")


def _parse_as_utc(iso_text: Column) -> Column:
    """Parse an ISO string with no time zone as UTC. Return null for an invalid date or time."""
    since_epoch = iso_text.try_cast("timestamp_ntz") - F.expr(
        "TIMESTAMP_NTZ'1970-01-01'"
    )
    return F.timestamp_seconds(since_epoch.cast("decimal(18, 6)"))
