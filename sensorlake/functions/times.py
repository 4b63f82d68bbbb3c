"""Helpers for timezone-naive test timestamps. None of them depends on the session time zone."""

from __future__ import annotations

import re
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    lit,
    regexp_replace,
    to_date,
    trim,
    trunc,
    when,
)

DAY_FIRST = "dd/MM/yyyy HH:mm:ss"
MONTH_FIRST = "MM/dd/yyyy HH:mm:ss"
ISO = "yyyy-MM-dd HH:mm:ss"

# Regex for each supported format field. Values must be zero-padded.
_FIELDS = {
    "yyyy": r"(?!0000)\d{4}",
    "MM": r"\d\d",
    "dd": r"\d\d",
    "HH": r"[01]\d|2[0-3]",
    "mm": r"[0-5]\d",
    "ss": r"[0-5]\d",
}
_FIELD = re.compile("|".join(_FIELDS))
_FORMAT_PART = re.compile(rf"{_FIELD.pattern}|'[^']+'|[^A-Za-z']")


def parse_test_time(text: Column | str, ts_format: str = DAY_FIRST) -> Column:
    """Strictly parse a timestamp in ``ts_format`` after trimming spaces; return null if invalid.

    The format must contain ``yyyy``, ``MM`` and ``dd``, and may contain ``HH``, ``mm`` and ``ss``.
    Other letters must be quoted, as in ``'T'``. The format is explicit because inference would swap
    day and month in any file that starts in the first twelve days of a month. Normalizing to an ISO
    string before casting keeps the result independent of Spark's time parser policy.
    """
    parts = _FORMAT_PART.findall(ts_format)
    fields = [part for part in parts if part in _FIELDS]
    if "".join(parts) != ts_format or sorted(fields) != sorted(
        {"yyyy", "MM", "dd", *fields}
    ):
        raise ValueError(f"{ts_format} is not a time format like {DAY_FIRST}.")
    regex_parts = (
        f"({_FIELDS[part]})" if part in _FIELDS else re.escape(part.strip("'"))
        for part in parts
    )
    regex = rf"\A{''.join(regex_parts)}\z"
    groups = {field: f"${number}" for number, field in enumerate(fields, start=1)}
    trimmed = trim(text)
    iso = regexp_replace(
        trimmed, regex, _FIELD.sub(lambda m: groups.get(m[0], "00"), ISO)
    )
    return when(trimmed.rlike(regex), iso.try_cast("timestamp_ntz"))


def is_invalid_time(text: Column, ts_format: str = DAY_FIRST) -> Column:
    """Return true if ``text`` is non-null but cannot be parsed as a test timestamp."""
    return text.isNotNull() & parse_test_time(text, ts_format).isNull()


def month_start(timestamp: Column | str) -> Column:
    """Truncate to the first day of the month, a cheaper grouping key than a formatted string."""
    return trunc(to_date(timestamp), "month")


def format_month(timestamp: Column | str) -> Column:
    """Format the calendar month as ``yyyy-MM``."""
    return date_format(month_start(timestamp), "yyyy-MM")


def time_literal(timestamp: datetime) -> Column:
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def as_event_time(timestamp: Column) -> Column:
    """Interpret a naive timestamp as UTC and cast it to ``timestamp``, as watermarks require."""
    return concat(timestamp.cast("string"), lit("Z")).cast("timestamp")
