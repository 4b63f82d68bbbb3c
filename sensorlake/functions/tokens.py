"""Tokenize, validate and parse the lines of delivered sensor and label files."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    array_repeat,
    lit,
    nullif,
    regexp_extract,
    regexp_instr,
    replace,
    split,
    when,
    zip_with,
)

# Missing-value markers emitted by measurement tools (case-sensitive).
MISSING_TOKENS = (
    "NaN nan -NaN -nan NA N/A n/a #N/A #NA <NA> NULL null None 1.#IND -1.#IND 1.#QNAN -1.#QNAN"
).split()

_BLANK = r"[ \t\r]"
_NON_BLANK = r"[^ \t\r]"
_MISSING = "|".join(re.escape(token) for token in MISSING_TOKENS)
_NUMBER = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
_BAD_TOKEN = (
    rf"(?<!{_NON_BLANK})(?!(?:{_NUMBER}|{_MISSING})(?!{_NON_BLANK})){_NON_BLANK}++"
)
# The first alternative is only a fast path for typical tokens; the other two also match them.
_SENSOR_LINE = rf"\A(?:-?+[0-9]++\.?+[0-9]*+ |{_BLANK}++|(?:{_NUMBER}|{_MISSING})(?!{_NON_BLANK}))*+\z"
_LABEL_LINE = rf'\A{_BLANK}*+(?:([+-]?\d{{1,18}})|{_MISSING})(?:{_BLANK}++"([^"]*+)")?{_BLANK}*+\z'


def has_tokens(line: Column) -> Column:
    return line.rlike(_NON_BLANK)


def tokens(line: Column) -> Column:
    """Split a line into tokens on runs of spaces, tabs and carriage returns."""
    normalized = replace(replace(line, lit("\t"), lit(" ")), lit("\r"), lit(" "))
    return array_remove(split(normalized, " "), "")


def is_sensor_line(line: Column) -> Column:
    """Return true if every token is a decimal number or a missing-value marker."""
    return line.rlike(_SENSOR_LINE)


def bad_token_offset(line: Column) -> Column:
    """Return the 1-based offset of the first non-numeric, non-missing token, or 0 if none."""
    return regexp_instr(line, lit(_BAD_TOKEN))


def parse_readings(line_tokens: Column, width: Column) -> Column:
    """Parse a valid line's tokens as doubles, null-padded to ``width``. Missing values are null."""
    return zip_with(
        line_tokens,
        array_repeat(lit(None), width),
        lambda token, _: when(~token.isin(MISSING_TOKENS), token),
    ).try_cast("array<double>")


def is_label_line(line: Column) -> Column:
    """Match an integer or missing-value marker, optionally followed by one double-quoted string."""
    return line.rlike(_LABEL_LINE)


def parse_label(line: Column) -> Column:
    return regexp_extract(line, _LABEL_LINE, 1).try_cast("bigint")


def parse_time_text(line: Column) -> Column:
    """Extract a label line's quoted timestamp without validating it; null if absent or empty."""
    return nullif(regexp_extract(line, _LABEL_LINE, 2), lit(""))
