"""Tests for line parsing, timestamp and missing-value expressions. All input is synthetic."""

import math
import random
import re
from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit, size, when

from sensorlake.functions import tokens
from sensorlake.functions.readings import filter_missing_sensors, n_missing
from sensorlake.functions.times import format_month, parse_test_time
from sensorlake.sources.tables import local_table
from tests.compare import collect_rows
from tests.small_tables import TIMESTAMP_STRINGS

INPUT_COLUMN = "given"


def evaluate(spark, inputs, *columns, kind="string") -> list[tuple]:
    return collect_rows(
        local_table(spark, zip(inputs), f"{INPUT_COLUMN} {kind}").select(*columns)
    )


def test_sensor_line_parsing_matches_python_reference(spark):
    rng = random.Random(1)
    pieces = [
        *"0123456789" * 2,
        *"..--+eE,f",
        *" " * 14,
        "\t",
        "\r",
        "NaN",
        " NaN ",
        " -1.#IND ",
    ]
    lines = ["".join(rng.choices(pieces, k=rng.randrange(12))) for _ in range(5000)]
    lines += [" ".join(tokens.MISSING_TOKENS), "1.5 " * 50_000]
    line = col(INPUT_COLUMN)
    readings = tokens.parse_readings(tokens.tokens(line), size(tokens.tokens(line)) + 1)
    results = evaluate(
        spark,
        lines,
        tokens.tokens(line),
        tokens.bad_token_offset(line),
        when(tokens.is_sensor_line(line), readings),
    )

    def is_valid(token: str) -> bool:
        number_match = re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", token)
        return bool(number_match) or token in tokens.MISSING_TOKENS

    for text, result in zip(lines, results):
        bad_offsets = [
            match.start() + 1
            for match in re.finditer(r"\S+", text)
            if not is_valid(match[0])
        ]
        values = (
            None if token in tokens.MISSING_TOKENS else float(token)
            for token in text.split()
        )
        assert result == (
            text.split(),
            *((bad_offsets[0], None) if bad_offsets else (0, [*values, None])),
        ), text


def test_label_lines_require_integer_and_at_most_one_quoted_string(spark):
    accepted = {
        '-1 "05/04/2024 13:20:00"\r': (-1, "05/04/2024 13:20:00"),
        ' +1\t" not a time "  ': (1, " not a time "),
        'NaN ""': (None, None),
        "-007": (-7, None),
    }
    rejected = ["PASS", "1.0", "1 05/04/2024", '1 "cut', '1"x"', '1 "a" "b"', "1" * 19]
    line = col(INPUT_COLUMN)
    columns = (
        tokens.is_label_line(line),
        tokens.parse_label(line),
        tokens.parse_time_text(line),
    )

    assert evaluate(spark, accepted, *columns) == [
        (True, *row) for row in accepted.values()
    ]
    assert set(evaluate(spark, rejected, *columns)) == {(False, None, None)}


def test_timestamp_parsing_is_day_first_and_strict(spark):
    timestamp = parse_test_time(INPUT_COLUMN)
    results = evaluate(spark, TIMESTAMP_STRINGS, timestamp, format_month(timestamp))

    assert results[:6] == [
        (datetime(2024, 4, 5, 13, 20), "2024-04"),
        (datetime(2024, 4, 4), "2024-04"),
        (datetime(2023, 12, 31, 23, 59, 59), "2023-12"),
        (datetime(2024, 2, 29, 12), "2024-02"),
        (datetime(2024, 3, 10, 2, 30), "2024-03"),
        (datetime(2024, 1, 13, 8), "2024-01"),
    ]
    assert set(results[6:]) == {(None, None)}


def test_null_nan_and_absent_readings_are_all_missing(spark):
    units = [[1.0, 2.0, 0.0], [None, 2.0, 3.0], [1.0, math.nan], [], None]
    missing_sensors = filter_missing_sensors(col(INPUT_COLUMN), lit([0, 1, 2]))
    assert evaluate(
        spark,
        units,
        n_missing(col(INPUT_COLUMN)),
        missing_sensors,
        kind="array<double>",
    ) == [
        (0, []),
        (1, [0]),
        (1, [1, 2]),
        (0, [0, 1, 2]),
        (None, [0, 1, 2]),
    ]


def test_custom_timestamp_format_requires_exact_match(spark):
    texts = [
        "2024-02-29T23:59:59",
        "2024-02-29 23:59:59",
        "2023-02-29T00:00:00",
        "29.02.2024",
    ]
    columns = (
        parse_test_time(INPUT_COLUMN, fmt)
        for fmt in ("yyyy-MM-dd'T'HH:mm:ss", "dd.MM.yyyy")
    )
    parsed = local_table(
        spark, zip([*texts, "29x02x2024"]), f"{INPUT_COLUMN} string"
    ).select(*columns)
    assert list(zip(*collect_rows(parsed))) == [
        (datetime(2024, 2, 29, 23, 59, 59), None, None, None, None),
        (None, None, None, datetime(2024, 2, 29), None),
    ]


@pytest.mark.parametrize(
    "ts_format", ["dd/MM/yy", "MM/yyyy", "dd/dd/yyyy", "yyyy-MM-ddTHH"]
)
def test_rejects_ambiguous_or_malformed_timestamp_format(spark, ts_format):
    with pytest.raises(ValueError, match="not a time format"):
        parse_test_time(INPUT_COLUMN, ts_format)
