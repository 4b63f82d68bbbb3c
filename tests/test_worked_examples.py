"""Test jobs on small synthetic datasets against hand-calculated results."""

from datetime import date, datetime, timedelta
from math import nan, sqrt

import pytest
from sensorlake.profiling import audits
from sensorlake.selection import jobs as selection
from sensorlake.sources.tables import SCHEMAS, local_table
from sensorlake.streaming import jobs as streaming
from sensorlake.streaming import monitors
from tests.compare import assert_rows

HOUR, WEEK = timedelta(hours=1), timedelta(days=7)
MARCH = datetime(2024, 3, 1)
LEAP_DAY = datetime(2024, 2, 29, 23, 59, 59)
JAN_31 = datetime(2024, 1, 31)
FEB_6 = datetime(2024, 2, 6)
FEB_7 = datetime(2024, 2, 7)


def january(day: int, hour: int = 0) -> datetime:
    return datetime(2024, 1, day, hour)


# Sensors 1, 3 and 4 are missing in exactly 20% of the units, and sensor 2 in 10%.
RAW_SENSORS = [
    *((n, 7, [n, None, 10 * n, nan, 0], january(n)) for n in (1, 2)),
    *((n, 7 if n < 7 else None, [n, 5, 10 * n, 7, 0], january(n)) for n in range(3, 9)),
    (9, None, [9, 5, 90, 7], datetime(2024, 2, 1)),
    (10, None, [10, 5, nan, 7], FEB_6),
]
# Labels for units 1 and 3 load exactly a week from their readings; unit 2's exceeds that by 1s.
RAW_LABELS = [
    (0, -1, "13/01/2024 00:00:00", january(1)),
    (1, 1, "05/01/2024 08:00:00", january(1) + WEEK),
    (2, -1, " 01/01/2024 00:00:00 ", january(2) + WEEK + timedelta(seconds=1)),
    (3, -1, "2024-01-09 00:00:00", january(3) - WEEK),
    (9, None, None, FEB_6),
    (10, 1, "29/02/2024 23:59:59", FEB_6),
]
# Unit 1 gets a correction, unit 2 an earlier failure, and unit 3 two results for one timestamp.
LABEL_FEED = [
    *[(1, 1, None, -1, "05/01/2024 08:00:00", january(5, 9))] * 2,
    (2, 2, None, 1, "31/12/2023 23:00:00", january(1, 1)),
    (3, 3, None, 1, "10/01/2024 00:00:00", january(10, 3)),
    (4, 3, None, None, "10/01/2024 00:00:00", january(10, 4)),
    (5, None, None, -1, "10/01/2024 00:00:00", january(10, 5)),
    (6, 20, None, -1, "soon", FEB_6),
]
READING_FEED = [
    *[(1, 10, None, 2, 100.0, MARCH, MARCH + HOUR)] * 2,
    (2, 10, None, 2, 140.0, MARCH, MARCH + 24 * HOUR),
    (3, 1, None, 0, -4.0, MARCH, MARCH + 25 * HOUR),
    (4, 2, None, 0, nan, MARCH, MARCH + 2 * HOUR),
    (5, 2, None, None, 1.0, MARCH, MARCH + 3 * HOUR),
    (6, 3, None, 1, 99.0, None, MARCH),
]
# Sixteen passing units over two days, then four failing units. Sensor 1 is perfectly negatively
# correlated with sensor 0, sensor 2 is constant, and sensor 10 has one outlier.
LEVELS = [0, 2] * 8 + [10, 12] * 2
TESTED_UNITS = [
    *(
        (n, 1 + n % 2, x, -2 * x, 1, 20 * (n == 0), -1, JAN_31 if n < 8 else FEB_6)
        for n, x in enumerate(LEVELS[:16])
    ),
    *(
        (n, 1 + (n == 19), x, -2 * x, nan, 0, 1, FEB_7)
        for n, x in enumerate(LEVELS[16:], 16)
    ),
    (20, *[None] * 7),
]
STD, SPIKE_STD = sqrt(340 / 19), sqrt(20)
CLASS_MEANS = [
    ("sensor_0", 16, 4, 1, 11, 10),
    ("sensor_1", 16, 4, -2, -22, 20),
    ("sensor_2", 16, 0, 1, None, None),
    ("sensor_10", 16, 4, 1.25, 0, 1.25),
]
DAY_FIRST = "dd/MM/yyyy HH:mm:ss"
MONTH_FIRST = "MM/dd/yyyy HH:mm:ss"
ISO = "yyyy-MM-dd HH:mm:ss"


@pytest.fixture(scope="module")
def example_dir(spark, tmp_path_factory):
    sensor_ddl = ", ".join(f"sensor_{sensor_id} double" for sensor_id in (0, 1, 2, 10))
    wide_schema = f"unit_id bigint, tool_id bigint, {sensor_ddl}, label bigint, tested_at timestamp_ntz"
    tables = {
        "sensor_lines": [(10, 3, "ERR"), (2, 7, "1"), (2, 4, " \t\r"), (2, 1, "1")],
        "label_lines": [
            (11, 9, "1"),
            (10, 2, "1"),
            (10, 1, "1"),
            (2, 5, "-1"),
            (5, 1, ""),
        ],
        "raw_sensors": RAW_SENSORS,
        "raw_labels": RAW_LABELS,
        "label_feed": LABEL_FEED,
        "reading_feed": READING_FEED,
        "tested_units": TESTED_UNITS,
    }
    base_dir = tmp_path_factory.mktemp("example")
    for name, rows in tables.items():
        local_table(spark, rows, SCHEMAS.get(name, wide_schema)).write.parquet(
            f"{base_dir}/{name}.parquet"
        )
    return str(base_dir)


def assert_rows_with_coercion(actual_df, expected) -> None:
    """Like ``assert_rows``, but cast expected values to float for double columns."""
    double_mask = [dtype == "double" for _, dtype in actual_df.dtypes]
    coerced_rows = (
        [
            float(value) if is_double and value is not None else value
            for value, is_double in fields
        ]
        for fields in (zip(row, double_mask, strict=True) for row in expected)
    )
    assert_rows(actual_df, coerced_rows)


def test_outlier_sensor_is_selected_unless_outlier_is_held_out(spark, example_dir):
    fold_counts_df = selection.selection_stability(spark, example_dir).select(
        "sensor", "n_folds"
    )
    assert_rows(fold_counts_df, [("sensor_0", 10), ("sensor_1", 10), ("sensor_10", 9)])


def test_late_reading_is_quarantined_only_if_delay_exceeds_one_day(
    spark, example_dir, lake
):
    day = date(2024, 3, 1)
    daily_df = streaming.stream_sensor_daily(spark, example_dir, lake.path)
    assert_rows_with_coercion(
        daily_df, [(2, day, 2, 0, 120, 100, 140), (0, day, 1, 1, None, None, None)]
    )
    quarantined_df = lake.stream("daily_readings").read(monitors.QUARANTINED_READINGS)
    expected_reasons = [(3, "late"), (5, "no_sensor"), (6, "no_time")]
    assert_rows(quarantined_df.select("message_id", "reason"), expected_reasons)


def test_units_are_duplicates_only_if_readings_match_per_sensor(spark):
    readings = [
        [0.0, None, 1],
        [-0.0, nan, 1, None],
        [0.0, 1],
        [None],
        [],
        [0.0, None, 1],
    ]
    units_df = local_table(
        spark, enumerate(readings), "row_id bigint, readings array<double>"
    )
    assert_rows(audits.find_duplicate_units(units_df), [(1, 0, 3), (5, 0, 3)])
