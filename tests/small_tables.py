"""Small input tables covering edge cases. All rows, including malformed ones, are synthetic."""

from __future__ import annotations

import math
import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

NAN = math.nan
BIG_ID = 2**62

_TYPES = {
    "line_text": pa.string(),
    "ts_text": pa.string(),
    "readings": pa.list_(pa.float64()),
    "reading": pa.float64(),
    "sensor_idx": pa.int32(),
}
# The wide table's sensor columns are out of order and numbered non-contiguously.
SENSORS = [f"sensor_{number}" for number in (10, 2, 0, 1, 3, 7, 8, 9, 11, 100)]
COLUMNS = {
    "sensor_lines": ["delivery_id", "line_no", "line_text"],
    "label_lines": ["delivery_id", "line_no", "line_text"],
    "description_lines": ["tool_id", "line_no", "line_text"],
    "raw_sensors": ["row_id", "tool_id", "readings", "loaded_at"],
    "raw_labels": ["row_id", "label", "ts_text", "loaded_at"],
    "tested_units": ["unit_id", "tool_id", *SENSORS, "label", "tested_at"],
    "label_feed": [
        "message_id",
        "row_id",
        "tool_id",
        "label",
        "ts_text",
        "received_at",
    ],
    "reading_feed": "message_id row_id tool_id sensor_idx reading measured_at received_at".split(),
}

TIMESTAMP_STRINGS = [
    "05/04/2024 13:20:00",
    "04/04/2024 00:00:00",
    " 31/12/2023 23:59:59  ",
    "29/02/2024 12:00:00",
    "10/03/2024 02:30:00",
    "13/01/2024 08:00:00",
    "29/02/2023 12:00:00",
    "31/04/2024 12:00:00",
    "01/01/2024 24:00:00",
    "01/01/2024 10:00:60",
    "01/01/0000 10:00:00",
    "5/4/2024 13:20:00",
    "05/04/2024 13:20",
    "05/04/2024 13:20:00\n",
    "\t05/04/2024 13:20:00",
    "٠٥/04/2024 13:20:00",
    "2024-04-05 13:20:00",
    "",
    None,
]
SENSOR_FILES = {
    1: ["1.5 2 NaN\r", "", " \t\r", "  .5\t-2e3   +7.\r", "3", "1 2 3 4", "1 ERR 3"]
    + ["1 2 3", "1 2 3"],
    2: [
        "\r",
        "4 -1.#QNAN",
        "12,5 3.5f x",
        "NAN 1",
        "Infinity 1",
        "1e 2",
        "١ 2",
        "5 <NA>",
        "6 1",
    ],
    10: ["0x1F 1 2 3", "7 8 9 10", "1d", ". 1", "1 2", "1\x0b2", "9 8 7 #N/A"],
    -3: ["bad"],
    4: ["", "  "],
    BIG_ID: [f"{number} {number % 3} {-number}" for number in range(30)],
}
LABEL_FILES = {
    1: [
        '-1 "05/04/2024 13:20:00"\r',
        ' +1\t"31/12/2023 23:59:59" \r',
        "\r",
        'NaN "13/01/2024 08:00:00"',
        "1",
        '-1 ""',
        '-1 "31/04/2024 12:00:00"',
    ],
    2: [
        'PASS "x"',
        "-1 05/04/2024",
        '-1 "05/04',
        '-1"x"',
        '1 "a" "b"',
        "1.0",
        "1" * 19,
        "1\u0085",
    ],
    7: ['-1 " 04/04/2024 00:00:00 "', "-007", "9" * 18],
    4: ["\t"],
    BIG_ID: [
        f'{1 if day % 4 else -1} "{day:02d}/02/2024 01:00:00"' for day in range(1, 29)
    ],
}
DESCRIPTIONS = {
    1: ["Ätzkammer 🙂", "", "  padded \t", "", "end\r"],
    2: [""],
    BIG_ID: ["x" * 70_000],
}


def table(name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from ``rows`` using the named input table's schema."""

    def get_column_type(column: str) -> pa.DataType:
        if column.endswith("_at"):
            return pa.timestamp("us")
        return _TYPES.get(column, pa.float64() if column in SENSORS else pa.int64())

    schema = pa.schema([(column, get_column_type(column)) for column in COLUMNS[name]])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    output_dir.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(table(name, rows), output_dir / f"{name}.parquet")
    return str(output_dir)


def write_bronze(output_dir: Path, readings: np.ndarray) -> str:
    """Write a readings matrix as ``raw_sensors``, with zero-based row ids and no labels."""
    rows = [
        (row_id, None, row, datetime(2024, 1, 1)) for row_id, row in enumerate(readings)
    ]
    return write(output_dir, {"raw_sensors": rows, "raw_labels": []})


def write_units(
    output_dir: Path,
    readings: np.ndarray,
    labels: Sequence[int],
    months: Sequence[int] | int = 1,
) -> str:
    """Write a readings matrix as ``tested_units``, with zero-based unit ids."""
    columns = {
        "unit_id": np.arange(len(readings)),
        **{
            f"sensor_{sensor_idx}": values
            for sensor_idx, values in enumerate(readings.T)
        },
        "label": labels,
        "tested_at": [
            datetime(2024, month, 1) for month in np.broadcast_to(months, len(labels))
        ],
    }
    output_dir.mkdir(exist_ok=True)
    pq.write_table(pa.table(columns), output_dir / "tested_units.parquet")
    return str(output_dir)


def empty() -> dict[str, list[tuple]]:
    return {name: [] for name in COLUMNS}


def make_degenerate_tables() -> dict[str, list[tuple]]:
    """Build non-empty tables with no usable readings, failed units or valid timestamp strings."""
    day = datetime(2024, 3, 1)
    return {
        "sensor_lines": [(1, 1, "NaN NaN"), (1, 2, "NA")],
        "label_lines": [(2, 1, "oops")],
        "description_lines": [(1, 1, "")],
        "raw_sensors": [(1, None, [NAN, None], day), (2, None, [], day)],
        "raw_labels": [(2, None, None, day), (3, -1, "", day)],
        "tested_units": [
            (unit_id, None, *[None] * len(SENSORS), -1, day) for unit_id in (1, 2)
        ],
        "label_feed": [(1, None, None, None, None, day)],
        "reading_feed": [(1, None, None, None, None, None, day)],
    }


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build tables with nulls, NaNs, ties, duplicates, id and month gaps, and boundary values."""
    rng = random.Random(7)
    row_ids = [-5, BIG_ID, *range(0, 144, 3)]
    tables = {
        "sensor_lines": _make_line_rows(SENSOR_FILES),
        "label_lines": _make_line_rows(LABEL_FILES),
        "description_lines": _make_line_rows(DESCRIPTIONS),
        **_make_bronze_tables(rng, row_ids),
        "tested_units": _make_tested_units(rng),
        "label_feed": _make_label_feed(rng, row_ids),
        "reading_feed": _make_reading_feed(rng, row_ids),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _make_line_rows(files: dict[int, list[str]]) -> list[tuple]:
    return [
        (file_id, idx**5 * 1_000 - 2, text)
        for file_id, lines in files.items()
        for idx, text in enumerate(lines)
    ]


def _make_bronze_tables(
    rng: random.Random, row_ids: list[int]
) -> dict[str, list[tuple]]:
    week = timedelta(hours=168)
    delays = [
        timedelta(0),
        week,
        -week,
        week + timedelta(seconds=1),
        -week - timedelta(minutes=30),
    ]
    sensors, labels = [], []
    for idx, row_id in enumerate(row_ids):
        missing_value = NAN if idx % 2 else None
        readings = [
            rng.gauss(0, 1),
            missing_value if idx % 5 == 0 else rng.random(),
            4.25,
            missing_value if idx % 10 == 3 else rng.choice([-0.0, 0.0, 1.0]),
            missing_value if idx % 10 == 3 else 1e9 + rng.randrange(5),
            missing_value,
            missing_value if idx % 10 == 4 else rng.choice([1e-30, -1e30, 7.0]),
            rng.gauss(100, 5),
        ]
        loaded_at = datetime(2024, 2, 1) + timedelta(days=2 * (idx - 20))
        tool_id = 9 if idx == 3 else rng.choice([None, 7, 7, 2])
        sensors.append(
            (row_id, tool_id, readings[: 7 if idx % 12 == 1 else 8], loaded_at)
        )
        ts_text = (
            TIMESTAMP_STRINGS[idx]
            if idx < len(TIMESTAMP_STRINGS)
            else rng.choice(TIMESTAMP_STRINGS[:6])
        )
        label = rng.choice([-1, -1, -1, 1, 1, None, 0])
        label_row_id = row_id + 1 if idx % 17 == 16 else row_id
        labels.append((label_row_id, label, ts_text, loaded_at + delays[idx % 5]))
    # Two units duplicate another unit's readings, with NaN instead of null for missing values.
    for idx in (12, 22):
        duplicate_readings = [
            NAN if value is None else value for value in sensors[2][2]
        ]
        sensors[idx] = (*sensors[idx][:2], duplicate_readings, sensors[idx][3])
    return {"raw_sensors": sensors, "raw_labels": labels}


def _make_tested_units(rng: random.Random) -> list[tuple]:
    excursion_time = datetime(2024, 3, 10, 2, 30)
    times = [
        None,
        datetime(2023, 12, 31, 23, 59, 59),
        *(datetime(2024, 1, d) for d in (1, 7, 8)),
    ]
    rows = []
    for idx in range(160):
        tested_at = excursion_time if idx % 8 == 0 else rng.choice(times)
        label = (
            1 if tested_at == excursion_time else rng.choice([-1] * 8 + [1, 1, None, 2])
        )
        signal = rng.gauss(1.5 * (label == 1), 1)
        correlated_signal = signal + rng.gauss(0, 0.45)
        readings = [
            signal,
            -300 * correlated_signal,
            0.1,
            rng.choice([None, NAN]),
            rng.choice([None, NAN, 1.0, 2.0, 2.0, 3.0]),
            correlated_signal + rng.gauss(0, 0.45),
            1e6 + rng.random(),
            rng.random() if label == -1 else None,
            50.0 if idx == 24 else 0.0,
            rng.expovariate(1),
        ]
        if idx % 40 == 39:
            readings = [None] * len(SENSORS)
        rows.append(
            (7 * idx - 100, rng.choice([None, 7, 7, 2]), *readings, label, tested_at)
        )
    return [*rows, (BIG_ID, *rows[1][1:]), (BIG_ID + 1, *rows[8][1:])]


def _make_label_feed(rng: random.Random, row_ids: list[int]) -> list[tuple]:
    messages = [
        (
            message_id - 3,
            rng.choice([None, 1_000, 1_001, 3, 3, 3, 3, *row_ids[:30]]),
            None,
            rng.choice([-1, -1, 1, None, 5]),
            rng.choice(TIMESTAMP_STRINGS[:6] * 5 + TIMESTAMP_STRINGS),
            datetime(2024, rng.choice([1, 2, 5]), rng.randint(1, 28)),
        )
        for message_id in range(120)
    ]
    return messages + messages[::4]


def _make_reading_feed(rng: random.Random, row_ids: list[int]) -> list[tuple]:
    day = timedelta(hours=24)
    messages = []
    for message_id in range(300):
        measured_at = datetime(2024, 3, rng.choice([9, 10, 31]), rng.choice([0, 2, 23]))
        messages.append(
            (
                message_id - 3,
                rng.choice([None, 1_000, *row_ids[:8]]),
                None,
                rng.choice([None, -1, 8, *range(8)]),
                rng.choice([None, NAN, 0.0, rng.gauss(0, 4), rng.gauss(100, 20)]),
                None if message_id % 25 == 0 else measured_at,
                measured_at
                + rng.choice([-day, day / 24, day, day + timedelta(seconds=1)]),
            )
        )
    return messages + messages[::4]
