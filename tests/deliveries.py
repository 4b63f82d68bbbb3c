"""Small delivery text files for tests. All lines, including malformed ones, are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from pathlib import Path

# Sensor 1 is missing in exactly 20% of the units, and sensors 2 and 3 in 10%.
SENSOR_LINES = [
    "1 NaN 10 7",
    "  2   5 20\t7",
    "",
    "3 NaN 30 7",
    "4 5 NaN 7",
    "5 5 50 7",
    "6 5 60 7",
    "7 5 70 7",
    "8 5 80 7",
    "9 5 90",
    "10 5 1e2 7",
]
# The first timestamp is ambiguous: it is also valid when parsed month-first.
LABEL_LINES = [
    '-1 "05/04/2011 00:00:00"',
    '-1 "25/04/2011 01:02:03"',
    '1 "25/04/2011 01:02:03"',
    '1 "30/04/2011 23:59:59"',
    "",
    '-1 "01/05/2011 00:00:00"',
    '-1 "02/05/2011 00:00:00"',
    '-1 "03/05/2011 00:00:00"',
    'NaN "04/05/2011 12:00:00"',
    '-1 "31/06/2011 00:00:00"',
    "-1",
]


def write_file(path: Path, lines: Iterable[str], end: str = "\r\n") -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + end for line in lines).encode())
    return str(path)


def write_deliveries(
    folder: Path, lines_by_delivery: Mapping[int, Iterable[str]]
) -> str:
    for delivery_id, lines in lines_by_delivery.items():
        write_file(folder / f"delivery_id={delivery_id}.txt", lines, end="\n")
    return str(folder)


def write_example_files(folder: Path) -> tuple[str, str]:
    """Write an example sensor file and its label file, and return their paths."""
    sensors_path = write_file(folder / "sensors.txt", SENSOR_LINES)
    return sensors_path, write_file(folder / "labels.txt", LABEL_LINES)
