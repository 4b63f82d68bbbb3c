"""Tests for file ingestion and profiling. All lines, including malformed ones, are synthetic."""

import gzip

import pytest
from pyspark.sql.functions import col

from sensorlake.operators import numbering, parsing
from sensorlake.plans import bronze
from sensorlake.profiling import exploration
from sensorlake.sources.text_files import read_delivery_files, read_descriptions
from sensorlake.sources.zones import Zone
from tests.compare import assert_rows, collect_rows
from tests.deliveries import write_deliveries, write_example_files, write_file


def test_rejected_lines_are_quarantined_with_their_row_numbers(lake, tmp_path):
    sensors = {
        1: ["", "1.5 2 NaN\r", " \t", "  .5\t-2e3  +7.", "1 2 3 4", "1 12,5 x", "3"],
        2: ["ERR 1", "4 #N/A"],
    }
    labels = {1: ['-1 "05/04/2024 13:20:00"\r', "PASS", "", '+1 "soon"', "NA"]}
    paths = (
        write_deliveries(tmp_path / "s", sensors),
        write_deliveries(tmp_path / "l", labels),
    )
    bronze.run_bronze(lake.bronze, *paths)

    assert_rows(
        lake.bronze.read(bronze.RAW_SENSORS),
        [
            (1, 0, [1.5, 2.0, None]),
            (1, 1, [0.5, -2000.0, 7.0]),
            (1, 4, [3.0, None, None]),
            (2, 1, [4.0, None]),
        ],
    )
    assert_rows(
        lake.bronze.read(bronze.REJECTED_SENSOR_LINES).drop("file_path"),
        [
            (1, 2, "too_wide", None, None, "1 2 3 4"),
            (1, 3, "bad_token", "12,5", 1, "1 12,5 x"),
            (2, 0, "bad_token", "ERR", 0, "ERR 1"),
        ],
    )
    assert_rows(
        lake.bronze.read(bronze.RAW_LABELS),
        [(1, 0, -1, "05/04/2024 13:20:00"), (1, 2, 1, "soon"), (1, 3, None, None)],
    )
    assert_rows(
        lake.bronze.read(bronze.REJECTED_LABEL_LINES).drop("file_path"),
        [(1, 1, "bad_label_line", "PASS")],
    )


def test_row_numbers_are_contiguous_across_splits_parts_and_compressed_files(
    spark, tmp_path
):
    def make_lines(numbers: range) -> list[str]:
        return [
            text for number in numbers for text in [f"{number} 0", ""][: 1 + number % 2]
        ]

    large_delivery_dir = tmp_path / "files" / "delivery_id=1"
    write_file(large_delivery_dir / "part-0.txt", make_lines(range(100)))
    write_file(large_delivery_dir / "part-1.txt", make_lines(range(100, 3000)))
    with gzip.open(large_delivery_dir / "part-2.txt.gz", "wt") as gzip_file:
        gzip_file.write("\n".join(make_lines(range(3000, 3500))))
    input_dir = write_deliveries(tmp_path / "files", {10: make_lines(range(700))})
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 2000)
    zone = Zone(session, f"{tmp_path}/bronze")
    bronze.run_bronze(zone, sensor_path=input_dir)

    assert read_delivery_files(session, input_dir).rdd.getNumPartitions() > 10
    assert_rows(
        zone.read(bronze.RAW_SENSORS).withColumn("readings", col("readings")[0]),
        [
            (delivery, row, row)
            for delivery, size in ((1, 3500), (10, 700))
            for row in range(size)
        ],
    )


def test_load_does_not_spill_raw_lines(lake, tmp_path, monkeypatch):
    monkeypatch.setattr(
        numbering, "spill", lambda df: pytest.fail("The lines were copied.")
    )
    bronze.run_bronze(lake.bronze, *write_example_files(tmp_path))
    assert lake.bronze.read(bronze.RAW_SENSORS).count() == 10


def test_raises_if_file_changes_between_counting_and_parsing(spark, tmp_path):
    lines = read_delivery_files(spark, write_file(tmp_path / "sensors.txt", ["1234"]))
    validated = parsing.validate_sensor_files(lines)
    write_file(tmp_path / "sensors.txt", ["1", "2"])
    with pytest.raises(Exception, match="input changed"):
        validated.collect()


def test_strict_load_rejects_entire_invalid_delivery(lake, tmp_path):
    valid = '-1 "05/04/2024 13:20:00"'
    sensors = {1: ["1 2", "3"], 2: ["1 2", "1 x"], 3: ["1 2"], 5: [""]}
    labels = {
        1: [valid],
        2: [valid, valid],
        3: ['1 "30/02/2024 00:00:00"', "oops"],
        4: ["NaN"],
    }
    paths = (
        write_deliveries(tmp_path / "s", sensors),
        write_deliveries(tmp_path / "l", labels),
    )
    bronze.run_strict_bronze(lake.bronze, *paths)

    assert_rows(
        bronze.summarize_strict_load(lake.bronze),
        [
            (1, True, 0, 2, 1),
            (2, False, 1, 0, 0),
            (3, False, 2, 0, 0),
            (4, True, 0, 0, 1),
            (5, True, 0, 0, 0),
        ],
    )


def test_profiling_reports_shape_previews_and_missing_values(lake, tmp_path):
    profile = exploration.profile_files(lake.analysis, *write_example_files(tmp_path))
    read = lake.analysis.read

    assert_rows(profile, [(10, 10, 4, 4, 1.0, (2 / 3) ** 0.5, 0, 0.75, 1.0, 1.25, 2)])
    assert_rows(
        read(exploration.MISSING_BY_SENSOR),
        [(0, 0, 0.0), (1, 2, 0.2), (2, 1, 0.1), (3, 1, 0.1)],
    )
    assert_rows(
        read(exploration.SENSORS_ABOVE_THRESHOLD),
        [(10, 1), (20, 0), (30, 0), (40, 0), (50, 0)],
    )
    assert [row[2][0] for row in collect_rows(read(exploration.FIRST_SENSOR_ROWS))] == [
        1,
        2,
        3,
        4,
        5,
    ]
    assert [row[2] for row in collect_rows(read(exploration.FIRST_LABEL_ROWS))] == [
        -1,
        -1,
        1,
        1,
        -1,
    ]


def test_description_files_are_read_verbatim(spark, tmp_path):
    write_file(tmp_path / "tool_id=3.txt", ["Ätzkammer 🙂", "", "  padded \t"])
    write_file(tmp_path / "general.txt", ["no line end"], end="")
    assert_rows(
        read_descriptions(spark, str(tmp_path)),
        [
            (3, "Ätzkammer 🙂\r\n\r\n  padded \t\r\n", 3, 27),
            (None, "no line end", 0, 11),
        ],
    )
