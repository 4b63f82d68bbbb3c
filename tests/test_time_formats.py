"""Test that jobs that parse test timestamps return the same results for any configured format."""

from datetime import datetime

import pytest

from sensorlake import cli
from sensorlake.functions.times import MONTH_FIRST
from sensorlake.plans import label_merge
from tests import small_tables
from tests.compare import assert_rows, collect_rows

JOBS = {job.__name__: job for job in cli.list_jobs()}
TIMESTAMP_PARSING_JOBS = [
    "silver_transform",
    "approx_silver_transform",
    "silver_quality_report",
    "label_upsert",
    "gold_yield_incremental",
    "first_pass_yield",
    "missing_by_month",
    "feed_delay_profile",
    "stream_silver_join",
    "stream_yield_by_month",
]


def write_time_format_tables(base_dir, ts_format: str) -> str:
    """Write three units and two retests whose dates change or are invalid if day and month swap."""
    loaded_at = datetime(2024, 4, 1)

    def format_ts(month: int, day: int) -> str:
        return datetime(2024, month, day, 8).strftime(ts_format)

    tables = {
        "raw_sensors": [
            (unit_id, 7, [float(unit_id), None], loaded_at) for unit_id in (1, 2, 3)
        ],
        "raw_labels": [
            (1, -1, format_ts(1, 2), loaded_at),
            (2, 1, format_ts(1, 20), loaded_at),
            (3, 1, format_ts(2, 3), loaded_at),
        ],
        "label_feed": [
            (1, 2, 7, -1, format_ts(3, 15), loaded_at),
            (2, 3, 7, -1, format_ts(3, 1), loaded_at),
        ],
        "reading_feed": [],
    }
    return small_tables.write(base_dir, tables)


@pytest.fixture(scope="module")
def day_first_dir(tmp_path_factory):
    return write_time_format_tables(
        tmp_path_factory.mktemp("day_first"), "%d/%m/%Y %H:%M:%S"
    )


@pytest.fixture(scope="module")
def month_first_dir(tmp_path_factory):
    return write_time_format_tables(
        tmp_path_factory.mktemp("month_first"), "%m/%d/%Y %H:%M:%S"
    )


@pytest.mark.parametrize("name", TIMESTAMP_PARSING_JOBS)
def test_results_match_across_timestamp_formats(
    spark, day_first_dir, month_first_dir, name
):
    expected = collect_rows(JOBS[name](spark, day_first_dir))
    assert expected
    assert_rows(JOBS[name](spark, month_first_dir, ts_format=MONTH_FIRST), expected)


def test_label_upsert_with_iso_timestamps_rejects_no_messages(lake, tmp_path):
    input_dir = write_time_format_tables(tmp_path / "tables", "%Y-%m-%dT%H:%M")
    options = [
        "--tables",
        input_dir,
        "--lake",
        lake.path,
        "--time-format",
        "yyyy-MM-dd'T'HH:mm",
    ]
    cli.main(["job", "label_upsert", *options])

    merged_df = lake.bronze.read(label_merge.MERGED_LABELS).select(
        "row_id", "label", "month"
    )
    assert_rows(merged_df, [(1, -1, "2024-01"), (2, -1, "2024-03"), (3, -1, "2024-03")])
    assert_rows(lake.bronze.read(label_merge.REJECTED_LABEL_MESSAGES), [])
