"""Tests that incremental tables reach the same state regardless of batching, order or replays."""

from datetime import datetime

import pytest

from sensorlake.plans import incremental_yield, jobs, label_merge, reading_merge, sql
from sensorlake.sources.tables import read_table
from sensorlake.sql_fragments import TEST_TIME
from tests import small_tables
from tests.compare import assert_matches_sql

INVALID_LABELS_SQL = (
    f"SELECT DISTINCT * FROM label_feed WHERE row_id IS NULL OR {TEST_TIME} IS NULL"
)
INVALID_READINGS_SQL = """
SELECT DISTINCT message_id FROM reading_feed
WHERE (row_id IN (SELECT row_id FROM raw_sensors) AND sensor_idx BETWEEN 0 AND 7
       AND measured_at IS NOT NULL AND NOT isnan(reading)) IS NOT TRUE"""


@pytest.fixture
def run_in_overlapping_parts(spark, lake, tmp_path):
    """Run a job twice on the same lake, each time with an overlapping two thirds of one table."""

    def run(job, table_name: str):
        tables = small_tables.make_edge_case_tables()
        third = len(tables[table_name]) // 3
        for name, rows in (
            ("first", tables[table_name][third:]),
            ("second", tables[table_name][:-third]),
        ):
            input_dir = small_tables.write(tmp_path / name, tables | {table_name: rows})
            result = job(spark, input_dir, lake.path)
        return result

    return run


def test_labels_are_upserted_and_quarantined_once(
    run_in_overlapping_parts, lake, awkward_dir
):
    merged = run_in_overlapping_parts(jobs.label_upsert, "label_feed")
    assert_matches_sql(merged, sql.MERGED_LABELS, awkward_dir)
    rejected = lake.bronze.read(label_merge.REJECTED_LABEL_MESSAGES)
    assert_matches_sql(rejected.drop("reason"), INVALID_LABELS_SQL, awkward_dir)


def test_readings_are_upserted_and_quarantined_once(
    run_in_overlapping_parts, lake, awkward_dir
):
    merged = run_in_overlapping_parts(jobs.reading_upsert, "reading_feed")
    assert_matches_sql(merged, sql.MERGED_READINGS, awkward_dir)
    rejected = lake.bronze.read(reading_merge.REJECTED_READING_MESSAGES)
    assert_matches_sql(rejected.select("message_id"), INVALID_READINGS_SQL, awkward_dir)


def test_incremental_yield_matches_full_rebuild(run_in_overlapping_parts, awkward_dir):
    current_yield = run_in_overlapping_parts(jobs.gold_yield_incremental, "label_feed")
    assert_matches_sql(current_yield, sql.CURRENT_YIELD, awkward_dir)


def test_retest_rewrites_only_affected_month_partitions(spark, lake, tmp_path):
    now = datetime(2024, 4, 1)
    tables = {
        "raw_labels": [
            (month, 1, f"01/0{month}/2024 00:00:00", now) for month in (1, 2, 3)
        ],
        "label_feed": [(1, 2, None, -1, "15/03/2024 00:00:00", now)],
    }
    input_dir = small_tables.write(tmp_path / "tables", tables)
    table = incremental_yield.CURRENT_YIELD
    incremental_yield.initialize_current_yield(
        lake.gold, read_table(spark, input_dir, "raw_labels")
    )
    january_files = lake.gold.latest().read(table, ["2024-01"]).inputFiles()
    updated = jobs.gold_yield_incremental(spark, input_dir, lake.path)
    replayed = jobs.gold_yield_incremental(spark, input_dir, lake.path)

    assert sorted(updated.collect()) == [
        ("2024-01", 1, 0, 0.0),
        ("2024-03", 2, 1, 50.0),
    ]
    assert lake.gold.latest().read(table, ["2024-01"]).inputFiles() == january_files
    assert sorted(replayed.inputFiles()) == sorted(updated.inputFiles())


def test_frozen_silver_reuses_sensor_map_and_appends_no_duplicates(
    spark, lake, awkward_dir, tmp_path
):
    jobs.silver_append_frozen(spark, awkward_dir, lake.path)
    later_rows = [
        row
        for row in small_tables.make_edge_case_tables()["raw_sensors"]
        if row[3] > datetime(2024, 3, 1)
    ]
    no_baseline_dir = small_tables.write(
        tmp_path / "later", {"raw_sensors": later_rows}
    )
    replayed = jobs.silver_append_frozen(spark, no_baseline_dir, lake.path)
    assert_matches_sql(replayed, sql.FROZEN_SILVER, awkward_dir)


def test_rerun_skips_already_applied_months(spark, lake, awkward_dir):
    jobs.gold_yield_incremental(spark, awkward_dir, lake.path)
    n_releases = lake.gold.latest().number
    replayed = jobs.gold_yield_incremental(spark, awkward_dir, lake.path)

    assert lake.gold.latest().number == n_releases
    assert_matches_sql(replayed, sql.CURRENT_YIELD, awkward_dir)
