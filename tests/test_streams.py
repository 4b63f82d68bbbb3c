"""Test exactly-once stream processing across micro-batches, restarts and crashes."""

import os
import random
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from sensorlake.operators.cleaning import SensorMap
from sensorlake.plans import bronze, silver
from sensorlake.sources.tables import TableFolder
from sensorlake.sources.text_files import stream_delivery_files
from sensorlake.streaming import ingest, jobs, monitors, sql
from sensorlake.streaming.sinks import run_available_now
from tests import small_tables
from tests.compare import assert_matches_sql, assert_rows, collect_rows
from tests.deliveries import write_deliveries

# Each entry is (job, reference SQL for the final result, streaming source table).
STREAMS = [
    (jobs.stream_silver_join, sql.JOINED_UNITS, "raw_labels"),
    (jobs.stream_sensor_daily, sql.DAILY_READINGS, "reading_feed"),
    (jobs.stream_yield_by_month, sql.TESTS_BY_MONTH, "label_feed"),
    (jobs.stream_missing_ratio, sql.MISSING_RATIOS, "raw_sensors"),
    (jobs.stream_mean_shift, sql.CLASS_MEANS, "tested_units"),
    (jobs.stream_limit_alerts, sql.LIMIT_ALERTS, "reading_feed"),
]


def write_part_file(base_dir: Path, table: str, part: int, n_parts: int) -> None:
    rows = small_tables.make_edge_case_tables()[table]
    random.Random(table).shuffle(rows)
    table_dir = base_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_rows = rows[len(rows) * part // n_parts : len(rows) * (part + 1) // n_parts]
    pq.write_table(
        small_tables.table(table, part_rows), table_dir / f"part-{part}.parquet"
    )


def delete_first_commit(lake) -> None:
    """Delete the first checkpoint commit to simulate a crash just after the batch was published."""
    commit_files = list(Path(lake.path).glob("streams/*/_checkpoint/commits/*0*"))
    assert commit_files
    for path in commit_files:
        path.unlink()


@pytest.mark.parametrize("stream", STREAMS, ids=lambda stream: stream[0].__name__)
def test_stream_recovers_after_crash(spark, lake, tmp_path, awkward_dir, stream):
    job, reference_sql, source_table = stream
    static_tables = {
        name: rows
        for name, rows in small_tables.make_edge_case_tables().items()
        if name != source_table
    }
    input_dir = small_tables.write(tmp_path / "tables", static_tables)

    def write_part_and_run(part: int):
        write_part_file(Path(input_dir), source_table, part, 2)
        return job(spark, input_dir, lake.path)

    write_part_and_run(0)
    delete_first_commit(lake)
    assert_matches_sql(write_part_and_run(1), reference_sql, awkward_dir)


def test_joins_units_with_labels_across_batches(spark, lake, tmp_path, awkward_dir):
    sensor_map = SensorMap.fit(TableFolder(spark, awkward_dir).read("raw_sensors"))
    tables = TableFolder(spark, str(tmp_path))
    zone = lake.stream("silver")
    for part in range(3):
        for table in ("raw_sensors", "raw_labels"):
            write_part_file(tmp_path, table, part, 3)
        sensors_df = tables.stream("raw_sensors")
        labels_df = tables.stream("raw_labels")
        run_available_now(
            ingest.join_into_silver(sensors_df, labels_df, sensor_map, zone)
        )

    joined_df = silver.packed(zone.read(silver.SILVER_DATA))
    assert_matches_sql(joined_df, sql.JOINED_UNITS, awkward_dir)


def test_out_of_order_backlog_has_no_data_loss_in_small_batches(
    spark, lake, tmp_path, plant_dir
):
    for name in ("raw_sensors", "raw_labels", "reading_feed"):
        df = TableFolder(spark, plant_dir).read(name)
        df.repartition(4).write.parquet(f"{tmp_path}/{name}.parquet")

    joined_df = jobs.stream_silver_join(spark, str(tmp_path), lake.path, batch_files=1)
    assert_matches_sql(joined_df, sql.JOINED_UNITS, plant_dir)
    daily_df = jobs.stream_sensor_daily(spark, str(tmp_path), lake.path, batch_files=1)
    assert_matches_sql(daily_df, sql.DAILY_READINGS, plant_dir)

    zone = lake.stream("daily_readings")
    assert (
        zone.latest().notes == lake.stream("silver").latest().notes == {"batch_id": 3}
    )
    n_aggregated = sum(row.n_messages for row in daily_df.collect())
    assert (
        n_aggregated + zone.read(monitors.QUARANTINED_READINGS).count()
        == df.distinct().count()
    )


def test_new_sensor_counts_as_missing_for_earlier_units(spark, lake, tmp_path):
    table_dir = tmp_path / "raw_sensors.parquet"
    table_dir.mkdir()
    for row_id, readings in enumerate([[], [1.0], [1.0, 2.0]]):
        unit_table = small_tables.table("raw_sensors", [(row_id, None, readings, None)])
        pq.write_table(unit_table, table_dir / f"part-{row_id}.parquet")
    zone = lake.stream("missing")
    units_df = TableFolder(spark, str(tmp_path)).stream("raw_sensors", batch_files=1)
    run_available_now(
        monitors.track_missing_ratios(units_df, zone, max_missing_ratio=0.5)
    )

    assert zone.latest().number == 3
    ratios_df = zone.read(monitors.MISSING_RATIOS)
    assert_rows(ratios_df, [(0, 3, 1, 1 / 3, True), (1, 3, 2, 2 / 3, False)])


@pytest.mark.parametrize("disorder", [None, "1 day"])
def test_deduplicates_messages_including_late_duplicates(
    spark, lake, tmp_path, disorder
):
    def make_message(day: int) -> tuple:
        return (day, None, None, -1, "01/03/2024 00:00:00", datetime(2024, 3, day))

    table_dir = tmp_path / "label_feed.parquet"
    table_dir.mkdir()
    for part, days in enumerate([[1] * 5000, [1, 10], [1, 10, 20], [1, 20, 30]]):
        path = table_dir / f"part-{part}.parquet"
        pq.write_table(
            small_tables.table("label_feed", [make_message(day) for day in days]), path
        )
        os.utime(path, (part, part))
    zone = lake.stream("yield")
    feed_df = TableFolder(spark, str(tmp_path)).stream("label_feed", 1)
    run_available_now(monitors.track_monthly_yield(feed_df, zone, disorder))

    assert zone.latest().number == 4
    assert_rows(zone.read(monitors.TESTS_BY_MONTH), [("2024-03", 4, 4, 0, 100.0)])


def test_lost_checkpoint_raises_instead_of_skipping_batches(spark, lake, awkward_dir):
    with lake.stream("monthly_yield").release(batch_id=5):
        pass
    with pytest.raises(StreamingQueryException, match="older than its tables"):
        jobs.stream_yield_by_month(spark, awkward_dir, lake.path)


def test_streaming_bronze_ingest_matches_batch_load(spark, lake, tmp_path):
    files = list(small_tables.SENSOR_FILES.items())
    zone = lake.stream("bronze")

    def write_and_ingest(deliveries) -> str:
        input_dir = write_deliveries(tmp_path / "files", dict(deliveries))
        run_available_now(
            ingest.ingest_sensor_files(stream_delivery_files(spark, input_dir), zone)
        )
        return input_dir

    write_and_ingest(files[2:])
    delete_first_commit(lake)
    bronze.run_bronze(lake.bronze, write_and_ingest(files[:2]))

    for table in (bronze.RAW_SENSORS, bronze.REJECTED_SENSOR_LINES):
        assert_rows(zone.read(table), collect_rows(lake.bronze.read(table)))
    totals_df = ingest.compute_delivery_totals(zone).where("delivery_id < 2")
    assert_rows(totals_df, [(-3, 0, 1, 0, None), (1, 5, 2, 3, 6)])
