"""End-to-end medallion pipeline tests: hand-computed results, failures, restarts and reruns."""

from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark import TaskContext

from sensorlake.functions.times import ISO
from sensorlake.operators.cleaning import CleaningRules
from sensorlake.plans import bronze, gold, medallion, silver
from sensorlake.plans.medallion import rebuild_from_bronze, run_medallion
from sensorlake.plans.sql import QUALITY_REPORT, SILVER_TABLE
from sensorlake.sources.tables import read_table
from sensorlake.sources.zones import Lake
from tests.compare import assert_matches_sql, assert_rows, collect_rows
from tests.deliveries import write_deliveries, write_example_files, write_file

EXPECTED_SUMMARY = [(10, 7, 2, 70.0, datetime(2011, 4, 5), datetime(2011, 5, 4, 12), 3)]


def test_pipeline_builds_gold_tables_from_text_files(lake, tmp_path):
    run_medallion(lake, *write_example_files(tmp_path))

    assert_rows(
        lake.silver.read(silver.SENSOR_MAP),
        [
            ("sensor_0", 0, 0.0, 5.5),
            ("sensor_1", 2, 0.1, 60.0),
            ("sensor_2", 3, 0.1, 7.0),
        ],
    )
    assert_rows(
        lake.silver.read(silver.SILVER_DATA).where("row_no in (3, 8)"),
        [
            (0, 3, True, 4.0, 60.0, 7.0, 1, datetime(2011, 4, 30, 23, 59, 59)),
            (0, 8, True, 9.0, 90.0, 7.0, -1, None),
        ],
    )
    assert_rows(lake.silver.read(silver.QUALITY_REPORT), [(4, 3, 2, 0, 0, 1)])
    assert_rows(lake.silver.read(silver.INVALID_TIMES), [(0, 8, "31/06/2011 00:00:00")])
    assert collect_rows(lake.gold.read(gold.YIELD_BY_MONTH)) == [
        ("2011-04", 50.0),
        ("2011-05", 75.0),
    ]
    assert collect_rows(lake.gold.read(gold.SENSOR_CORRELATION)) == [
        ("sensor_1", pytest.approx(400 / 7 - 45)),
        ("sensor_0", pytest.approx(40 / 7 - 3.5)),
        ("sensor_2", 0.0),
    ]
    assert_rows(lake.gold.read(gold.SUMMARY), EXPECTED_SUMMARY)


def test_short_files_and_rejected_lines_preserve_row_alignment(lake, tmp_path):
    # The malformed line is synthetic.
    sensor_path = write_deliveries(
        tmp_path / "s", {1: ["10", "ERR", "12", "13"], 2: ["20"]}
    )
    label_path = write_deliveries(
        tmp_path / "l", {1: ["10", "11", "12"], 2: ["20", "21"], 3: ["30"]}
    )
    run_medallion(lake, sensor_path, label_path)

    assert_rows(
        lake.silver.read(silver.SILVER_DATA).select("sensor_0", "label"),
        [
            (10.0, 10),
            (None, 11),
            (12.0, 12),
            (13.0, None),
            (20.0, 20),
            (None, 21),
            (None, 30),
        ],
    )


def test_run_resumes_from_failed_stage(lake, tmp_path, monkeypatch):
    def fail_after_table_write(*args):
        raise RuntimeError("stopped")

    def fail_if_called(*args, **kwargs):
        pytest.fail("A finished stage ran again.")

    files = write_example_files(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(silver, "local_table", fail_after_table_write)
        run_medallion(lake, *files, run_id="monday")
    assert lake.silver.latest().tables == lake.gold.latest().tables == {}

    monkeypatch.setattr(medallion, "run_bronze", fail_if_called)
    run_medallion(lake, *files, run_id="monday")
    run_medallion(lake, *files, run_id="monday")
    zones = (lake.bronze, lake.silver, lake.gold)
    assert [zone.latest().notes["attempt"] for zone in zones] == [1, 2, 2]
    assert_rows(lake.gold.read(gold.SUMMARY), EXPECTED_SUMMARY)


def test_completed_stages_rerun_when_input_or_rules_change(lake, tmp_path):
    files = write_example_files(tmp_path)
    run_medallion(lake, *files, run_id="monday")
    bronze.run_bronze(lake.bronze, write_file(tmp_path / "other.txt", ["8"]))
    run_medallion(lake, *files, run_id="monday")
    assert lake.bronze.read(bronze.RAW_SENSORS).count() == 10

    run_medallion(
        lake, *files, run_id="monday", rules=CleaningRules(max_missing_ratio=0.5)
    )
    assert lake.bronze.latest().notes["attempt"] == 2
    assert lake.gold.read(gold.SUMMARY).first().n_sensors == 4


def test_catalog_tables_reflect_latest_run_with_custom_timestamp_format(
    spark, tmp_path
):
    lake = Lake.at(spark, f"{tmp_path}/lake", in_catalog=True)
    run_medallion(lake, *write_example_files(tmp_path))
    assert_rows(spark.table("gold.gold_summary"), EXPECTED_SUMMARY)

    sensor_path = write_file(tmp_path / "s.txt", ["8"])
    label_path = write_file(tmp_path / "l.txt", ['-1 "2012-02-01 00:00:00"'])
    run_medallion(
        lake, sensor_path, label_path, rules=CleaningRules(ts_format=ISO), strict=True
    )
    day = datetime(2012, 2, 1)
    assert_rows(spark.table("silver.silver_data"), [(0, 0, True, 8.0, -1, day)])
    assert_rows(spark.table("gold.gold_yield_by_month"), [("2012-02", 100.0)])
    assert_rows(spark.table("gold.gold_summary"), [(1, 1, 0, 100.0, day, day, 1)])


def test_rerun_fully_overwrites_previous_output(lake, tmp_path):
    run_medallion(lake, *write_example_files(tmp_path))
    rebuild_from_bronze(lake, rules=CleaningRules(max_missing_ratio=0.5))
    assert lake.gold.read(gold.SUMMARY).first().n_sensors == 4

    sensor_path = write_file(tmp_path / "sensors.txt", ["8"])
    run_medallion(
        lake,
        sensor_path,
        write_file(tmp_path / "labels.txt", ['1 "01/02/2012 00:00:00"']),
    )
    day = datetime(2012, 2, 1)
    assert_rows(lake.silver.read(silver.SILVER_DATA), [(0, 0, True, 8.0, 1, day)])
    assert_rows(lake.silver.read(silver.INVALID_TIMES), [])
    assert_rows(lake.gold.read(gold.YIELD_BY_MONTH), [("2012-02", 0.0)])
    assert_rows(lake.gold.read(gold.SENSOR_CORRELATION), [("sensor_0", None)])
    assert_rows(lake.gold.read(gold.SUMMARY), [(1, 0, 1, 0.0, day, day, 1)])


def test_task_retries_do_not_double_count(spark, lake, awkward_dir):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    def read_with_task_failures(name: str):
        df = read_table(spark, awkward_dir, name)
        return df.mapInArrow(fail_at_end_of_first_attempt, df.schema)

    rebuild_from_bronze(lake, SimpleNamespace(read=read_with_task_failures))
    units = silver.packed(lake.silver.read(silver.SILVER_DATA))
    assert_matches_sql(units, SILVER_TABLE, awkward_dir)
    assert_matches_sql(
        lake.silver.read(silver.QUALITY_REPORT), QUALITY_REPORT, awkward_dir
    )
