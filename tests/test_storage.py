"""Test that zones publish atomically and intermediate results use the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from sensorlake.concurrency import run_concurrently
from sensorlake.scratch import (
    CHECKPOINT_DIR_KEY,
    get_scratch_root,
    spill,
    temporary_spills,
)
from sensorlake.session import unless_set
from sensorlake.sources import filesystem
from sensorlake.sources.tables import local_table
from sensorlake.sources.zones import Zone
from tests.compare import assert_rows


@pytest.fixture
def zone(spark, tmp_path):
    return Zone(spark, str(tmp_path))


def create_monthly_df(spark, **amounts):
    return local_table(spark, amounts.items(), "month string, amount int")


def get_input_dirs(df) -> set[Path]:
    return {Path(urlparse(uri).path).parent for uri in df.inputFiles()}


def test_table_can_be_overwritten_by_query_on_itself(spark, zone):
    original_df = zone.publish("totals", create_monthly_df(spark, may=1))
    zone.publish("totals", original_df.selectExpr("amount + 1 as more"))

    assert zone.read("totals").columns == ["more"]
    assert_rows(zone.read("totals"), [(2,)])
    assert_rows(original_df, [("may", 1)])


def test_failed_release_publishes_no_tables(spark, zone):
    zone.publish("totals", create_monthly_df(spark, may=1))
    with pytest.raises(Exception, match="broken"), zone.release(note="new") as release:
        failing_df = spark.range(1).selectExpr(
            "if(id = 0, raise_error('broken'), id) as id"
        )
        release.replace_all(
            {"totals": create_monthly_df(spark, may=2), "other": failing_df}
        )

    assert_rows(zone.read("totals"), [("may", 1)])
    assert zone.latest().notes == {}
    with pytest.raises(LookupError):
        zone.read("other")


def test_concurrent_writer_that_commits_last_fails(spark, zone):
    with pytest.raises(FileExistsError), zone.release() as release:
        release.replace("totals", create_monthly_df(spark, may=1))
        zone.publish("totals", create_monthly_df(spark, may=2))
    assert_rows(zone.read("totals"), [("may", 2)])


def test_latest_returns_most_recent_release(zone):
    for number in range(1, 19):
        with zone.release(count=number):
            pass
        assert (zone.latest().number, zone.latest().notes) == (
            number,
            {"count": number},
        )


def test_overwrites_only_specified_partitions(spark, zone):
    with zone.release() as release:
        release.replace(
            "totals",
            create_monthly_df(spark, april=1, may=2, june=3),
            partition_by="month",
        )
    april_dirs = get_input_dirs(release.read("totals", ["april"]))
    with zone.release() as release:
        updates_df = create_monthly_df(spark, may=20, july=40)
        release.replace_partitions(
            "totals", updates_df, "month", ["may", "june", "july"]
        )

    assert_rows(zone.read("totals"), [("april", 1), ("may", 20), ("july", 40)])
    assert get_input_dirs(release.read("totals", ["april"])) == april_dirs


def test_append_rejects_schema_mismatch(spark, zone):
    zone.publish("totals", create_monthly_df(spark, may=1))
    with pytest.raises(ValueError, match="columns"), zone.release() as release:
        release.append("totals", spark.range(1))


def test_view_reflects_appends_and_partition_overwrites(spark, tmp_path):
    zone = Zone(spark, str(tmp_path), "monthly")
    for amount in range(2):
        with zone.release() as release:
            release.append("appended", create_monthly_df(spark, may=amount))
            release.replace_partitions(
                "parted", create_monthly_df(spark, may=amount, june=5), "month", []
            )

    assert_rows(spark.table("monthly.appended"), [("may", 0), ("may", 1)])
    assert_rows(spark.table("monthly.parted"), [("may", 1), ("june", 5)])


def test_release_inherits_notes_except_run_id(zone):
    for notes in ({"run_id": "monday", "width": 3}, {}):
        with zone.release(**notes):
            pass
    assert zone.latest().notes == {"width": 3}


def test_create_json_does_not_overwrite_existing_file(spark, tmp_path):
    path = f"{tmp_path}/notes.json"
    filesystem.create_json(spark, path, {"tool": "Ätzkammer"})
    with pytest.raises(FileExistsError):
        filesystem.create_json(spark, path, {})
    assert filesystem.read_json(spark, path) == {"tool": "Ätzkammer"}


def test_temporary_spills_removes_only_spills_created_in_scope(spark):
    (outer_spill_dir,) = get_input_dirs(spill(spark.range(3)))
    with temporary_spills(spark):
        (spilled_df,) = run_concurrently(spark, lambda: spill(spark.range(3)))
        (inner_spill_dir,) = get_input_dirs(spilled_df)
        assert inner_spill_dir.parent == Path(spark.conf.get(CHECKPOINT_DIR_KEY))
    assert outer_spill_dir.exists() and not inner_spill_dir.exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
        get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_unless_set_preserves_existing_config_and_reverts_on_exit(spark):
    existing_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.debug.maxToStringFields"
    with unless_set(spark, {existing_key: "99", unset_key: "99"}):
        assert (spark.conf.get(existing_key), spark.conf.get(unset_key)) == ("8", "99")
    assert (spark.conf.get(existing_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )
