"""Fixtures for the shared Spark session and the jobs' input data directories."""

from __future__ import annotations

import os

import pytest

from sensorlake.session import build_session
from sensorlake.sources.zones import Lake
from tests import small_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        # On small tables, checksum files and verbose plan descriptions dominate the run time.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.ui.explainMode": "simple",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Use a time zone with DST to verify that results don't depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Retry failed tasks, as on a cluster.
    return build_session("local[*,2]", conf)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake.at(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def plant_dir():
    """Realistic tables with about a thousand units and six hundred sensors."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_plant_dir():
    """Tables with ten times as many units as ``plant_dir``, enough to evaluate a model."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return small_tables.write(
        tmp_path_factory.mktemp("awkward"), small_tables.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def barren_dir(tmp_path_factory):
    return small_tables.write(
        tmp_path_factory.mktemp("barren"), small_tables.make_degenerate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return small_tables.write(tmp_path_factory.mktemp("empty"), small_tables.empty())


@pytest.fixture(params=["plant", "awkward", "barren", "empty"])
def data_dir(request):
    """Parametrize a test over the realistic, edge-case, degenerate and empty datasets."""
    return request.getfixturevalue(f"{request.param}_dir")
