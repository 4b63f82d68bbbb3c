"""Scratch space tests: 10-fold sensor selection should need little more disk than its input."""

from pathlib import Path

import numpy as np
import pytest

from sensorlake.operators import blocks
from sensorlake.scratch import spill, materialize_result, temporary_spills
from sensorlake.sources.tables import read_table
from tests.disk_use import disk_use


def test_large_partial_aggregates_are_not_shuffled_per_partition(spark, monkeypatch):
    def summarize(block) -> np.ndarray:
        ids = block["id"].to_pylist()
        return sum(np.random.default_rng(row_id).random(5000) for row_id in ids)

    monkeypatch.setattr(blocks, "MERGE_BYTES", 1)
    n_partitions = 8 * spark.sparkContext.defaultParallelism
    df = spark.range(n_partitions, numPartitions=n_partitions)
    with disk_use(spark) as usage:
        total = blocks.reduce_blocks(df, summarize, [5000])

    assert total == pytest.approx(summarize(df.toArrow()))
    assert sum(usage.shuffled) < n_partitions * total.nbytes / 3


def test_materialized_result_survives_intermediate_spill_cleanup(spark):
    def list_spill_dirs() -> set[Path]:
        return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("spill-*"))

    initial_dirs = list_spill_dirs()
    with temporary_spills(spark):
        result = materialize_result(
            spark, lambda: spill(spark.range(9)).where("id < 4")
        )
        assert len(list_spill_dirs() - initial_dirs) == 1
        assert result.count() == 4
    assert list_spill_dirs() == initial_dirs
