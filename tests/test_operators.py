"""Tests for the shared operators, covering skewed input and large-table code paths."""

from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when, xxhash64

from sensorlake.operators import joins, layout, quantiles
from sensorlake.operators.cleaning import SensorMap
from sensorlake.operators.moments import merge_moments, compute_sensor_moments
from sensorlake.operators.numbering import number_rows
from sensorlake.operators.tallies import compute_value_counts, explode_value_counts
from sensorlake.sources.tables import read_table
from tests.brute_force import drop_nan
from tests.compare import assert_rows, collect_rows

QUANTILES = {"least": 0.0, "p25": 0.25, "median": 0.5, "p999": 0.999, "most": 1.0}


def create_readings_array_df(spark, readings: np.ndarray, **columns):
    return spark.createDataFrame(pa.table({**columns, "readings": list(readings)}))


@pytest.fixture(scope="module")
def hard_groups() -> pd.DataFrame:
    rng = np.random.default_rng(1)
    groups = {
        "busy": rng.normal(size=20_000),
        "narrow": 1e9 + rng.random(5001),
        "vast": rng.choice([-1, 1], 5000) * 10 ** rng.uniform(-300, 300, 5000),
        "tied": np.where(
            rng.random(5000) < 1 / 3, 1.0, 1 + rng.normal(size=5000) * 1e-12
        ),
        "zeros": np.array([-0.0, 0.0, 5e-324, -5e-324]),
        "single": np.array([7.0]),
    }
    return pd.concat(
        pd.DataFrame({"key": key, "value": values}) for key, values in groups.items()
    )


@pytest.mark.parametrize("small_bracket", [3, quantiles.SMALL_BRACKET])
def test_quantiles_are_exact(spark, hard_groups, monkeypatch, small_bracket):
    monkeypatch.setattr(quantiles, "SMALL_BRACKET", small_bracket)
    rows = collect_rows(
        quantiles.compute_exact_quantiles(
            spark.createDataFrame(hard_groups), ["key"], QUANTILES
        )
    )

    assert len(rows) == hard_groups.key.nunique()
    for key, n_values, *actual in rows:
        values = hard_groups.value[hard_groups.key == key]
        assert n_values == len(values)
        assert np.allclose(
            actual, np.quantile(values, list(QUANTILES.values())), 1e-15, 1e-323
        )


def test_value_counts_cover_all_non_missing_readings_per_group(spark):
    rng = np.random.default_rng(2)
    readings = rng.choice([np.nan, 1.0, 2.5, -3.0], (500, 3))
    tools = [None, 7, 7, 9] * 125
    value_counts = compute_value_counts(
        create_readings_array_df(spark, readings, tool=tools).repartition(3), "tool"
    )
    totals = (
        explode_value_counts(value_counts, "tool")
        .groupBy("tool", "sensor_idx", "value")
        .sum("weight")
    )

    cells = ((tools[row], idx, value) for (row, idx), value in np.ndenumerate(readings))
    expected = Counter(cell for cell in cells if not np.isnan(cell[2]))
    assert {row[:3]: row[3] for row in collect_rows(totals)} == expected


def test_row_numbers_are_contiguous_in_skewed_groups(spark):
    group = when(col("id") % 3 == 0, 0).when(col("id") % 7 > 0, col("id") % 50)
    df = spark.range(6000).select(group.alias("group"), xxhash64("id").alias("order"))
    expected, group_counts = [], Counter()
    for key, order in sorted(collect_rows(df), key=lambda row: row[1]):
        expected.append((key, order, group_counts[key]))
        group_counts[key] += 1

    assert_rows(number_rows(df, ["group"], ["order"], "place"), expected)


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("limit", [3 * 64, joins.BROADCAST_LIMIT_BYTES])
def test_lookup_join_result_is_independent_of_broadcast_limit(
    spark, monkeypatch, how, limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit)
    keys = [1] * 100 + [None] * 50 + [99] * 40 + list(range(60))
    names = {key: f"name {key}" for key in [None, *range(40), 70]}
    facts = spark.createDataFrame(list(enumerate(keys)), "id int, key int")
    lookup = spark.createDataFrame(list(names.items()), "key int, name string")

    joined = [(row_id, key, names.get(key)) for row_id, key in enumerate(keys)]
    expected = [row for row in joined if row[2] or how == "left"]
    assert_rows(joins.join_lookup(facts, lookup, ["key"], how), expected)


def test_unpivot_in_column_batches_matches_full_unpivot(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(layout, "BAND_WIDTH", 3)
    matrix = layout.SensorMatrix.of(read_table(spark, awkward_dir, "tested_units"))
    expected = layout.explode_non_missing_cells(matrix.packed("unit_id"), "unit_id")
    assert_rows(matrix.cells("unit_id"), collect_rows(expected))


def test_merged_moments_match_global_moments(spark, awkward_dir):
    matrix = layout.SensorMatrix.of(read_table(spark, awkward_dir, "tested_units"))
    cells = matrix.cells("tested_at")
    merged = merge_moments(compute_sensor_moments(cells, "tested_at"))

    assert_rows(merged, collect_rows(compute_sensor_moments(cells)))
    assert collect_rows(merged.where("low = high").select("mean", "scatter")) == [
        (0.1, 0.0)
    ]


def test_cleaning_is_partition_independent_and_idempotent(spark):
    rng = np.random.default_rng(5)
    readings = np.where(
        rng.random((200, 8)) < np.arange(8) / 20, np.nan, rng.random((200, 8))
    )
    sensors = create_readings_array_df(spark, readings)
    sensor_map = SensorMap.fit(sensors.repartition(11))
    cleaned = sensors.select(sensor_map.filled().alias("readings"))
    refitted_map = SensorMap.fit(cleaned)

    retained_idxs = np.flatnonzero(np.isnan(readings).mean(axis=0) < 0.2)
    assert sensor_map.sensor_idxs == list(retained_idxs)
    assert sensor_map.medians == pytest.approx(
        [np.median(drop_nan(x)) for x in readings.T[retained_idxs]]
    )
    assert refitted_map.null_ratios == [0.0] * len(retained_idxs)
    assert collect_rows(cleaned.select(refitted_map.filled())) == collect_rows(cleaned)
