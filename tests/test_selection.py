"""Test multivariate feature selection against brute-force references and synthetic ground truth."""

import numpy as np
import pytest
from sensorlake.operators.layout import SensorMatrix
from sensorlake.selection import jobs
from sensorlake.sources.tables import read_table
from tests import brute_force, small_tables
from tests.brute_force import Units
from tests.compare import assert_rows, collect_rows


def expected_relief_rows(data_dir: str) -> list[tuple]:
    units = Units.load(data_dir)
    selected = brute_force.select_sensors("relief", units)
    weights = brute_force.compute_relief_weights(units).items()
    return [
        (str(sensor), float(weight), sensor in selected) for sensor, weight in weights
    ]


def test_gram_schmidt_matches_brute_force(spark, data_dir):
    expected = brute_force.gram_schmidt(Units.load(data_dir))
    assert_rows(jobs.rank_gram_schmidt(spark, data_dir), expected)


def test_gram_schmidt_skips_collinear_sensors_and_stops_at_zero_residual(
    spark, tmp_path
):
    rng = np.random.default_rng(1)
    labels = rng.choice([-1, 1], 50)
    noise = rng.normal(size=50)
    readings = np.column_stack(
        [labels + noise, -3 * (labels + noise), noise, rng.random(50)]
    )
    input_dir = small_tables.write_units(tmp_path, readings, labels)
    selected_rows = collect_rows(jobs.rank_gram_schmidt(spark, input_dir))

    assert [row[1] for row in selected_rows] == ["sensor_0", "sensor_2"]
    assert selected_rows[-1][3] == pytest.approx(1)


def test_relief_is_exact_when_all_units_fit_in_one_cell(spark, data_dir):
    assert_rows(jobs.rank_relief(spark, data_dir), expected_relief_rows(data_dir))


def test_relief_breaks_ties_by_lowest_unit_id(spark, tmp_path):
    rng = np.random.default_rng(2)
    readings = rng.integers(3, size=(90, 4)).astype(float)
    readings[::3] = readings[0]
    input_dir = small_tables.write_units(tmp_path, readings, rng.choice([-1, 1], 90))
    assert_rows(jobs.rank_relief(spark, input_dir), expected_relief_rows(input_dir))


def test_relief_is_within_tolerance_on_large_table(spark, large_plant_dir):
    exact_weights = brute_force.compute_relief_weights(Units.load(large_plant_dir))
    weights = {
        row[0]: row[1] for row in collect_rows(jobs.rank_relief(spark, large_plant_dir))
    }
    assert weights == pytest.approx(exact_weights, abs=0.005)


def test_causal_graph_recovers_ground_truth_structure(spark, tmp_path):
    rng = np.random.default_rng(4)
    heat, flow, unrelated, *noise = rng.normal(size=(7, 4000))
    thickness = heat + flow + noise[0]
    stress = thickness + noise[1]
    readings = np.column_stack(
        [heat, flow, thickness, stress, unrelated, unrelated + noise[2]]
    )
    labels = np.where(stress + 2 * noise[3] > 2, 1, -1)
    edges_df = jobs.causal_sensor_graph(
        spark, small_tables.write_units(tmp_path, readings, labels)
    )

    assert_rows(
        edges_df.select("source", "target", "directed", "steps_to_label"),
        [
            ("sensor_0", "sensor_2", True, 3),
            ("sensor_1", "sensor_2", True, 3),
            ("sensor_2", "sensor_3", True, 2),
            ("sensor_3", "label", True, 1),
            ("sensor_4", "sensor_5", False, None),
        ],
    )


def test_causal_graph_edges_are_unique_and_label_is_never_a_source(spark, data_dir):
    edges = jobs.causal_sensor_graph(spark, data_dir).collect()
    assert len({frozenset((edge.source, edge.target)) for edge in edges}) == len(edges)
    assert all(edge.source not in ("label", edge.target) for edge in edges)
    assert all(
        0 <= edge.p_value < 0.01 and abs(edge.partial_correlation) <= 1
        for edge in edges
    )
