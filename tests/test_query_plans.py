"""Query plan tests for scalability: scans are pruned and data is aggregated before shuffles."""

import re

import pytest
from pyspark.sql.functions import col, lit

from sensorlake.functions.tokens import parse_readings, tokens
from sensorlake.models import fail_risk
from sensorlake.monitoring import shifts, yields
from sensorlake.operators import cleaning, joins
from sensorlake.operators.layout import explode_non_missing_cells, get_sensor_columns
from sensorlake.operators.numbering import number_rows
from sensorlake.plans import gold, incremental_yield, label_merge, silver
from sensorlake.profiling import audits, distributions
from sensorlake.session import unless_set
from sensorlake.sources.tables import local_table, read_table


@pytest.fixture
def units(spark, plant_dir):
    return read_table(spark, plant_dir, "tested_units")


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_scanned_columns(plan: str) -> list[str]:
    outputs = re.findall(r"Scan parquet\s*\nOutput \[\d+\]: \[(.*)\]", plan)
    return sorted(re.findall(r"(\w+)#", " ".join(outputs)))


@pytest.mark.parametrize("query", [gold.yield_by_month, gold.summary])
def test_yield_queries_prune_sensor_columns(units, plan_of, query):
    assert get_scanned_columns(plan_of(query(units))) == ["label", "tested_at"]


def test_rollup_aggregates_before_expand(units, plan_of):
    operators = re.findall(
        r"^\(\d+\) (\w+)", plan_of(yields.rollup_by_tool_and_month(units)), re.M
    )
    assert (
        operators.index("HashAggregate")
        < operators.index("Exchange")
        < operators.index("Expand")
    )


@pytest.mark.parametrize("query", [gold.top_mean_differences, shifts.monthly_top_shift])
def test_rankings_scan_each_sensor_once_and_aggregate_before_shuffle(
    units, plan_of, query
):
    plan = plan_of(query(units))
    operators = re.findall(r"^\(\d+\) (\w+)", plan, re.M)
    scanned_sensors = [
        name for name in get_scanned_columns(plan) if name.startswith("sensor_")
    ]

    assert scanned_sensors == sorted(get_sensor_columns(units))
    assert "In(label, [-1,1])" in plan
    assert operators.index("HashAggregate") < operators.index("Exchange")
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def test_top_mean_differences_avoids_full_sort(units, plan_of):
    assert "TakeOrderedAndProject" in plan_of(gold.top_mean_differences(units))


def test_exploding_readings_parses_each_line_once(spark, plant_dir, plan_of):
    lines = read_table(spark, plant_dir, "sensor_lines")
    units = lines.select(
        parse_readings(tokens(col("line_text")), lit(600)).alias("readings")
    )
    assert plan_of(explode_non_missing_cells(units)).count("split(") == 1


def test_scoring_scans_only_model_sensors(spark, units, plan_of):
    model = local_table(
        spark, [("sensor_7", 0.0, 1.0, 5.0, 0.3)], fail_risk.MODEL_SCHEMA
    )
    plan = plan_of(fail_risk.score(units, model))
    assert get_scanned_columns(plan) == ["label", "sensor_7", "unit_id"]
    assert "Exchange" not in plan


def test_preview_pushes_down_row_id_filter(spark, plant_dir, plan_of):
    tables = (
        read_table(spark, plant_dir, name) for name in ("raw_sensors", "raw_labels")
    )
    assert plan_of(audits.first_rows(*tables)).count("PushedFilters: [In(row_id") == 2


def test_estimates_use_single_scan_and_no_python_udfs(spark, plant_dir, units, plan_of):
    sensors = read_table(spark, plant_dir, "raw_sensors")
    for estimate in (
        cleaning._compute_medians(
            sensors, [], cleaning.CleaningRules(median_tolerance=0.001)
        ),
        distributions.estimate_distinct_readings(sensors),
        distributions.estimate_monthly_quantiles(units),
    ):
        plan = plan_of(estimate)
        scanned_columns = [
            name for name in get_scanned_columns(plan) if name != "tested_at"
        ]
        assert scanned_columns and len(scanned_columns) == len(set(scanned_columns))
        assert not re.search("Python|Arrow|ExistingRDD", plan)


def test_quality_report_and_fingerprints_do_not_shuffle_readings(
    spark, plant_dir, plan_of
):
    sensors, labels = (
        read_table(spark, plant_dir, name) for name in ("raw_sensors", "raw_labels")
    )
    sensor_map = cleaning.SensorMap([0], [0.0], [1.0])
    joined = silver.impute_and_join_labels(sensors, labels, sensor_map)
    plan = plan_of(joined.agg(*silver.quality_metrics(sensor_map)))
    shuffle_inputs = " ".join(re.findall(r"Exchange\nInput \[\d+\]: (.*)", plan))
    assert "n_gaps#" in shuffle_inputs and not re.search(
        r"\b(readings|sensors)#", shuffle_inputs
    )
    assert "Exchange" not in plan_of(audits.compute_unit_fingerprints(sensors))


def test_monthly_feed_batches_use_partition_pruning(
    spark, lake, awkward_dir, plan_of, monkeypatch
):
    def capture_plan(zone, batch, ts_format, n_messages, **kwargs) -> None:
        plans.append(plan_of(batch))

    plans = []
    monkeypatch.setattr(incremental_yield, "update_current_yield", capture_plan)
    incremental_yield.apply_label_feed(
        lake.gold, read_table(spark, awkward_dir, "label_feed")
    )
    months = [
        re.search(r"PartitionFilters: .* = (2024-\d\d)", plan)[1] for plan in plans
    ]
    assert months == ["2024-01", "2024-02", "2024-05"]


def test_small_label_batch_filters_stored_results_with_broadcast_semi_join(
    spark, awkward_dir, plan_of, monkeypatch
):
    results = label_merge.labels_to_results(
        read_table(spark, awkward_dir, "raw_labels")
    )
    messages = read_table(spark, awkward_dir, "label_feed")
    with unless_set(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        small_batch_changes = label_merge.compute_result_changes(results, messages)
        assert "BroadcastHashJoin LeftSemi" in plan_of(small_batch_changes)
        monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
        large_batch_changes = label_merge.compute_result_changes(results, messages)
        assert "Broadcast" not in plan_of(large_batch_changes)
        assert (
            set(small_batch_changes.collect())
            == set(large_batch_changes.collect())
            != set()
        )


def test_positional_join_sorts_once_without_line_text(
    spark, awkward_dir, plan_of, monkeypatch
):
    def capture_columns(df, *args):
        sorted_columns.append(sorted(df.columns))
        return number_rows(df, *args)

    sorted_columns = []
    monkeypatch.setattr(audits, "number_rows", capture_columns)
    lines = (
        read_table(spark, awkward_dir, name) for name in ("sensor_lines", "label_lines")
    )
    plan = plan_of(audits.join_by_position(*lines))
    assert sorted_columns == [["delivery_id", "is_sensor", "line_no"]]
    assert not re.search("rangepartitioning|line_text", plan)
