"""Feature selection jobs that run on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.selection import (
    bootstrap,
    causal,
    filters,
    gram_schmidt,
    redundancy,
    relief,
)
from sensorlake.selection.training_sets import SELECTED_SENSORS
from sensorlake.sources.tables import read_table


def rank_signal_to_noise(
    spark: SparkSession, data_dir: str, top: int = SELECTED_SENSORS
) -> DataFrame:
    """Select the sensors that best separate fails from passes, by signal-to-noise ratio."""
    return filters.rank_sensors(
        _read_units(spark, data_dir), filters.signal_to_noise, top
    )


def rank_t_test(
    spark: SparkSession, data_dir: str, top: int = SELECTED_SENSORS
) -> DataFrame:
    """Select the sensors with the largest absolute t statistic between fails and passes."""
    ranked_df = filters.rank_sensors(_read_units(spark, data_dir), filters.t_value, top)
    return ranked_df.withColumnRenamed("score", "t_value")


def rank_pearson(
    spark: SparkSession, data_dir: str, top: int = SELECTED_SENSORS
) -> DataFrame:
    """Select the sensors that are most correlated with the label."""
    ranked_df = filters.rank_sensors(
        _read_units(spark, data_dir), filters.correlation, top
    )
    return ranked_df.withColumnRenamed("score", "correlation")


def rank_f_test(
    spark: SparkSession, data_dir: str, top: int = SELECTED_SENSORS
) -> DataFrame:
    """Select the sensors with the highest ratio of between-class to within-class variance."""
    ranked_df = filters.rank_sensors(_read_units(spark, data_dir), filters.f_value, top)
    return ranked_df.withColumnRenamed("score", "f_value")


def rank_relief(
    spark: SparkSession, data_dir: str, top: int = SELECTED_SENSORS
) -> DataFrame:
    """Rank the sensors by Relief weight, computed from each unit's nearest neighbours."""
    return relief.rank_sensors(_read_units(spark, data_dir), top)


def rank_gram_schmidt(
    spark: SparkSession, data_dir: str, top: int = SELECTED_SENSORS
) -> DataFrame:
    """Rank the sensors by Gram-Schmidt forward selection."""
    return gram_schmidt.rank_sensors(_read_units(spark, data_dir), top)


def selection_stability(
    spark: SparkSession, data_dir: str, top: int = SELECTED_SENSORS
) -> DataFrame:
    """Count the cross-validation folds in which each sensor is selected."""
    return filters.selection_stability(_read_units(spark, data_dir), count=top)


def correlated_sensor_pairs(
    spark: SparkSession, data_dir: str, threshold: float = redundancy.STRONG_CORRELATION
) -> DataFrame:
    """List the pairs of strongly correlated sensors."""
    return redundancy.find_correlated_pairs(_read_units(spark, data_dir), threshold)


def sensor_redundancy_clusters(
    spark: SparkSession, data_dir: str, threshold: float = redundancy.STRONG_CORRELATION
) -> DataFrame:
    """Cluster strongly correlated sensors and pick a representative for each cluster."""
    return redundancy.find_redundancy_clusters(_read_units(spark, data_dir), threshold)


def mean_shift_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for the largest pass/fail mean differences."""
    return bootstrap.bootstrap_mean_shift_intervals(_read_units(spark, data_dir))


def causal_sensor_graph(
    spark: SparkSession, data_dir: str, threshold: float = causal.MIN_CORRELATION
) -> DataFrame:
    """Infer a causal graph over the sensors and the label."""
    return causal.discover_causal_graph(
        _read_units(spark, data_dir), least_correlation=threshold
    )


def _read_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tested_units")
