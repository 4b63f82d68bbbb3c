"""A failure model, trained on historical data, that scores new units to prioritize inspection.

The model is a logistic regression on the sensors that are significantly correlated with the label.
It is stored as a plain table with one row per term, preprocessing included, and scoring is a single
column expression that reads only the selected sensors.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    aggregate,
    count,
    count_if,
    exp,
    greatest,
    least,
    lit,
    transform,
    zeroifnull,
    zip_with,
)

from sensorlake.functions.labels import has_result, is_fail
from sensorlake.functions.literals import array_literal
from sensorlake.functions.readings import nan_to_null
from sensorlake.operators.layout import SensorMatrix, pack_columns
from sensorlake.operators.scaling import ScalingParams
from sensorlake.selection import filters
from sensorlake.sources.tables import local_table

# A sensor is selected if its correlation is at least this many standard errors from zero.
SIGNIFICANCE = 3.5
# Readings are clipped at this many standard deviations so that outliers can't dominate the fit.
SCORE_LIMIT = 5.0
# L2 regularization strength relative to the summed loss; its effect shrinks with more units.
PENALTY = 10.0

MODEL_SCHEMA = (
    "sensor string, mean double, std double, limit double, coefficient double"
)


def train(units: DataFrame) -> DataFrame:
    """Fit the model to the units of a wide table that have a pass or fail label.

    The row whose ``sensor`` is null is the intercept. If either class is absent, the model is empty
    and every unit's risk is 0.5.
    """
    labelled = units.where(has_result())
    n_units, n_fail = labelled.agg(count("*"), count_if(is_fail())).first()
    if n_fail in (0, n_units):
        return local_table(units.sparkSession, [], MODEL_SCHEMA)

    terms = _select_features(labelled, n_units)
    intercept, coefficients = math.log(n_fail / (n_units - n_fail)), []
    if terms:
        features = array_to_vector(_clipped_z_scores(terms)).alias("features")
        train_df = labelled.select(features, is_fail().cast("double").alias("label"))
        regression = LogisticRegression(
            regParam=PENALTY / n_units, standardization=False, tol=1e-4
        )
        model = regression.fit(train_df)
        intercept, coefficients = model.intercept, model.coefficients.toArray()
    rows = [(*term, coefficient) for term, coefficient in zip(terms, coefficients)]
    return local_table(
        units.sparkSession, [*rows, (None,) * 4 + (intercept,)], MODEL_SCHEMA
    )


def score(units: DataFrame, model: DataFrame) -> DataFrame:
    """Predict each unit's failure probability, returning ``unit_id, label, fail_risk``."""
    rows = model.collect()
    terms = [row for row in rows if row.sensor is not None]
    intercept = math.fsum(row.coefficient for row in rows if row.sensor is None)
    coefficients = array_literal([term.coefficient for term in terms], "double")
    contributions = zip_with(
        _clipped_z_scores(terms), coefficients, lambda z, weight: z * weight
    )
    log_odds = aggregate(contributions, lit(intercept), lambda acc, x: acc + x)
    return units.select(
        "unit_id", "label", (1 / (1 + exp(-log_odds))).alias("fail_risk")
    )


def _select_features(labelled: DataFrame, n_units: int) -> list[Row]:
    """Return ``sensor, mean, std, limit`` for significant sensors, falling back to the top one."""
    ranked = filters.rank_sensors(labelled, filters.correlation).collect()
    significant = [
        row for row in ranked if abs(row.score) * math.sqrt(n_units) >= SIGNIFICANCE
    ]
    matrix = SensorMatrix(labelled, [row.sensor for row in significant or ranked[:1]])
    scaling = ScalingParams.fit(matrix).to_frame(matrix)
    return scaling.withColumn("limit", lit(SCORE_LIMIT)).collect()


def _clipped_z_scores(terms: list[Row]) -> Column:
    """Standardize and clip the terms' sensors. Missing readings are imputed with the mean."""
    means, stds, limits = (
        array_literal([term[name] for term in terms], "double")
        for name in ("mean", "std", "limit")
    )

    def standardize_and_clip(value: Column, idx: Column) -> Column:
        z_score = zeroifnull((nan_to_null(value) - means[idx]) / stds[idx])
        return least(greatest(z_score, -limits[idx]), limits[idx])

    return transform(
        pack_columns([term.sensor for term in terms]), standardize_and_clip
    )
