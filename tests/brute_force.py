"""Brute-force, in-memory reference implementations for results that SQL can't express."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow.parquet as pq

N_SELECTED = 40


@dataclass(frozen=True)
class Units:
    """A wide table sorted by unit ID and sensor number, with NaN for missing values."""

    ids: np.ndarray
    labels: np.ndarray
    months: np.ndarray
    readings: np.ndarray
    sensors: np.ndarray

    @classmethod
    def load(cls, data_dir: str) -> Units:
        table = (
            pq.read_table(f"{data_dir}/tested_units.parquet")
            .sort_by("unit_id")
            .to_pandas()
        )
        sensors = sorted(table.filter(like="sensor_"), key=lambda name: int(name[7:]))
        return cls(
            table.unit_id.to_numpy(),
            table.label.to_numpy(float),
            table.tested_at.to_numpy().astype("datetime64[M]"),
            table[sensors].to_numpy(float),
            np.array(sensors),
        )

    def rows(self, mask: np.ndarray) -> Units:
        unit_arrays = (self.ids, self.labels, self.months, self.readings)
        return Units(*(array[mask] for array in unit_arrays), self.sensors)

    def columns(self, mask: np.ndarray) -> Units:
        return Units(
            self.ids,
            self.labels,
            self.months,
            self.readings[:, mask],
            self.sensors[mask],
        )

    def labelled(self) -> Units:
        return self.rows(np.abs(self.labels) == 1)

    def varying(self) -> Units:
        return self.columns(
            np.array([len(set(drop_nan(x))) > 1 for x in self.readings.T], bool)
        )

    def standardized(self, like: Units | None = None) -> np.ndarray:
        """Return the readings as z-scores, using the statistics of ``like`` if given."""
        columns = [drop_nan(x) for x in (like or self).readings.T]
        means = [x.mean() for x in columns]
        stds = [x.std(ddof=1) for x in columns]
        return np.nan_to_num((self.readings - means) / stds)


def load_bronze(data_dir: str) -> tuple[np.ndarray, np.ndarray]:
    """Load the row IDs and the sensor matrix, with NaN for missing values."""
    table = pq.read_table(f"{data_dir}/raw_sensors.parquet").sort_by("row_id")
    rows = table["readings"].to_pylist()
    matrix = np.full((len(rows), max(map(len, rows), default=0)), np.nan)
    for matrix_row, row in zip(matrix, rows):
        matrix_row[: len(row)] = row
    return table["row_id"].to_numpy(), matrix


def drop_nan(values: np.ndarray) -> np.ndarray:
    return values[~np.isnan(values)]


def find_dense_sensors(matrix: np.ndarray) -> np.ndarray:
    return np.flatnonzero(5 * np.isnan(matrix).sum(axis=0) < len(matrix))


def compute_relief_weights(units: Units) -> dict[str, float]:
    units = units.labelled()
    units = units.rows(~np.isnan(units.readings).all(axis=1)).varying()
    if min((units.labels == 1).sum(), (units.labels == -1).sum()) < 2:
        return {}
    points = units.standardized()
    points /= np.ptp(points, axis=0)
    sq_norms = (points**2).sum(axis=1)
    distances = np.round(sq_norms[:, None] + sq_norms - 2 * points @ points.T, 9)
    np.fill_diagonal(distances, np.inf)
    same_class = units.labels[:, None] == units.labels
    hits = points[np.where(same_class, distances, np.inf).argmin(axis=1)]
    misses = points[np.where(same_class, np.inf, distances).argmin(axis=1)]
    return dict(
        zip(
            units.sensors,
            (np.abs(points - misses) - np.abs(points - hits)).mean(axis=0),
        )
    )


def gram_schmidt(units: Units) -> list[tuple]:
    """Return ``step, sensor, score, explained`` rows by orthogonalizing the full columns."""
    units = units.labelled().varying()
    if len(set(units.labels)) < 2:
        return []
    features = units.standardized()
    residual = units.labels - units.labels.mean()
    initial_sq_norms = (features**2).sum(axis=0)
    total_sum_sq = residual @ residual
    selected = []
    for step in range(1, N_SELECTED + 1):
        sq_norms = (features**2).sum(axis=0)
        candidates = np.flatnonzero(sq_norms > 1e-9 * initial_sq_norms)
        if len(candidates) == 0 or residual @ residual <= 1e-9 * total_sum_sq:
            break
        scores = (residual @ features[:, candidates]) ** 2 / (
            sq_norms[candidates] * (residual @ residual)
        )
        best = np.argmax(scores >= scores.max() - 1e-9)
        direction = features[:, candidates[best]] / np.sqrt(sq_norms[candidates[best]])
        residual = residual - (residual @ direction) * direction
        features = features - np.outer(direction, direction @ features)
        explained = 1 - residual @ residual / total_sum_sq
        selected.append(
            (
                step,
                str(units.sensors[candidates[best]]),
                float(scores[best]),
                float(explained),
            )
        )
    return selected


def compute_univariate_score(
    method: str, passes: np.ndarray, fails: np.ndarray
) -> float | None:
    """Score how well one sensor separates the classes. Return None if the score is undefined."""
    values = np.concatenate([passes, fails])
    min_class_size = min(len(passes), len(fails))
    if min_class_size == 0 or np.ptp(values) == 0:
        return None
    if method == "pearson":
        return np.corrcoef(values, [-1] * len(passes) + [1] * len(fails))[0, 1]
    if np.ptp(passes) + np.ptp(fails) == 0:
        return None
    if method == "f_test":
        between_sum_sq = sum(
            len(x) * (x.mean() - values.mean()) ** 2 for x in (passes, fails)
        )
        return (
            between_sum_sq
            * (len(values) - 2)
            / sum(len(x) * x.var() for x in (passes, fails))
        )
    if min_class_size == 1:
        return None
    mean_diff = fails.mean() - passes.mean()
    if method == "t_test":
        return mean_diff / np.sqrt(sum(x.var(ddof=1) / len(x) for x in (passes, fails)))
    return mean_diff / (passes.std(ddof=1) + fails.std(ddof=1))


def compute_univariate_scores(method: str, units: Units) -> dict[str, float]:
    passes, fails = (units.readings[units.labels == label].T for label in (-1, 1))
    scores = (
        compute_univariate_score(method, drop_nan(p), drop_nan(f))
        for p, f in zip(passes, fails)
    )
    return {
        name: score for name, score in zip(units.sensors, scores) if score is not None
    }


def select_sensors(method: str, units: Units) -> list[str]:
    """Return the sensors selected by ``method``, sorted by sensor number."""
    if method == "gram_schmidt":
        scores = {sensor: 0 for _, sensor, *_ in gram_schmidt(units)}
    elif method == "relief":
        scores = compute_relief_weights(units)
    else:
        scores = {
            name: abs(score)
            for name, score in compute_univariate_scores(method, units).items()
        }
    top_sensors = sorted(scores, key=lambda name: -scores[name])[:N_SELECTED]
    return [str(name) for name in units.sensors if name in top_sensors]


def nearest_centroid_cv_error(
    units: Units, sensors_by_fold: dict[int, list[str]]
) -> float:
    """Return the cross-validated balanced error rate of a nearest-centroid classifier."""
    predicted_fail = np.zeros(len(units.ids), bool)
    for fold, sensors in sensors_by_fold.items():
        selected, held_out = (
            units.columns(np.isin(units.sensors, sensors)),
            units.ids % 10 == fold,
        )
        points = selected.standardized(like=selected.rows(~held_out))
        centroids = (
            points[~held_out & (units.labels == label)].mean(axis=0)
            for label in (-1, 1)
        )
        pass_dist, fail_dist = (
            ((points - centroid) ** 2).sum(axis=1) for centroid in centroids
        )
        predicted_fail[held_out] = (fail_dist < pass_dist)[held_out]
    return balanced_error(units.labels, predicted_fail)


def balanced_error(labels: np.ndarray, predicted_fail: np.ndarray) -> float:
    return 50 * (
        (~predicted_fail)[labels == 1].mean() + predicted_fail[labels == -1].mean()
    )


def area_under_roc(labels: np.ndarray, scores: np.ndarray) -> float:
    return (1 + np.sign(scores[labels == 1][:, None] - scores[labels == -1]).mean()) / 2
