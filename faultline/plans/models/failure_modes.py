"""Identify failure modes by k-means clustering on temperature and vibration.

K-means often converges to a poor local optimum, and each restart on the full data takes many
passes. Restarts therefore run on a coarse, fixed-size grid. Only the best initialization is then
refined on all readings, which usually takes one or two passes.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    element_at,
    expr,
    floor,
    greatest,
    least,
    lit,
)

from faultline.functions.readings import READING_COLUMNS, is_in_sensor_range
from faultline.plans.fleet import count_failures
from faultline.sources.dataset import Dataset

# Grid resolution (cells per standard deviation) and extent (cells from the mean). Together they
# limit the grid to 97 * 97 cells.
_CELLS_PER_DEVIATION = 8
_OUTERMOST_CELL = 48
_RESTARTS = 16


def _collect_group_means(readings: DataFrame, *group_keys: Column) -> np.ndarray:
    """Collect count, mean temperature and mean vibration per group. Cardinality must be bounded."""
    means = readings.groupBy(*group_keys).agg(count("*"), *map(avg, READING_COLUMNS))
    return np.array(sorted(row[-3:] for row in means.collect()))


def _nearest_mode(centroids: np.ndarray, scale: np.ndarray) -> Column:
    """Return the 1-based index of the centroid nearest to each row's readings."""

    def squared_distance(centroid: np.ndarray) -> Column:
        dimensions = zip(READING_COLUMNS, centroid, scale)
        return expr(
            " + ".join(f"pow(({r} - {c:.17e}) / {s:.17e}, 2)" for r, c, s in dimensions)
        )

    distances = array(*map(squared_distance, centroids))
    return array_position(distances, array_min(distances)).cast("int")


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def _best_initial_centres(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Return the lowest-cost centroids from several weighted k-means++ runs on the grid."""
    rng = np.random.default_rng(seed)
    results = []
    for _ in range(_RESTARTS):
        centroids, sampling_weights = points[:0], weights
        while len(centroids) < k and sampling_weights.sum() > 0:
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(points, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * _squared_distances(points, centroids).min(
                axis=1
            )
        best_cost = np.inf
        while True:
            distances = _squared_distances(points, centroids)
            cost = weights @ distances.min(axis=1)
            labels = distances.argmin(axis=1)
            if cost >= best_cost:
                break
            member_weights = (labels == np.unique(labels)[:, None]) * weights
            centroids = (
                member_weights @ points / member_weights.sum(axis=1, keepdims=True)
            )
            best_cost = cost
        results.append((cost, centroids))
    return min(results, key=lambda result: result[0])[1]


def _fit_centres(
    readings: DataFrame, k: int, tolerance: float, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fitted centroids in original units and the standard deviations for scaling."""
    stddevs = [
        expr(f"if(min({r}) < max({r}), stddev_pop({r}), 1)") for r in READING_COLUMNS
    ]
    moments = readings.agg(*map(avg, READING_COLUMNS), *stddevs).first()
    if moments[0] is None:
        return np.zeros((1, 2)), np.ones(2)
    scale = np.array(moments[2:])

    max_cell = lit(_OUTERMOST_CELL)
    cell_indices = [
        greatest(-max_cell, least(max_cell, floor((col(name) - mean) / step)))
        for name, mean, step in zip(
            READING_COLUMNS, moments, (scale / _CELLS_PER_DEVIATION).tolist()
        )
    ]
    grid = _collect_group_means(readings, *cell_indices)
    centroids = _best_initial_centres(grid[:, 1:] / scale, grid[:, 0], k, seed) * scale
    while True:
        means = _collect_group_means(readings, _nearest_mode(centroids, scale))[:, 1:]
        # A cluster's mean is closest to its own centroid, so the minimum gives that cluster's shift.
        squared_shifts = _squared_distances(means / scale, centroids / scale).min(
            axis=1
        )
        if len(means) == len(centroids) and squared_shifts.max() <= tolerance**2:
            return np.array(sorted(centroids.tolist())), scale
        centroids = means


def fit_failure_modes(
    failures: DataFrame, k: int = 4, tolerance: float = 0.01, seed: int = 0
) -> DataFrame:
    """Return each distinct pair of in-range readings with its failure count and nearest mode.

    Distances are measured in standard deviations of each reading. At convergence, every centroid
    is within ``tolerance`` of its cluster mean. Modes are numbered by ascending temperature.
    """
    readings = failures.filter(
        is_in_sensor_range("temperature") & is_in_sensor_range("vibration")
    ).select(*READING_COLUMNS)
    centroids, scale = _fit_centres(readings, k, tolerance, seed)
    centroid_columns = {
        f"centre_{name}": element_at(lit(values), col("mode_id"))
        for name, values in zip(READING_COLUMNS, centroids.T.tolist())
    }
    reading_counts = count_failures(readings, *READING_COLUMNS)
    return reading_counts.withColumn(
        "mode_id", _nearest_mode(centroids, scale)
    ).withColumns(centroid_columns)


def cluster_failure_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster failures into four modes by temperature and vibration."""
    return fit_failure_modes(Dataset(spark, data_dir).failures)
