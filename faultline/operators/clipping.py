"""Sigma clipping per key: iteratively remove outliers until none remain."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, struct

from faultline.operators.joins import skew_safe_join, split_by_key_size
from faultline.workspace import materialize

_RESULT_SCHEMA = "n_kept bigint, n_removed bigint, mean double, sd double"
# Values exactly on the threshold are kept. This margin stops rounding errors from clipping them.
_ROUNDING_MARGIN = 1e-10


def sigma_clip(
    counts: DataFrame, key: str, sigmas: float = 3.0, max_values_per_task: int = 200_000
) -> DataFrame:
    """Return ``n_kept``, ``n_removed`` and the clipped ``mean`` and ``sd`` for each key.

    ``counts`` is the output of ``value_counts``. A key with at most ``max_values_per_task``
    distinct values is clipped to convergence in a single task. Larger keys stay distributed and
    take a few Spark jobs per iteration.
    """
    if sigmas < 1:
        raise ValueError(
            "A limit below one standard deviation could remove every value"
        )
    small_df, large_df = split_by_key_size(
        materialize(counts), [key], max_values_per_task
    )
    squared_threshold = sigmas**2 * (1 + _ROUNDING_MARGIN)

    # Shared by both paths: works on NumPy arrays and Spark columns, with no sqrt or division.
    def is_outlier(deviation, n, sum_of_squares):
        return deviation * deviation * (n - 1) > squared_threshold * sum_of_squares

    clipped = _clip_in_tasks(small_df, key, is_outlier)
    if large_df is None:
        return clipped
    return clipped.unionByName(_clip_iteratively(large_df, key, is_outlier))


def _clip_in_tasks(counts: DataFrame, key: str, is_outlier: Callable) -> DataFrame:
    # Nested so that it is pickled by value and executors don't need to import this package.
    def clip_batches(batches):
        for batch in batches:
            values, weights = (
                batch[name].flatten().to_numpy() for name in ("values", "counts")
            )
            lengths = batch["values"].value_lengths().to_numpy()
            starts = np.cumsum(lengths) - lengths
            n_total = np.add.reduceat(weights, starts)
            while True:
                n = np.add.reduceat(weights, starts)
                # Shift by a retained value so that equal values have exactly zero deviation.
                origin = np.maximum.reduceat(
                    np.where(weights > 0, values, -np.inf), starts
                )
                shifted = np.where(weights > 0, values - origin.repeat(lengths), 0)
                mean = np.add.reduceat(weights * shifted, starts) / n
                deviation = np.where(weights > 0, shifted - mean.repeat(lengths), 0)
                sum_of_squares = np.add.reduceat(weights * deviation**2, starts)
                outliers = is_outlier(
                    deviation, n.repeat(lengths), sum_of_squares.repeat(lengths)
                )
                if not outliers.any():
                    break
                weights = np.where(outliers, 0, weights)
            sd = np.sqrt(sum_of_squares / np.maximum(n - 1, 1))
            result = {
                "n_kept": n,
                "n_removed": n_total - n,
                "mean": origin + mean,
                "sd": sd,
            }
            yield pa.record_batch({key: batch[key], **result})

    grouped = counts.groupBy(key).agg(collect_list(struct("value", "n")).alias("items"))
    arrays = grouped.selectExpr(key, "items.value AS values", "items.n AS counts")
    return arrays.mapInArrow(
        clip_batches, f"{key} {dict(counts.dtypes)[key]}, {_RESULT_SCHEMA}"
    )


def _clip_iteratively(counts: DataFrame, key: str, is_outlier: Callable) -> DataFrame:
    """Clip by narrowing each key's bounds, since retained values always form a contiguous range."""

    def is_clipped(column: str) -> Column:
        return is_outlier(col(column) - col("mean"), col("n_kept"), col("squares"))

    def filter_to_bounds(bounds: DataFrame) -> DataFrame:
        return skew_safe_join(counts, bounds, key).filter("value BETWEEN low AND high")

    inliers = counts = materialize(counts)
    while True:
        means = inliers.groupBy(key).agg(
            F.sum("n").alias("n_kept"),
            expr("sum(n * value) / sum(n)").alias("mean"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        sum_of_squares = expr("sum(n * pow(value - mean, 2)) AS squares")
        stats = materialize(
            filter_to_bounds(materialize(means))
            .groupBy(*means.columns)
            .agg(sum_of_squares)
        )
        if stats.filter(is_clipped("low") | is_clipped("high")).isEmpty():
            break
        inliers = filter_to_bounds(stats).filter(~is_clipped("value"))
    sd = "if(low = high, 0, sqrt(squares / (n_kept - 1))) AS sd"
    totals = counts.groupBy(key).agg(F.sum("n").alias("n_all"))
    return stats.join(totals, key).selectExpr(
        key, "n_kept", "n_all - n_kept AS n_removed", "mean", sd
    )
