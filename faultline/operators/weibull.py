"""Maximum-likelihood Weibull fits per key, in two passes over the data.

Express each value as the log ratio ``d = ln(greatest / value)``, stored in the ``depth`` column.
The shape ``k`` is then the unique root of

    1 / k = mean(d) - sum(d * exp(-k * d)) / sum(exp(-k * d))

and lies between ``1 / mean(d)`` and ``(1 + ln n) / mean(d)``. Solving this on the raw rows would
take one pass per iteration, so the log ratios are aggregated into narrow logarithmic bins and each
key is fitted on its own histogram.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, floor, log, struct

from faultline.operators.joins import skew_safe_join
from faultline.operators.parts import PartitionPlan
from faultline.workspace import materialize

# Log ratios in a bin differ by at most 0.1%. Doubles allow fewer than 45,000 such bins per key, and
# since each bin keeps its exact mean, the estimation error is on the order of 0.1% squared.
_BIN_WIDTH = 0.001
_BISECTIONS = 30


def fit_weibull(df: DataFrame, key: str, value: str, min_values: int = 2) -> DataFrame:
    """Fit a Weibull distribution per key and return ``n_values``, ``shape`` and ``scale``.

    Values must be positive. Keys with constant values or fewer than ``min_values`` are omitted.
    """
    values = materialize(df.select(key, col(value).alias("value")))
    max_per_key = materialize(
        values.groupBy(key)
        .agg(
            count("*").alias("n"),
            F.min("value").alias("low"),
            F.max("value").alias("greatest"),
        )
        .filter((col("n") >= min_values) & (col("low") < col("greatest")))
        .select(key, "greatest")
    )
    binned = (
        skew_safe_join(values, max_per_key, key)
        .selectExpr(
            key, "greatest", "1L AS n", "log1p((greatest - value) / value) AS depth"
        )
        .withColumn("bin", floor(log("depth") / _BIN_WIDTH))
    )
    partition_plan = PartitionPlan(binned, key, "bin")
    sums = [F.sum(name).alias(name) for name in ("n", "depth")]
    histograms = (
        partition_plan.fold(binned, [key, "greatest", "bin"], *sums)
        .withColumn("depth", col("depth") / col("n"))
        .transform(partition_plan.deal, key)
        .groupBy(key, "greatest")
        .agg(collect_list(struct("n", "depth")).alias("bins"))
        .selectExpr(key, "greatest", "bins.n AS counts", "bins.depth AS depths")
    )

    # Nested so that it is pickled by value and executors don't need to import this package.
    def fit_batches(batches):
        for batch in batches:
            counts, log_ratios = (
                batch[name].flatten().to_numpy() for name in ("counts", "depths")
            )
            lengths = batch["counts"].value_lengths().to_numpy()
            offsets = np.cumsum(lengths) - lengths
            n = np.add.reduceat(counts, offsets)
            mean_log_ratio = np.add.reduceat(counts * log_ratios, offsets) / n
            low = 1 / mean_log_ratio
            high = (1 + np.log(n)) / mean_log_ratio
            for _ in range(_BISECTIONS):
                shape = np.sqrt(low * high)
                weights = counts * np.exp(-shape.repeat(lengths) * log_ratios)
                weight_sum = np.add.reduceat(weights, offsets)
                too_low = (
                    1 / shape
                    > mean_log_ratio
                    - np.add.reduceat(weights * log_ratios, offsets) / weight_sum
                )
                low = np.where(too_low, shape, low)
                high = np.where(too_low, high, shape)
            scale = batch["greatest"].to_numpy() * (weight_sum / n) ** (1 / shape)
            yield pa.record_batch(
                {key: batch[key], "n_values": n, "shape": shape, "scale": scale}
            )

    key_type = dict(df.dtypes)[key]
    return histograms.mapInArrow(
        fit_batches, f"{key} {key_type}, n_values long, shape double, scale double"
    )
