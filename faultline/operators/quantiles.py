"""Exact quantiles per key.

Spark's ``percentile`` and ``median`` hold all of a key's values in the memory of one task. These
operators compute value counts first and then find ranks with distributed running totals.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, sort_array, when

from faultline.operators.joins import skew_safe_join, split_by_key_size
from faultline.operators.ranking import with_running_totals
from faultline.workspace import materialize


def value_counts(rows: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per key and non-null ``value``, with its row count in ``n``."""
    non_null = rows.filter(col(value_col).isNotNull())
    return non_null.groupBy(*keys, col(value_col).alias("value")).agg(
        count("*").alias("n")
    )


def compute_order_statistics(
    counts: DataFrame, keys: Sequence[str], ranks: Mapping[str, Column]
) -> DataFrame:
    """Return ``n_values`` and the value at each rank, per key of :func:`value_counts` output.

    ``ranks`` maps output names to 1-based ascending ranks, as expressions of ``n_values``.
    """
    ranked = with_running_totals(counts, keys, ["value"], ["n"]).withColumnRenamed(
        "n_total", "n_values"
    )
    value = col("value")
    last_rank = col("n_so_far")
    aggregates = [
        F.min(when(last_rank >= rank, value)).alias(name)
        for name, rank in ranks.items()
    ]
    return ranked.groupBy(*keys, "n_values").agg(*aggregates)


def nearest_rank(percent: int) -> Column:
    """Return the lowest rank covering ``percent`` of values, for :func:`compute_order_statistics`."""
    return expr(f"({percent} * n_values + 99) div 100")


def compute_medians(
    counts: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Return ``n_values`` and the median per key, averaging the middle two for an even count."""
    middle_ranks = {
        "_low": expr("(n_values + 1) div 2"),
        "_high": expr("n_values div 2 + 1"),
    }
    median = (col("_low") / 2 + col("_high") / 2).alias(output_col)
    return compute_order_statistics(counts, keys, middle_ranks).select(
        *keys, "n_values", median
    )


def compute_percentiles(
    counts: DataFrame, keys: Sequence[str], percentiles: Mapping[str, int]
) -> DataFrame:
    """Return ``n_values`` and each named percentile per key, using linear interpolation."""
    ranks, percentile_exprs = {}, []
    for name, percent in percentiles.items():
        scaled_index = f"({percent} * (n_values - 1))"
        ranks[f"_{name}_low"] = expr(f"{scaled_index} div 100 + 1")
        ranks[f"_{name}_high"] = expr(f"({scaled_index} + 99) div 100 + 1")
        offset = f"(_{name}_high - _{name}_low) * ({scaled_index} % 100 / 100)"
        percentile_exprs.append(expr(f"_{name}_low + {offset}").alias(name))
    return compute_order_statistics(counts, keys, ranks).select(
        *keys, "n_values", *percentile_exprs
    )


def compute_medians_with_mad(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    max_rows_per_task: int = 100_000,
) -> DataFrame:
    """Return ``n_values``, ``median`` and ``mad`` (median absolute deviation) per key.

    Ranking twice is expensive, so keys with at most ``max_rows_per_task`` rows are sorted as
    arrays. Only larger keys use distributed ranking. Values must not be null.
    """
    small_df, large_df = split_by_key_size(
        rows.select(*keys, value_col), keys, max_rows_per_task
    )
    array_median = expr(
        "sorted[(size(sorted) - 1) div 2] / 2 + sorted[size(sorted) div 2] / 2"
    )
    results = (
        small_df.groupBy(*keys)
        .agg(
            count("*").alias("n_values"),
            sort_array(collect_list(value_col)).alias("sorted"),
        )
        .withColumn("median", array_median)
        .withColumn(
            "sorted", expr("sort_array(transform(sorted, x -> abs(x - median)))")
        )
        .select(*keys, "n_values", "median", array_median.alias("mad"))
    )
    if large_df is None:
        return results
    counts = materialize(value_counts(large_df, keys, value_col))
    medians = materialize(compute_medians(counts, keys, "median").drop("n_values"))
    counts_with_median = skew_safe_join(counts, medians, keys)
    deviations = counts_with_median.withColumn("value", expr("abs(value - median)"))
    return results.unionByName(compute_medians(deviations, [*keys, "median"], "mad"))
