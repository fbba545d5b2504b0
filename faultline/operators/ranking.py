"""Ranks and running totals over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from faultline.workspace import materialize

Ordering = Sequence[Column | str]


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Ordering, n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, with their row number in ``position``.

    Spark also applies the limit before the shuffle, so a task sends at most ``n`` rows per key.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("position", position).filter(col("position") <= n)


def with_running_totals(
    rows: DataFrame, keys: Sequence[str], order: Ordering, weights: Sequence[str]
) -> DataFrame:
    """For each weight ``w``, add the running total ``w_so_far`` (including ties) and ``w_total``.

    A plain window would sort each key in one task. Range partitioning instead splits large keys
    across partitions of similar size. Totals are computed within each partition, then adjusted for
    keys that span several. ``keys`` may be empty; keys and weights must not be null.
    """
    if not keys:
        # Spark warns about any unpartitioned window, though this one sees only partition totals.
        keyed = rows.withColumn("_all", lit(0))
        return with_running_totals(keyed, ["_all"], order, weights).drop("_all")

    partitioned = materialize(
        rows.repartitionByRange(*keys, *order).withColumn(
            "_range", spark_partition_id()
        )
    )
    key_window = Window.partitionBy(*keys)
    prefix_window = key_window.orderBy("_range")
    # These windows see one row per key and partition. A partition boundary splits at most one key,
    # so the broadcast table has at most two rows per partition.
    partition_offsets = (
        partitioned.groupBy("_range", *keys)
        .agg(*[F.sum(w).alias(w) for w in weights])
        .select(
            "_range",
            *keys,
            count("*").over(key_window).alias("_ranges"),
            *[
                (F.sum(w).over(prefix_window) - col(w)).alias(f"_{w}_before")
                for w in weights
            ],
            *[F.sum(w).over(key_window).alias(f"_{w}_total") for w in weights],
        )
        .filter(col("_ranges") > 1)
    )

    local_window = Window.partitionBy(*keys, "_range").orderBy(*order)
    local_total_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = []
    for w in weights:
        running_total = F.sum(w).over(local_window) + zeroifnull(f"_{w}_before")
        total = coalesce(f"_{w}_total", F.sum(w).over(local_total_window))
        totals += [running_total.alias(f"{w}_so_far"), total.alias(f"{w}_total")]
    with_offsets = partitioned.join(
        broadcast(partition_offsets), ["_range", *keys], "left"
    )
    return with_offsets.select(*rows.columns, *totals)


def with_row_number(rows: DataFrame, keys: Sequence[str], order: Ordering) -> DataFrame:
    """Add ``position``, a 1-based bigint row number per key. ``order`` must not have ties."""
    numbered = with_running_totals(
        rows.withColumn("_rows", lit(1)), keys, order, ["_rows"]
    )
    return numbered.select(*rows.columns, col("_rows_so_far").alias("position"))
