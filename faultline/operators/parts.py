"""Shuffles whose partition size stays constant as a table grows.

Spark partially aggregates each scan task's rows in a hash table. With high-cardinality keys, that
table holds the whole split without reducing it, and post-shuffle tasks are sized by compressed
bytes. This module repartitions before aggregating, with a partition count based on the row count.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, pmod, when, xxhash64, zeroifnull

ROWS_PER_PART = 600_000

# Rows are counted per hash bucket, which keeps memory use low regardless of key cardinality.
_BUCKETS = 1 << 16


def fits_one_partition(n_rows: int) -> bool:
    """Return whether this many rows or keys fit in a single partition."""
    return n_rows <= ROWS_PER_PART


class PartitionPlan:
    """A plan for partitioning ``rows`` by ``partition_cols``, computed in one counting pass.

    It can be reused for derived DataFrames. Data that fits in one partition is not repartitioned.
    """

    def __init__(self, rows: DataFrame, *partition_cols: str) -> None:
        self._by = partition_cols
        self._bucket = pmod(xxhash64(*partition_cols), _BUCKETS)
        bucket_sizes = rows.groupBy(self._bucket.alias("bucket")).count()
        hot_buckets = collect_list(when(col("count") > ROWS_PER_PART, col("bucket")))
        n_rows, self._crowded = bucket_sizes.agg(
            zeroifnull(F.sum("count")), hot_buckets
        ).first()
        n_partitions = min(-(-n_rows // ROWS_PER_PART), _BUCKETS)
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        self.count = 1 if fits_one_partition(n_rows) else max(n_partitions, parallelism)

    def deal(self, rows: DataFrame, *keys: str) -> DataFrame:
        """Repartition ``rows`` by ``keys``, assuming a bounded number of rows per key."""
        return rows if self.count == 1 else rows.repartition(self.count, *keys)

    def fold(
        self, rows: DataFrame, keys: Sequence[str], *aggregates: Column
    ) -> DataFrame:
        """Return ``rows.groupBy(*keys).agg(*aggregates)``.

        ``keys`` must include the partition columns. Keys too large for a partition are also
        pre-aggregated before the shuffle, so each aggregate must be applicable to its own output,
        such as a sum or minimum aliased to its input column.
        """
        return self._reduce(rows, lambda df: df.groupBy(*keys).agg(*aggregates))

    def distinct(self, rows: DataFrame) -> DataFrame:
        """Return ``rows.distinct()``, also deduplicating hot keys before the shuffle."""
        return self._reduce(rows, lambda df: df.distinct())

    def _reduce(
        self, rows: DataFrame, combine: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        if self._crowded:
            is_hot = self._bucket.isin(self._crowded)
            pre_aggregated = combine(rows.filter(is_hot))
            rows = pre_aggregated.union(
                rows.filter(~is_hot).select(*pre_aggregated.columns)
            )
        return combine(self.deal(rows, *self._by))
