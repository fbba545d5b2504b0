"""An equi-join that salts hot keys to distribute them across tasks.

Adaptive query execution splits a skewed join only when both inputs come directly from a shuffle
and nothing downstream reuses the partitioning. Most joins in this library are against an
aggregate and don't qualify, so skew is handled explicitly here.
"""

from collections.abc import Sequence
from functools import cached_property
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from faultline.operators.parts import PartitionPlan
from faultline.workspace import materialize

# Several salt buckets per shuffle partition even out the load when buckets hash to the same one.
_SALT_BUCKETS_PER_PARTITION = 8


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate: the file size for a scan, and an overestimate after joins."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether ``rows`` is within the session's broadcast threshold."""
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


class HotKeys:
    """The keys that exceed one salt bucket's share of ``rows``, or of their total ``weight``.

    Key counts are computed once, when a join first needs them. Several joins can share the result,
    and a materialized aggregate can be used in place of rows that are expensive to compute.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], weight: str | None = None
    ) -> None:
        self._rows = rows.select(
            _key(keys), (col(weight) if weight else lit(1)).alias("n")
        )

    @cached_property
    def pieces(self) -> DataFrame | None:
        """Each hot ``_key`` with its salt bucket count in ``_pieces``, or None if no key is hot.

        Key shares sum to one, so there are fewer hot keys than salt buckets at any data size.
        """
        spark = self._rows.sparkSession
        n_buckets = (
            int(spark.conf.get("spark.sql.shuffle.partitions"))
            * _SALT_BUCKETS_PER_PARTITION
        )
        # The rollup adds a grand total row, which sorts first.
        counts = self._rows.rollup("_key").agg(F.sum("n").alias("n"))
        top_keys = counts.orderBy(desc("n"), "_key").limit(n_buckets + 1)
        top_keys = top_keys.select("_key.*", "n").toArrow()
        sizes = top_keys["n"].to_pylist()
        bucket_counts = [
            -(-n * n_buckets // sizes[0]) for n in sizes[1:] if n * n_buckets > sizes[0]
        ]
        if not bucket_counts:
            return None
        hot_keys = top_keys.drop_columns("n").slice(1, len(bucket_counts))
        hot_keys_df = spark.createDataFrame(
            hot_keys.append_column("_pieces", [bucket_counts])
        )
        return hot_keys_df.select(_key(hot_keys.column_names), "_pieces")


def skew_safe_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: Literal["inner", "left"] = "inner",
    hot: Literal["left", "right", "both"] | HotKeys = "left",
    in_parts: bool = False,
) -> DataFrame:
    """Return the same rows as ``left.join(right, on, how)``, handling skewed join keys.

    ``hot`` names the side that may be skewed, or gives the left side's :class:`HotKeys`. If an
    input is small enough, Spark broadcasts it and avoids the shuffle. Otherwise rows with hot keys
    are salted, and only their matching rows on the other side are replicated. The salt is a hash
    of the row, so materialize a skewed side whose values could change on a retry, such as
    floating-point sums. ``in_parts`` derives the shuffle join's partition count from the number of
    left rows, at the cost of an extra pass to count them.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(right) or (how == "inner" and fits_broadcast(left)):
        return left.join(right, keys, how)

    partition_plan = PartitionPlan(left, *keys) if in_parts else None
    right = right.dropna(subset=keys)
    if isinstance(hot, HotKeys):
        left_hot_keys, right_hot_keys = hot.pieces, None
    else:
        left_hot_keys = HotKeys(left, keys).pieces if hot != "right" else None
        right_hot_keys = HotKeys(right, keys).pieces if hot != "left" else None
    salt_cols = []
    if left_hot_keys is not None:
        left = _add_salt(left, keys, left_hot_keys, "_left_salt")
        right = _replicate_for_salts(right, keys, left_hot_keys, "_left_salt").drop(
            "_pieces"
        )
        salt_cols.append("_left_salt")
    if right_hot_keys is not None:
        right = _add_salt(right, keys, right_hot_keys, "_right_salt").withColumn(
            "_matched", lit(True)
        )
        left = _replicate_for_salts(left, keys, right_hot_keys, "_right_salt")
        salt_cols.append("_right_salt")

    if partition_plan is not None:
        left, right = (
            partition_plan.deal(side, *keys, *salt_cols) for side in (left, right)
        )
    joined = left.join(right, keys + salt_cols, how)
    if right_hot_keys is not None:
        # A key that is hot on the right matches in some salt bucket, so drop unmatched replicas.
        joined = joined.filter(col("_matched") | (col("_pieces") == 1))
    return joined.drop("_matched", "_pieces", *salt_cols)


def skew_safe_anti_join(rows: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti join skewed ``rows``. ``excluded_keys`` has only the key columns, with no duplicates."""
    flagged_keys = excluded_keys.withColumn("_unwanted", lit(True))
    joined = skew_safe_join(rows, flagged_keys, excluded_keys.columns, "left")
    return joined.filter(col("_unwanted").isNull()).select(*rows.columns)


def split_by_key_size(
    rows: DataFrame, keys: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into those whose key has at most ``max_rows`` rows and the rest (or None).

    Operators use this size check to process each small key within a single task.
    """
    key_counts = rows.groupBy(*keys).count()
    large_keys = materialize(key_counts.filter(col("count") > max_rows).select(*keys))
    if large_keys.isEmpty():
        return rows, None
    return skew_safe_anti_join(rows, large_keys), skew_safe_join(rows, large_keys, keys)


def _key(keys: Sequence[str]) -> Column:
    return struct(*[col(key).alias(f"_{i}") for i, key in enumerate(keys)]).alias(
        "_key"
    )


def _with_salt_bucket_count(
    rows: DataFrame, keys: list[str], hot_keys: DataFrame
) -> DataFrame:
    joined = rows.withColumn("_key", _key(keys)).join(
        broadcast(hot_keys), "_key", "left"
    )
    return joined.select(*rows.columns, coalesce("_pieces", lit(1)).alias("_pieces"))


def _add_salt(
    rows: DataFrame, keys: list[str], hot_keys: DataFrame, salt_col: str
) -> DataFrame:
    # The partition ID spreads out duplicate rows and, unlike a random number, is stable on a retry.
    salt = pmod(xxhash64(spark_partition_id(), *rows.columns), col("_pieces"))
    return (
        _with_salt_bucket_count(rows, keys, hot_keys)
        .withColumn(salt_col, salt)
        .drop("_pieces")
    )


def _replicate_for_salts(
    rows: DataFrame, keys: list[str], hot_keys: DataFrame, salt_col: str
) -> DataFrame:
    salts = explode(sequence(lit(0), col("_pieces") - 1))
    return _with_salt_bucket_count(rows, keys, hot_keys).withColumn(salt_col, salts)
