"""DataFrame helpers shared by the operators."""

from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import BinaryType, DataType, StringType, StructType

from faultline.operators.joins import fits_broadcast
from faultline.workspace import materialize, session_settings, unique_name

_STEP_SETTINGS = {
    # Once a step is materialized to shared storage, retries no longer need its shuffle files.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Rows that hold whole texts are read a row group at a time, so keep row groups small.
    "parquet.block.size": str(32 << 20),
}
_SALT_BUCKETS_PER_PARTITION = 8
_MIN_ROWS_PER_SALT_BUCKET = 64
_FIELD_BYTES = 8
# Spark's broadcast threshold applies to compressed file size. Allow the decoded size to exceed the
# threshold by at most this factor.
_MAX_EXPANSION = 4


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def sanitize_text(column: str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with the replacement character."""
    return coalesce(make_valid_utf8(column), lit(""))


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage with settings that minimize disk usage."""
    with session_settings(df.sparkSession, _STEP_SETTINGS):
        return materialize(df)


def with_row_key(df: DataFrame, id_column: str) -> tuple[DataFrame, str]:
    """Add a unique row key that is stable across retries; return the DataFrame and the key's name.

    Keys follow the order of the integer ids, which are used directly if unique and non-null.
    Otherwise a numbered copy is materialized, with null ids last and ties broken by content hash.
    """
    row_key = unique_name("row")
    id_counts = df.groupBy(col(id_column).alias("id")).count()
    if id_counts.filter("id IS NULL OR count > 1").isEmpty():
        return df.withColumn(row_key, col(id_column).cast("long")), row_key
    # The partition id lets the sort split a large group of identical rows across partitions.
    tie_breaker = struct(xxhash64(to_json(struct("*"))), spark_partition_id())
    sorted_df = df.withColumn(row_key, tie_breaker).orderBy(
        asc_nulls_last(id_column), row_key
    )
    return store(sorted_df.withColumn(row_key, monotonically_increasing_id())), row_key


def join_summary(
    df: DataFrame,
    key: Column,
    summary: DataFrame,
    output_column: str,
    how: Literal["inner", "left"] = "left",
) -> DataFrame:
    """Join ``summary`` to ``df`` on ``key``, adding the match as a struct named ``output_column``.

    ``summary`` is a materialized table with one row per ``key`` and that key's row ``count``. The
    counts identify hot keys without scanning ``df``. Hot keys are salted by input partition id to
    reduce skew. The summary is broadcast only if its decoded size is small enough, and ``df`` is
    never broadcast.
    """
    join_key, hash_column, buckets_column, salt_column = map(
        unique_name, ("key", "slot", "pieces", "salt")
    )
    summary_struct = struct(
        *[column for column in summary.columns if column != "key"]
    ).alias(output_column)
    sides = df.withColumn(join_key, key), summary.select(
        col("key").alias(join_key), summary_struct
    )
    if _is_broadcastable(summary):
        return sides[0].join(broadcast(sides[1]), join_key, how).drop(join_key)

    hot_keys = broadcast(
        _find_hot_key_hashes(summary).toDF(hash_column, buckets_column)
    )
    left, right = (
        side.join(hot_keys, xxhash64(join_key) == col(hash_column), "left")
        for side in sides
    )
    num_buckets = coalesce(buckets_column, lit(1))
    left = left.withColumn(salt_column, spark_partition_id() % num_buckets).drop(
        hash_column, buckets_column
    )
    right = right.select(
        join_key,
        output_column,
        explode(sequence(lit(0), num_buckets - 1)).alias(salt_column),
    )
    # Force a sort-merge join, or Spark could broadcast either side based on compressed file size.
    return left.join(right.hint("merge"), [join_key, salt_column], how).drop(
        join_key, salt_column
    )


def _is_broadcastable(df: DataFrame) -> bool:
    """Check whether a materialized table is small enough to broadcast once decoded.

    File size alone is unreliable, because similar texts can compress a thousandfold.
    """
    if not fits_broadcast(df):
        return False
    row_bytes = sum(
        _estimate_value_bytes(df[field.name], field.dataType) for field in df.schema
    )
    (decoded_bytes,) = df.coalesce(1).agg(zeroifnull(F.sum(row_bytes))).first()
    return (
        decoded_bytes
        <= _MAX_EXPANSION * df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the in-memory size in bytes of a numeric, string, binary or struct value."""
    base_size = lit(_FIELD_BYTES).cast("long")
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            base_size,
        )
    if isinstance(data_type, (BinaryType, StringType)):
        return base_size + zeroifnull(octet_length(value))
    return base_size


def _find_hot_key_hashes(summary: DataFrame) -> DataFrame:
    """Return the hash and salt bucket count of each key that needs more than one bucket.

    Row fractions sum to one, so the result holds at most two numbers per bucket, regardless of
    key length.
    """
    row_fraction = col("count") / summary.agg(F.sum("count")).scalar()
    proportional_buckets = row_fraction * (
        get_shuffle_partitions(summary.sparkSession) * _SALT_BUCKETS_PER_PARTITION
    )
    num_buckets = ceil(
        least(proportional_buckets, col("count") / _MIN_ROWS_PER_SALT_BUCKET)
    )
    return (
        summary.filter(col("count") > _MIN_ROWS_PER_SALT_BUCKET)
        .select(xxhash64("key").alias("slot"), num_buckets.alias("pieces"))
        .filter("pieces > 1")
        .groupBy("slot")
        .max("pieces")
    )
