"""Tests that the shared table and file helpers handle skewed keys and failed writes."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, struct

from faultline.llm.files import create_file
from faultline.llm.tables import store, join_summary
from faultline.operators.joins import fits_broadcast
from faultline.workspace import session_settings


def test_join_summary_spreads_skewed_key_across_partitions(spark, at_scale):
    df = spark.range(40_000, numPartitions=32).selectExpr("if(id % 2 = 0, 0, id) AS k")
    summary_df = store(df.groupBy(col("k").alias("key")).count())
    joined_df = join_summary(df, col("k"), summary_df, "found")
    partition_stats = (
        joined_df.groupBy(spark_partition_id())
        .agg(count("*"), F.sum("found.count"))
        .collect()
    )
    _, sizes, counts = zip(*partition_stats)
    assert (
        sum(counts) == 20_000**2 + 20_000
        and sum(sizes) == 40_000
        and max(sizes) < 10_000
    )


@pytest.mark.parametrize(("key_bytes", "is_broadcast"), [(10, True), (100_000, False)])
def test_broadcast_depends_on_uncompressed_key_size(spark, key_bytes, is_broadcast):
    df = store(
        spark.range(200).selectExpr(f"concat(repeat('a', {key_bytes}), id) AS text")
    )
    join_key = struct("text")
    summary_df = store(df.groupBy(join_key.alias("key")).count())
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        assert fits_broadcast(df) and fits_broadcast(summary_df)
        counts_df = join_summary(df, join_key, summary_df, "found", "inner").select(
            "found.count"
        )
        assert counts_df.collect() == [(1,)] * 200
    final_plan = (
        counts_df._jdf.queryExecution().executedPlan().executedPlan().toString()
    )
    assert ("SortMergeJoin" not in final_plan) == is_broadcast


def test_create_file_publishes_only_completed_writes(tmp_path):
    path = tmp_path / "folder" / "data.gz"
    with pytest.raises(InterruptedError), create_file(path.as_uri()) as file:
        file.write(b"half")
        raise InterruptedError
    assert not path.exists()
    for _ in range(2):
        with create_file(path.as_uri()) as file:
            file.write(b"whole")
    assert path.read_bytes() == b"whole"
