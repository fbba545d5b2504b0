"""Tests that larger tables get more partitions, not larger ones, without changing the results."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from faultline.operators.parts import PartitionPlan
from tests.helpers import assert_rows, make_df

ROWS_PER_PART = 100


@pytest.fixture(autouse=True)
def small_parts(monkeypatch):
    monkeypatch.setattr("faultline.operators.parts.ROWS_PER_PART", ROWS_PER_PART)


def test_hot_keys_are_partially_aggregated_before_shuffle(spark, capsys):
    keys = [*map(str, range(1500)), *["hot", None] * 250]
    df = make_df(spark, [(key, 1) for key in keys], "k string, n long")
    aggregated_df = PartitionPlan(df, "k").fold(df, ["k"], F.sum("n").alias("n"))
    aggregated_df.explain()
    assert "partial_sum" in capsys.readouterr().out.split("REPARTITION_BY_NUM")[1]
    assert_rows(aggregated_df, Counter(keys).items())
    assert aggregated_df.rdd.getNumPartitions() >= len(keys) // ROWS_PER_PART
