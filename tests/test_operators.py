"""Tests that compare generic operators with brute force, using skewed keys and many small tasks."""

import random
import statistics
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id

from faultline.functions.times import DAY, HOUR
from faultline.operators.clipping import sigma_clip
from faultline.operators.components import connected_components
from faultline.operators.joins import skew_safe_join
from faultline.operators.pagerank import page_rank
from faultline.operators.quantiles import compute_medians_with_mad, value_counts
from faultline.operators.ranking import with_running_totals
from faultline.operators.throttling import throttle
from faultline.operators.timelines import (
    as_of_join,
    equal_runs,
    forward_fill,
    with_rolling_sum,
)
from faultline.operators.weibull import fit_weibull
from faultline.workspace import session_settings
from tests import brute_force
from tests.helpers import assert_rows, at, group_by_key, make_df

KEYS = ["hot"] * 5 + list("abcde")


@pytest.fixture(autouse=True)
def many_tasks(spark):
    conf_overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with session_settings(spark, conf_overrides):
        yield


@pytest.fixture
def draw():
    return random.Random(1)


@pytest.mark.parametrize("hot", ["left", "right", "both"])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, no_broadcast, draw, how, hot):
    left_keys = [*KEYS, None, None, "left only", "left only"]
    left_rows = [(draw.choice(left_keys), draw.randrange(9)) for _ in range(200)] + [
        ("rare", 0)
    ]
    right_rows = [
        (draw.choice([*KEYS, None, "rare"]), draw.randrange(3)) for _ in range(40)
    ]
    left_df = make_df(spark, left_rows, "k string, x int")
    right_df = make_df(spark, right_rows, "k string, y int")
    assert_rows(
        skew_safe_join(left_df, right_df, "k", how, hot),
        left_df.join(right_df, "k", how).collect(),
    )


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_salted_join_balances_hot_key_across_partitions(spark, no_broadcast, hot_key):
    skewed_df = spark.range(40_000).selectExpr(
        f"if(id % 2 = 0, {hot_key}, id) AS k", "id AS x"
    )
    joined_df = skew_safe_join(skewed_df, spark.range(40_000).toDF("k"), "k", "left")
    partition_sizes = [
        row[1] for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) < 10_000


@pytest.mark.parametrize("keys", [[], ["k"]])
def test_running_totals_match_window_function(spark, draw, keys):
    rows = [
        (draw.choice(KEYS), draw.randrange(90), draw.randrange(5)) for _ in range(500)
    ]
    df = make_df(spark, rows, "k string, x int, w int")
    window = Window.partitionBy(*keys)
    expected_df = df.select(
        "*", F.sum("w").over(window.orderBy(desc("x"))), F.sum("w").over(window)
    )
    assert_rows(
        with_running_totals(df, keys, [desc("x")], ["w"]), expected_df.collect()
    )


@pytest.fixture
def samples(draw):
    rows = [(draw.choice(KEYS), round(draw.gauss(20, 2), 1)) for _ in range(600)]
    rows += [(key, outlier) for key in ("hot", "a") for outlier in (1e9, -500.0, 31.0)]
    return rows + [("flat", 0.1)] * 30 + [("flat", 7.0), ("single", 1.0)]


def test_medians_match_brute_force_for_small_and_large_groups(spark, samples):
    expected = []
    for key, values in group_by_key(samples).items():
        median = statistics.median(values)
        mad = statistics.median(abs(value - median) for value in values)
        expected.append((key, len(values), median, mad))
    df = make_df(spark, samples, "k string, x double")
    assert_rows(
        compute_medians_with_mad(df, ["k"], "x", max_rows_per_task=60), expected
    )


def test_sigma_clip_matches_brute_force_for_small_and_large_groups(spark, samples):
    counts_df = value_counts(make_df(spark, samples, "k string, x double"), ["k"], "x")
    expected = [
        (key, *brute_force.clip(values))
        for key, values in group_by_key(samples).items()
    ]
    assert_rows(sigma_clip(counts_df, "k", max_values_per_task=60), expected)


@pytest.mark.parametrize("max_values_per_task", [1, 100])
def test_sigma_clip_keeps_boundary_values_for_small_and_large_groups(
    spark, max_values_per_task
):
    deviations = {"a": 31.0, "b": 53.0, "c": 0.07}
    rows = [
        (key, 100 + sign * deviations[key])
        for key in deviations
        for sign in [-1, 1, *[0] * 17]
    ]
    counts_df = value_counts(make_df(spark, rows, "k string, x double"), ["k"], "x")
    expected = [
        (key, 19, 0, 100.0, deviation / 3) for key, deviation in deviations.items()
    ]
    assert_rows(
        sigma_clip(counts_df, "k", max_values_per_task=max_values_per_task), expected
    )


def test_weibull_fit_handles_extreme_samples(spark, draw):
    groups = {
        "wear": [draw.weibullvariate(100, 4) for _ in range(3000)],
        "recurring": [draw.weibullvariate(5, 0.3) for _ in range(3000)],
        "nearly equal": [24.0] * 50 + [24.0003],
        "one low": [1e4] * 50 + [0.51],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    df = make_df(spark, rows + [("equal", 2.0)] * 9, "k string, x double")
    expected = [
        (key, len(values), *brute_force.weibull(values))
        for key, values in groups.items()
    ]
    assert_rows(fit_weibull(df, "k", "x"), expected, tolerance=1e-5)


def test_connected_components_handles_long_chain_star_and_self_loop(spark, draw):
    chain = draw.sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *[(300, leaf) for leaf in range(200, 300)],
        (500, 500),
    ]
    expected = [(node, 0) for node in range(1, 100)] + [
        (node, 200) for node in range(201, 301)
    ]
    assert_rows(
        connected_components(make_df(spark, edges, "node int, neighbour int")), expected
    )


def test_page_rank_matches_brute_force_for_small_and_large_components(spark):
    cycle_with_sink = [
        ("a", "b", 1),
        ("b", "c", 5),
        ("c", "a", 2),
        ("c", "d", 1),
        ("e", "a", 9),
    ]
    edges = [*cycle_with_sink, ("x", "y", 3), ("y", "x", 1), ("y", "z", 1)]
    edges_df = make_df(spark, edges, "source string, target string, weight long")
    scores_df = page_rank(edges_df, damping=0.4, max_edges_per_task=3)
    assert_rows(scores_df, brute_force.page_rank(edges, damping=0.4), tolerance=5e-4)


@pytest.fixture
def timeline(draw):
    """Return sorted (key, time, value) rows, unique by key and time, with many null or repeated values."""
    start = at("2020-03-01")
    step = timedelta(minutes=30)
    key_times = {
        (draw.choice(KEYS), start + draw.randrange(1000) * step) for _ in range(400)
    }
    return [
        (*key_time, draw.choice([1, 1, 1, 1, 2, None]))
        for key_time in sorted(key_times)
    ]


def make_timeline_df(spark, rows):
    return make_df(spark, rows, "k string, t timestamp_ntz, x int")


def values_in_window(rows, key, end_time, lookback):
    return [
        x
        for k, t, x in rows
        if k == key and end_time - lookback <= t <= end_time and x is not None
    ]


def test_rolling_sum_excludes_window_start(spark, timeline):
    rows = [row for row in timeline if row[2]]
    lookback = 2 * HOUR - timedelta.resolution
    expected = [
        (k, t, x, sum(values_in_window(rows, k, t, lookback))) for k, t, x in rows
    ]
    assert_rows(
        with_rolling_sum(make_timeline_df(spark, rows), "k", "t", "x", 2 * HOUR, "n"),
        expected,
    )


def test_forward_fill_stops_at_max_age(spark, timeline):
    expected = [
        (k, t, [None, *values_in_window(timeline, k, t, HOUR)][-1])
        for k, t, _ in timeline
    ]
    assert_rows(
        forward_fill(make_timeline_df(spark, timeline), "k", "t", ["x"], HOUR), expected
    )


def test_as_of_join_looks_back_across_multiple_days(spark, timeline):
    changes = [(k, t, index) for index, (k, t, _) in enumerate(timeline[::17])]
    expected = [
        (k, t, [None, *values_in_window(changes, k, t, 99 * DAY)][-1])
        for k, t, _ in timeline
    ]
    events_df = make_timeline_df(spark, timeline).drop("x")
    assert_rows(
        as_of_join(events_df, make_timeline_df(spark, changes), "k", "t", "x"), expected
    )


def test_equal_runs_are_merged_across_days(spark, timeline):
    runs = [list(run) for _, run in groupby(timeline, lambda row: (row[0], row[2]))]
    expected = []
    for run, next_run in zip(runs, [*runs[1:], [(None, None)]]):
        key, start, value = run[0]
        next_start = next_run[0][1] if next_run[0][0] == key else None
        expected.append((key, value, start, run[-1][1], len(run), next_start))
    assert_rows(
        equal_runs(make_timeline_df(spark, timeline), "k", "t", ["x"]), expected
    )


def test_throttle_matches_sequential_scan(spark, timeline):
    expected = []
    for row in timeline:
        if (
            not expected
            or expected[-1][0] != row[0]
            or row[1] >= expected[-1][1] + 6 * HOUR
        ):
            expected.append(row)
    assert_rows(
        throttle(make_timeline_df(spark, timeline), "k", "t", 6 * HOUR), expected
    )
