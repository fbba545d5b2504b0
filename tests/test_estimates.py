"""Tests that compare iterative and approximate jobs with exact calculations."""

import numpy as np
import pytest

from faultline.definitions import load_sql_definition
from faultline.plans.readings.outliers import clipped_sensor_baseline
from faultline.plans.reliability.coupling import failure_source_rank
from faultline.plans.reliability.lifetimes import weibull_gap_fit
from faultline.plans.reports import sketches
from tests import brute_force
from tests.helpers import assert_rows, group_by_key, sql_rows

DATED_FAILURES_SQL = (
    f"({load_sql_definition('dated_failures')}) WHERE log_date IS NOT NULL"
)


def test_clipped_baselines_match_brute_force(spark, data_dir):
    is_valid = "sensor_id IS NOT NULL AND isfinite(temperature)"
    rows = sql_rows(
        data_dir, f"SELECT sensor_id, temperature FROM failures WHERE {is_valid}"
    )
    expected = [
        (key, *brute_force.clip(v))
        for key, v in group_by_key(rows).items()
        if len(v) >= 10
    ]
    assert_rows(clipped_sensor_baseline(spark, data_dir), expected)


def test_source_rank_converges_to_reference_page_rank(spark, data_dir):
    cascades = sql_rows(data_dir, load_sql_definition("failure_cascades"))
    edges = [(follower, leader, n) for leader, follower, _, n, _ in cascades if n > 0]
    assert_rows(
        failure_source_rank(spark, data_dir),
        brute_force.page_rank(edges),
        tolerance=1e-3,
    )


def test_weibull_fits_maximise_likelihood(spark, data_dir):
    query = f"""
        SELECT group_name, epoch(lead(started_at) OVER in_order - ended_at) / 3600 AS gap
        FROM ({load_sql_definition("failure_incidents")})
        JOIN ({load_sql_definition("listed_machines")}) USING (equipment_id)
        WHERE started_at >= '2010-01-01' AND group_name IS NOT NULL
        WINDOW in_order AS (PARTITION BY equipment_id ORDER BY started_at)
        QUALIFY gap IS NOT NULL
    """
    expected = [
        (group, len(gaps), *brute_force.weibull(gaps))
        for group, gaps in group_by_key(sql_rows(data_dir, query)).items()
        if len(gaps) >= 10 and len(set(gaps)) > 1
    ]
    assert_rows(weibull_gap_fit(spark, data_dir), expected, tolerance=1e-5)


def test_failing_sensor_estimates_are_within_five_percent(spark, data_dir):
    query = f"""
        SELECT DISTINCT log_day, count(*) OVER one_day, count(DISTINCT sensor_id) OVER one_day,
               count(DISTINCT sensor_id) OVER (ORDER BY log_day RANGE INTERVAL 29 DAY PRECEDING)
        FROM {DATED_FAILURES_SQL} AND sensor_id IS NOT NULL
        WINDOW one_day AS (PARTITION BY log_day)
    """
    estimates = sorted(sketches.approx_failing_sensors(spark, data_dir).collect())
    for estimate, exact in zip(
        estimates, sorted(sql_rows(data_dir, query)), strict=True
    ):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.05)


def test_quantile_estimates_are_within_rank_error_bound(spark, data_dir):
    estimates = sketches.approx_reading_quantiles(spark, data_dir).collect()
    for reading in ("temperature", "vibration"):
        query = f"SELECT year_month, {reading} FROM {DATED_FAILURES_SQL} AND isfinite({reading}) ORDER BY 2"
        values_by_month = group_by_key(sql_rows(data_dir, query))
        rows = [row for row in estimates if row.reading == reading]
        assert len(rows) == 5 * len(values_by_month)
        for month, _, pct, n_values, estimate in rows:
            values = values_by_month[month]
            tolerance = 0.001 * n_values + 1
            assert n_values == len(values)
            first_rank = values.index(estimate) + 1
            last_rank = np.searchsorted(values, estimate, side="right")
            assert (
                first_rank - tolerance <= pct / 100 * n_values <= last_rank + tolerance
            )


def assert_heavy_hitters(estimates, exact_counts):
    counts = {(month, sensor): (n, total) for month, sensor, n, total in exact_counts}
    for month, sensor, estimate, month_failures in estimates:
        n, total = counts.pop((month, sensor))
        assert month_failures == total
        assert n >= 0.0005 * total and abs(estimate - n) <= 0.0005 * total
    assert all(n < 0.001 * total for n, total in counts.values())


def test_heavy_hitters_are_within_error_bound(spark, data_dir):
    query = f"""
        SELECT year_month, sensor_id, count(*), sum(count(*)) OVER (PARTITION BY year_month)
        FROM {DATED_FAILURES_SQL} AND sensor_id IS NOT NULL
        GROUP BY year_month, sensor_id
    """
    estimates = sketches.heavy_hitter_sensors(spark, data_dir).collect()
    assert_heavy_hitters(estimates, sql_rows(data_dir, query))


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    n_rows = 400_000
    sensor_expr = """CASE WHEN id % 1000 = 0 THEN 'just heavy' WHEN id % 2020 = 1 THEN 'just light'
                     WHEN id % 3 = 0 THEN 'hot' ELSE string(id) END"""
    failures_df = spark.range(n_rows).selectExpr(
        f"{sensor_expr} AS sensor_id", "TIMESTAMP_NTZ '2020-01-01' AS log_date"
    )
    repeated_sensors = (
        failures_df.groupBy("sensor_id").count().filter("count > 1").collect()
    )
    exact_counts = [(202001, sensor_id, n, n_rows) for sensor_id, n in repeated_sensors]
    assert_heavy_hitters(
        sketches.find_heavy_hitters(failures_df).collect(), exact_counts
    )
