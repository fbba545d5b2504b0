"""Tests that jobs partition data by row count, regardless of the session's partition settings."""

import random
from datetime import timedelta

import pytest

from faultline.jobs import find_jobs
from faultline.workspace import unique_name
from tests.helpers import assert_rows, at, write_dataset

ROWS_PER_PART = 100


@pytest.fixture(scope="module")
def n_parts(spark):
    """Return a partition count higher than the session default."""
    return 5 * max(8, spark.sparkContext.defaultParallelism)


@pytest.fixture(scope="module")
def fleet_dir(tmp_path_factory, n_parts):
    rng, start = random.Random(1), at("2020-01-01")
    sensors = [str(number) for number in range(40)]
    readings = [None, float("nan"), 0.0, -0.0, 1.5]

    def sample_time():
        return start + timedelta(seconds=rng.randrange(90 * 86_400))

    failures = [
        (
            sample_time(),
            rng.choice([*sensors, None]),
            rng.choice(readings),
            rng.random(),
            sample_time(),
        )
        for _ in range(n_parts * ROWS_PER_PART)
    ]
    for log_date in (None, at("2020-03-30")):
        failures += [
            (log_date, "1", rng.choice(readings), 0.0, sample_time())
            for _ in range(400)
        ]
    return write_dataset(
        tmp_path_factory.mktemp("fleet"),
        failures=failures,
        equipment_sensors=[(f"m{int(sensor) % 9}", sensor) for sensor in sensors[1:]],
        equipment=[(f"m{number}", "code", f"g{number % 3}") for number in range(9)],
        sensor_moves=[
            (n, rng.choice(sensors), f"m{n % 9}", sample_time(), start)
            for n in range(80)
        ],
    )


@pytest.fixture
def assert_divided(spark, fleet_dir, n_parts, monkeypatch):
    """Assert that smaller partitions scale up a job's task count without changing its result."""

    def check_job(job_name):
        job = find_jobs()[job_name]
        sc = spark.sparkContext
        group_id = unique_name(job_name)
        baseline_rows = job(spark, fleet_dir).collect()
        monkeypatch.setattr("faultline.operators.parts.ROWS_PER_PART", ROWS_PER_PART)
        sc.setLocalProperty("spark.jobGroup.id", group_id)
        try:
            assert_rows(job(spark, fleet_dir), baseline_rows)
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        tracker = sc.statusTracker()
        stage_ids = [
            s
            for j in tracker.getJobIdsForGroup(group_id)
            for s in tracker.getJobInfo(j).stageIds
        ]
        task_counts = [
            stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage
        ]
        assert baseline_rows and max(task_counts) >= n_parts

    return check_job


def test_failure_attribution_partitions_by_row_count_without_broadcast(
    assert_divided, no_broadcast
):
    assert_divided("failures_by_assignment_time")


def test_failure_attribution_partitions_by_row_count(assert_divided):
    assert_divided("failures_by_assignment_time")


def test_weibull_gap_fit_partitions_by_row_count(assert_divided):
    assert_divided("weibull_gap_fit")


def test_incident_detection_partitions_by_row_count(assert_divided):
    assert_divided("failure_incidents")


def test_deduplication_partitions_by_row_count(assert_divided):
    assert_divided("dedupe_failures")


def test_column_profiling_partitions_by_row_count(assert_divided):
    assert_divided("profile_stored_columns")
