"""Tests that run jobs on small datasets and compare the output with hand-computed results."""

from datetime import timedelta

from faultline.jobs import find_jobs
from tests.helpers import assert_rows, at, write_dataset

JOBS = find_jobs()
NAN = float("nan")


def run(spark, folder, job, **tables):
    return JOBS[job](spark, write_dataset(folder, **tables))


def failure(time, sensor="1", temperature=None, vibration=None, loaded="2020-12-31"):
    return (
        at(time) if isinstance(time, str) else time,
        sensor,
        temperature,
        vibration,
        at(loaded),
    )


def at_minute(offset):
    return at("2020-01-31 23:00") + timedelta(minutes=offset)


def move(move_id, time, machine, sensor="1"):
    return move_id, sensor, machine, time and at(time), at("2020-12-31")


def test_cascade_requires_later_failure_within_ten_minutes_on_unshared_sensor(
    spark, tmp_path
):
    times = {"of a": [0, 0, 30, 60], "of b": [10, 30, 70.1], "shared": [61]}
    result = run(
        spark,
        tmp_path,
        "failure_cascades",
        failures=[
            failure(at_minute(n), sensor)
            for sensor, minutes in times.items()
            for n in minutes
        ],
        equipment_sensors=[
            *[("a", "of a")] * 2,
            ("b", "of b"),
            *zip("abc", ["shared"] * 3),
        ],
    )
    expected = [("a", "b", 3, 1, 1 / 3), ("a", "c", 3, 0, 0.0), ("b", "a", 3, 0, 0.0)]
    expected += [("b", "c", 3, 0, 0.0), ("c", "a", 0, 0, None), ("c", "b", 0, 0, None)]
    assert_rows(result, expected)


def test_co_failing_sensor_sets_require_minimum_support_of_five_hours(spark, tmp_path):
    hours = {
        "x": range(8),
        "y": [0, *range(6)],
        "z": range(1, 6),
        "rare": [0, 1, 2, 3, 8, 9],
    }
    result = run(
        spark,
        tmp_path,
        "co_failing_sensor_sets",
        failures=[
            failure(at_minute(60 * n + 59), sensor)
            for sensor in hours
            for n in hours[sensor]
        ],
        equipment_sensors=[("m", sensor) for sensor in hours],
    )
    pairs = [("m", "x", "y", None, 6, 0.6), ("m", "x", "z", None, 5, 0.5)]
    assert_rows(
        result, [*pairs, ("m", "y", "z", None, 5, 0.5), ("m", "x", "y", "z", 5, 0.5)]
    )


def test_incident_ends_when_gap_exceeds_thirty_minutes(spark, tmp_path):
    rows = [
        (40, "2", 5.0),
        (40, "10", NAN),
        (70, "2", 7.0),
        (70, "2", 7.0),
        (100.5, "2", None),
    ]
    tables = {
        "failures": [
            *[failure(at_minute(n), *rest) for n, *rest in rows],
            failure(None, "2"),
        ],
        "equipment_sensors": [("m", "2"), ("m", "2"), ("m", "10")],
    }
    cross_month = "m", at_minute(40), at_minute(70), 4, 2, "10", 7.0
    single_failure = "m", at_minute(100.5), at_minute(100.5), 1, 1, "2", None
    assert_rows(
        run(spark, tmp_path, "failure_incidents", **tables),
        [cross_month, single_failure],
    )
    scorecard = [("m", 202001, 1, 1, 4, 30.0, 30.0), ("m", 202002, 1, 0, 1, 0.0, 0.0)]
    assert_rows(run(spark, tmp_path, "incident_scorecard", **tables), scorecard)


def test_censored_interval_counts_as_at_risk_but_not_as_event(spark, tmp_path):
    # Failure-free intervals in days: machine a has 1, 3 and 5 (censored); b has 3 and 2 (censored).
    days = {"1": [1, 2, 2, 5], "2": [5, 8], "unmapped": [10]}
    failures = [
        failure(f"2020-01-{day:02}", sensor) for sensor in days for day in days[sensor]
    ]
    result = run(
        spark,
        tmp_path,
        "failure_free_survival",
        failures=[*failures, failure("2000-01-01")],
        equipment_sensors=[("a", "1"), ("b", "2")],
        equipment=[("a", None, "g"), ("a", None, "h"), ("b", None, "g")],
    )
    assert_rows(result, [("g", 1, 5, 1, 0.8), ("g", 3, 3, 2, 0.8 / 3)])


def test_failure_is_attributed_to_machine_assigned_at_event_time(spark, tmp_path):
    times = ["2020-01-09", "2020-01-10", "2020-01-20", "2020-02-01", None]
    result = run(
        spark,
        tmp_path,
        "failures_by_assignment_time",
        failures=[*map(failure, times), failure("2020-01-01", "01")],
        equipment_sensors=[("a", "1"), ("a", "1"), ("b", "1")],
        sensor_moves=[
            *[move(1, "2020-01-10", "outbid"), move(2, "2020-01-10", "c")] * 2,
            *[move(3, "2020-02-01", None), move(4, None, "undated")],
        ],
    )
    january_rows = [("a", 1, 0), ("b", 1, 0), ("c", 2, 2), (None, 1, 0)]
    assert_rows(
        result, [*[(202001, *row) for row in january_rows], (202002, None, 1, 1)]
    )


def test_rollup_sums_failures_and_counts_distinct_sensors(spark, tmp_path):
    result = run(
        spark,
        tmp_path,
        "failure_rollup",
        failures=[
            *map(failure, ["2020-01-05", "2020-02-05", None]),
            failure("2020-01-06", "2"),
        ],
        equipment_sensors=[
            ("a", "1"),
            ("b", "1"),
            ("b", "2"),
            ("b", "2"),
            ("unlisted", "2"),
        ],
        equipment=[("a", "A", None), ("b", "B", None)],
    )
    counts = {
        202001: {"a": (1, 1), "b": (3, 2), None: (4, 2)},
        202002: {"a": (1, 1), "b": (1, 1), None: (2, 1)},
        None: {"a": (2, 1), "b": (4, 2), None: (6, 2)},
    }
    expected = [
        (grain, month, None, machine, *counts[month][machine])
        for month in counts
        for grain, machine in [
            ("machine", "a"),
            ("machine", "b"),
            ("group", None),
            ("fleet", None),
        ]
    ]
    assert_rows(result, expected)


def test_drift_compares_with_previous_calendar_month(spark, tmp_path):
    readings = {
        "2019-12": [1.0, 2.0, 2.0, 9.0],
        "2020-01": [2.0, 3.0, 4.0, NAN],
        "2020-03": [0.0],
    }
    result = run(
        spark,
        tmp_path,
        "reading_drift",
        failures=[
            failure(f"{month}-15", "1", x)
            for month in readings
            for x in readings[month]
        ],
        equipment_sensors=[("a", "1"), ("b", "1")],
        equipment=[("a", None, "g"), ("b", None, "g")],
    )
    assert_rows(result, [("g", "temperature", 202001, 3, 4, 3 / 4 - 1 / 3)])


def test_stuck_sensor_requires_five_equal_readings_after_deduplication(spark, tmp_path):
    temperatures = [1.0, 1.0, NAN, 1.0, 1.0, 1.0, 2.0, 1.0, 1.0, 1.0, 1.0]
    rows = [
        failure(at_minute(1000 * n), "1", value, 0.5)
        for n, value in enumerate(temperatures)
    ]
    result = run(spark, tmp_path, "stuck_sensors", failures=rows * 2)
    assert_rows(result, [("1", at_minute(0), at_minute(5000), 5, 1.0, 0.5)])


def test_resent_file_requires_identical_lines_in_same_order(spark, tmp_path):
    files = {
        3: "a||b",
        4: "b||a",
        5: "a||b",
        6: "a|b",
        7: "a||B",
        8: "a||b|",
        9: "a||b",
    }
    lines = [
        (file_id, file_id * position, at_minute(-file_id), text)
        for file_id, content in files.items()
        for position, text in enumerate(content.split("|"), 1)
    ]
    assert_rows(
        run(spark, tmp_path, "resent_log_files", log_lines=lines),
        [(5, 3, 3), (9, 3, 3)],
    )


def test_clock_faults_are_counted_by_type(spark, tmp_path):
    times = [None, "2000-01-01", "2020-12-31", "2020-12-31 01:00:01"]
    failures = [
        *map(failure, times),
        failure("2010-01-01", "sound"),
        failure(None, None),
    ]
    assert_rows(
        run(spark, tmp_path, "sensor_clock_faults", failures=failures),
        [("1", 4, 1, 1, 1, 3601)],
    )


def test_completeness_is_null_until_wait_period_elapses(spark, tmp_path):
    load_times = {
        "2000-01-01": ["2020-01-01"],
        "2020-01-20": [
            "2020-01-31 23:00",
            "2020-02-03",
            "2020-02-04",
            "2020-03-04 09:00",
        ],
        "2020-02-20": ["2020-02-21", "2020-03-01"],
    }
    failures = [
        failure(time, loaded=loaded)
        for time in load_times
        for loaded in load_times[time]
    ]
    loaded_counts = {
        200001: [0] * 6,
        202001: [1, 1, 2, 3, 3, 3],
        202002: [1, 2, 2, None, None, None],
    }
    expected = [
        (
            month,
            wait_days,
            count,
            total,
            None if count is None else count / total,
            month == 202002,
        )
        for month, total in zip(loaded_counts, (1, 4, 2))
        for wait_days, count in zip((0, 1, 3, 7, 14, 30), loaded_counts[month])
    ]
    assert_rows(run(spark, tmp_path, "month_completeness", failures=failures), expected)


def test_move_effect_anchors_windows_at_move_time_and_skips_noop_moves(spark, tmp_path):
    times = ["2020-01-01", "2020-01-06 07:59", "2020-01-06 08:00", "2020-01-20 07:59"]
    times += ["2020-01-20 08:00"] * 50 + ["2020-01-20 18:00", "2020-01-24 12:00"]
    result = run(
        spark,
        tmp_path,
        "sensor_move_effect",
        failures=map(failure, times),
        equipment_sensors=[
            ("old", "1"),
            ("a", "stays"),
            ("a", "shared"),
            ("b", "shared"),
        ],
        sensor_moves=[
            *[move(1, "2020-01-20 08:00", "a"), move(2, "2020-01-20 18:00", "b")],
            move(3, "2020-01-22", "b"),
            *[
                move(4, "2020-01-02", "a", "stays"),
                move(5, "2020-01-02", "a", "shared"),
            ],
        ],
    )
    # The log covers 1 to 24 January.
    expected = [
        ("1", at("2020-01-20 08:00"), "old", "a", 2, 50, 336.0, 10.0),
        ("1", at("2020-01-20 18:00"), "a", "b", 50, 2, 10.0, 102.0),
        ("shared", at("2020-01-02"), None, "a", 0, 0, 24.0, 336.0),
    ]
    assert_rows(result, expected)


def test_mart_allocates_failures_without_double_counting(spark, tmp_path):
    result = run(
        spark,
        tmp_path,
        "build_failure_mart",
        failures=[
            *[failure("2020-01-05", s) for s in ("1", "1", "2", "3", None)],
            failure(None),
        ],
        equipment_sensors=[
            ("a", "1"),
            ("a", "1"),
            ("b", "1"),
            ("x", "1"),
            ("b", "2"),
            ("x", "3"),
        ],
        equipment=[("a", "Z", None), ("a", "A", "g"), ("b", None, None)],
    )
    january_rows = [
        ("a", "A", "g", 2, 1.0),
        ("b", None, None, 3, 2.0),
        (None, None, None, 2, 2.0),
    ]
    undated_rows = [(None, "a", "A", "g", 1, 0.5), (None, "b", None, None, 1, 0.5)]
    assert_rows(result, [*[(202001, *row) for row in january_rows], *undated_rows])
