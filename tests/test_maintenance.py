"""Tests that maintenance jobs are idempotent and tolerate crashes and out-of-order input."""

import pytest

from faultline import schemas
from faultline.functions.months import Month
from faultline.plans.maintenance.failure_tables import (
    IncrementalLog,
    insert_new_failures,
    open_monthly_table,
    refresh_summary,
    replace_month,
    with_month,
)
from faultline.plans.maintenance.sensor_moves import IncrementalSensorMap
from faultline.sinks.month_folders import MonthPartitionedTable
from tests.helpers import assert_rows, at, make_df, log_line, crash_before_commit

JAN = at("2020-01-15")
FEB = at("2020-02-15")
MAR = at("2020-03-15")


def make_log_files_df(spark, *file_ids):
    lines = [log_line(JAN), "", log_line("no clock")]
    rows = [
        (file_id, n, FEB, line) for file_id in file_ids for n, line in enumerate(lines)
    ]
    return make_df(spark, rows, schemas.LOG_LINES)


def failures(spark, *rows):
    return make_df(spark, rows, schemas.STORED_FAILURES)


@pytest.mark.parametrize("next_run", [2, 3])
def test_loads_exactly_once_after_crash_before_ledger_commit(spark, tmp_path, next_run):
    log = IncrementalLog(spark, str(tmp_path))
    log.load(make_log_files_df(spark, 1), run=1)
    with crash_before_commit(log.ledger):
        log.load(make_log_files_df(spark, 1, 2), run=2)

    restarted_log = IncrementalLog(spark, str(tmp_path))
    for run in (next_run, next_run, 4):
        restarted_log.load(make_log_files_df(spark, 1, 2), run)
    expected_entries = [(1, 1, 3, 2, 1, JAN, JAN), (2, next_run, 3, 2, 1, JAN, JAN)]
    assert_rows(restarted_log.ledger.read(), expected_entries)
    assert_rows(restarted_log.rows.read().groupBy("file_id").count(), [(1, 2), (2, 2)])


def test_merge_is_idempotent(spark, tmp_path):
    table = open_monthly_table(spark, str(tmp_path))
    existing_rows = [(JAN, "1", float("nan"), 0.0, JAN)] * 2 + [
        (None, None, 1.0, 1.0, JAN)
    ]
    table.replace(with_month(failures(spark, *existing_rows)))
    new_row = (FEB, "1", None, 0.0, FEB)
    duplicate_rows = [(JAN, "1", None, -0.0, MAR), (None, None, 1.0, 1.0, MAR)]
    incoming_df = with_month(failures(spark, *duplicate_rows, new_row, new_row))

    with crash_before_commit(table):
        insert_new_failures(table, incoming_df)
    assert insert_new_failures(table, incoming_df).count() == 1
    assert insert_new_failures(table, incoming_df).isEmpty()
    assert_rows(table.read().drop("year_month"), [*existing_rows, new_row])


def test_replace_month_is_idempotent_and_drops_empty_partition(spark, tmp_path):
    path = tmp_path / "failures"
    table = MonthPartitionedTable(spark, str(path), schemas.FAILURE)
    existing_rows = [(time, "old", 0.0, 0.0) for time in (JAN, FEB, MAR, None)]
    table.replace(with_month(make_df(spark, existing_rows, schemas.FAILURE)))
    untouched_files = {*path.glob("year_month=202003/*"), *path.glob("year_month=_*/*")}

    for month in (1, 1, 2):
        replace_month(table, make_log_files_df(spark, 1), Month(2020, month))
    for df in (table.read(), spark.read.parquet(str(path))):
        assert_rows(df.drop("year_month"), [(JAN, "1", 1.5, 2.5), *existing_rows[2:]])
    assert untouched_files < set(path.glob("*/*")) and len(list(path.iterdir())) == 3


def test_late_arriving_row_updates_daily_summary_exactly_once(spark, tmp_path):
    summary = open_monthly_table(spark, str(tmp_path))
    failures_df = failures(
        spark, (JAN, "1", 5.0, None, JAN), (JAN, "1", float("inf"), 2.0, MAR)
    )
    refresh_summary(summary, failures_df, Month(2020, 1))
    with crash_before_commit(summary):
        refresh_summary(summary, failures_df, Month(2020, 3))
    for month in (3, 3, 1):
        refresh_summary(summary, failures_df, Month(2020, month))
    assert_rows(summary.read(), [(202001, "1", JAN.date(), 2, 5.0, 2.0, MAR)])


def test_stale_move_does_not_restore_deleted_sensor(spark, tmp_path):
    initial_df = make_df(
        spark, [("a", "1"), ("b", "1"), ("a", "2"), ("a", "3")], schemas.SENSOR_MAP
    )
    newer_moves = [(1, "1", None, FEB, FEB), (5, "2", "c", FEB, FEB)]
    stale_moves = [(9, "1", "z", JAN, MAR), (4, "2", "z", FEB, MAR)]
    for batch in (newer_moves, stale_moves, stale_moves):
        sensor_map = IncrementalSensorMap(spark, str(tmp_path))
        sensor_map.start_from(initial_df)
        sensor_map.apply(make_df(spark, batch, schemas.SENSOR_MOVES))
        assert_rows(sensor_map.read(), [("2", "c", 5, FEB), ("3", "a", None, None)])
