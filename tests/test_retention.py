"""Tests that archiving and compaction never lose or duplicate rows, even when interrupted."""

from datetime import date
from pathlib import Path

from faultline.functions.times import DAY
from faultline.plans.maintenance.failure_tables import open_monthly_table, with_month
from faultline.plans.maintenance.retention import (
    FailureArchive,
    append_by_load_day,
    compact,
    compact_failure_table,
)
from faultline.schemas import STORED_FAILURES
from faultline.sinks.month_folders import MonthPartitionedTable
from tests.helpers import assert_rows, at, make_df, sql_rows, crash_before_commit

JAN = at("2020-01-15")
FEB = at("2020-02-15")
MAR = at("2020-03-15")


def test_rows_are_archived_exactly_once_after_crash_and_cutoff_change(spark, tmp_path):
    expired_rows = [(JAN, "1", float("nan"), 0.0, MAR)] * 2 + [
        (None, None, None, None, JAN)
    ]
    retained_rows = [(FEB, "1", 1.0, 1.0, JAN), (None, "1", 1.0, 1.0, FEB)]
    live_table = open_monthly_table(spark, f"{tmp_path}/live")
    live_table.replace(
        with_month(make_df(spark, expired_rows + retained_rows, STORED_FAILURES))
    )
    archive = FailureArchive(spark, live_table, f"{tmp_path}/archive")

    with crash_before_commit(live_table):
        archive.expire(date(2020, 3, 1))
    assert archive.rows().isEmpty() and live_table.read().count() == 5
    for _ in range(2):
        archive.expire(date(2020, 2, 1))
    assert_rows(archive.rows().drop("year_month"), expired_rows)
    assert_rows(live_table.read().drop("year_month"), retained_rows)
    assert_rows(archive.summary(), [(202001, "1", 2), (None, None, 1)])


def test_archiving_does_not_scan_partitions_after_cutoff(spark, tmp_path):
    rows = [(time, "1", 1.0, 1.0, MAR) for time in (JAN, FEB, FEB + DAY, MAR)]
    live_table = open_monthly_table(spark, f"{tmp_path}/live")
    live_table.replace(with_month(make_df(spark, rows, STORED_FAILURES)))
    # Corrupt the March partition so that any attempt to read it fails.
    (march_file,) = tmp_path.glob("live/*/year_month=202003/*.parquet")
    march_file.write_bytes(bytes(march_file.stat().st_size))

    archive = FailureArchive(spark, live_table, f"{tmp_path}/archive")
    archive.expire(date(2020, 2, 16))
    assert_rows(archive.rows().drop("year_month"), rows[:2])
    assert_rows(live_table.read([202002]).drop("year_month"), rows[2:3])


def test_compaction_rewrites_only_partitions_with_too_many_or_oversized_files(
    spark, tmp_path
):
    fragmented_rows = [
        (time, "1", 1.0, None, MAR + n * DAY) for time in (JAN, None) for n in range(25)
    ]
    rows = [
        *fragmented_rows,
        (FEB, "2", 0.0, 0.0, MAR),
        *[(MAR, "3", float("nan"), 0.0, MAR)] * 200,
    ]
    table = MonthPartitionedTable(spark, f"{tmp_path}/table", STORED_FAILURES)
    append_by_load_day(table, make_df(spark, rows, STORED_FAILURES))
    february_files = set(Path(table.path).glob("year_month=202002/*"))

    assert set(compact(table, max_file_rows=10)) == {202001, 202003, None}
    assert compact(table, max_file_rows=10) == []
    assert set(Path(table.path).glob("year_month=202002/*")) == february_files
    assert 3 <= len(list(Path(table.path).glob("year_month=202001/*.parquet"))) <= 6
    assert_rows(spark.read.parquet(table.path).drop("year_month"), rows)


def test_daily_loads_compact_to_at_most_two_files_per_month(spark, awkward_dir):
    query = """
        SELECT year(log_date) * 100 + month(log_date), count(*), count(DISTINCT sensor_id),
               count(DISTINCT loaded_at::DATE), 1
        FROM failures GROUP BY 1
    """
    result = compact_failure_table(spark, awkward_dir).filter(
        "files_before >= load_days"
    )
    actual = result.selectExpr(
        "* EXCEPT (files_before, files_after)", "int(files_after <= 2)"
    )
    assert_rows(actual, sql_rows(awkward_dir, query))
