"""Tests for data quality outputs that the SQL definitions do not cover."""

from faultline.definitions import load_sql_definition
from faultline.plans.ingest.deliveries import write_text_table
from faultline.plans.quality.date_recovery import recover_dates
from faultline.plans.quality.export_checks import export_file_audit
from faultline.plans.quality.log_checks import write_validated_lines
from faultline.schemas import LOG_LINES
from faultline.sinks.catalog import new_database
from faultline.sinks.versioned import VersionedTable
from faultline.sources.dataset import Dataset
from tests.helpers import assert_rows, at, make_df, log_line, sql_rows, write_dataset


def test_non_quarantined_lines_are_cleaned_and_stored(spark, awkward_dir, tmp_path):
    valid_table, quarantine_table = (
        VersionedTable(spark, f"{tmp_path}/{name}") for name in ("good", "bad")
    )
    write_validated_lines(
        Dataset(spark, awkward_dir).log_lines, valid_table, quarantine_table
    )
    query = f"""
        SELECT file_id, line_no, log_date, sensor_id, temperature, vibration
        FROM ({load_sql_definition("cleaned_lines")})
        ANTI JOIN ({load_sql_definition("quarantine_log_lines")}) USING (file_id, line_no)
    """
    assert_rows(valid_table.read(), sql_rows(awkward_dir, query))


def test_text_table_quarantines_oversized_rows_without_truncation(
    spark, awkward_dir, tmp_path
):
    failures_df = Dataset(spark, awkward_dir).failures
    quarantine_path = f"{tmp_path}/aside"
    write_text_table(
        failures_df, new_database(spark, "test"), "as_text", quarantine_path
    )
    query = "SELECT * EXCLUDE (loaded_at) FROM failures WHERE length(sensor_id) > 100"
    assert_rows(
        spark.read.parquet(quarantine_path).drop("reason"), sql_rows(awkward_dir, query)
    )


def test_export_audit_has_a_row_for_every_file(spark, tmp_path):
    # The files are synthetic, and some are intentionally malformed.
    header = "equipment_id;sensor_id\n"
    sensor_maps = [f"{header}1;1\n1;1\nNA;2\n{'x' * 101};", header, "1,1"]
    equipment_lists = [
        '[{"equipment_id": 1, "code": "A", "group_name": ""}, {}]',
        "[]",
        "[{",
    ]
    data_dir = write_dataset(
        tmp_path,
        sensor_map_files=enumerate(sensor_maps),
        equipment_files=enumerate(equipment_lists),
    )
    expected = [
        ("sensor_map", 0, None, 4, 2, 1),
        ("sensor_map", 1, None, 0, 0, 0),
        ("sensor_map", 2, "no equipment_id column", 0, 0, 0),
        ("equipment_list", 0, None, 2, 1, 0),
        ("equipment_list", 1, None, 0, 0, 0),
        ("equipment_list", 2, "invalid JSON", 0, 0, 0),
    ]
    assert_rows(export_file_audit(spark, data_dir), expected)


def test_dates_are_recovered_across_multiple_blocks(spark):
    times = ["?", "2020-01-05", "2000-01-01", "?", "?", "2021-01-01", "2020-01-03", "?"]
    rows = [(1, n, at("2020-02-01"), log_line(time)) for n, time in enumerate(times, 1)]
    lines_df = make_df(
        spark, [*rows, (2, 9, at("2020-02-01"), log_line("?"))], LOG_LINES
    )
    jan_5, jan_3 = at("2020-01-05"), at("2020-01-03")
    expected = [
        (1, "undated", jan_5),
        (2, None, None),
        (3, "reset", jan_5),
        (4, "undated", jan_5),
    ]
    expected += [
        (5, "undated", jan_5),
        (6, "ahead", jan_5),
        (7, None, None),
        (8, "undated", jan_3),
    ]
    recovered_df = recover_dates(lines_df, block_lines=2).select(
        "line_no", "fault", "recovered_date"
    )
    assert_rows(recovered_df, [*expected, (9, "undated", None)])
