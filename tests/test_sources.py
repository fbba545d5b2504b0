"""Tests for reading and cleaning source files, using synthetic, often deliberately invalid data."""

import pytest

from faultline.schemas import WHOLE_FILES
from faultline.sources.archive import restore_log_files
from faultline.sources.failure_log import clean_lines, read_log_files, scrub_lines
from tests.helpers import assert_rows, at, make_df, log_line

DATES = {
    "2020-03-08 02:30:00": ("2020-03-08 02:30", "2020-03-08 02:30"),
    "2020-1-5 9:1:2": ("2020-01-05 09:01:02", None),
    "2020-01-05T09:01:02.75": ("2020-01-05 09:01:02", None),
    "2020/01/05 09:01:02": ("2020-01-05 09:01:02", "2020-01-05 09:01:02"),
    "2020-01-05 09:01": ("2020-01-05", None),
    "2020-02-29": ("2020-02-29", None),
    "1582-10-10 00:00:00": ("1582-10-10", "1582-10-10"),
    "2019-02-29 00:00:00": (None, None),
    "2020-01-05 24:00:00": (None, None),
    "2020-01-05 23:59:60": (None, None),
    "0000-01-01 00:00:00": (None, None),
    "0000-01-01 or 2020-01-05": (None, None),
    "no clock": (None, None),
}
READINGS = {
    "18.40": (18.4, "1840"),
    "-.5": (-0.5, "-5"),
    "+4.": (4.0, "+4"),
    "36,57": (36.0, "3657"),
    "1e3 °C": (1.0, "13"),
    "err": (None, ""),
    "9" * 400: (float("inf"), "9" * 400),
}


def make_lines_df(spark, lines):
    return make_df(spark, [(line,) for line in lines], "line_text string")


@pytest.mark.parametrize(("clean", "column"), [(clean_lines, 0), (scrub_lines, 1)])
def test_clean_and_scrub_parse_dates_and_readings(spark, clean, column):
    dates_df = make_lines_df(
        spark, [log_line(text, sensor=n) for n, text in enumerate(DATES)]
    )
    expected_times = [
        outputs[column] and at(outputs[column]) for outputs in DATES.values()
    ]
    assert_rows(
        clean(dates_df).selectExpr("int(sensor_id)", "log_date"),
        enumerate(expected_times),
    )

    readings_df = make_lines_df(
        spark, [log_line("", sensor=n, t=text) for n, text in enumerate(READINGS)]
    )
    expected_values = [outputs[column] for outputs in READINGS.values()]
    assert_rows(
        clean(readings_df).selectExpr("int(sensor_id)", "temperature"),
        enumerate(expected_values),
    )


def test_read_log_files_keeps_all_non_blank_lines(spark, tmp_path):
    (tmp_path / "a.log").write_bytes(b'"a\t b\tNA\t\tna\tf\textra\r\n\r\n   \r\n\t\r\n')
    (tmp_path / "site").mkdir()
    (tmp_path / "site" / "b.log").write_text("# relógio", encoding="utf-8")
    expected = [
        ('"a', " b", None, None, "na", "f"),
        (None,) * 6,
        ("# relógio", *[None] * 5),
    ]
    assert_rows(read_log_files(spark, str(tmp_path)), expected)


def test_restored_logs_keep_a_leading_byte_order_mark(spark, tmp_path):
    log_dir = restore_log_files(
        make_lines_df(spark, ["\ufeffx"]), str(tmp_path / "logs")
    )
    assert_rows(read_log_files(spark, log_dir).select("log_date"), [("\ufeffx",)])


BAD_MAPS = {
    "": "empty file",
    " \r\n": "empty file",
    "1;10\n2;20": "no equipment_id column",
    "equipment_id,sensor_id\n1,10": "no equipment_id column",
    "equipment_id;Sensor_id\n1;10": "no sensor_id column",
    "equipment_id;sensor_id;sensor _id\n1;10;11": "several sensor_id columns",
}
BAD_LISTS = {
    "": "empty file",
    " \n": "empty file",
    '[{"code": "A"}, {"co': "invalid JSON",
    '[{"code": "A"}] and more': "invalid JSON",
    '[{"code": "A"}]]}': "invalid JSON",
    '[{"equipment_id":1}]], "x": [1': "invalid JSON",
    '[{"equipment_id":2}]], "closed": true} junk': "invalid JSON",
    '[]], "arrays": [[{"equipment_id":3}]': "invalid JSON",
    '[{"code": "A"},]': "invalid JSON",
    "[{'code': 'A'}]": "invalid JSON",
    '[{"code": NaN}]': "invalid JSON",
    '{"code": "A"}': "not one array of objects",
    '[{"code": "A"}], []': "not one array of objects",
    '[{"code": "A"}, null]': "not one array of objects",
    '[{"code": "A"}, [{}]]': "not one array of objects",
    "null": "not one array of objects",
}
