"""Tests for the monthly reports, using datasets small enough to verify by hand."""

import pytest

from faultline.functions.months import Month
from faultline.plans.reliability.rate_changes import failure_rate_change
from faultline.plans.reports.adhoc import run_sql
from faultline.plans.reports.mart import check_foreign_keys, publish_mart
from faultline.sources.dataset import Dataset
from tests.helpers import assert_rows, at, write_dataset

DECEMBER = Month(2021, 12)


def failure(sensor, time="2021-12-31 23:59:59.999999"):
    return at(time), sensor, None, None, at("2022-02-01")


@pytest.fixture
def data_dir(tmp_path):
    return write_dataset(
        tmp_path,
        failures=[
            *map(failure, ["1", "1", "2", "3", "3", "03", None]),
            failure("1", "2022-01-01"),
        ],
        equipment_sensors=[
            ("a", "1"),
            ("b", "2"),
            ("b", "2"),
            ("c", "3"),
            ("gone", "3"),
        ],
        equipment=[
            ("a", None, "east"),
            ("b", "B", "east"),
            ("b", "B", "west"),
            ("c", "C", None),
        ],
    )


def test_mart_with_orphaned_foreign_key_is_rejected(spark, data_dir, tmp_path):
    mart = publish_mart(Dataset(spark, data_dir).fleet, f"{tmp_path}/mart")
    assert mart.failure_facts.count() == 8
    with pytest.raises(ValueError, match="machine_key 0"):
        check_foreign_keys(
            mart._replace(machines=mart.machines.filter("machine_key > 0"))
        )


def test_sql_parameter_binding_prevents_injection(spark, data_dir):
    tables = Dataset(spark, data_dir).fleet
    query = "SELECT count(*) FROM equipment WHERE code = :code"
    assert_rows(run_sql(tables, query, code="B"), [(2,)])
    assert_rows(run_sql(tables, query, code="B' OR 'a' = 'a"), [(0,)])


def test_rate_change_ties_resolve_to_earliest_day(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path,
        failures=[failure("1", "2019-10-01"), failure("1", "2020-03-31")] * 21,
        equipment_sensors=[("a", "1")],
    )
    expected = ("a", at("2019-10-15").date(), 21 / 14, 21 / 169)
    assert_rows(failure_rate_change(spark, data_dir), [expected])
