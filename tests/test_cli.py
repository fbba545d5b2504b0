"""Tests for CLI commands that operate on a data directory."""

import re

import pytest

from faultline.cli import main
from tests.helpers import at, write_dataset


@pytest.fixture
def data_dir(spark, tmp_path):
    days = ["2020-01-31", "2020-02-01", "2020-02-29"]
    return write_dataset(
        tmp_path, failures=[(at(day), "1", 0.0, 0.0, at(day)) for day in days]
    )


def test_sql_binds_month_parameters(data_dir, capsys):
    query = (
        "SELECT count(*) + :year_month AS n FROM failures WHERE log_date < :month_start"
    )
    main(["sql", data_dir, query, "--month", "2020-02"])
    assert "|202003|" in capsys.readouterr().out


@pytest.fixture
def groups_dir(spark, tmp_path):
    """Write a dataset with nine equipment groups, where group gN has N failures."""
    day, ids = at("2020-01-05"), "594837261"
    return write_dataset(
        tmp_path / "groups",
        failures=[
            (day, sensor_id, 0.0, 0.0, day)
            for sensor_id in ids
            for _ in range(int(sensor_id))
        ],
        equipment_sensors=zip(ids, ids),
        equipment=[(equipment_id, None, f"g{equipment_id}") for equipment_id in ids],
    )


def printed_groups(capsys):
    return "".join(re.findall(r"\|g(\d)", capsys.readouterr().out))
