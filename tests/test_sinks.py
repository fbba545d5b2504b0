"""Tests for versioned, catalog and database table sinks, including failed writes."""

import math
from dataclasses import replace
from unittest.mock import patch

import pytest
from pyspark.sql.functions import lit
from faultline.schemas import EQUIPMENT, FAILURE, SENSOR_MAP
from faultline.sinks.filesystem import Folder
from faultline.sinks.month_folders import MonthPartitionedTable
from faultline.sinks.versioned import VersionedTable
from faultline.sources.dataset import FleetTables
from tests.helpers import assert_rows, at, make_df, crash_before_commit


def numbers(spark, *rows):
    return make_df(spark, rows, "part int, n int")


@pytest.fixture
def table(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "a table"), partition_by="part")
    table.append(numbers(spark, (1, 10), (11, 20), (None, 30)), progress=7)
    return table


def test_partition_overwrite_preserves_other_partition_files(spark, table):
    snapshot = table.read()
    other_files = table.read([11, None]).inputFiles()
    table.replace_partitions(numbers(spark, (1, 99)), [1])
    assert_rows(table.read(), [(1, 99), (11, 20), (None, 30)])
    assert set(other_files) < set(table.read().inputFiles())
    assert_rows(snapshot, [(1, 10), (11, 20), (None, 30)])
    assert table.progress == 7


def test_overwrite_with_empty_dataframe_clears_partitions(spark, table):
    table.replace_partitions(numbers(spark), [1, None])
    assert_rows(table.read(), [(11, 20)])
    table.replace(numbers(spark))
    assert table.read().isEmpty() and table.read().columns == ["part", "n"]


def test_crash_before_commit_leaves_table_unchanged(spark, table):
    with crash_before_commit(table):
        table.replace(numbers(spark, (2, 2)), progress=8)
    assert table.progress == 7
    table.append(numbers(spark, (3, 3)).select("n", "part"))
    assert_rows(table.read(), [(1, 10), (11, 20), (None, 30), (3, 3)])


def test_unused_folders_lists_paths_unreferenced_by_current_version(spark, table):
    def list_unused_folders():
        return sorted(
            folder.removeprefix(f"{table.path}/") for folder in table.unused_folders()
        )

    with crash_before_commit(table):
        table.append(numbers(spark, (2, 2)))
    table.replace_partitions(numbers(spark, (1, 99)), [1])
    assert list_unused_folders() == ["version=1/part=1", "version=2"]
    table.compact()
    assert (
        list_unused_folders() == ["version=1", "version=2", "version=3"]
        and table.progress == 7
    )
    assert_rows(table.read(), [(1, 99), (11, 20), (None, 30)])


def test_append_rejects_schema_mismatch(spark, table):
    with pytest.raises(ValueError, match="does not fit"):
        table.append(numbers(spark, (1, 1)).withColumn("n", lit("text")))


def test_reader_sees_new_commits_without_listing_versions(spark, table):
    reader = VersionedTable(spark, table.path)
    with patch.object(VersionedTable, "_versions", side_effect=AssertionError):
        table.replace(numbers(spark, (2, 2)), progress=8)
        assert (reader.version, reader.progress) == (2, 8)
        table.revert(1)
        assert_rows(reader.read(), [(1, 10), (11, 20), (None, 30)])
        assert_rows(reader.read(version=2), [(2, 2)])


@pytest.mark.parametrize("renames", range(5))
def test_month_partitioned_table_recovers_from_crash_between_renames(
    spark, tmp_path, renames
):
    def make_monthly_df(*rows):
        return make_df(spark, rows, "n int, year_month int")

    def rename_or_raise(*args, **kwargs):
        if next(allowed_renames, None) is None:
            raise InterruptedError
        original_rename(*args, **kwargs)

    table = MonthPartitionedTable(
        spark, f"{tmp_path}/a table", make_monthly_df().drop("year_month").schema
    )
    table.replace(make_monthly_df((1, 1), (2, 2), (3, None)))
    original_rename = Folder.rename
    allowed_renames = iter(range(renames))
    with patch.object(Folder, "rename", rename_or_raise), pytest.raises(
        InterruptedError
    ):
        table.replace(make_monthly_df((9, 1), (9, 4)), [1, None])
    # The first rename commits the plan, so the overwrite is recoverable from then on.
    assert_rows(
        table.read(),
        [(9, 1), (2, 2), (9, 4)] if renames else [(1, 1), (2, 2), (3, None)],
    )


TEXTS = [
    None,
    "",
    " ",
    "a",
    "a ",
    "A",
    "ä",
    "🔧" * 100,
    "it's",
    "a",
    "21",
    "21 ",
    "5",
    "99",
]
ROWS = (
    [
        (at("2020-03-01"), None, None, math.nan),
        (at("2020-03-08 02:30:00.000001"), "1 ", 0.1 + 0.2, -math.inf),
        *[(at("2020-03-31 23:59:59.5"), "", 1e-300, 0.0)] * 2,
    ],
    list(zip(TEXTS, reversed(TEXTS))),
    list(zip(TEXTS, TEXTS, TEXTS)),
)


@pytest.fixture
def tables(spark):
    schemas = FAILURE, SENSOR_MAP, EQUIPMENT
    return FleetTables(
        *[make_df(spark, rows, schema) for rows, schema in zip(ROWS, schemas)]
    )
