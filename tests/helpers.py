"""Helpers for building test tables and comparing results."""

import math
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from faultline import schemas
from faultline.sinks.versioned import VersionedTable

TABLES = {
    "log_lines": schemas.LOG_LINES,
    "sensor_map_files": schemas.WHOLE_FILES,
    "equipment_files": schemas.WHOLE_FILES,
    "failures": schemas.STORED_FAILURES,
    "equipment_sensors": schemas.SENSOR_MAP,
    "equipment": schemas.EQUIPMENT,
    "sensor_moves": schemas.SENSOR_MOVES,
}

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}

at = datetime.fromisoformat


def arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def write_dataset(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write each table to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in TABLES.items():
        table = arrow_table(tables.pop(name, []), schema)
        pq.write_table(table, folder / f"{name}.parquet", row_group_size=500)
    assert not tables
    return str(folder)


def log_line(
    timestamp: object, sensor: str = "1", level: str = "ERROR", t="1.5", v="2.5"
) -> str:
    return (
        f"[{timestamp}]\t{level}\tsensor[{sensor}]:\t(temperature\t{t}, vibration\t{v})"
    )


@contextmanager
def _simulate_crash(table: VersionedTable, commit_first: bool) -> Iterator[None]:
    original_publish = table._folder.publish_text

    def failing_publish(*args: str) -> None:
        if commit_first:
            original_publish(*args)
        raise InterruptedError("simulated stop")

    with patch.object(table._folder, "publish_text", failing_publish):
        with pytest.raises(Exception, match="simulated stop"):
            yield


def crash_before_commit(table: VersionedTable) -> AbstractContextManager[None]:
    """Inject and expect a crash after the block writes to ``table`` but before it commits."""
    return _simulate_crash(table, commit_first=False)


def crash_after_commit(table: VersionedTable) -> AbstractContextManager[None]:
    """Inject and expect a crash immediately after the block's next commit to ``table``."""
    return _simulate_crash(table, commit_first=True)


def group_by_key(pairs: Iterable[tuple]) -> dict[object, list]:
    groups = {}
    for key, value in pairs:
        groups.setdefault(key, []).append(value)
    return groups


def run_duckdb(data_dir: str, query: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a query on ``data_dir`` and return its (name, Spark type) columns and its rows."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        schema_rows = connection.execute(f"DESCRIBE {query}").fetchall()
        columns = [
            (name, _SPARK_TYPES.get(dtype, dtype.lower()))
            for name, dtype, *_ in schema_rows
        ]
        return columns, connection.execute(query).fetchall()


def sql_rows(data_dir: str, query: str) -> list[tuple]:
    return run_duckdb(data_dir, query)[1]


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that floating-point error can't change the order."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        abs_tolerance = min(tolerance, 1e-9)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=abs_tolerance
        )
    return left == right


def assert_rows(
    actual_df: DataFrame, expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match, including duplicates and ignoring order."""
    actual_rows = sorted(map(tuple, actual_df.collect()), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        rows_match = all(
            _values_match(*pair, tolerance) for pair in zip(left, right, strict=True)
        )
        assert (
            rows_match
        ), f"{left} != {right} ({len(actual_rows)} rows found, {len(expected_rows)} wanted)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{actual_rows[len(expected_rows):][:3]} != {expected_rows[len(actual_rows):][:3]}"
