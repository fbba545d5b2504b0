"""Spark catalog storage for the loaded tables."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from faultline.functions.months import Month, year_month
from faultline.schemas import FAILURE
from faultline.sinks.layout import (
    LOADED_TABLES,
    LOG_TABLE,
    column_types,
    from_text,
    in_few_files,
    to_text,
)
from faultline.sinks.store import refuse_existing
from faultline.sources.dataset import FleetTables
from faultline.workspace import new_folder, run_concurrently, unique_name


class CatalogDatabase:
    """A database in the session's catalog, created at ``location`` if it doesn't exist."""

    def __init__(
        self, spark: SparkSession, name: str, location: str | None = None
    ) -> None:
        self._spark = spark
        self._name = "`" + name.replace("`", "``") + "`"
        statement = f"CREATE DATABASE IF NOT EXISTS {self._name}"
        if location is None:
            spark.sql(statement)
        else:
            spark.sql(f"{statement} LOCATION :location", args={"location": location})

    def has_table(self, table: str) -> bool:
        return self._spark.catalog.tableExists(f"{self._name}.{table}")

    def create_table(
        self, table: str, types: Mapping[str, str], partition_by: str | None = None
    ) -> None:
        """Create an empty Parquet table. Spark raises if it exists, and enforces string lengths."""
        columns = ", ".join(f"{name} {data_type}" for name, data_type in types.items())
        partition_clause = f"PARTITIONED BY ({partition_by})" if partition_by else ""
        self._spark.sql(
            f"CREATE TABLE {self._name}.{table} ({columns}) USING parquet {partition_clause}"
        )

    def append(self, table: str, df: DataFrame) -> None:
        """Append to an existing table, matching columns by name."""
        columns = self.read(table).columns
        if sorted(columns) != sorted(df.columns):
            raise ValueError(f"{table} has the columns {columns}, not {df.columns}")
        df.select(*columns).write.insertInto(f"{self._name}.{table}")

    def read(self, table: str) -> DataFrame:
        return self._spark.table(f"{self._name}.{table}")


def new_database(spark: SparkSession, label: str) -> CatalogDatabase:
    """Create an empty, uniquely named database in the shared directory."""
    return CatalogDatabase(spark, unique_name(label), new_folder(spark, label))


class CatalogStore:
    """Stores the three loaded tables in a catalog database.

    Failures are typed and partitioned by month. With ``all_text`` they use the legacy layout
    instead: four string columns and no partitioning.
    """

    def __init__(self, database: CatalogDatabase, all_text: bool = False) -> None:
        self._database = database
        self._all_text = all_text

    def existing_tables(self) -> list[str]:
        return list(filter(self._database.has_table, LOADED_TABLES))

    def create(self) -> None:
        refuse_existing(self.existing_tables())
        for table, schema in LOADED_TABLES.items():
            types = column_types(schema, self._all_text)
            if table == LOG_TABLE and not self._all_text:
                self._database.create_table(
                    table, {**types, "year_month": "int"}, "year_month"
                )
            else:
                self._database.create_table(table, types)

    def load(self, tables: FleetTables) -> None:
        failures = tables.failures
        if self._all_text:
            failures = to_text(failures)
        else:
            failures = in_few_files(
                failures.select("*", year_month("log_date")), "year_month"
            )
        writes = zip(LOADED_TABLES, tables._replace(failures=failures))
        run_concurrently(
            failures.sparkSession,
            *[partial(self._database.append, *args) for args in writes],
        )

    def read(self, month: Month | None = None) -> FleetTables:
        failures, sensor_map, equipment = map(self._database.read, LOADED_TABLES)
        if month and self._all_text:
            failures = failures.filter(col("log_date").startswith(f"{month}-"))
        elif month:
            failures = failures.filter(col("year_month") == month.number)
        return FleetTables(failures.select(*from_text(FAILURE)), sensor_map, equipment)
