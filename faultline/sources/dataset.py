"""Readers for the tables in a data folder."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from faultline import schemas


class FleetTables(NamedTuple):
    """The failures table and the two lookup tables that map its sensors to machines."""

    failures: DataFrame
    sensor_map: DataFrame
    equipment: DataFrame


class Dataset:
    """A data folder that stores each table as a Parquet file or directory, ``NAME.parquet``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self._spark.read.schema(schema).parquet(f"{self._folder}/{name}.parquet")

    @property
    def log_lines(self) -> DataFrame:
        """Raw failure logs, one row per line."""
        return self._read("log_lines", schemas.LOG_LINES)

    @property
    def sensor_map_files(self) -> DataFrame:
        """A raw export of the sensor map, one row per file."""
        return self._read("sensor_map_files", schemas.WHOLE_FILES)

    @property
    def equipment_files(self) -> DataFrame:
        """A raw export of the equipment list, one row per file."""
        return self._read("equipment_files", schemas.WHOLE_FILES)

    @property
    def failures(self) -> DataFrame:
        """Failures stored by previous loads."""
        return self._read("failures", schemas.STORED_FAILURES)

    @property
    def sensor_map(self) -> DataFrame:
        """The stored sensor-to-machine mapping."""
        return self._read("equipment_sensors", schemas.SENSOR_MAP)

    @property
    def equipment(self) -> DataFrame:
        """The stored equipment list."""
        return self._read("equipment", schemas.EQUIPMENT)

    @property
    def sensor_moves(self) -> DataFrame:
        """Changes that have not been applied to the sensor map."""
        return self._read("sensor_moves", schemas.SENSOR_MOVES)

    @property
    def fleet(self) -> FleetTables:
        """The stored failures, sensor map and equipment tables."""
        return FleetTables(self.failures, self.sensor_map, self.equipment)
