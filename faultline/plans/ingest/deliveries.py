"""Individual ingestion steps, each runnable on its own to inspect a delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from faultline.functions.months import year_month
from faultline.schemas import FAILURE
from faultline.sinks.catalog import CatalogDatabase, new_database
from faultline.sinks.layout import (
    LOG_TABLE,
    column_types,
    from_text,
    screen_overlong,
    to_text,
)
from faultline.sinks.versioned import VersionedTable
from faultline.sources.archive import (
    restore_export_files,
    restore_log_files,
    with_archived_file_id,
)
from faultline.sources.dataset import Dataset
from faultline.sources.equipment_list import parse_equipment_lists
from faultline.sources.failure_log import clean_lines, read_log_files, scrub_lines
from faultline.sources.files import read_whole_files
from faultline.sources.sensor_map import parse_sensor_maps
from faultline.workspace import new_folder


def write_text_table(
    failures: DataFrame, database: CatalogDatabase, table: str, quarantine_dir: str
) -> None:
    """Write failures to a new table of length-limited strings, quarantining overlong rows."""
    database.create_table(table, column_types(FAILURE, all_text=True))
    accepted, rejected = screen_overlong(failures.select(*FAILURE.names))
    rejected.write.parquet(quarantine_dir, mode="append")
    database.append(table, to_text(accepted))


def read_text_table(database: CatalogDatabase, table: str) -> DataFrame:
    """Read an all-text table as typed failures, with the raw date string and ``year_month``."""
    stored = database.read(table)
    typed = stored.select(col("log_date").alias("log_date_text"), *from_text(FAILURE))
    return typed.select(
        "log_date_text",
        "log_date",
        year_month("log_date"),
        "sensor_id",
        "temperature",
        "vibration",
    )


def _read_restored_exports(files: DataFrame, folder: str) -> DataFrame:
    path = restore_export_files(files, f"{folder}/files", keep_ids=True)
    return with_archived_file_id(read_whole_files(files.sparkSession, path))


def read_failure_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived logs as files and read their six text fields."""
    folder = restore_log_files(
        Dataset(spark, data_dir).log_lines, new_folder(spark, "logs")
    )
    return read_log_files(spark, folder)


def read_sensor_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived sensor maps as files and parse them, quarantining rejected files."""
    folder = new_folder(spark, "sensor_maps")
    parsed = parse_sensor_maps(
        _read_restored_exports(Dataset(spark, data_dir).sensor_map_files, folder)
    )
    parsed.refused.write.parquet(f"{folder}/refused_files")
    return parsed.rows


def read_equipment_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore archived equipment lists and load them into a table, quarantining rejected files."""
    folder = new_folder(spark, "equipment_lists")
    files = _read_restored_exports(Dataset(spark, data_dir).equipment_files, folder)
    parsed = parse_equipment_lists(files)
    parsed.refused.write.parquet(f"{folder}/refused_files")
    table = VersionedTable(spark, f"{folder}/records")
    table.append(parsed.rows)
    return table.read()


def clean_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivered log lines into typed failure records."""
    return clean_lines(Dataset(spark, data_dir).log_lines)


def clean_log_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the delivered log lines with the legacy rules, which strip readings' decimal points."""
    return scrub_lines(Dataset(spark, data_dir).log_lines)


def text_table_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the failures with the legacy all-text schema and read them back as typed columns."""
    database = new_database(spark, "text_layout")
    failures = Dataset(spark, data_dir).failures
    write_text_table(failures, database, LOG_TABLE, new_folder(spark, "rejected_rows"))
    return read_text_table(database, LOG_TABLE)
