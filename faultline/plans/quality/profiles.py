"""Profile missing, zero and distinct values in incoming and stored data."""

from pyspark.sql import DataFrame, SparkSession

from faultline.operators.profile import dataset_sizes, profile_columns, worst_columns
from faultline.sources.dataset import Dataset
from faultline.sources.failure_log import clean_lines, scrub_lines
from faultline.sources.sensor_map import parse_sensor_maps


def _profile_incoming_datasets(dataset: Dataset) -> DataFrame:
    sensor_map = parse_sensor_maps(dataset.sensor_map_files).rows.drop("file_id")
    cleaned_log = clean_lines(dataset.log_lines)
    return profile_columns(cleaned_log, "log").union(
        profile_columns(sensor_map, "sensor_map")
    )


def profile_missing_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report columns with missing values in the cleaned log and incoming sensor map, worst first."""
    return worst_columns(_profile_incoming_datasets(Dataset(spark, data_dir)))


def profile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each incoming dataset's size and number of columns with missing values."""
    dataset = Dataset(spark, data_dir)
    legacy_profile = profile_columns(scrub_lines(dataset.log_lines), "log_as_written")
    return dataset_sizes(_profile_incoming_datasets(dataset).union(legacy_profile))


def profile_stored_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a detailed profile of every column in the three stored tables."""
    dataset = Dataset(spark, data_dir)
    return (
        profile_columns(dataset.failures, "failures", detailed=True)
        .union(profile_columns(dataset.sensor_map, "equipment_sensors", detailed=True))
        .union(profile_columns(dataset.equipment, "equipment", detailed=True))
        .withColumnRenamed("dataset", "table_name")
    )
