"""Validate incoming exports before they overwrite the stored sensor map and equipment list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, count_if, exists, isnull, lit

from faultline.sinks.layout import is_overlong
from faultline.sources.dataset import Dataset
from faultline.sources.equipment_list import parse_equipment_lists
from faultline.sources.files import ParsedFiles
from faultline.sources.sensor_map import parse_sensor_maps


def audit_export(export_type: str, files: DataFrame, parsed: ParsedFiles) -> DataFrame:
    """Return each file's rejection reason or its total, incomplete and overlong record counts."""
    fields = parsed.rows.drop("file_id").columns
    counts = parsed.rows.groupBy("file_id").agg(
        count("*").alias("records"),
        count_if(exists(array(*fields), isnull)).alias("incomplete_records"),
        count_if(is_overlong(*fields)).alias("overlong_records"),
    )
    return (
        files.select("file_id")
        .join(parsed.refused.select("file_id", "reason"), "file_id", "left")
        .join(counts, "file_id", "left")
        .fillna(0)
        .select(lit(export_type).alias("export"), "*")
    )


def export_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each sensor map and equipment list file, since a failed export drops a whole site."""
    dataset = Dataset(spark, data_dir)
    map_files = dataset.sensor_map_files
    equipment_files = dataset.equipment_files
    return audit_export("sensor_map", map_files, parse_sensor_maps(map_files)).union(
        audit_export(
            "equipment_list", equipment_files, parse_equipment_lists(equipment_files)
        )
    )
