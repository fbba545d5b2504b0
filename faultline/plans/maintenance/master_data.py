"""Load new equipment list and sensor map exports into the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc,
    expr,
    struct,
    when,
)

from faultline.operators.joins import skew_safe_join
from faultline.operators.ranking import top_n_per_key
from faultline.schemas import EQUIPMENT, SENSOR_MAP
from faultline.sinks.layout import Screened, is_overlong, screen
from faultline.sinks.versioned import VersionedTable
from faultline.sources.dataset import Dataset
from faultline.sources.equipment_list import parse_equipment_lists
from faultline.sources.files import ParsedFiles
from faultline.sources.sensor_map import parse_sensor_maps
from faultline.workspace import materialize, new_folder, run_concurrently


def _union_stored_and_incoming(table: VersionedTable, export: ParsedFiles) -> DataFrame:
    """Union the stored and exported rows, flagging the latter with ``is_incoming``."""
    combined = export.rows.unionByName(table.read(), allowMissingColumns=True)
    return materialize(combined.withColumn("is_incoming", col("file_id").isNotNull()))


def _quarantine_rejects(
    export: ParsedFiles, validated: Screened, quarantine_dir: str
) -> None:
    spark = export.refused.sparkSession
    run_concurrently(
        spark,
        lambda: VersionedTable(spark, f"{quarantine_dir}/refused_files").replace(
            export.refused
        ),
        lambda: VersionedTable(spark, f"{quarantine_dir}/rejected_rows").replace(
            validated.rejected
        ),
    )


def upsert_machines(
    table: VersionedTable, export: ParsedFiles, quarantine_dir: str
) -> DataFrame:
    """Upsert an export into the equipment table; return each machine with its ``outcome``.

    The latest file that lists a machine overwrites its code and group, even with nulls. Remaining
    duplicates on either side resolve to the lowest ``(code, group_name)``, leaving one row per id.
    """
    is_incoming = col("is_incoming")
    reject_reason = when(col("equipment_id").isNull(), "missing id").when(
        is_incoming & is_overlong(*EQUIPMENT.names), "overlong value"
    )
    validated = screen(_union_stored_and_incoming(table, export), reject_reason)
    _quarantine_rejects(export, validated, quarantine_dir)

    sort_order = [desc("file_id"), asc_nulls_last("code"), asc_nulls_last("group_name")]
    record = struct("code", "group_name")
    new = col("new")
    old = col("old")
    outcome = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(new == old, "unchanged")
        .otherwise("updated")
    )
    merged = materialize(
        top_n_per_key(
            validated.accepted, ["equipment_id", "is_incoming"], sort_order, 1
        )
        .groupBy("equipment_id")
        .agg(
            F.max(when(is_incoming, record)).alias("new"),
            F.max(when(~is_incoming, record)).alias("old"),
        )
        .select(
            "equipment_id", coalesce(new, old).alias("record"), outcome.alias("outcome")
        )
        .select("equipment_id", "record.*", "outcome")
    )
    table.replace(merged.drop("outcome"))
    return merged


def overwrite_sensor_map(
    table: VersionedTable, export: ParsedFiles, quarantine_dir: str
) -> DataFrame:
    """Overwrite the map with an export's distinct pairs; return valid stored and incoming rows."""
    reject_reason = when(
        expr("equipment_id IS NULL OR sensor_id IS NULL"), "missing id"
    ).when(is_overlong(*SENSOR_MAP.names), "overlong value")
    validated = screen(_union_stored_and_incoming(table, export), reject_reason)
    _quarantine_rejects(export, validated, quarantine_dir)
    table.replace(
        validated.accepted.filter("is_incoming").select(*SENSOR_MAP.names).distinct()
    )
    return validated.accepted


def replace_map_and_diff(
    table: VersionedTable, export: ParsedFiles, quarantine_dir: str
) -> DataFrame:
    """Overwrite the sensor map with an export's distinct pairs; return added and removed pairs."""
    changes = (
        overwrite_sensor_map(table, export, quarantine_dir)
        .groupBy("sensor_id", "equipment_id")
        .agg(
            expr("bool_or(is_incoming) AS is_new"),
            expr("bool_or(NOT is_incoming) AS is_old"),
        )
        .filter("is_new != is_old")
    )
    sensor_moved = expr("bool_or(is_new) AND bool_or(is_old) AS sensor_moved")
    return skew_safe_join(
        changes, changes.groupBy("sensor_id").agg(sensor_moved), "sensor_id"
    ).selectExpr(
        "sensor_id",
        "equipment_id",
        "if(is_new, 'added', 'removed') AS outcome",
        "sensor_moved",
    )


def upsert_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered equipment export into a copy of the stored list."""
    dataset = Dataset(spark, data_dir)
    folder = new_folder(spark, "equipment")
    table = VersionedTable(spark, f"{folder}/table")
    table.replace(dataset.equipment)
    export = parse_equipment_lists(dataset.equipment_files)
    return upsert_machines(table, export, f"{folder}/set_aside")


def replace_sensor_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a copy of the stored map with the delivered export and return the changes."""
    dataset = Dataset(spark, data_dir)
    folder = new_folder(spark, "sensor_map")
    table = VersionedTable(spark, f"{folder}/table")
    table.replace(dataset.sensor_map)
    return replace_map_and_diff(
        table, parse_sensor_maps(dataset.sensor_map_files), f"{folder}/set_aside"
    )
