"""Joins and aggregations from sensors to their machines and groups.

Neither the sensor map nor the equipment list has a primary key. These helpers apply the rules that
most jobs share: duplicate rows count once, and rows with a null id are ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from faultline.functions.times import to_calendar_date
from faultline.operators.joins import skew_safe_join
from faultline.workspace import materialize


def get_sensor_assignments(sensor_map: DataFrame) -> DataFrame:
    """Return the distinct ``(equipment_id, sensor_id)`` pairs where neither id is null."""
    return sensor_map.select("equipment_id", "sensor_id").dropna().distinct()


def get_mapped_machines(sensor_map: DataFrame) -> DataFrame:
    """Return each distinct ``equipment_id`` in the sensor map, with or without a sensor."""
    return sensor_map.select("equipment_id").dropna().distinct()


def machines(equipment: DataFrame) -> DataFrame:
    """Return the minimum ``code`` and ``group_name`` and the ``records`` count per machine."""
    return (
        equipment.filter("equipment_id IS NOT NULL")
        .groupBy("equipment_id")
        .agg(
            F.min("code").alias("code"),
            F.min("group_name").alias("group_name"),
            count("*").alias("records"),
        )
    )


def get_machine_groups(equipment: DataFrame) -> DataFrame:
    """Return one ``group_name`` per ``equipment_id``, omitting machines without a group."""
    return machines(equipment).select("equipment_id", "group_name").dropna()


def get_sensor_groups(sensor_map: DataFrame, equipment: DataFrame) -> DataFrame:
    """Return the distinct ``(sensor_id, group_name)`` pairs across each sensor's machines."""
    groups = equipment.select("equipment_id", "group_name").dropna().distinct()
    joined = skew_safe_join(sensor_map.dropna(), groups, "equipment_id", hot="both")
    return materialize(joined.select("sensor_id", "group_name").distinct())


def join_machines(
    df: DataFrame, sensor_map: DataFrame, summarised: bool = True
) -> DataFrame:
    """Join each row to every machine its sensor is assigned to, adding ``equipment_id``.

    Where possible, pass aggregates with a bounded number of rows per sensor, such as daily counts.
    Otherwise, set ``summarised=False`` to spread hot sensors across several tasks.
    """
    skewed_side = "right" if summarised else "both"
    return skew_safe_join(
        df, get_sensor_assignments(sensor_map), "sensor_id", hot=skewed_side
    )


def join_groups(
    df: DataFrame, sensor_map: DataFrame, equipment: DataFrame, summarised: bool = True
) -> DataFrame:
    """Like :func:`join_machines`, but join each row to every ``group_name`` of its sensor."""
    skewed_side = "right" if summarised else "both"
    return skew_safe_join(
        df, get_sensor_groups(sensor_map, equipment), "sensor_id", hot=skewed_side
    )


def filter_attributable_failures(failures: DataFrame) -> DataFrame:
    """Keep failures with a non-null ``sensor_id`` and ``log_date``."""
    return failures.filter("sensor_id IS NOT NULL AND log_date IS NOT NULL")


def count_failures(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Count rows per key as ``failures``."""
    return df.groupBy(*keys).agg(count("*").alias("failures"))


def sum_failures(counts: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum ``failures`` per key."""
    return counts.groupBy(*keys).agg(F.sum("failures").alias("failures"))


def count_daily_sensor_failures(failures: DataFrame) -> DataFrame:
    """Count ``failures`` per ``sensor_id`` and ``log_day``."""
    return count_failures(
        filter_attributable_failures(failures),
        "sensor_id",
        to_calendar_date("log_date").alias("log_day"),
    )


def count_daily_machine_failures(
    failures: DataFrame, sensor_map: DataFrame
) -> DataFrame:
    """Count ``failures`` per ``equipment_id`` and ``log_day``."""
    return sum_failures(
        join_machines(count_daily_sensor_failures(failures), sensor_map),
        "equipment_id",
        "log_day",
    )


def count_daily_group_failures(
    failures: DataFrame, sensor_map: DataFrame, equipment: DataFrame
) -> DataFrame:
    """Count ``failures`` per ``group_name`` and ``log_day``."""
    joined = join_groups(count_daily_sensor_failures(failures), sensor_map, equipment)
    return sum_failures(joined, "group_name", "log_day")
