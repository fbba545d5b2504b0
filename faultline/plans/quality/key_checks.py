"""Integrity checks on the join keys that link failures to machines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    lit,
    struct,
    zeroifnull,
)

from faultline.functions.months import DEFAULT_MONTH, Month, year_month
from faultline.functions.times import timestamp_ntz_literal
from faultline.operators.joins import skew_safe_join
from faultline.operators.ranking import top_n_per_key
from faultline.plans.fleet import get_sensor_assignments, count_failures, machines
from faultline.sources.dataset import Dataset, FleetTables
from faultline.workspace import materialize


def _evaluate_key_checks(
    key_stats: DataFrame, key: str, **checks: tuple[str, str]
) -> DataFrame:
    """Return one row per key and finding. Each check is a (SQL condition, count column) pair."""
    check_results = [
        struct(
            lit(finding).alias("finding"),
            expr(condition).alias("applies"),
            col(count_column).alias("n_rows"),
        )
        for finding, (condition, count_column) in checks.items()
    ]
    return (
        key_stats.select(col(key).alias("key_value"), inline(array(*check_results)))
        .filter("applies AND key_value IS NOT NULL")
        .select("finding", "key_value", "n_rows")
    )


def audit_keys(sensor_map: DataFrame, equipment: DataFrame) -> DataFrame:
    """Report duplicate, orphaned and shared keys with their row counts."""
    sensor_stats = sensor_map.groupBy("sensor_id").agg(
        count("*").alias("mapped"), count("equipment_id").alias("machines")
    )
    code_stats = equipment.groupBy("code").agg(
        count("*").alias("listed"), count_distinct("equipment_id").alias("machines")
    )
    equipment_refs = sensor_map.selectExpr(
        "equipment_id", "sensor_id", "true AS in_map"
    ).union(equipment.selectExpr("equipment_id", "NULL", "false"))
    equipment_stats = equipment_refs.groupBy("equipment_id").agg(
        count_if("in_map").alias("mapped"),
        count_if(~col("in_map")).alias("listed"),
        count("sensor_id").alias("sensors"),
    )
    sensor_findings = _evaluate_key_checks(
        sensor_stats,
        "sensor_id",
        sensor_repeated=("mapped > 1", "mapped"),
        sensor_without_equipment=("machines = 0", "mapped"),
    )
    equipment_findings = _evaluate_key_checks(
        equipment_stats,
        "equipment_id",
        equipment_unknown=("listed = 0", "mapped"),
        equipment_repeated=("listed > 1", "listed"),
        equipment_without_sensor=("listed > 0 AND sensors = 0", "listed"),
    )
    code_findings = _evaluate_key_checks(
        code_stats, "code", code_shared=("machines > 1", "listed")
    )
    return sensor_findings.union(equipment_findings).union(code_findings)


def _sensor_match_counts(tables: FleetTables) -> DataFrame:
    """Count each sensor's map rows, unmatched map rows (``dead_ends``) and equipment matches."""
    equipment_counts = machines(tables.equipment).select("equipment_id", "records")
    joined = skew_safe_join(tables.sensor_map, equipment_counts, "equipment_id", "left")
    return joined.groupBy("sensor_id").agg(
        count("*").alias("map_rows"),
        count_if(col("records").isNull()).alias("dead_ends"),
        zeroifnull(F.sum("records")).alias("matches"),
    )


def find_unmapped_sensors(tables: FleetTables) -> DataFrame:
    """Find failing sensors with no machine, suggesting a mapped ID that differs only in padding."""
    normalized_id = expr("nullif(trim(LEADING '0' FROM trim(sensor_id)), '')")
    mapped_sensors = (
        tables.sensor_map.select("sensor_id")
        .distinct()
        .withColumn("stem", normalized_id)
        .dropna()
    )
    # Two variants per normalized ID are enough to find the smallest one other than the sensor's own.
    id_variants = (
        top_n_per_key(mapped_sensors, ["stem"], ["sensor_id"], 2)
        .groupBy("stem")
        .agg(collect_list("sensor_id").alias("spellings"))
    )
    return (
        tables.failures.filter("sensor_id IS NOT NULL")
        .groupBy("sensor_id")
        .agg(count("*").alias("failures"), F.max("log_date").alias("last_log_date"))
        .join(_sensor_match_counts(tables), "sensor_id", "left")
        .filter("matches IS NULL OR matches = 0")
        .withColumn("stem", normalized_id)
        .join(id_variants, "stem", "left")
        .selectExpr(
            "sensor_id",
            "if(map_rows IS NULL, 'not_in_map', 'unknown_equipment') AS reason",
            "failures",
            "last_log_date",
            "array_min(array_remove(spellings, sensor_id)) AS similar_sensor_id",
        )
    )


def reconcile_monthly_counts(tables: FleetTables) -> DataFrame:
    """Reconcile monthly stored row counts with reported totals by join fan-out and match status."""
    # Rows that one failure contributes to each metric, given its sensor's join matches.
    rows_per_failure = {
        "stored_rows": "1",
        "added_by_map": "map_rows - 1",
        "added_by_equipment": "dead_ends + matches - map_rows",
        "total_of_failures": "coalesce(dead_ends + matches, 1)",
        "unmapped": "int(map_rows IS NULL)",
        "unknown_equipment": "dead_ends",
        "attributed": "matches",
    }
    metrics = [
        expr(f"sum(failures * zeroifnull({multiplier}))").alias(name)
        for name, multiplier in rows_per_failure.items()
    ]
    sensor_counts = count_failures(tables.failures, year_month("log_date"), "sensor_id")
    joined = sensor_counts.join(_sensor_match_counts(tables), "sensor_id", "left")
    return joined.groupBy("year_month").agg(*metrics)


def find_silent_sensors(
    failures: DataFrame, sensor_map: DataFrame, month: Month
) -> DataFrame:
    """Find mapped sensors with no failures in ``month``, with their machine's active sensor count."""
    before_month = col("log_date") < timestamp_ntz_literal(month.first_day)
    last_seen = (
        failures.filter(before_month | month.holds("log_date"))
        .groupBy("sensor_id")
        .agg(F.max("log_date").alias("last_log_date"))
    )
    assignments = get_sensor_assignments(sensor_map)
    sensors = materialize(skew_safe_join(assignments, last_seen, "sensor_id", "left"))
    is_active = coalesce(month.holds("last_log_date"), lit(False))
    active_counts = sensors.groupBy("equipment_id").agg(
        count_if(is_active).alias("active_neighbours")
    )
    return skew_safe_join(
        sensors.filter(~is_active), active_counts, "equipment_id"
    ).select("equipment_id", "sensor_id", "last_log_date", "active_neighbours")


def key_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensor map and equipment keys that cause reports to double-count or drop failures."""
    dataset = Dataset(spark, data_dir)
    return audit_keys(dataset.sensor_map, dataset.equipment)


def unmapped_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failing sensors with no matching machine, with the reason and a likely intended ID."""
    return find_unmapped_sensors(Dataset(spark, data_dir).fleet)


def reconcile_failure_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each month's stored row count, reported total and per-machine counts."""
    return reconcile_monthly_counts(Dataset(spark, data_dir).fleet)


def silent_sensors(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Report mapped sensors that were inactive in ``month`` and whether their machine had failures."""
    dataset = Dataset(spark, data_dir)
    return find_silent_sensors(dataset.failures, dataset.sensor_map, month)
