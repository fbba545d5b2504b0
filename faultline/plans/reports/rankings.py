"""Failure rankings, rates and rollups by machine, sensor and group."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, grouping, lit, when

from faultline.functions.months import DEFAULT_MONTH, Month, year_month
from faultline.operators.joins import skew_safe_join
from faultline.operators.ranking import with_running_totals, top_n_per_key
from faultline.plans.fleet import (
    get_sensor_assignments,
    filter_attributable_failures,
    count_failures,
    machines,
    join_machines,
)
from faultline.plans.reports.monthly import mapped_counts, on_listed_machines
from faultline.sources.dataset import Dataset, FleetTables
from faultline.workspace import materialize


def rank_machines_per_group(tables: FleetTables, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` machines per month and group, by the monthly reports' failure counts."""
    counts = on_listed_machines(mapped_counts(tables), tables.equipment)
    order_by = [desc("failures"), "equipment_id"]
    return top_n_per_key(counts, ["year_month", "group_name"], order_by, top_n).select(
        "year_month", "group_name", "position", "equipment_id", "code", "failures"
    )


def rank_sensors_per_machine(
    failures: DataFrame, sensor_map: DataFrame, month: Month, top_n: int = 3
) -> DataFrame:
    """Return each machine's ``top_n`` sensors in a month, with their ``share`` of its failures."""
    per_sensor = count_failures(failures.filter(month.holds("log_date")), "sensor_id")
    counts = join_machines(per_sensor, sensor_map)
    totals = counts.groupBy("equipment_id").agg(F.sum("failures").alias("total"))
    top_sensors = top_n_per_key(
        counts, ["equipment_id"], [desc("failures"), "sensor_id"], top_n
    )
    return top_sensors.join(totals, "equipment_id").selectExpr(
        "equipment_id", "position", "sensor_id", "failures", "failures / total AS share"
    )


def compute_pareto(failures: DataFrame, cutoff_percent: int = 80) -> DataFrame:
    """Rank all sensors by failures and flag those needed to reach ``cutoff_percent`` of the total."""
    per_sensor = count_failures(failures.filter("sensor_id IS NOT NULL"), "sensor_id")
    ranked = with_running_totals(
        per_sensor.withColumn("sensors", lit(1)),
        keys=[],
        order=[desc("failures"), "sensor_id"],
        weights=["failures", "sensors"],
    )
    cumulative = col("failures_so_far")
    total = col("failures_total")
    return ranked.select(
        "sensor_id",
        "failures",
        col("sensors_so_far").alias("position"),
        (cumulative / total).alias("cumulative_share"),
        ((cumulative - col("failures")) * 100 < total * cutoff_percent).alias(
            "is_vital"
        ),
    )


def compute_group_rates(tables: FleetTables, month: Month) -> DataFrame:
    """Compute each group's failures per machine and per sensor for a month.

    Machines and sensors without failures are included. A failure counts once per group, even if
    its sensor is mapped to several of the group's machines.
    """
    groups = machines(tables.equipment).select("equipment_id", "group_name")
    per_sensor = count_failures(
        tables.failures.filter(month.holds("log_date")), "sensor_id"
    )
    sensors = skew_safe_join(
        get_sensor_assignments(tables.sensor_map), per_sensor, "sensor_id", "left"
    )
    assignments = skew_safe_join(sensors, groups, "equipment_id")

    # Deduplicate each entity type separately, then union so one aggregation computes all measures.
    failing_machines = (
        assignments.filter("failures > 0")
        .select("group_name", "equipment_id")
        .distinct()
    )
    group_sensors = assignments.select("group_name", "sensor_id", "failures").distinct()
    measures = ("machines", "failing_machines", "sensors", "failures")
    return (
        groups.selectExpr("group_name", "1", "0", "0", "0")
        .union(failing_machines.selectExpr("group_name", "0", "1", "0", "0"))
        .union(group_sensors.selectExpr("group_name", "0", "0", "1", "failures"))
        .toDF("group_name", *measures)
        .groupBy("group_name")
        .agg(*[F.sum(name).alias(name) for name in measures])
        .selectExpr(
            "*",
            "failures / machines AS failures_per_machine",
            "try_divide(failures, sensors) AS failures_per_sensor",
        )
    )


def roll_up_failures(tables: FleetTables) -> DataFrame:
    """Count failures and failing sensors per machine, group and fleet, by month and overall."""
    per_sensor = count_failures(
        filter_attributable_failures(tables.failures),
        year_month("log_date"),
        "sensor_id",
    )
    equipment_counts = tables.equipment.groupBy("equipment_id", "group_name").count()
    join_fanout = materialize(
        skew_safe_join(tables.sensor_map, equipment_counts, "equipment_id", hot="both")
        .groupBy("sensor_id", "group_name", "equipment_id")
        .agg(F.sum("count").alias("routes"))
    )
    grains = (["group_name", "equipment_id"], ["group_name"], [])
    grouping_sets = [
        period + grain for period in (["year_month"], []) for grain in grains
    ]
    grain = (
        when(grouping("equipment_id") == 0, "machine")
        .when(grouping("group_name") == 0, "group")
        .otherwise("fleet")
    )
    return (
        skew_safe_join(join_fanout, per_sensor, "sensor_id")
        .groupingSets(grouping_sets, "year_month", "group_name", "equipment_id")
        .agg(
            grain.alias("grain"),
            F.sum(col("failures") * col("routes")).alias("failures"),
            count_distinct("sensor_id").alias("failing_sensors"),
        )
        .select(
            "grain",
            "year_month",
            "group_name",
            "equipment_id",
            "failures",
            "failing_sensors",
        )
    )


def top_equipment_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the three machines with the most failures in each group and month."""
    return rank_machines_per_group(Dataset(spark, data_dir).fleet)


def top_sensors_per_equipment(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Report the three sensors with the most failures for each machine in a month."""
    dataset = Dataset(spark, data_dir)
    return rank_sensors_per_machine(dataset.failures, dataset.sensor_map, month)


def failure_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sensors by failures, flagging the top sensors that account for 80% of the total."""
    return compute_pareto(Dataset(spark, data_dir).failures)


def group_failure_rates(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Report failures per machine and per sensor, for comparing groups of different sizes."""
    return compute_group_rates(Dataset(spark, data_dir).fleet, month)


def failure_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failures and failing sensors per machine, group and fleet, by month and overall."""
    return roll_up_failures(Dataset(spark, data_dir).fleet)
