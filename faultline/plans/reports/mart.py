"""A star schema for dashboards that counts every failure exactly once.

::

    failure_facts     fact: one row per failure, with its sensor_key; partitioned by year_month
    sensors           dimension: sensor_key, sensor_id
    sensor_machines   bridge: sensor_key, machine_key, share; each sensor's shares sum to one
    machines          dimension: machine_key, equipment_id, code, group_name

Key 0 is the unknown member of both dimensions. Surrogate keys are not stable across builds.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit, monotonically_increasing_id

from faultline.functions.months import year_month
from faultline.operators.joins import skew_safe_join
from faultline.plans.fleet import get_sensor_assignments, count_failures, machines
from faultline.sinks.layout import in_few_files
from faultline.sources.dataset import Dataset, FleetTables
from faultline.workspace import materialize, new_folder, run_concurrently

UNKNOWN_KEY = 0


class Mart(NamedTuple):
    """The fact, dimension and bridge tables of a published mart."""

    failure_facts: DataFrame
    sensors: DataFrame
    sensor_machines: DataFrame
    machines: DataFrame


def publish_mart(tables: FleetTables, output_dir: str) -> Mart:
    """Write the four tables as plain Parquet to a new ``output_dir`` and validate foreign keys."""
    spark = tables.failures.sparkSession

    def write(name: str, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        df.write.parquet(f"{output_dir}/{name}", partitionBy=partition_by)
        return spark.read.schema(df.schema).parquet(f"{output_dir}/{name}")

    sensor_ids = tables.failures.select("sensor_id").union(
        tables.sensor_map.select("sensor_id")
    )
    sensor_dim, machine_dim = run_concurrently(
        spark,
        lambda: write(
            "sensors", _build_dimension(sensor_ids.dropna().distinct(), "sensor_key")
        ),
        lambda: write(
            "machines", _build_dimension(machines(tables.equipment), "machine_key")
        ),
    )

    def write_facts() -> DataFrame:
        joined = skew_safe_join(tables.failures, sensor_dim, "sensor_id", "left").drop(
            "sensor_id"
        )
        facts = joined.fillna(UNKNOWN_KEY, "sensor_key").select(
            "*", year_month("log_date")
        )
        return write("failure_facts", in_few_files(facts, "year_month"), "year_month")

    def write_bridge() -> DataFrame:
        return write(
            "sensor_machines", _build_bridge(tables.sensor_map, sensor_dim, machine_dim)
        )

    facts, bridge = run_concurrently(spark, write_facts, write_bridge)
    mart = Mart(facts, sensor_dim, bridge, machine_dim)
    check_foreign_keys(mart)
    return mart


def _build_dimension(members: DataFrame, key: str) -> DataFrame:
    known = members.drop("records").withColumn(
        key, monotonically_increasing_id() + UNKNOWN_KEY + 1
    )
    unknown = members.sparkSession.range(
        UNKNOWN_KEY, UNKNOWN_KEY + 1, numPartitions=1
    ).toDF(key)
    return unknown.unionByName(known, allowMissingColumns=True)


def _build_bridge(
    sensor_map: DataFrame, sensor_dim: DataFrame, machine_dim: DataFrame
) -> DataFrame:
    machine_keys = machine_dim.select("equipment_id", "machine_key")
    assignments = materialize(
        skew_safe_join(get_sensor_assignments(sensor_map), machine_keys, "equipment_id")
    )
    shares = assignments.groupBy("sensor_id").agg((1 / count("*")).alias("share"))
    all_sensors = sensor_dim.join(shares, "sensor_id", "left")
    return (
        skew_safe_join(all_sensors, assignments, "sensor_id", "left", hot="right")
        .select("sensor_key", "machine_key", "share")
        .fillna({"machine_key": UNKNOWN_KEY, "share": 1.0})
    )


def check_foreign_keys(mart: Mart) -> None:
    """Raise ``ValueError`` if a fact or bridge row references a missing dimension row."""
    foreign_keys = [
        (mart.failure_facts, mart.sensors, "sensor_key"),
        (mart.sensor_machines, mart.sensors, "sensor_key"),
        (mart.sensor_machines, mart.machines, "machine_key"),
    ]
    orphaned_keys = [
        df.select(key)
        .distinct()
        .join(dimension.select(key, lit(True).alias("found")), key, "left")
        .filter("found IS NULL")
        .select(lit(key), key)
        for df, dimension, key in foreign_keys
    ]
    if violation := reduce(DataFrame.union, orphaned_keys).first():
        raise ValueError(
            f"The mart has no dimension row for {violation[0]} {violation[1]}"
        )


def allocate_failures(mart: Mart) -> DataFrame:
    """Return unweighted and share-weighted failure counts per month and machine."""
    per_sensor = count_failures(mart.failure_facts, "year_month", "sensor_key")
    agg_exprs = (
        "sum(failures) AS failures",
        "sum(failures * share) AS allocated_failures",
    )
    return (
        skew_safe_join(per_sensor, mart.sensor_machines, "sensor_key", hot="right")
        .groupBy("year_month", "machine_key")
        .agg(*map(expr, agg_exprs))
        .join(mart.machines, "machine_key")
        .select(
            "year_month", *mart.machines.columns[1:], "failures", "allocated_failures"
        )
    )


def build_failure_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored tables as a star schema and allocate monthly failures to machines."""
    return allocate_failures(
        publish_mart(Dataset(spark, data_dir).fleet, new_folder(spark, "mart"))
    )
