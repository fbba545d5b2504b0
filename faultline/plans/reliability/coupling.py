"""Clustering and cascading failure analysis for machines that share sensors."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, try_divide

from faultline.functions.times import time_bucket
from faultline.operators.components import connected_components
from faultline.operators.joins import HotKeys, skew_safe_join
from faultline.operators.pagerank import page_rank
from faultline.plans.fleet import (
    get_sensor_assignments,
    filter_attributable_failures,
    get_mapped_machines,
)
from faultline.sources.dataset import Dataset
from faultline.workspace import materialize

_CASCADE_WINDOW = timedelta(minutes=10)


def _flag_shared_sensors(sensor_map: DataFrame) -> DataFrame:
    """Add the sensor's lowest equipment ID (``first_machine``) and ``is_shared`` to each assignment."""
    assignments = get_sensor_assignments(sensor_map)
    sensor_stats = assignments.groupBy("sensor_id").agg(
        F.min("equipment_id").alias("first_machine"),
        (count("*") > 1).alias("is_shared"),
    )
    return materialize(skew_safe_join(assignments, sensor_stats, "sensor_id"))


def cluster_machines(sensor_map: DataFrame) -> DataFrame:
    """Assign each mapped machine to its connected component in the shared-sensor graph."""
    assignments = _flag_shared_sensors(sensor_map)
    # Link each sensor's machines to its first machine to avoid generating all pairwise edges.
    components = connected_components(
        assignments.selectExpr("equipment_id AS node", "first_machine AS neighbour")
    )
    # Attribute each sensor to its first machine to avoid double counting.
    first_assignments = assignments.filter("equipment_id = first_machine").select(
        "equipment_id", "sensor_id"
    )
    members = materialize(
        sensor_map.select("equipment_id")
        .dropna()
        .unionByName(first_assignments, allowMissingColumns=True)
        .groupBy("equipment_id")
        .agg(count("sensor_id").alias("sensors"))
        .join(
            components.withColumnRenamed("node", "equipment_id"), "equipment_id", "left"
        )
        .selectExpr(
            "equipment_id", "coalesce(root, equipment_id) AS cluster_id", "sensors"
        )
    )
    cluster_sizes = members.groupBy("cluster_id").agg(
        count("*").alias("machines"), F.sum("sensors").alias("sensors")
    )
    return skew_safe_join(members.drop("sensors"), cluster_sizes, "cluster_id").select(
        "equipment_id", "cluster_id", "machines", "sensors"
    )


class _Coupling:
    """Shared-sensor assignments and failure timestamps for coupled machines.

    Timestamps come only from dedicated sensors, since a shared sensor's failure applies to all of
    its machines at once. Hot sensor and machine keys are detected once and reused. Join keys that
    include a time bucket (``cell``) need no skew handling.
    """

    def __init__(
        self, failures: DataFrame, sensor_map: DataFrame, within: timedelta
    ) -> None:
        assignments = sensor_map.select("sensor_id", "equipment_id").dropna()
        sensor_stats = materialize(
            assignments.groupBy("sensor_id").agg(
                count("*").alias("rows"),
                F.min("equipment_id").alias("equipment_id"),
                expr("min(equipment_id) != max(equipment_id) AS is_shared"),
            )
        )
        self._within = within
        self._hubs = HotKeys(sensor_stats, ["sensor_id"], "rows")
        self._hot_machines = HotKeys(assignments, ["equipment_id"])
        shared_sensors = sensor_stats.filter("is_shared").select("sensor_id")
        self._shared = materialize(
            self._by_sensor(assignments, shared_sensors).distinct()
        )

        dedicated_sensors = sensor_stats.filter("NOT is_shared").select(
            "sensor_id", "equipment_id"
        )
        coupled_machine_sensors = self._by_machine(
            dedicated_sensors, get_mapped_machines(self._shared)
        )
        events = filter_attributable_failures(failures).select("sensor_id", "log_date")
        self._times = materialize(
            skew_safe_join(events, materialize(coupled_machine_sensors), "sensor_id")
            .select(
                "equipment_id",
                "log_date",
                time_bucket("log_date", within).alias("cell"),
            )
            .distinct()
        )
        timestamp_counts = self._times.groupBy("equipment_id").agg(
            count("*").alias("n_times")
        )
        self._members = materialize(
            self._by_machine(self._shared, timestamp_counts, "left").fillna(0)
        )

    def _by_sensor(self, left: DataFrame, right: DataFrame) -> DataFrame:
        return skew_safe_join(left, right, "sensor_id", hot=self._hubs)

    def _by_machine(
        self, left: DataFrame, right: DataFrame, how: str = "inner"
    ) -> DataFrame:
        return skew_safe_join(left, right, "equipment_id", how, hot=self._hot_machines)

    def couples(self) -> DataFrame:
        """Return all (``leader_id``, ``follower_id``) pairs that share a sensor, with ``leader_times``."""
        leaders = _rename_equipment_id(self._members, "leader_id").withColumnRenamed(
            "n_times", "leader_times"
        )
        return _distinct_machine_pairs(
            self._by_sensor(leaders, _rename_equipment_id(self._shared, "follower_id"))
        )

    def followed(self) -> DataFrame:
        """Count, per machine pair, the leader timestamps with a follower failure in the cascade window.

        Pairs with no matches are omitted. To avoid a pairwise join of timestamps, they are grouped
        into time buckets as wide as the window. A leader timestamp matches if and only if the
        follower's last timestamp in the same bucket is later, or its first timestamp in the next
        bucket falls within the window.
        """
        follower_bounds = (
            self._times.selectExpr(
                "equipment_id",
                "stack(2, cell, log_date, NULL, cell - 1, NULL, log_date) AS (cell, here, next)",
            )
            .groupBy("equipment_id", "cell")
            .agg(F.max("here").alias("last_here"), F.min("next").alias("first_next"))
        )
        leader_time = col("log_date")
        return (
            self._encounters(follower_bounds.select("equipment_id", "cell"))
            .join(
                _rename_equipment_id(follower_bounds, "follower_id"),
                ["follower_id", "cell"],
            )
            .join(_rename_equipment_id(self._times, "leader_id"), ["leader_id", "cell"])
            .filter(
                (col("last_here") > leader_time)
                | (col("first_next") <= leader_time + self._within)
            )
            .groupBy("leader_id", "follower_id")
            .agg(count("*").alias("followed"))
        )

    def _encounters(self, active_buckets: DataFrame) -> DataFrame:
        """Return coupled machine pairs with each time bucket (``cell``) in which both may be active.

        Replicating a machine's buckets for every neighbour would multiply the work by the largest
        sensor fan-out. Instead, active machines are self-joined on shared sensor and bucket. Each
        sensor's busiest machine skips the bucket lookup and is assumed active whenever another is.
        """
        busiest_machines = self._members.groupBy("sensor_id").agg(
            expr("max_by(equipment_id, (n_times, equipment_id)) AS busiest")
        )
        other_machines = self._by_sensor(self._shared, busiest_machines).filter(
            "equipment_id != busiest"
        )
        exploded_ids = explode(array("equipment_id", "busiest")).alias("equipment_id")
        candidates = self._by_machine(other_machines, active_buckets).select(
            "sensor_id", "cell", exploded_ids
        )
        candidates = materialize(candidates.distinct())
        leaders, followers = (
            _rename_equipment_id(candidates, name)
            for name in ("leader_id", "follower_id")
        )
        return _distinct_machine_pairs(leaders.join(followers, ["sensor_id", "cell"]))


def _rename_equipment_id(df: DataFrame, new_name: str) -> DataFrame:
    return df.withColumnRenamed("equipment_id", new_name)


def _distinct_machine_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.filter("leader_id != follower_id").drop("sensor_id").distinct()


def measure_cascades(
    failures: DataFrame, sensor_map: DataFrame, within: timedelta = _CASCADE_WINDOW
) -> DataFrame:
    """Measure, per coupled pair, how often the follower fails at most ``within`` after the leader."""
    coupling = _Coupling(failures, sensor_map, within)
    return (
        coupling.couples()
        .join(coupling.followed(), ["leader_id", "follower_id"], "left")
        .fillna(0)
        .withColumn("follow_rate", try_divide("followed", "leader_times"))
    )


def rank_cascade_sources(cascades: DataFrame) -> DataFrame:
    """Compute each machine's PageRank ``score`` over weighted follower-to-leader edges."""
    edges = cascades.filter("followed > 0").selectExpr(
        "follower_id AS source", "leader_id AS target", "followed AS weight"
    )
    return page_rank(edges).withColumnRenamed("node", "equipment_id")


def linked_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report clusters of machines whose failure counts overlap because they share sensors."""
    return cluster_machines(Dataset(spark, data_dir).sensor_map)


def failure_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often a failure is followed by one on a coupled machine within ten minutes."""
    dataset = Dataset(spark, data_dir)
    return measure_cascades(dataset.failures, dataset.sensor_map)


def failure_source_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score coupled machines as likely sources of cascading failures."""
    dataset = Dataset(spark, data_dir)
    return rank_cascade_sources(
        _Coupling(dataset.failures, dataset.sensor_map, _CASCADE_WINDOW).followed()
    )
