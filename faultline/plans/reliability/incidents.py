"""Failure burst analyses: incident sessionization, daily streaks and peak rates per sensor."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    lag,
    lit,
    max_by,
    row_number,
    struct,
    unix_date,
    when,
)

from faultline.functions.months import year_month
from faultline.functions.readings import null_if_not_finite
from faultline.functions.times import HOUR, epoch_micros, interval_to_units, time_bucket
from faultline.operators.joins import skew_safe_join
from faultline.operators.parts import PartitionPlan
from faultline.operators.sessions import sessionize_spans
from faultline.operators.timelines import with_rolling_sum
from faultline.plans.fleet import (
    filter_attributable_failures,
    count_failures,
    count_daily_machine_failures,
    join_machines,
)
from faultline.sources.dataset import Dataset
from faultline.workspace import materialize

INCIDENT_GAP = timedelta(minutes=30)


def _time_range_aggs() -> list[Column]:
    return [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    ]


def _sensor_spans(
    failures: DataFrame, sensor_map: DataFrame, gap: timedelta
) -> tuple[DataFrame, PartitionPlan]:
    """Return failures aggregated by machine, sensor and time bucket, along with their partition plan."""
    events = filter_attributable_failures(failures).select(
        "sensor_id",
        time_bucket("log_date", gap).alias("cell"),
        *[col("log_date").alias(name) for name in ("started_at", "ended_at")],
        lit(1).alias("failures"),
        null_if_not_finite("temperature").alias("max_temperature"),
    )
    partition_plan = PartitionPlan(events, "sensor_id", "cell")
    max_temperature = F.max("max_temperature").alias("max_temperature")
    aggs = *_time_range_aggs(), F.sum("failures").alias("failures"), max_temperature
    return (
        join_machines(
            partition_plan.fold(events, ["sensor_id", "cell"], *aggs), sensor_map
        ),
        partition_plan,
    )


def _linked_cells(
    sensor_spans: DataFrame, partition_plan: PartitionPlan, gap: timedelta
) -> DataFrame:
    keys = "equipment_id", "cell"
    bucket_spans = (
        partition_plan.deal(sensor_spans, *keys).groupBy(*keys).agg(*_time_range_aggs())
    )
    return sessionize_spans(
        partition_plan.deal(bucket_spans, "equipment_id"), "equipment_id", gap
    )


def find_incidents(
    failures: DataFrame, sensor_map: DataFrame, gap: timedelta = INCIDENT_GAP
) -> DataFrame:
    """Sessionize each machine's failures into incidents, splitting on inactivity longer than ``gap``."""
    spans, partition_plan = _sensor_spans(failures, sensor_map, gap)
    spans = materialize(spans)
    session_starts = _linked_cells(spans, partition_plan, gap).select(
        "equipment_id", "cell", "session_start"
    )
    incident_aggs = F.max("ended_at").alias("ended_at"), F.sum("failures").alias(
        "failures"
    )
    max_temperature = F.max("max_temperature").alias("max_temperature")
    return (
        skew_safe_join(spans, session_starts, ["equipment_id", "cell"])
        .groupBy("equipment_id", "session_start", "sensor_id")
        .agg(
            expr("min(started_at) = session_start AS is_first"),
            *incident_aggs,
            max_temperature,
        )
        .groupBy("equipment_id", col("session_start").alias("started_at"))
        .agg(
            *incident_aggs,
            count("*").alias("sensors"),
            F.min(when(col("is_first"), col("sensor_id"))).alias("first_sensor_id"),
            max_temperature,
        )
    )


def compute_incident_gaps(
    failures: DataFrame, sensor_map: DataFrame, gap: timedelta = INCIDENT_GAP
) -> DataFrame:
    """Return each gap (``pause``) between a machine's incidents, with the earlier incident's start time."""
    time_window = Window.partitionBy("equipment_id").orderBy("started_at")
    return (
        _linked_cells(*_sensor_spans(failures, sensor_map, gap), gap)
        .select(
            "equipment_id",
            "pause",
            lag("session_start").over(time_window).alias("started_at"),
        )
        .filter("pause IS NOT NULL")
    )


def summarise_incidents(incidents: DataFrame) -> DataFrame:
    """Aggregate incident counts, multi-sensor counts and durations by machine and start month."""
    duration_minutes = interval_to_units(
        col("ended_at") - col("started_at"), timedelta(minutes=1)
    )
    return incidents.groupBy("equipment_id", year_month("started_at")).agg(
        count("*").alias("incidents"),
        count_if(col("sensors") > 1).alias("multi_sensor_incidents"),
        F.sum("failures").alias("failures"),
        avg(duration_minutes).alias("mean_minutes"),
        F.max(duration_minutes).alias("max_minutes"),
    )


def find_streaks(
    failures: DataFrame, sensor_map: DataFrame, min_days: int = 3
) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive days on which a machine failed."""
    day_window = Window.partitionBy("equipment_id").orderBy("log_day")
    return (
        count_daily_machine_failures(failures, sensor_map)
        .withColumn("streak", unix_date("log_day") - row_number().over(day_window))
        .groupBy("equipment_id", "streak")
        .agg(
            F.min("log_day").alias("first_day"),
            F.max("log_day").alias("last_day"),
            count("*").cast("int").alias("n_days"),
            F.sum("failures").alias("failures"),
        )
        .filter(col("n_days") >= min_days)
        .drop("streak")
    )


def find_peaks(failures: DataFrame, window_duration: timedelta = HOUR) -> DataFrame:
    """Find each sensor's peak rolling failure count and the time it was first reached."""
    timestamp_counts = count_failures(
        filter_attributable_failures(failures), "sensor_id", "log_date"
    )
    rolling_counts = with_rolling_sum(
        timestamp_counts, "sensor_id", "log_date", "failures", window_duration, "recent"
    )
    return rolling_counts.groupBy("sensor_id").agg(
        F.max("recent").alias("peak_failures"),
        max_by("log_date", struct("recent", -epoch_micros("log_date"))).alias(
            "peak_end"
        ),
        F.sum("failures").alias("failures"),
    )


def failure_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group bursts of failures on each machine into incidents."""
    dataset = Dataset(spark, data_dir)
    return find_incidents(dataset.failures, dataset.sensor_map)


def incident_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly incident counts and durations per machine, which are robust to noisy sensors."""
    return summarise_incidents(failure_incidents(spark, data_dir))


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report streaks of three or more consecutive days on which a machine failed."""
    dataset = Dataset(spark, data_dir)
    return find_streaks(dataset.failures, dataset.sensor_map)


def sensor_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sensor's peak 60-minute window to identify sensors that flood the log."""
    return find_peaks(Dataset(spark, data_dir).failures)
