"""Streaming aggregations that incrementally update failure counts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence, struct
from pyspark.sql.streaming import DataStreamWriter

from faultline.functions.readings import (
    READING_COLUMNS,
    nan_to_null,
    null_if_not_finite,
)
from faultline.functions.times import time_bucket_start, time_bucket
from faultline.operators.joins import skew_safe_join
from faultline.operators.sessions import aggregate_bucket_spans, sessionize_spans
from faultline.plans.fleet import (
    filter_attributable_failures,
    get_sensor_groups,
    sum_failures,
)
from faultline.plans.reports.monthly import equipment_counts, mapped_counts
from faultline.sinks.versioned import VersionedTable
from faultline.sources.dataset import Dataset, FleetTables
from faultline.streaming.arrivals import FAILURE_LATENESS, LatenessPolicy, Replay
from faultline.streaming.sinks import MergeOnReadTable, WatermarkedTable, write_batches
from faultline.workspace import materialize, new_folder


def count_monthly(tables: FleetTables, counts: VersionedTable) -> DataStreamWriter:
    """Add streaming ``tables.failures`` to each machine's monthly count, with no lateness limit."""

    def sum_counts(df: DataFrame) -> DataFrame:
        return sum_failures(df, "year_month", "equipment_id")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        deltas = equipment_counts(
            mapped_counts(tables._replace(failures=batch_df)), tables.equipment
        )
        counts.merge(materialize(deltas), sum_counts, progress=batch_id)

    return write_batches(
        tables.failures.select("log_date", "sensor_id"), counts, write_batch
    )


def aggregate_sliding_windows(
    tables: FleetTables,
    windows: WatermarkedTable,
    slide: timedelta = timedelta(minutes=15),
    slides_per_window: int = 4,
    lateness: LatenessPolicy = FAILURE_LATENESS,
) -> DataStreamWriter:
    """Upsert each group's failure count and max temperature for windows starting every ``slide``."""
    sensor_groups = get_sensor_groups(tables.sensor_map, tables.equipment)

    def aggregate_by(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.sum("failures").alias("failures"),
            F.max("max_temperature").alias("max_temperature"),
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        joined = skew_safe_join(
            sensor_groups, aggregate_by(batch_df, "sensor_id", "cell"), "sensor_id"
        )
        start_buckets = sequence(col("cell") - (slides_per_window - 1), "cell")
        updates = (
            aggregate_by(joined, "group_name", "cell")
            .withColumn("cell", explode(start_buckets))
            .withColumn("window_start", time_bucket_start("cell", slide))
            .drop("cell")
        )
        windows.upsert(
            updates,
            lambda df: aggregate_by(df, "group_name", "window_start"),
            "window_start",
            lateness.delay + slides_per_window * slide,
            batch_id,
        )

    on_time = tables.failures.filter(lateness.is_met).select(
        "sensor_id",
        time_bucket("log_date", slide).alias("cell"),
        lit(1).alias("failures"),
        null_if_not_finite("temperature").alias("max_temperature"),
    )
    return write_batches(on_time, windows, write_batch)


def write_late_failures(
    failures: DataFrame,
    table: VersionedTable,
    lateness: LatenessPolicy = FAILURE_LATENESS,
) -> DataStreamWriter:
    """Append failures that violate the lateness policy to ``table``."""
    return write_batches(failures.filter(~lateness.is_met), table, table.append)


def track_bursts(
    failures: DataFrame,
    bursts: WatermarkedTable,
    gap: timedelta = timedelta(minutes=10),
    lateness: LatenessPolicy = FAILURE_LATENESS,
) -> DataStreamWriter:
    """Sessionize each sensor's failures into one row per burst, splitting on gaps over ``gap``.

    Unlike a session window, which emits a burst only after the watermark closes it, the table also
    includes open bursts. A late row that bridges two bursts merges them into one.
    """

    def merge_spans(spans: DataFrame) -> DataFrame:
        return (
            sessionize_spans(spans, "sensor_id", gap)
            .groupBy("sensor_id", col("session_start").alias("started_at"))
            .agg(
                F.max("ended_at").alias("ended_at"), F.sum("failures").alias("failures")
            )
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        spans = aggregate_bucket_spans(
            batch_df, "sensor_id", "log_date", gap, count("*").alias("failures")
        )
        bursts.upsert(
            spans.drop("cell"), merge_spans, "ended_at", lateness.delay + gap, batch_id
        )

    on_time = (
        filter_attributable_failures(failures)
        .filter(lateness.is_met)
        .select("sensor_id", "log_date")
    )
    return write_batches(on_time, bursts, write_batch)


def track_sensors(failures: DataFrame, status: MergeOnReadTable) -> DataStreamWriter:
    """Upsert each sensor's failure count, first and last failure times, and latest readings."""
    failure_struct = struct(
        col("log_date").alias("last_log_date"),
        *[nan_to_null(c).alias(c) for c in READING_COLUMNS],
    )
    sensor_updates = (
        filter_attributable_failures(failures)
        .groupBy("sensor_id")
        .agg(
            count("*").alias("failures"),
            F.min("log_date").alias("first_log_date"),
            F.max(failure_struct).alias("latest"),
        )
        .select("sensor_id", "failures", "first_log_date", "latest.*")
    )
    return write_batches(sensor_updates, status, status.upsert)


def stream_monthly_counts(
    spark: SparkSession, data_dir: str, deliveries: int = 3
) -> DataFrame:
    """Update each machine's monthly failure count as failures arrive."""
    tables = Dataset(spark, data_dir).fleet
    counts = VersionedTable(
        spark, new_folder(spark, "monthly_counts"), partition_by="year_month"
    )
    replay = Replay(tables.failures, "loaded_at", deliveries)
    replay.run(count_monthly(tables._replace(failures=replay.stream), counts))
    return counts.read()


def stream_sliding_group_counts(
    spark: SparkSession, data_dir: str, deliveries: int = 3
) -> DataFrame:
    """Count failures per group in one-hour windows that slide every 15 minutes.

    Late rows are written to a separate table.
    """
    tables = Dataset(spark, data_dir).fleet
    output_dir = new_folder(spark, "sliding_counts")
    windows = WatermarkedTable(spark, f"{output_dir}/windows")
    late_rows = VersionedTable(spark, f"{output_dir}/late_rows")
    replay = Replay(tables.failures, "loaded_at", deliveries)
    replay.run(
        aggregate_sliding_windows(tables._replace(failures=replay.stream), windows),
        write_late_failures(replay.stream, late_rows),
    )
    return windows.results()


def stream_sensor_bursts(
    spark: SparkSession, data_dir: str, deliveries: int = 3
) -> DataFrame:
    """Sessionize each sensor's failure stream into bursts, merging bursts bridged by late rows."""
    bursts = WatermarkedTable(spark, new_folder(spark, "sensor_bursts"))
    replay = Replay(Dataset(spark, data_dir).failures, "loaded_at", deliveries)
    replay.run(track_bursts(replay.stream, bursts))
    return bursts.results()


def stream_sensor_state(
    spark: SparkSession, data_dir: str, deliveries: int = 3
) -> DataFrame:
    """Maintain a status table with each sensor's latest failure and running count."""
    status = MergeOnReadTable(spark, new_folder(spark, "sensor_status"), "sensor_id")
    replay = Replay(Dataset(spark, data_dir).failures, "loaded_at", deliveries)
    replay.run(track_sensors(replay.stream, status))
    return status.results()
