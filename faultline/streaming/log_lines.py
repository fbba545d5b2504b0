"""Streaming jobs that process raw log lines."""

from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, collect_set, explode, when
from pyspark.sql.streaming import DataStreamWriter

from faultline.functions.months import year_month
from faultline.functions.readings import READING_COLUMNS
from faultline.functions.times import SECOND
from faultline.schemas import FAILURE
from faultline.sinks.versioned import VersionedTable
from faultline.sources.dataset import Dataset
from faultline.sources.failure_log import clean_lines, clean_lines_with_level
from faultline.streaming.arrivals import LOG_LINE_LATENESS, LatenessPolicy, Replay
from faultline.streaming.sinks import WatermarkedTable, write_batches
from faultline.workspace import new_folder


def prepare_ingest_rows(lines: DataFrame) -> DataFrame:
    """Clean log lines, keep their source metadata columns and add ``year_month``."""
    metadata_cols = lines.drop("line_text").columns
    return clean_lines(lines, metadata_cols).select("*", year_month("log_date"))


def ingest(lines: DataFrame, path: str) -> DataStreamWriter:
    """Append cleaned lines to a Parquet table partitioned by month.

    Spark's file sink logs the files of each batch, so readers see every line exactly once.
    """
    writer = (
        prepare_ingest_rows(lines)
        .writeStream.format("parquet")
        .partitionBy("year_month")
    )
    return writer.options(path=path, checkpointLocation=f"{path}/_checkpoint")


def write_deduplicated_failures(
    lines: DataFrame,
    table: VersionedTable,
    lateness: LatenessPolicy = LOG_LINE_LATENESS,
) -> DataStreamWriter:
    """Append deduplicated failures to ``table``. State is evicted after the allowed lateness."""

    # Deduplicate before the shuffle so that a heavily duplicated row doesn't overload one task.
    # Nested so that it is pickled by value and executors don't need to import this package.
    def deduplicate(batches):
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    # The state store compares bytes, so add zero to normalize -0.0 to 0.0.
    readings = [(col(name) + 0.0).alias(name) for name in READING_COLUMNS]
    on_time = clean_lines(lines, [lateness.arrival]).filter(lateness.is_met)
    pre_deduped = on_time.select("log_date", "sensor_id", *readings).mapInArrow(
        deduplicate, FAILURE
    )
    deduped = lateness.watermarked(pre_deduped).dropDuplicates().select(*FAILURE.names)
    return write_batches(deduped, table, table.append)


def write_late_lines(
    lines: DataFrame,
    table: VersionedTable,
    lateness: LatenessPolicy = LOG_LINE_LATENESS,
) -> DataStreamWriter:
    """Append lines that violate the lateness policy to ``table``, unchanged."""
    late_lines = (
        clean_lines(lines, lines.columns)
        .filter(~lateness.is_met)
        .select(*lines.columns)
    )
    return write_batches(late_lines, table, table.append)


def pair_escalations(
    lines: DataFrame,
    table: WatermarkedTable,
    max_gap: timedelta = timedelta(minutes=10),
    lateness: LatenessPolicy = LOG_LINE_LATENESS,
) -> DataStreamWriter:
    """Upsert one row per warning, with the sensor's next error within ``max_gap``, if any.

    Event-time windows overlap by ``max_gap``, so each warning is assigned to one window that also
    contains every error it could match. Each window stores distinct whole-second timestamps, which
    bounds its state. Joining warnings to errors would be quadratic in a hot sensor's line count.
    """
    slide = 3 * max_gap
    duration = slide + max_gap
    window = F.window(
        "event_time", f"{duration // SECOND} seconds", f"{slide // SECOND} seconds"
    )
    log_date = col("log_date")
    is_error = col("is_error")
    is_assigned_warning = ~is_error & (col("event_time") < col("window.start") + slide)
    warned_at = col("warned_at")
    matching_errors = F.filter(
        "errors", lambda ts: (ts > warned_at) & (ts <= warned_at + max_gap)
    )
    on_time = clean_lines_with_level(lines, [lateness.arrival]).filter(lateness.is_met)
    warnings = (
        lateness.watermarked(on_time)
        .filter("sensor_id != '' AND is_error IS NOT NULL")
        .withColumn("window", window)
        .filter(is_error | is_assigned_warning)
        .groupBy("window", "sensor_id")
        .agg(
            collect_set(when(~is_error, log_date)).alias("warnings"),
            collect_set(when(is_error, log_date)).alias("errors"),
        )
        .withColumn("warned_at", explode("warnings"))
        .select(
            "sensor_id", "warned_at", array_min(matching_errors).alias("escalated_at")
        )
    )

    def keep_earliest_escalation(df: DataFrame) -> DataFrame:
        by_warning = df.groupBy("sensor_id", "warned_at")
        return by_warning.agg(F.min("escalated_at").alias("escalated_at"))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(
            batch_df,
            keep_earliest_escalation,
            "warned_at",
            lateness.delay + duration,
            batch_id,
        )

    return write_batches(warnings, table, write_batch)


def stream_log_ingest(
    spark: SparkSession, data_dir: str, deliveries: int = 3
) -> DataFrame:
    """Clean log lines as they arrive and return the output table, partitioned by month."""
    lines = Dataset(spark, data_dir).log_lines
    path = new_folder(spark, "ingested_log")
    replay = Replay(lines, "received_at", deliveries)
    replay.run(ingest(replay.stream, path))
    return spark.read.schema(prepare_ingest_rows(lines).schema).parquet(path)


def stream_dedupe_failures(
    spark: SparkSession, data_dir: str, deliveries: int = 3
) -> DataFrame:
    """Deduplicate the failure stream, since collectors repeat lines and resend files."""
    output_dir = new_folder(spark, "failures_once")
    failures = VersionedTable(spark, f"{output_dir}/failures")
    late_lines = VersionedTable(spark, f"{output_dir}/late_lines")
    replay = Replay(Dataset(spark, data_dir).log_lines, "received_at", deliveries)
    lines = replay.stream
    replay.run(
        write_deduplicated_failures(lines, failures),
        write_late_lines(lines, late_lines),
    )
    return failures.read()


def stream_warning_escalations(
    spark: SparkSession, data_dir: str, deliveries: int = 3
) -> DataFrame:
    """Match each incoming warning to the same sensor's next error within ten minutes."""
    table = WatermarkedTable(spark, new_folder(spark, "escalations"))
    replay = Replay(Dataset(spark, data_dir).log_lines, "received_at", deliveries)
    replay.run(pair_escalations(replay.stream, table))
    return table.results()
