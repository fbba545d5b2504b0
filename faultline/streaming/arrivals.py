"""Streaming file sources, late-data policies and replay of stored tables."""

from contextlib import ExitStack
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_micros
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from faultline.functions.times import SECOND, epoch_micros
from faultline.operators.joins import estimate_size_bytes
from faultline.sinks.filesystem import Folder
from faultline.sources.archive import delivery_number
from faultline.workspace import new_folder, session_settings

_FILE_BYTES_PER_PARTITION = 8 * 2**20

# Watermarks start at 1970 and would drop older rows, so shift event times forward by 2,000 years.
_EVENT_TIME_SHIFT = date(4000, 1, 1) - date(2000, 1, 1)


class LatenessPolicy(NamedTuple):
    """The arrival time column and the allowed lateness relative to ``log_date``."""

    arrival: str
    delay: timedelta

    @property
    def is_met(self) -> Column:
        """False if a row is late or its ``log_date`` is null or after its arrival. Never null."""
        log_date = col("log_date")
        return log_date.isNotNull() & col(self.arrival).between(
            log_date, log_date + self.delay
        )

    def watermarked(self, on_time: DataFrame) -> DataFrame:
        """Add a watermarked ``event_time`` column to rows that already satisfy this policy.

        As long as rows are processed in arrival order, none falls behind the watermark. Lateness
        therefore depends only on the row itself, not on micro-batch boundaries.
        """
        # Watermarks need a timezone-aware type. Treating local time as UTC avoids DST gaps.
        event_time = timestamp_micros(epoch_micros(col("log_date") + _EVENT_TIME_SHIFT))
        events = on_time.withColumn("event_time", event_time)
        return events.withWatermark("event_time", f"{self.delay // SECOND + 1} seconds")


LOG_LINE_LATENESS = LatenessPolicy("received_at", timedelta(hours=168))
FAILURE_LATENESS = LatenessPolicy("loaded_at", timedelta(hours=48))


def read_parquet_stream(
    spark: SparkSession, input_dir: str, schema: StructType
) -> DataFrame:
    """Read the Parquet files arriving under ``input_dir`` as a stream."""
    return spark.readStream.schema(schema).parquet(input_dir, recursiveFileLookup=True)


def read_log_stream(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the plain-text log files arriving under ``input_dir`` as a stream of lines.

    ``file_id`` is the file path. ``received_at`` is the file's modification time in the session
    time zone, which should therefore match the time zone of the sensors' clocks.
    """
    return spark.readStream.text(input_dir, recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file_id"),
        col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("received_at"),
        col("value").alias("line_text"),
    )


def process_available_data(*writers: DataStreamWriter) -> None:
    """Start or resume the queries, process all available data, then stop them."""
    with ExitStack() as stack:
        queries = []
        for writer in writers:
            queries.append(writer.trigger(availableNow=True).start())
            stack.callback(queries[-1].stop)
        for query in queries:
            query.awaitTermination()


class Replay:
    """A backfill that replays a stored table through ``stream`` in ``arrival_col`` order."""

    def __init__(self, rows: DataFrame, arrival_col: str, deliveries: int) -> None:
        spark = rows.sparkSession
        self._rows = rows
        self._arrival = arrival_col
        self._deliveries = deliveries
        self._path = new_folder(spark, "replay")
        self._folder = Folder(spark, self._path)
        self._folder.make_folder("inbox")
        self.stream = read_parquet_stream(spark, f"{self._path}/inbox", rows.schema)

    def run(self, *writers: DataStreamWriter) -> None:
        """Replay one delivery at a time, resuming the queries from their checkpoints for each."""
        delivery_col = delivery_number(self._rows, self._arrival, self._deliveries)
        staged_df = self._rows.withColumn("delivery", delivery_col)
        staged_df.write.parquet(f"{self._path}/waiting", partitionBy="delivery")
        for delivery in range(self._deliveries):
            staging_dir = f"waiting/delivery={delivery}"
            input_dir = f"inbox/{delivery}"
            if self._folder.exists(staging_dir):
                self._folder.rename(staging_dir, input_dir)
            else:
                # An empty delivery still triggers a batch, which creates the job's output table.
                self._rows.filter(lit(False)).write.parquet(f"{self._path}/{input_dir}")
            with session_settings(self._rows.sparkSession, self._stream_settings()):
                process_available_data(*writers)

    def _stream_settings(self) -> dict[str, str]:
        """Return settings that give small tables fewer state partitions, which AQE can't coalesce."""
        spark = self._rows.sparkSession
        partitions_by_size = (
            estimate_size_bytes(self._rows) // _FILE_BYTES_PER_PARTITION
        )
        target_partitions = max(
            partitions_by_size, spark.sparkContext.defaultParallelism
        )
        configured_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        return {
            "spark.sql.shuffle.partitions": str(
                min(target_partitions, configured_partitions)
            ),
            # The next delivery evicts old state anyway.
            "spark.sql.streaming.noDataMicroBatches.enabled": "false",
        }
