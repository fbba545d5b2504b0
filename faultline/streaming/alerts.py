"""Alerts for machines that reach a failure threshold within a rolling window."""

from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from faultline.functions.times import HOUR, epoch_micros
from faultline.operators.throttling import throttle
from faultline.operators.timelines import with_rolling_sum
from faultline.plans.fleet import count_failures, join_machines, sum_failures
from faultline.sinks.versioned import VersionedTable
from faultline.sources.dataset import Dataset
from faultline.streaming.arrivals import FAILURE_LATENESS, LatenessPolicy, Replay
from faultline.streaming.sinks import WatermarkedTable, write_batches
from faultline.workspace import materialize, new_folder

_MAX_TIMESTAMP = 2**63 - 1


class AlertRule(NamedTuple):
    """Alert on ``min_failures`` failures in a ``within`` window, with a cooldown of ``quiet``."""

    min_failures: int = 10
    within: timedelta = HOUR
    quiet: timedelta = 6 * HOUR


class AlertMonitor:
    """Maintain an append-only alert table and the recent counts it needs under ``folder``.

    A late row could shift an alert and all subsequent ones. A timestamp is therefore evaluated only
    after its allowed lateness has elapsed, so alerts are never retracted. The alert table's
    progress is the first unevaluated timestamp, in epoch microseconds. An alert is marked settled
    when its cooldown ends, and later batches no longer read it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rule: AlertRule = AlertRule(),
        lateness: LatenessPolicy = FAILURE_LATENESS,
    ) -> None:
        self.alerts = WatermarkedTable(spark, f"{folder}/alerts")
        self._recent = VersionedTable(spark, f"{folder}/recent_counts")
        self._rule = rule
        self._deadline = lateness

    def watch(self, failures: DataFrame, sensor_map: DataFrame) -> DataStreamWriter:
        """Return a writer that appends alerts for ``failures`` once late data can't change them."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            if self.alerts.has_reached(_MAX_TIMESTAMP):
                raise RuntimeError(
                    "This monitor was finished and can judge no further failures"
                )
            sensor_counts = count_failures(batch_df, "sensor_id", "log_date")
            events = join_machines(sensor_counts, sensor_map, summarised=False).drop(
                "sensor_id"
            )
            if self._recent.exists:
                events = self._recent.read().unionByName(events)
            counts = materialize(sum_failures(events, "equipment_id", "log_date"))
            watermark = epoch_micros(F.max("log_date") - self._deadline.delay)
            self._judge(counts, counts.agg(watermark).first()[0])
            should_retain = self._is_unjudged(col("log_date") + self._rule.within)
            self._recent.replace(counts.filter(should_retain), progress=batch_id)

        on_time = failures.filter(self._deadline.is_met)
        return write_batches(
            on_time.select("sensor_id", "log_date"), self._recent, write_batch
        )

    def finish(self) -> None:
        """Evaluate all remaining timestamps. Failures that arrive afterwards raise an error."""
        self._judge(self._recent.read(), _MAX_TIMESTAMP)

    def _is_unjudged(self, timestamp: Column) -> Column:
        watermark = self.alerts.progress
        return lit(True) if watermark is None else epoch_micros(timestamp) >= watermark

    def _judge(self, counts: DataFrame, watermark: int | None) -> None:
        """Write alerts for unevaluated timestamps before ``watermark`` (epoch microseconds)."""
        rule, log_date = self._rule, col("log_date")
        if watermark is not None and self.alerts.has_reached(watermark):
            return
        candidates = (
            with_rolling_sum(
                counts, "equipment_id", "log_date", "failures", rule.within, "recent"
            )
            .filter(
                self._is_unjudged(log_date) & (epoch_micros(log_date) < lit(watermark))
            )
            .filter(col("recent") >= rule.min_failures)
            .selectExpr("equipment_id", "log_date AS alert_at", "recent AS failures")
        )
        if self.alerts.exists:
            candidates = candidates.unionByName(
                self.alerts.read([False]).drop("settled")
            )
        is_settled = epoch_micros(col("alert_at") + rule.quiet) <= lit(watermark)
        alerts = throttle(candidates, "equipment_id", "alert_at", rule.quiet)
        self.alerts.replace_partitions(
            alerts.withColumn("settled", is_settled), [False], watermark
        )


def stream_failure_alerts(
    spark: SparkSession, data_dir: str, deliveries: int = 3
) -> DataFrame:
    """Alert when a machine fails ten times within an hour, with a six-hour cooldown."""
    dataset = Dataset(spark, data_dir)
    monitor = AlertMonitor(spark, new_folder(spark, "failure_alerts"))
    replay = Replay(dataset.failures, "loaded_at", deliveries)
    replay.run(monitor.watch(replay.stream, dataset.sensor_map))
    monitor.finish()
    return monitor.alerts.results()
