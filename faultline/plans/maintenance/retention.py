"""Archiving and compaction to keep the failures table small and fast to read."""

from collections.abc import Mapping
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    pmod,
    spark_partition_id,
    unix_date,
)

from faultline.functions.months import Month
from faultline.functions.times import to_calendar_date, timestamp_ntz_literal
from faultline.plans.fleet import count_failures, sum_failures
from faultline.plans.maintenance.failure_tables import open_monthly_table, with_month
from faultline.schemas import STORED_FAILURES
from faultline.sinks.month_folders import MonthPartitionedTable
from faultline.sinks.versioned import VersionedTable
from faultline.sources.dataset import Dataset
from faultline.workspace import materialize, new_folder

_ROWS_PER_TASK = 4_000_000


class FailureArchive:
    """Expired rows of a monthly ``live`` table and their counts, stored under ``folder``.

    Both are partitioned by run. A run commits when the live table deletes the expired rows and
    records the run as its progress, so every row is always either live or archived. Output from an
    interrupted run is overwritten by the next run, regardless of its cutoff.
    """

    def __init__(self, spark: SparkSession, live: VersionedTable, folder: str) -> None:
        self.live = live
        self._rows = VersionedTable(spark, f"{folder}/rows", partition_by="run")
        self._counts = VersionedTable(spark, f"{folder}/summary", partition_by="run")

    def expire(self, cutoff: date) -> None:
        """Archive rows logged before ``cutoff``, using ``loaded_at`` when ``log_date`` is null."""
        run = (self.live.progress or 0) + 1
        cutoff_ts = timestamp_ntz_literal(cutoff)
        logged_before_cutoff = col("log_date") < cutoff_ts
        has_expired = logged_before_cutoff | (
            isnull("log_date") & (col("loaded_at") < cutoff_ts)
        )
        # Filter on the partition column so that later months are pruned from the scan.
        month = col("year_month")
        partition_filter = month.isNull() | (
            month <= Month(cutoff.year, cutoff.month).number
        )
        expired = (
            self.live.read()
            .filter(partition_filter & has_expired)
            .withColumn("run", lit(run))
        )
        self._rows.replace_partitions(expired, [run])
        counts = count_failures(
            self._rows.read([run]), "year_month", "sensor_id", "run"
        )
        self._counts.replace_partitions(counts, [run])

        affected_partitions = self._counts.read([run]).select("year_month").distinct()
        months = [month for (month,) in affected_partitions.collect()]
        remaining = self.live.read(months).filter(~has_expired.eqNullSafe(True))
        self.live.replace_partitions(remaining, months, progress=run)

    def rows(self) -> DataFrame:
        """Return the archived failures."""
        return self._completed(self._rows)

    def summary(self) -> DataFrame:
        """Return the archived ``failures`` count per ``year_month`` and ``sensor_id``."""
        return sum_failures(self._completed(self._counts), "year_month", "sensor_id")

    def _completed(self, table: VersionedTable) -> DataFrame:
        return table.read(range(1, (self.live.progress or 0) + 1)).drop("run")


def compact(
    table: MonthPartitionedTable, max_file_rows: int = 1_000_000
) -> list[int | None]:
    """Rewrite month partitions that have too many files or oversized files; return those months.

    After compaction, no file exceeds ``max_file_rows`` rows and no partition has more than twice
    the minimum number of files needed under that limit.
    """
    df = table.read()
    rows_per_file = df.groupBy("year_month", "_metadata.file_path").count()
    file_counts = dict(table.files().groupBy("year_month").count().collect())
    month_stats = rows_per_file.groupBy("year_month").agg(
        F.sum("count"), F.max("count")
    )
    tasks_per_month = {}
    for month, total_rows, largest_file_rows in month_stats.collect():
        min_files = -(-total_rows // max_file_rows)
        if largest_file_rows > max_file_rows or file_counts[month] > 2 * min_files:
            tasks_per_month[month] = min_files
    if tasks_per_month:
        month = col("year_month")
        rows_to_compact = df.filter(
            month.isin(*tasks_per_month)
            | (month.isNull() & lit(None in tasks_per_month))
        )
        # Each month gets one task per required file, and each writes at most one undersized file.
        table.replace(
            _repartition_by_period(rows_to_compact, month, tasks_per_month),
            tasks_per_month,
            max_file_rows,
        )
    return list(tasks_per_month)


def append_by_load_day(table: MonthPartitionedTable, failures: DataFrame) -> None:
    """Append stored failures in a single write, with separate files for each load day."""
    load_day = unix_date(to_calendar_date("loaded_at"))
    daily_counts = failures.groupBy(load_day).count().collect()
    tasks_per_day = {
        epoch_day: -(-row_count // _ROWS_PER_TASK)
        for epoch_day, row_count in daily_counts
    }
    table.append(_repartition_by_period(with_month(failures), load_day, tasks_per_day))


def _repartition_by_period(
    df: DataFrame, period: Column, tasks_per_period: Mapping[int | None, int]
) -> DataFrame:
    """Repartition so that each calendar ``period`` gets the given number of dedicated tasks."""
    task_ranges = list(
        zip(
            tasks_per_period,
            accumulate(tasks_per_period.values(), initial=0),
            tasks_per_period.values(),
        )
    )
    task_lookup = df.sparkSession.createDataFrame(
        task_ranges, "period int, first int, tasks int"
    )
    partition_id = col("first") + pmod(
        F.hash(spark_partition_id(), *df.columns), "tasks"
    )
    return (
        df.join(broadcast(task_lookup), period.eqNullSafe(col("period")))
        .withColumn("task", partition_id)
        .repartitionById(max(1, sum(tasks_per_period.values())), "task")
        .select(*df.columns)
    )


def archive_old_failures(
    spark: SparkSession, data_dir: str, cutoff: date = date(2020, 2, 1)
) -> DataFrame:
    """Archive expired rows from a copy of the stored failures and return reconciliation counts."""
    folder = new_folder(spark, "archiving")
    live = open_monthly_table(spark, f"{folder}/live")
    live.replace(with_month(Dataset(spark, data_dir).failures))
    archive = FailureArchive(spark, live, f"{folder}/archive")
    archive.expire(cutoff)

    keys = ("year_month", "sensor_id")
    count_cols = ("live_rows", "archived_rows", "summarised_rows")
    return (
        live.read()
        .selectExpr(*keys, "1", "0", "0")
        .toDF(*keys, *count_cols)
        .union(archive.rows().selectExpr(*keys, "0", "1", "0"))
        .union(archive.summary().selectExpr(*keys, "0", "0", "failures"))
        .groupBy(*keys)
        .agg(*[F.sum(name).alias(name) for name in count_cols])
    )


def compact_failure_table(
    spark: SparkSession, data_dir: str, max_file_rows: int = 1_000_000
) -> DataFrame:
    """Write the failures with separate files for each load day, then compact the small files."""
    table = MonthPartitionedTable(
        spark, new_folder(spark, "failures_by_load"), STORED_FAILURES
    )
    append_by_load_day(table, Dataset(spark, data_dir).failures)
    file_counts_before = materialize(
        table.files().groupBy("year_month").agg(count("*").alias("before"))
    )
    compact(table, max_file_rows)
    file_counts_after = (
        table.files().groupBy("year_month").agg(count("*").alias("after"))
    )
    return (
        table.read()
        .unionByName(file_counts_before, allowMissingColumns=True)
        .unionByName(file_counts_after, allowMissingColumns=True)
        .groupBy("year_month")
        .agg(
            count("loaded_at").alias("n_rows"),
            count_distinct("sensor_id").alias("n_sensors"),
            count_distinct(to_calendar_date("loaded_at")).alias("load_days"),
            F.max("before").alias("files_before"),
            F.max("after").alias("files_after"),
        )
    )
