"""Load, merge, reload and summarise the failures table."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, count_if, lit

from faultline.functions.months import DEFAULT_MONTH, Month, year_month
from faultline.functions.readings import (
    READING_COLUMNS,
    nan_to_null,
    null_if_not_finite,
)
from faultline.functions.times import to_calendar_date, timestamp_ntz_literal
from faultline.operators.joins import skew_safe_join
from faultline.operators.parts import PartitionPlan
from faultline.plans.fleet import filter_attributable_failures
from faultline.schemas import FAILURE
from faultline.sinks.layout import in_few_files
from faultline.sinks.month_folders import MonthPartitionedTable
from faultline.sinks.versioned import VersionedTable
from faultline.sources.dataset import Dataset
from faultline.sources.failure_log import clean_lines
from faultline.workspace import materialize, new_folder, run_concurrently


def open_monthly_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the table at ``path``, partitioned by ``year_month``."""
    return VersionedTable(spark, path, partition_by="year_month")


def with_month(failures: DataFrame) -> DataFrame:
    """Add the ``year_month`` partition column."""
    return failures.select("*", year_month("log_date"))


def _aggregate_duplicates(failures: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate ``measures`` per distinct failure. They must be valid for ``PartitionPlan.fold``."""
    df = failures.withColumns({name: nan_to_null(name) for name in READING_COLUMNS})
    # Partition by a hash column: Spark would reshuffle data partitioned by floating-point keys.
    df = df.withColumn("_hash", F.hash(*FAILURE.names))
    return (
        PartitionPlan(df, "_hash")
        .fold(df, ["_hash", *FAILURE.names], *measures)
        .drop("_hash")
    )


def _collect_distinct_months(df: DataFrame, time_col: str) -> list[int | None]:
    return [
        row.year_month for row in df.select(year_month(time_col)).distinct().collect()
    ]


class IncrementalLog:
    """Cleaned log rows and a ledger of their source files, stored under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.rows = VersionedTable(spark, f"{folder}/rows", partition_by="load_run")
        self.ledger = VersionedTable(spark, f"{folder}/ledger")

    def load(
        self, log_lines: DataFrame, run: int, arrived_before: date | None = None
    ) -> None:
        """Load the files not yet recorded in the ledger. Run numbers increase from 1.

        The ledger is written last and commits the run. Rows left by an interrupted run are
        replaced by the next run, and repeating a committed run is a no-op.
        """
        if self.ledger.has_reached(run):
            return
        files = log_lines.groupBy("file_id").agg(
            count("*").alias("n_lines"), F.min("received_at").alias("arrived_at")
        )
        if arrived_before is not None:
            files = files.filter(
                col("arrived_at") < timestamp_ntz_literal(arrived_before)
            )
        if self.ledger.exists:
            files = files.join(self.ledger.read(), "file_id", "left_anti")
        files = materialize(
            files.select("file_id", lit(run).alias("load_run"), "n_lines")
        )

        # New files usually have the highest ids, so a range filter lets the scan skip older data.
        id_range = files.agg(F.min("file_id"), F.max("file_id")).first()
        candidate_lines = log_lines.filter(col("file_id").between(*id_range)).select(
            "file_id", "line_text"
        )
        new_lines = skew_safe_join(candidate_lines, files, "file_id")
        last_started_run = self.rows.progress
        uncommitted_runs = (
            [] if last_started_run == self.ledger.progress else [last_started_run]
        )
        self.rows.replace_partitions(
            clean_lines(new_lines, ["file_id", "load_run"]), uncommitted_runs, run
        )

        load_stats = (
            self.rows.read([run])
            .groupBy("file_id")
            .agg(
                count("*").alias("rows_loaded"),
                count_if(col("log_date").isNull()).alias("rows_without_date"),
                F.min("log_date").alias("first_log_date"),
                F.max("log_date").alias("last_log_date"),
            )
        )
        entries = files.join(load_stats, "file_id", "left")
        self.ledger.append(
            entries.fillna(0, ["rows_loaded", "rows_without_date"]), progress=run
        )


def insert_new_failures(table: VersionedTable, incoming: DataFrame) -> DataFrame:
    """Append the distinct incoming failures not yet in a monthly table; return the inserted rows.

    ``incoming`` must have the table's columns. Only the affected month partitions are read.
    """
    stored = table.read(_collect_distinct_months(incoming, "log_date"))
    measures = F.min("loaded_at").alias("loaded_at"), bool_or("is_stored").alias(
        "is_stored"
    )
    # Use one aggregation: an anti join would send all duplicates of a failure to the same task.
    new_rows = materialize(
        stored.withColumn("is_stored", lit(True))
        .unionByName(incoming.withColumn("is_stored", lit(False)))
        .transform(_aggregate_duplicates, *measures)
        .filter("NOT is_stored")
        .drop("is_stored")
        .transform(with_month)
    )
    table.append(in_few_files(new_rows, "year_month"))
    return new_rows


def replace_month(
    table: MonthPartitionedTable, log_lines: DataFrame, month: Month
) -> None:
    """Overwrite a month partition from that month's log lines, clearing it if there are none."""
    table.replace(
        with_month(clean_lines(log_lines).filter(month.holds("log_date"))),
        [month.number],
    )


def _merge_daily_summaries(days: DataFrame) -> DataFrame:
    max_cols = ("max_temperature", "max_vibration", "last_loaded_at")
    totals = days.groupBy("year_month", "sensor_id", "log_day").agg(
        F.sum("failures").alias("failures"),
        *[F.max(name).alias(name) for name in max_cols],
    )
    return in_few_files(totals, "year_month")


def refresh_summary(
    summary: VersionedTable, failures: DataFrame, load_month: Month
) -> None:
    """Merge the failures loaded in ``load_month`` into a monthly table of daily sensor summaries.

    Months must be processed in order; those already processed are skipped. Late-arriving rows count
    toward their log date, and only the affected month partitions are rewritten.
    """
    if summary.has_reached(load_month.number):
        return
    updates = filter_attributable_failures(
        failures.filter(load_month.holds("loaded_at"))
    ).select(
        year_month("log_date"),
        "sensor_id",
        to_calendar_date("log_date").alias("log_day"),
        lit(1).alias("failures"),
        *[null_if_not_finite(name).alias(f"max_{name}") for name in READING_COLUMNS],
        col("loaded_at").alias("last_loaded_at"),
    )
    summary.merge(updates, _merge_daily_summaries, progress=load_month.number)


def deduplicate_failures(failures: DataFrame) -> DataFrame:
    """Deduplicate failures, adding the number of ``copies`` and the first and last load times."""
    audit_exprs = (
        "1L AS copies",
        "loaded_at AS first_loaded_at",
        "loaded_at AS last_loaded_at",
    )
    return _aggregate_duplicates(
        failures.selectExpr(*FAILURE.names, *audit_exprs),
        F.sum("copies").alias("copies"),
        F.min("first_loaded_at").alias("first_loaded_at"),
        F.max("last_loaded_at").alias("last_loaded_at"),
    )


def _count_rows_per_month(**tables: DataFrame) -> DataFrame:
    """Count rows per ``year_month``, with one count column for each table."""
    tagged = [
        df.select("year_month", lit(name).alias("tag")) for name, df in tables.items()
    ]
    counts = [count_if(col("tag") == name).alias(name) for name in tables]
    return reduce(DataFrame.union, tagged).groupBy("year_month").agg(*counts)


def incremental_log_load(
    spark: SparkSession,
    data_dir: str,
    earlier_runs: Sequence[date] = (date(2020, 2, 1),),
) -> DataFrame:
    """Load each log file exactly once over several runs and return the ledger.

    Each date in ``earlier_runs`` is one run's exclusive arrival cutoff. The final run has no cutoff.
    """
    lines = Dataset(spark, data_dir).log_lines
    log = IncrementalLog(spark, new_folder(spark, "incremental_log"))
    for run, cutoff in enumerate([*earlier_runs, None], start=1):
        log.load(lines, run, arrived_before=cutoff)
    return log.ledger.read()


def merge_new_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivered lines into a copy of the stored failures and count rows per month."""
    dataset = Dataset(spark, data_dir)
    table = open_monthly_table(spark, new_folder(spark, "merged_failures"))
    lines = dataset.log_lines.withColumnRenamed("received_at", "loaded_at")
    _, incoming = run_concurrently(
        spark,
        lambda: table.replace(with_month(dataset.failures)),
        lambda: materialize(with_month(clean_lines(lines, ["loaded_at"]))),
    )
    stored = table.read()
    inserted = insert_new_failures(table, incoming)
    return _count_rows_per_month(
        stored_rows=stored,
        incoming_rows=incoming,
        inserted_rows=inserted,
        final_rows=table.read(),
    )


def reload_month(
    spark: SparkSession, data_dir: str, month: Month = DEFAULT_MONTH
) -> DataFrame:
    """Partition the failures by month, reload one month from the logs and summarise every month."""
    dataset = Dataset(spark, data_dir)
    table = MonthPartitionedTable(
        spark, new_folder(spark, "failures_by_month"), FAILURE
    )
    table.replace(with_month(dataset.failures.select(*FAILURE.names)))
    replace_month(table, dataset.log_lines, month)
    by_month = table.read().groupBy("year_month")
    return by_month.agg(
        count("*").alias("n_rows"),
        count_distinct("sensor_id").alias("n_sensors"),
        F.min("log_date").alias("first_log_date"),
        F.max("log_date").alias("last_log_date"),
    )


def refresh_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily sensor summary incrementally, with one refresh per load month."""
    failures = Dataset(spark, data_dir).failures
    summary = open_monthly_table(spark, new_folder(spark, "daily_summary"))
    for month_number in sorted(_collect_distinct_months(failures, "loaded_at")) or [
        DEFAULT_MONTH.number
    ]:
        refresh_summary(summary, failures, Month.from_number(month_number))
    return summary.read().drop("year_month")


def dedupe_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated copy of the stored failures, with occurrence counts and load times."""
    table = VersionedTable(spark, new_folder(spark, "distinct_failures"))
    table.replace(deduplicate_failures(Dataset(spark, data_dir).failures))
    return table.read()
