"""Ingestion latency, monthly completeness and timestamp quality checks for failure records."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_diff,
    explode,
    expr,
    last_day,
    lit,
    when,
)

from faultline.functions.months import year_month
from faultline.functions.times import (
    SECOND,
    to_calendar_date,
    is_plausible_timestamp,
    interval_to_whole_units,
)
from faultline.operators.quantiles import (
    nearest_rank,
    compute_order_statistics,
    value_counts,
)
from faultline.plans.fleet import count_failures
from faultline.sources.dataset import Dataset
from faultline.workspace import materialize


def compute_load_delays(
    failures: DataFrame, late_threshold: timedelta = timedelta(days=2)
) -> DataFrame:
    """Count undated, future-dated and late rows per load day, with exact delay quantiles in seconds."""
    is_future_dated = col("log_date") > col("loaded_at")
    delay_seconds = interval_to_whole_units(col("loaded_at") - col("log_date"), SECOND)
    delays = failures.withColumns(
        {
            "load_day": to_calendar_date("loaded_at"),
            "delay": when(~is_future_dated, delay_seconds),
        }
    )
    counts = delays.groupBy("load_day").agg(
        count("*").alias("n_rows"),
        count_if(col("log_date").isNull()).alias("undated"),
        count_if(is_future_dated).alias("ahead"),
        count_if(col("delay") > late_threshold // SECOND).alias("late"),
    )
    ranks = {
        "median_delay": nearest_rank(50),
        "p99_delay": nearest_rank(99),
        "max_delay": nearest_rank(100),
    }
    quantiles = compute_order_statistics(
        value_counts(delays, ["load_day"], "delay"), ["load_day"], ranks
    )
    return counts.join(quantiles.drop("n_values"), "load_day", "left")


def compute_completeness(
    failures: DataFrame, wait_days: Sequence[int] = (0, 1, 3, 7, 14, 30)
) -> DataFrame:
    """Compute the count and share of each month's failures loaded by ``days_waited`` days after month end.

    Both are null if the waiting period had not ended by the latest load. A month is flagged
    ``is_open`` until its longest waiting period ends. Late-arriving data is still expected for open
    months, so their shares are overestimated.
    """
    month_end = last_day(to_calendar_date("log_date")).alias("month_end")
    load_counts = materialize(
        count_failures(
            failures, month_end, to_calendar_date("loaded_at").alias("load_day")
        )
    )
    days_elapsed = date_diff(load_counts.agg(F.max("load_day")).scalar(), "month_end")
    known_failures = when(days_elapsed > col("days_waited"), col("known"))
    return (
        load_counts.filter("month_end IS NOT NULL")
        .withColumn("days_waited", explode(lit(list(wait_days))))
        .groupBy("month_end", "days_waited")
        .agg(
            expr(
                "sum(if(date_diff(load_day, month_end) <= days_waited, failures, 0)) AS known"
            ),
            F.sum("failures").alias("stored_failures"),
        )
        .select(
            year_month("month_end"),
            "days_waited",
            known_failures.alias("known_failures"),
            "stored_failures",
            (known_failures / col("stored_failures")).alias("known_share"),
            (days_elapsed <= max(wait_days)).alias("is_open"),
        )
    )


def find_clock_faults(failures: DataFrame) -> DataFrame:
    """Find sensors with null timestamps, clock resets or event times later than the load time."""
    clock_offset = col("log_date") - col("loaded_at")
    is_future_dated = col("log_date") > col("loaded_at")
    return (
        failures.filter("sensor_id IS NOT NULL")
        .groupBy("sensor_id")
        .agg(
            count("*").alias("failures"),
            count_if(col("log_date").isNull()).alias("undated"),
            count_if(~is_plausible_timestamp("log_date")).alias("reset"),
            count_if(is_future_dated).alias("ahead"),
            F.max(
                when(is_future_dated, interval_to_whole_units(clock_offset, SECOND))
            ).alias("max_seconds_ahead"),
        )
        .filter("undated + reset + ahead > 0")
    )


def load_delay_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily ingestion latency to help decide when a month can be closed."""
    return compute_load_delays(Dataset(spark, data_dir).failures)


def month_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each month's failures available at several cutoffs after month end."""
    return compute_completeness(Dataset(spark, data_dir).failures)


def sensor_clock_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sensors whose null, reset or future timestamps move failures out of the correct month."""
    return find_clock_faults(Dataset(spark, data_dir).failures)
