"""Sensor health analyses: missing readings, temperature drift and stuck values."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    expr,
    regr_slope,
    struct,
    when,
)

from faultline.functions.readings import READING_COLUMNS, is_finite, null_if_not_finite
from faultline.functions.times import (
    DAY,
    FIRST_PLAUSIBLE_DAY,
    SECOND,
    to_calendar_date,
    interval_to_units,
    is_plausible_timestamp,
    timestamp_ntz_literal,
)
from faultline.operators.joins import skew_safe_join
from faultline.operators.timelines import equal_runs, forward_fill
from faultline.plans.fleet import filter_attributable_failures
from faultline.schemas import FAILURE
from faultline.sources.dataset import Dataset
from faultline.workspace import materialize

_SENSOR_TIME_KEY = ("sensor_id", "log_date")


def forward_fill_readings(failures: DataFrame, max_age: timedelta = DAY) -> DataFrame:
    """Return all failures, forward-filling null or non-finite readings per sensor up to ``max_age``.

    Timestamp ties resolve to the maximum value. Rows with both readings bypass the join.
    """
    cleaned = failures.select(*FAILURE.names).withColumns(
        {name: null_if_not_finite(name) for name in READING_COLUMNS}
    )
    has_nulls = expr("temperature IS NULL OR vibration IS NULL")
    per_timestamp = (
        filter_attributable_failures(cleaned)
        .groupBy(*_SENSOR_TIME_KEY)
        .agg(
            bool_or(has_nulls).alias("has_gap"),
            *[F.max(name).alias(f"latest_{name}") for name in READING_COLUMNS],
        )
    )
    fill_cols = [f"latest_{name}" for name in READING_COLUMNS]
    fill_values = forward_fill(
        per_timestamp, *_SENSOR_TIME_KEY, fill_cols, max_age
    ).filter("has_gap")
    with_fill_values = skew_safe_join(
        cleaned.filter(has_nulls), fill_values, _SENSOR_TIME_KEY, "left"
    )
    return with_fill_values.unionByName(
        cleaned.filter(~has_nulls), allowMissingColumns=True
    ).selectExpr(
        "log_date",
        "sensor_id",
        *[f"coalesce({name}, latest_{name}) AS {name}" for name in READING_COLUMNS],
        *[
            f"{name} IS NULL AND latest_{name} IS NOT NULL AS {name}_filled"
            for name in READING_COLUMNS
        ],
    )


def compute_temperature_slopes(failures: DataFrame, min_rows: int = 10) -> DataFrame:
    """Compute each sensor's least-squares temperature slope per day, excluding clock resets."""
    elapsed_seconds = interval_to_units(
        col("log_date") - timestamp_ntz_literal(FIRST_PLAUSIBLE_DAY), SECOND
    )
    slope = regr_slope("temperature", "seconds") * (DAY / SECOND)
    is_constant = F.min("temperature") == F.max("temperature")
    return (
        filter_attributable_failures(failures)
        .filter(is_plausible_timestamp("log_date") & is_finite("temperature"))
        .withColumn("seconds", elapsed_seconds)
        .groupBy("sensor_id")
        .agg(
            count("*").alias("n_rows"),
            avg("temperature").alias("mean_temperature"),
            when(is_constant, 0.0).otherwise(slope).alias("slope_per_day"),
            (
                to_calendar_date(F.min("log_date"))
                < to_calendar_date(F.max("log_date"))
            ).alias("spans_days"),
        )
        .filter(col("spans_days") & (col("n_rows") >= min_rows))
        .drop("spans_days")
    )


def find_stuck_periods(failures: DataFrame, min_reports: int = 5) -> DataFrame:
    """Find runs of identical readings in each sensor's consecutive, deduplicated reports.

    A run requires a pair of readings that occurs at least ``min_reports`` times, so only the time
    ranges covering such pairs are sorted. Reports with the same timestamp are ordered by their
    readings. Only the minimum and maximum can belong to a longer run, so the rest are dropped.
    """
    if min_reports < 2:
        raise ValueError("A run needs at least two reports")
    valid_failures = filter_attributable_failures(failures).filter(
        is_finite("temperature") & is_finite("vibration")
    )
    candidate_ranges = materialize(
        valid_failures.groupBy("sensor_id", *READING_COLUMNS)
        .agg(
            count("*").alias("n"),
            F.min("log_date").alias("t0"),
            F.max("log_date").alias("t1"),
        )
        .filter(col("n") >= min_reports)
        .groupBy("sensor_id")
        .agg(F.min("t0").alias("t0"), F.max("t1").alias("t1"))
    )
    reading_pair = struct(*READING_COLUMNS)
    reports = (
        skew_safe_join(
            valid_failures.select(*FAILURE.names), candidate_ranges, "sensor_id"
        )
        .filter("log_date BETWEEN t0 AND t1")
        .groupBy(*_SENSOR_TIME_KEY)
        .agg(F.min(reading_pair).alias("low"), F.max(reading_pair).alias("high"))
        .selectExpr(
            *_SENSOR_TIME_KEY, "inline(if(low = high, array(low), array(low, high)))"
        )
    )
    return (
        equal_runs(reports, *_SENSOR_TIME_KEY, READING_COLUMNS)
        .filter(col("length") >= min_reports)
        .selectExpr(
            "sensor_id",
            "started_at",
            "ended_at",
            "length AS n_reports",
            *READING_COLUMNS,
        )
    )


def fill_missing_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all failures, with missing readings forward-filled from the sensor's previous 24 hours."""
    return forward_fill_readings(Dataset(spark, data_dir).failures)


def temperature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rate of temperature drift for each sensor."""
    return compute_temperature_slopes(Dataset(spark, data_dir).failures)


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report periods in which a sensor logged identical readings five or more times in a row."""
    return find_stuck_periods(Dataset(spark, data_dir).failures)
