"""Approximate dashboard metrics, computed in one pass by shuffling only fixed-size sketches."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    when,
    xxhash64,
)

from faultline.functions.months import year_month
from faultline.functions.readings import unpivot_readings, is_finite
from faultline.functions.times import to_calendar_date
from faultline.plans.fleet import filter_attributable_failures
from faultline.sinks.versioned import VersionedTable
from faultline.sources.dataset import Dataset
from faultline.workspace import new_folder

# 2**14 HyperLogLog registers take 16 KB and have a standard error of 0.8%.
_LOG2_REGISTERS = 14

# Quantile estimates have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 4000


def daily_sensor_sketches(failures: DataFrame) -> DataFrame:
    """Return the failure count and a mergeable HLL ``sketch`` of sensor IDs per ``log_day``."""
    # Hash the IDs first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("sensor_id"), _LOG2_REGISTERS)
    by_day = filter_attributable_failures(failures).groupBy(
        to_calendar_date("log_date").alias("log_day")
    )
    return by_day.agg(count("*").alias("failures"), sketch.alias("sketch"))


def estimate_failing_sensors(sketches: DataFrame, window_days: int = 30) -> DataFrame:
    """Estimate distinct failing sensors per day and over a trailing window, using only sketches.

    A day may have several sketches, so sketches of late-arriving data can simply be appended.
    """
    is_same_day = col("age") == 0
    same_day_sketch = when(is_same_day, col("sketch"))
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(window_days - 1))))
        .groupBy(date_add("log_day", col("age")).alias("log_day"))
        .agg(
            F.sum(when(is_same_day, col("failures"))).alias("failures"),
            hll_sketch_estimate(hll_union_agg(same_day_sketch)).alias("sensors_day"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias(
                f"sensors_{window_days}_days"
            ),
        )
        .filter("failures IS NOT NULL")
    )


def estimate_monthly_quantiles(
    failures: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Estimate the given percentiles of temperature and vibration for each month."""
    fractions = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx("reading_value", fractions, _QUANTILE_ACCURACY)
    return (
        failures.filter("log_date IS NOT NULL")
        .select(year_month("log_date"), unpivot_readings())
        .filter(is_finite("reading_value"))
        .groupBy("year_month", "reading")
        .agg(count("*").alias("n_values"), estimates.alias("estimate"))
        .withColumn("pct", lit(list(percentiles)))
        .select(
            "year_month", "reading", "n_values", inline(arrays_zip("pct", "estimate"))
        )
        .select("year_month", "reading", "pct", "n_values", "estimate")
    )


def find_heavy_hitters(failures: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find all sensors with at least ``min_share`` of a month's failures.

    Sensors below half of ``min_share`` are never returned. A frequent-items sketch with m counters
    has an error of at most 3.5 / m of the total. It is sized for an error below ``min_share / 4``,
    so a threshold of ``0.75 * min_share`` separates the two cases, and fewer than
    ``2 / min_share`` sensors can meet it.
    """
    top_k = expr(
        f"approx_top_k(sensor_id, {ceil(2 / min_share)}, {ceil(16 / min_share)})"
    )
    return (
        filter_attributable_failures(failures)
        .groupBy(year_month("log_date"))
        .agg(top_k.alias("frequent"), count("*").alias("month_failures"))
        .select(
            "year_month",
            inline("frequent").alias("sensor_id", "estimated_failures"),
            "month_failures",
        )
        .filter(col("estimated_failures") >= col("month_failures") * (0.75 * min_share))
    )


def approx_failing_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and use them to estimate daily and 30-day distinct failing sensors."""
    table = VersionedTable(spark, new_folder(spark, "daily_sensor_sketches"))
    table.append(daily_sensor_sketches(Dataset(spark, data_dir).failures))
    return estimate_failing_sensors(table.read())


def approx_reading_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fleet-wide monthly quantiles of temperature and vibration."""
    return estimate_monthly_quantiles(Dataset(spark, data_dir).failures)


def heavy_hitter_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the most frequent sensors in each month's log, with estimated failure counts."""
    return find_heavy_hitters(Dataset(spark, data_dir).failures)
