"""Distribution statistics for sensor readings by machine, group and month."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    expr,
    floor,
    greatest,
    least,
    lit,
    sqrt,
    stack,
    var_pop,
    when,
)

from faultline.functions.months import next_month, year_month
from faultline.functions.readings import READING_COLUMNS, unpivot_readings, is_finite
from faultline.operators.joins import skew_safe_join
from faultline.operators.quantiles import compute_percentiles, value_counts
from faultline.operators.ranking import with_running_totals
from faultline.plans.fleet import count_failures, join_groups, join_machines
from faultline.sources.dataset import Dataset, FleetTables
from faultline.workspace import materialize

_OUTERMOST_BIN = 50


def compute_machine_statistics(failures: DataFrame, sensor_map: DataFrame) -> DataFrame:
    """Compute the means, sample standard deviations and correlation of readings per machine.

    Only rows where both readings are finite are used, pre-aggregated to per-sensor moments before
    the join. Each machine's sums of squares add the within-sensor and between-sensor components,
    which avoids catastrophic cancellation.
    """
    temp_col, vib_col = READING_COLUMNS
    sensor_moments = (
        failures.filter(is_finite(temp_col) & is_finite(vib_col))
        .groupBy("sensor_id")
        .agg(
            count("*").alias("n"),
            covar_pop(temp_col, vib_col).alias("covariance"),
            *[avg(name).alias(name) for name in READING_COLUMNS],
            *[var_pop(name).alias(f"variance_{name}") for name in READING_COLUMNS],
            *[F.min(name).alias(f"min_{name}") for name in READING_COLUMNS],
            *[F.max(name).alias(f"max_{name}") for name in READING_COLUMNS],
        )
    )
    mapped_moments = materialize(join_machines(sensor_moments, sensor_map))
    means = mapped_moments.groupBy("equipment_id").agg(
        F.sum("n").alias("n_rows"),
        *[
            expr(f"sum(n * {name}) / sum(n)").alias(f"mean_{name}")
            for name in READING_COLUMNS
        ],
    )

    def sample_covariance(within: str, x: str, y: str) -> Column:
        between = f"({x} - mean_{x}) * ({y} - mean_{y})"
        return expr(f"try_divide(sum(n * ({within} + {between})), n_rows - 1)")

    def sample_stddev(name: str) -> Column:
        is_constant = expr(f"n_rows > 1 AND min(min_{name}) = max(max_{name})")
        stddev = sqrt(sample_covariance(f"variance_{name}", name, name))
        return when(is_constant, 0.0).otherwise(stddev).alias(f"sd_{name}")

    return (
        skew_safe_join(mapped_moments, means, "equipment_id")
        .groupBy(*means.columns)
        .agg(
            *map(sample_stddev, READING_COLUMNS),
            sample_covariance("covariance", temp_col, vib_col).alias("covariance"),
        )
        .withColumn(
            "correlation", expr("try_divide(covariance, sd_temperature * sd_vibration)")
        )
        .drop("covariance")
    )


def _group_readings(failures: DataFrame, tables: FleetTables) -> DataFrame:
    """Join failures to equipment groups and unpivot to one row per finite reading and group."""
    with_groups = join_groups(
        failures, tables.sensor_map, tables.equipment, summarised=False
    )
    return with_groups.select("*", unpivot_readings()).filter(
        is_finite("reading_value")
    )


def compute_group_percentiles(tables: FleetTables) -> DataFrame:
    """Compute the exact 5th, 50th, 95th and 99th percentiles of each reading per group."""
    keys = ["group_name", "reading"]
    readings = _group_readings(
        tables.failures.select("sensor_id", *READING_COLUMNS), tables
    )
    counts = value_counts(readings, keys, "reading_value")
    return compute_percentiles(
        counts, keys, {"p05": 5, "p50": 50, "p95": 95, "p99": 99}
    )


def compute_monthly_drift(tables: FleetTables) -> DataFrame:
    """Compute the exact month-over-month Kolmogorov-Smirnov ``distance`` per group and reading."""
    keys = ["group_name", "reading", "year_month"]
    dated = tables.failures.filter("log_date IS NOT NULL")
    readings = _group_readings(
        dated.select("sensor_id", year_month("log_date"), *READING_COLUMNS), tables
    )
    # Emit each value twice: as the sample for its own month and as the baseline for the next.
    month = col("year_month")
    n = col("n")
    zero = lit(0).cast("long")
    stacked_counts = stack(lit(2), month, n, zero, next_month(month), zero, n)
    counts = value_counts(readings, keys, "reading_value").select(
        "group_name",
        "reading",
        "value",
        stacked_counts.alias("year_month", "now", "before"),
    )
    cdf_difference = expr("abs(now_so_far / now_total - before_so_far / before_total)")
    return (
        with_running_totals(counts, keys, ["value"], ["now", "before"])
        .filter("now_total > 0 AND before_total > 0")
        .groupBy(*keys)
        .agg(
            F.max("now_total").alias("n_values"),
            F.max("before_total").alias("n_previous"),
            F.max(cdf_difference).alias("distance"),
        )
    )


def compute_monthly_histogram(
    failures: DataFrame,
    temperature_bin_width: float = 10,
    vibration_bin_width: float = 2,
) -> DataFrame:
    """Count failures per month and temperature-vibration bin. Null or non-finite values get a null bin."""

    def to_bin(reading: str, bin_width: float) -> Column:
        max_bin = lit(_OUTERMOST_BIN)
        clamped = greatest(-max_bin, least(max_bin, col(reading) / bin_width))
        return (
            when(is_finite(reading), floor(clamped)).cast("int").alias(f"{reading}_bin")
        )

    bins = to_bin("temperature", temperature_bin_width), to_bin(
        "vibration", vibration_bin_width
    )
    bin_counts = count_failures(failures, year_month("log_date"), *bins)
    month_total = F.sum("failures").over(Window.partitionBy("year_month"))
    return bin_counts.withColumn("share", col("failures") / month_total)


def reading_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise temperature and vibration at failure per machine, including their correlation."""
    dataset = Dataset(spark, data_dir)
    return compute_machine_statistics(dataset.failures, dataset.sensor_map)


def reading_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact percentiles of each reading per group, for setting alarm thresholds."""
    return compute_group_percentiles(Dataset(spark, data_dir).fleet)


def reading_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month-over-month distribution drift in each group's readings."""
    return compute_monthly_drift(Dataset(spark, data_dir).fleet)


def reading_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a monthly 2D histogram of failures by temperature and vibration."""
    return compute_monthly_histogram(Dataset(spark, data_dir).failures)
