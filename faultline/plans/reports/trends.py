"""Failure trends by month, day and hour of the week.

Every window and lookup map here holds one entry per month, day or hour of the week, so its size
is bounded by the number of periods rather than the number of failures.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    expr,
    hour,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    unix_date,
    weekday,
    zeroifnull,
)

from faultline.functions.fields import prevent_filter_pushdown
from faultline.functions.months import previous_month, year_month
from faultline.plans.fleet import (
    filter_attributable_failures,
    count_failures,
    count_daily_group_failures,
    get_mapped_machines,
    join_groups,
    join_machines,
    sum_failures,
)
from faultline.sources.dataset import Dataset, FleetTables
from faultline.sources.failure_log import clean_lines_with_level

_HOURS_PER_WEEK = 7 * 24


def _collect_failures_by_period(period: str) -> Column:
    return map_from_entries(collect_list(struct(period, "failures"))).alias("by_period")


def _lookup_period_failures(period: Column) -> Column:
    return zeroifnull(try_element_at("by_period", period))


def compute_monthly_changes(failures: DataFrame, sensor_map: DataFrame) -> DataFrame:
    """Compute month-over-month failure changes for every mapped machine and month in the log."""
    per_sensor = count_failures(
        filter_attributable_failures(failures), "sensor_id", year_month("log_date")
    )
    monthly_counts = (
        sum_failures(
            join_machines(per_sensor, sensor_map), "equipment_id", "year_month"
        )
        .groupBy("equipment_id")
        .agg(_collect_failures_by_period("year_month"))
    )
    all_months = failures.select(year_month("log_date")).agg(collect_set("year_month"))
    month = col("year_month")
    return (
        get_mapped_machines(sensor_map)
        .join(monthly_counts, "equipment_id", "left")
        .withColumn("months", all_months.scalar())
        .withColumn("year_month", explode("months"))
        .select(
            "equipment_id",
            "year_month",
            _lookup_period_failures(month).alias("failures"),
            _lookup_period_failures(previous_month(month)).alias("previous_failures"),
        )
        .withColumn(
            "change_pct",
            expr("try_divide(100 * (failures - previous_failures), previous_failures)"),
        )
    )


def count_log_levels(log_lines: DataFrame, sensor_map: DataFrame) -> DataFrame:
    """Count log lines per machine and month, split into errors, warnings and other levels."""
    levels = {
        "errors": "is_error",
        "warnings": "NOT is_error",
        "other_levels": "is_error IS NULL",
    }
    per_sensor = (
        clean_lines_with_level(log_lines)
        .filter("log_date IS NOT NULL")
        # Spark infers a sensor_id filter from the join; pushing it down would reparse every line.
        .withColumn("sensor_id", prevent_filter_pushdown(col("sensor_id")))
        .groupBy("sensor_id", year_month("log_date"))
        .agg(
            *[
                count_if(expr(condition)).alias(name)
                for name, condition in levels.items()
            ]
        )
    )
    return (
        join_machines(per_sensor, sensor_map)
        .groupBy("equipment_id", "year_month")
        .agg(*[F.sum(name).alias(name) for name in levels])
        .withColumn("error_share", expr("errors / (errors + warnings + other_levels)"))
    )


def compute_hour_of_week_profile(tables: FleetTables) -> DataFrame:
    """Return each group's failures and ``share`` of its total for all 168 hours of the week."""
    hour_of_week = (weekday("log_date") * 24 + hour("log_date")).alias("hour_of_week")
    per_sensor = count_failures(
        filter_attributable_failures(tables.failures), "sensor_id", hour_of_week
    )
    counts_with_groups = join_groups(per_sensor, tables.sensor_map, tables.equipment)
    return (
        sum_failures(counts_with_groups, "group_name", "hour_of_week")
        .groupBy("group_name")
        .agg(
            _collect_failures_by_period("hour_of_week"),
            F.sum("failures").alias("total"),
        )
        .withColumn("hour_of_week", explode(sequence(lit(0), lit(_HOURS_PER_WEEK - 1))))
        .withColumn("failures", _lookup_period_failures(col("hour_of_week")))
        .selectExpr(
            "group_name",
            "int(hour_of_week div 24) + 1 AS iso_weekday",
            "hour_of_week % 24 AS hour_of_day",
            "failures",
            "failures / total AS share",
        )
    )


def detect_spikes(
    tables: FleetTables, factor: int = 4, min_failures: int = 10
) -> DataFrame:
    """Flag spikes in each group's daily failures relative to its mean over the previous 28 days."""
    window = Window.partitionBy("group_name").orderBy(unix_date("log_day"))
    failures = col("failures")
    prior_total = zeroifnull("four_weeks")
    is_spike = (
        (failures >= min_failures)
        & (prior_total > 0)
        & (failures * 28 > prior_total * factor)
    )
    return (
        count_daily_group_failures(*tables)
        .select(
            "*",
            F.sum("failures").over(window.rangeBetween(-6, 0)).alias("last_7_days"),
            F.sum("failures").over(window.rangeBetween(-28, -1)).alias("four_weeks"),
        )
        .withColumns({"baseline": prior_total / 28, "is_spike": is_spike})
        .drop("four_weeks")
    )


def month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month-over-month failure changes per machine, including drops to zero."""
    dataset = Dataset(spark, data_dir)
    return compute_monthly_changes(dataset.failures, dataset.sensor_map)


def level_mix_by_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report errors and warnings per machine and month; the monthly reports combine the two."""
    dataset = Dataset(spark, data_dir)
    return count_log_levels(dataset.log_lines, dataset.sensor_map)


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each group's failures by hour of the week, for shift planning."""
    return compute_hour_of_week_profile(Dataset(spark, data_dir).fleet)


def daily_failure_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each group's daily failures, flagging days above four times the trailing mean."""
    return detect_spikes(Dataset(spark, data_dir).fleet)
