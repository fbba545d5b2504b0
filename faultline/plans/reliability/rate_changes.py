"""Change point detection for machine failure rates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    date_diff,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
)

from faultline.functions.times import DAY, timestamp_ntz_literal
from faultline.operators.ranking import top_n_per_key
from faultline.plans.fleet import count_daily_machine_failures
from faultline.sources.dataset import Dataset


def find_rate_changes(
    failures: DataFrame,
    sensor_map: DataFrame,
    first_day: date,
    last_day: date,
    min_segment_days: int = 14,
    min_failures: int = 30,
) -> DataFrame:
    """Find the least-squares change point that splits each machine's daily counts into two segments.

    With ``before`` of ``total`` failures in the first ``k`` of ``n`` days, a split lowers the sum
    of squares in proportion to ``(before * n - total * k)**2 / (k * (n - k))``. This gain is convex
    in ``k`` between two failure days, so only splits adjacent to them can be optimal. Gains are
    compared exactly, as an integer quotient and remainder, so ties resolve to the earliest split.
    """
    n = (last_day - first_day).days + 1
    event_time = col("log_date")
    in_period = (event_time >= timestamp_ntz_literal(first_day)) & (
        event_time < timestamp_ntz_literal(last_day + DAY)
    )
    machine_window = Window.partitionBy("equipment_id")
    day_window = machine_window.orderBy("day")
    daily_counts = (
        count_daily_machine_failures(failures.filter(in_period), sensor_map)
        .withColumn("day", date_diff("log_day", lit(first_day)))
        .select(
            "*",
            F.sum("failures").over(day_window).alias("so_far"),
            F.sum("failures").over(machine_window).alias("total"),
            lead("day", default=n).over(day_window).alias("next_day"),
        )
        .filter(col("total") >= min_failures)
    )
    # All splits in [low, high] have the same cumulative failure count. There is one such range
    # after each failure day, plus one before the first.
    split_ranges = daily_counts.selectExpr(
        "equipment_id",
        "total",
        "stack(2, day + 1, next_day, so_far, 0, if(so_far = failures, day, -1), 0L)"
        " AS (low, high, before)",
    ).withColumns(
        {
            "low": greatest("low", lit(min_segment_days)),
            "high": least("high", lit(n - min_segment_days)),
        }
    )
    candidate_splits = (
        split_ranges.filter("low <= high")
        .withColumn("k", explode(array("low", "high")))
        .selectExpr(
            "*",
            f"{n} - k AS rest",
            f"CAST(before * {n} - total * k AS DECIMAL(16, 0)) AS excess",
        )
        .selectExpr("*", "excess * excess % (k * rest) AS remainder")
    )
    order_by = [
        expr("(excess * excess - remainder) / (k * rest)").desc(),
        expr("double(remainder) / (k * rest)").desc(),
        "k",
    ]
    return top_n_per_key(candidate_splits, ["equipment_id"], order_by, 1).select(
        "equipment_id",
        date_add(lit(first_day), col("k")).alias("change_day"),
        expr("before / k AS rate_before"),
        expr("(total - before) / rest AS rate_after"),
    )


def failure_rate_change(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2019, 10, 1),
    last_day: date = date(2020, 3, 31),
) -> DataFrame:
    """Report the strongest change point in each machine's failure rate within the date range."""
    dataset = Dataset(spark, data_dir)
    return find_rate_changes(dataset.failures, dataset.sensor_map, first_day, last_day)
