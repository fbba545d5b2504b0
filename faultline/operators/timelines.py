"""Time series operators that process each key's rows in time order.

A window partitioned by the key alone would send a hot sensor's entire history to one task. These
operators expect one row per key and timestamp and also partition by time slice. State crosses
slice boundaries through a short overlap or a few summary rows per slice, whose number is bounded
by the time range regardless of the row count.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    last,
    lead,
    lit,
    max_by,
    posexplode,
    sequence,
    struct,
    when,
)

from faultline.functions.times import DAY, MICROSECOND, epoch_micros, time_bucket
from faultline.operators.parts import PartitionPlan

# Slice width as a multiple of the overlap between slices.
_SLICE_TO_OVERLAP_RATIO = 8


def _assign_overlapping_slices(
    rows: DataFrame, time: str, lookback: timedelta
) -> DataFrame:
    """Assign each row a ``_slice``, copying it to the next slice if within its lookback."""
    slice_width = lookback * _SLICE_TO_OVERLAP_RATIO
    slices = sequence(
        time_bucket(time, slice_width), time_bucket(col(time) + lookback, slice_width)
    )
    return rows.select("*", posexplode(slices).alias("_lent", "_slice"))


def with_rolling_sum(
    df: DataFrame,
    key: str,
    time: str,
    weight: str,
    duration: timedelta,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the per-key sum of ``weight`` over ``(time - duration, time]``."""
    sliced = _assign_overlapping_slices(df, time, duration).withColumn(
        "_micros", epoch_micros(time)
    )
    slice_window = Window.partitionBy("_slice", key).orderBy("_micros")
    # Two cumulative sums take linear time; Spark would recompute a sliding frame for every row.
    running_window = slice_window.rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    expired_window = slice_window.rangeBetween(
        Window.unboundedPreceding, -(duration // MICROSECOND)
    )
    rolling_sum = F.sum(weight).over(running_window) - coalesce(
        F.sum(weight).over(expired_window), lit(0)
    )
    return (
        sliced.withColumn(output_col, rolling_sum)
        .filter("_lent = 0")
        .select(*df.columns, output_col)
    )


def forward_fill(
    df: DataFrame, key: str, time: str, values: Sequence[str], max_age: timedelta
) -> DataFrame:
    """Fill nulls in ``values`` with the key's last non-null value, if at most ``max_age`` old."""
    running_window = (
        Window.partitionBy("_slice", key)
        .orderBy(time)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    row_time = col(time)
    filled_cols = {}
    for value in values:
        last_seen_at = F.max(when(col(value).isNotNull(), row_time)).over(
            running_window
        )
        last_value = last(value, ignorenulls=True).over(running_window)
        filled_cols[value] = when(last_seen_at >= row_time - max_age, last_value)
    sliced = _assign_overlapping_slices(df, time, max_age)
    return sliced.withColumns(filled_cols).filter("_lent = 0").select(*df.columns)


def as_of_join(
    df: DataFrame, changes: DataFrame, key: str, time: str, value: str
) -> DataFrame:
    """Add the ``value`` of the key's latest change at or before each row, with no age limit.

    ``changes`` must have one row per key and time, with a non-null ``value``. Both inputs are read
    several times, so materialize them if they are expensive to compute.
    """
    day_slice = time_bucket(time, DAY).alias("_slice")
    probes = df.select("*", day_slice, lit(True).alias("_probe"))
    timeline = probes.unionByName(
        changes.select(key, time, value, day_slice), allowMissingColumns=True
    )
    partition_plan = PartitionPlan(timeline, key, "_slice")

    prior_days_window = (
        Window.partitionBy(key)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    changed_at = when(col("_probe").isNull(), col(time))
    opening_values = (
        partition_plan.deal(timeline, key, "_slice")
        .groupBy(key, "_slice")
        .agg(max_by(value, changed_at).alias(value))
        .transform(partition_plan.deal, key)
        .withColumn(value, last(value, ignorenulls=True).over(prior_days_window))
        .filter(col(value).isNotNull())
    )

    # Nulls sort first, so each day starts with its opening value and changes precede probes on ties.
    running_window = (
        Window.partitionBy("_slice", key)
        .orderBy(time, "_probe")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.unionByName(opening_values, allowMissingColumns=True)
        .transform(partition_plan.deal, "_slice", key)
        .withColumn(value, last(value, ignorenulls=True).over(running_window))
        .filter("_probe")
        .select(*df.columns, value)
    )


def compute_time_gaps(rows: DataFrame, key: str, time: str) -> DataFrame:
    """Return the interval ``gap`` before each distinct timestamp of a key, null for the first."""
    timestamps = (
        rows.select(key, time).distinct().withColumn("_slice", time_bucket(time, DAY))
    )
    # Intraday and cross-day gaps reuse this shuffle, so the input is computed only once.
    timestamps = timestamps.repartition("_slice", key)
    previous_time = lag(time).over(Window.partitionBy("_slice", key).orderBy(time))
    intraday_gaps = timestamps.select(key, (col(time) - previous_time).alias("gap"))

    day_bounds = timestamps.groupBy("_slice", key).agg(
        F.min(time).alias("_first"), F.max(time).alias("_last")
    )
    previous_end = lag("_last").over(Window.partitionBy(key).orderBy("_slice"))
    cross_day_gaps = day_bounds.select(key, (col("_first") - previous_end).alias("gap"))
    return intraday_gaps.filter(col("gap").isNotNull()).unionByName(cross_day_gaps)


def equal_runs(
    rows: DataFrame, key: str, time: str, values: Sequence[str]
) -> DataFrame:
    """Run-length encode each key's consecutive rows by ``values``, using null-safe equality.

    Rows must be distinct and are ordered by time, then values. Each run has the key, the values,
    ``length``, ``started_at``, ``ended_at`` and ``next_started_at`` (the start of the next run).
    """
    state = struct(*values)
    day_window = Window.partitionBy("_slice", key).orderBy(time, *values)
    has_changed = ~state.eqNullSafe(lag(state).over(day_window))
    segments = (
        rows.withColumn("_slice", time_bucket(time, DAY))
        .withColumns({"_changed": has_changed, "_next": lead(time).over(day_window)})
        .withColumn("_piece", count_if("_changed").over(day_window))
        .groupBy("_slice", key, "_piece", *values)
        .agg(
            F.min(time).alias("started_at"),
            F.max(time).alias("ended_at"),
            count("*").alias("length"),
            max_by("_next", time).alias("_next"),
        )
    )

    # Only a day's first and last segments can belong to a multi-day run. They share one window
    # partition per key (null ``_lane``), while interior segments stay partitioned by day.
    is_first_segment = col("_piece") == 1
    subpartition = when(~is_first_segment & col("_next").isNotNull(), col("_slice"))
    merge_window = Window.partitionBy(key, "_lane").orderBy("_slice", "_piece")
    continues_run = is_first_segment & state.eqNullSafe(lag(state).over(merge_window))
    next_start = coalesce("_next", lead("started_at").over(merge_window))
    return (
        segments.withColumn("_lane", subpartition)
        .withColumns({"_changed": ~continues_run, "_next": next_start})
        .withColumn("_run", count_if("_changed").over(merge_window))
        .groupBy(key, "_lane", "_run", *values)
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("length").alias("length"),
            max_by("_next", "ended_at").alias("next_started_at"),
        )
        .drop("_lane", "_run")
    )
