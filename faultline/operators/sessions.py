"""Sessionization: split each key's events wherever inactivity exceeds a given gap.

Two events in a time bucket as wide as the gap always share a session. Events are therefore
aggregated into buckets before sorting, and the window that merges them sees one row per bucket:
17,520 a year for a 30-minute gap, no matter how many events the key has.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from faultline.functions.times import time_bucket


def aggregate_bucket_spans(
    events: DataFrame, key: str, time_col: str, gap: timedelta, *aggregates: Column
) -> DataFrame:
    """Return ``started_at``, ``ended_at`` and ``aggregates`` per key and time bucket (``cell``)."""
    return events.groupBy(key, time_bucket(time_col, gap).alias("cell")).agg(
        F.min(time_col).alias("started_at"),
        F.max(time_col).alias("ended_at"),
        *aggregates
    )


def sessionize_spans(spans: DataFrame, key: str, gap: timedelta) -> DataFrame:
    """Assign spans, which may overlap, to sessions.

    Adds ``session_start`` and, on each session's first span, the ``pause`` since the previous one.
    """
    window = Window.partitionBy(key).orderBy("started_at")
    latest_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    pause = col("pause")
    start_marker = when(pause.isNull() | (pause > gap), col("started_at"))
    return spans.withColumn("pause", col("started_at") - latest_end).withColumns(
        {
            "session_start": F.max(start_marker).over(window),
            "pause": when(pause > gap, pause),
        }
    )
