"""Throttle each key's events to enforce a minimum interval between them."""

from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, sort_array, struct

from faultline.functions.times import MICROSECOND, time_bucket


def throttle(
    events: DataFrame, key: str, time_col: str, min_interval: timedelta
) -> DataFrame:
    """Keep each key's first event, then each event at least ``min_interval`` after the last kept.

    Each selection depends on the previous one, but sorting is still distributed over time buckets
    of width ``min_interval``. At most one event per bucket is kept, so the only sequential work is
    one binary search per bucket, streamed in batches without loading a whole key into memory.
    """
    interval_micros = min_interval // MICROSECOND
    event_cols = [
        time_col,
        *[name for name in events.columns if name not in (key, time_col)],
    ]
    buckets = events.groupBy(
        key, time_bucket(time_col, min_interval).alias("_cell")
    ).agg(sort_array(collect_list(struct(*event_cols))).alias("_instants"))

    # Nested so that it is pickled by value and executors don't need to import this package.
    def throttle_batches(batches):
        current_key, next_allowed_at = None, None
        for batch in batches:
            columns = batch["_instants"].flatten().flatten()
            timestamps = columns[0].cast(pa.int64()).to_numpy()
            sizes = batch["_instants"].value_lengths().to_pylist()
            indices, end = [], 0
            for key_value, size in zip(batch[key].to_pylist(), sizes):
                start, end = end, end + size
                if key_value != current_key:
                    current_key = key_value
                    next_allowed_at = timestamps[start]
                next_index = start + timestamps[start:end].searchsorted(next_allowed_at)
                if next_index < end:
                    indices.append(next_index)
                    next_allowed_at = timestamps[next_index] + interval_micros
            indices = pa.array(indices, pa.int64())
            keys = batch[key].take(
                batch["_instants"].value_parent_indices().take(indices)
            )
            yield pa.record_batch(
                [keys, *[c.take(indices) for c in columns]], [key, *event_cols]
            )

    sorted_buckets = buckets.repartition(key).sortWithinPartitions(key, "_cell")
    return sorted_buckets.mapInArrow(
        throttle_batches, events.select(key, *event_cols).schema
    )
