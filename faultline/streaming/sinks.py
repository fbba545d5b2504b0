"""Exactly-once writes from a stream to versioned tables."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, coalesce, col, desc, lit
from pyspark.sql.streaming import DataStreamWriter

from faultline.operators.joins import estimate_size_bytes
from faultline.operators.ranking import top_n_per_key
from faultline.sinks.versioned import VersionedTable


def write_batches(
    stream: DataFrame,
    table: VersionedTable,
    write_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Return a writer that calls ``write_batch`` for each micro-batch not committed to ``table``.

    ``write_batch(batch_df, batch_id)`` must finish by committing to ``table`` with ``batch_id`` as
    its progress, so that a batch Spark replays after a restart is detected and skipped.
    """

    def write_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_reached(batch_id):
            # Stateful operators save their state only when the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_df, batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(write_if_uncommitted)
    return writer.option("checkpointLocation", f"{table.path}/_checkpoint")


class WatermarkedTable(VersionedTable):
    """A result table whose rows accept late updates until the watermark marks them settled.

    An upsert rewrites only the unsettled rows, so its cost doesn't grow with the table's history.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, partition_by="settled")

    def results(self) -> DataFrame:
        """Return all rows, both settled and unsettled."""
        return self.read().drop("settled")

    def upsert(
        self,
        updates: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        time_col: str,
        watermark_delay: timedelta,
        batch_id: int,
    ) -> None:
        """Replace the unsettled rows with ``merge_fn`` applied to their union with ``updates``.

        A row is settled once its ``time_col`` is more than ``watermark_delay`` behind the latest
        stored value. An update that old indicates out-of-order input and fails the batch.
        """
        is_settled = lit(False)
        if self.exists:
            unsettled = self.read([False]).drop("settled")
            watermark = unsettled.agg(F.max(time_col) - watermark_delay).scalar()
            is_settled = coalesce(col(time_col) < watermark, is_settled)
            order_check = assert_true(
                ~is_settled, "Rows must come in their order of arrival"
            )
            updates = unsettled.unionByName(updates.filter(order_check.isNull()))
        merged = merge_fn(updates).withColumn("settled", is_settled)
        self.replace_partitions(merged, [False], progress=batch_id)


class MergeOnReadTable(VersionedTable):
    """A table with one current row per ``key``, where any key can be updated at any time.

    Upserts only append, and reads select the latest row per key. Every ``compact_every`` batches,
    the appended rows are compacted, together with the base rows if they exceed the base in size.
    Write cost therefore scales with the volume of updates rather than the size of the table.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: str, compact_every: int = 16
    ) -> None:
        super().__init__(spark, path, partition_by="is_recent")
        self._key, self._fold_every = key, compact_every

    def results(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._current(self.read()).drop("batch_id", "is_recent")

    def upsert(self, updates: DataFrame, batch_id: int) -> None:
        """Upsert ``updates``, which must contain one row per key."""
        df = updates.withColumn("batch_id", lit(batch_id).cast("long"))
        to_compact = []
        if self.exists and batch_id % self._fold_every == 0:
            delta_bytes, base_bytes = (
                estimate_size_bytes(self.read([is_recent]))
                for is_recent in (True, False)
            )
            to_compact = [True, False] if delta_bytes > base_bytes else [True]
            df = self._current(self.read(to_compact).drop("is_recent").unionByName(df))
        self.replace_partitions(
            df.withColumn("is_recent", lit(all(to_compact))), to_compact, batch_id
        )

    def _current(self, df: DataFrame) -> DataFrame:
        return top_n_per_key(df, [self._key], [desc("batch_id")], 1).drop("position")
