"""A plain Parquet table partitioned by month, readable directly by any Parquet reader.

An in-place overwrite deletes the old rows before the new ones are committed. Instead, new
partitions are staged next to the table, a commit plan is written, and the directories are swapped::

    failures/year_month=202001/
    failures.changes/2/new/year_month=202001/    staged until moved into the table
    failures.changes/2/old/year_month=202001/    the replaced partition
    failures.changes/2/plan.json

A change interrupted before its plan is written has no effect; one interrupted later is rolled
forward on the next access through this class. External readers may briefly miss a partition during
the swap; use a versioned table if that matters. Replaced partitions are retained because the
library never deletes files. Concurrent writers are not supported.
"""

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract
from pyspark.sql.types import IntegerType, StructField, StructType

from faultline.sinks.filesystem import Folder, partition_name

_PARTITION_COLUMN = "year_month"


class MonthPartitionedTable:
    """A table at ``path`` with the columns of ``schema`` plus a ``year_month`` partition column."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.path = path.rstrip("/")
        self._spark = spark
        self._schema = StructType(
            [*schema, StructField(_PARTITION_COLUMN, IntegerType())]
        )
        self._live = Folder(spark, self.path)
        self._changes = Folder(spark, f"{self.path}.changes")

    def read(self) -> DataFrame:
        """Read the table. The result is not a snapshot, so a later write invalidates it."""
        self._complete_last_change()
        return self._spark.read.schema(self._schema).parquet(self.path)

    def files(self) -> DataFrame:
        """Return the ``year_month`` and ``path`` of each data file."""
        self._complete_last_change()
        month = regexp_extract(
            "path", rf"/{_PARTITION_COLUMN}=(-?\d+)/[^/]*$", 1
        ).try_cast("int")
        listing = self._spark.read.load(
            self.path, "binaryFile", recursiveFileLookup=True
        )
        return listing.select(month.alias(_PARTITION_COLUMN), "path")

    def append(self, df: DataFrame) -> None:
        """Append ``df`` as new data files."""
        self._complete_last_change()
        df.select(*self._schema.names).write.parquet(
            self.path, "append", partitionBy=_PARTITION_COLUMN
        )

    def replace(
        self,
        df: DataFrame,
        months: Iterable[int | None] | None = None,
        max_records_per_file: int = 0,
    ) -> None:
        """Overwrite the partitions in ``df`` and ``months``, or all of them if ``months`` is None.

        Other partitions are left untouched. A ``max_records_per_file`` of 0 means no limit.
        """
        change_id = str(self._complete_last_change() + 1)
        writer = df.select(*self._schema.names).write.option(
            "maxRecordsPerFile", max_records_per_file
        )
        writer.parquet(
            f"{self.path}.changes/{change_id}/new", partitionBy=_PARTITION_COLUMN
        )

        staged = _list_month_partitions(self._changes, f"{change_id}/new")
        to_replace = _list_month_partitions(self._live, ".")
        if months is not None:
            to_replace = sorted(
                {
                    *staged,
                    *(partition_name(_PARTITION_COLUMN, month) for month in months),
                }
                & set(to_replace)
            )
        self._changes.make_folder(f"{change_id}/old")
        self._changes.publish_text(
            f"{change_id}/plan.json", json.dumps({"old": to_replace, "new": staged})
        )
        self._complete_last_change()

    def _complete_last_change(self) -> int:
        """Apply any pending steps of the latest commit plan and return its change ID."""
        self._live.make_folder(".")
        change_id = max(
            map(int, filter(str.isdigit, self._changes.children())), default=0
        )
        entries = self._changes.children(str(change_id))
        if "plan.json" in entries and "done" not in entries:
            plan = json.loads(self._changes.read_text(f"{change_id}/plan.json"))
            for name in sorted({*plan["old"], *plan["new"]}):
                if name in plan["old"] and not self._changes.exists(
                    f"{change_id}/old/{name}"
                ):
                    self._live.rename(
                        name, f"{change_id}/old/{name}", into=self._changes
                    )
                if self._changes.exists(f"{change_id}/new/{name}"):
                    self._changes.rename(
                        f"{change_id}/new/{name}", name, into=self._live
                    )
            self._changes.make_folder(f"{change_id}/done")
        return change_id


def _list_month_partitions(folder: Folder, name: str) -> list[str]:
    return [
        child
        for child in folder.children(name)
        if child.startswith(f"{_PARTITION_COLUMN}=")
    ]
