"""A versioned Parquet table with atomic commits.

An in-place overwrite deletes the old rows before the new ones are committed. Instead, each change
is written to a new ``version=N`` directory and committed by publishing a manifest that lists the
directories making up the table::

    failures/version=1/year_month=201912/
    failures/version=1/year_month=202001/    no longer referenced
    failures/version=2/year_month=202001/
    failures/version=2/_manifest.json

The manifest also stores the writer's ``progress``, such as a batch ID, so data and checkpoint are
committed together. Files are never modified or deleted. Concurrent writers are not supported.
"""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from faultline.sinks.filesystem import Folder, partition_name

_MANIFEST = "_manifest.json"
_VERSION_PREFIX = "version="

PartitionValue = int | bool | None


class VersionedTable:
    """A table at ``path``, optionally partitioned at creation by one integer or boolean column."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: str | None = None
    ) -> None:
        self.path = path
        self._spark = spark
        self._folder = Folder(spark, path)
        self._last_started = max(self._versions(), default=0)
        self._latest: dict = {}
        self.partition_by = self._manifest().get("partition_by", partition_by)
        if partition_by not in (None, self.partition_by):
            raise ValueError(f"The table at {path} is not divided by {partition_by}")

    @property
    def exists(self) -> bool:
        return bool(self._manifest())

    @property
    def version(self) -> int:
        """The latest committed version, or 0 if there is none."""
        return self._manifest().get("version", 0)

    @property
    def progress(self) -> int | None:
        """The most recently committed checkpoint, if any."""
        return self._manifest().get("progress")

    def has_reached(self, progress: int) -> bool:
        """Return whether the committed checkpoint is at or past ``progress``."""
        checkpoint = self.progress
        return checkpoint is not None and checkpoint >= progress

    def read(
        self,
        partitions: Iterable[PartitionValue] | None = None,
        version: int | None = None,
    ) -> DataFrame:
        """Read a snapshot of the table or the given partitions at ``version`` (default: latest)."""
        manifest = self._manifest() if version is None else self._manifest_of(version)
        if not manifest:
            raise FileNotFoundError(f"No table at {self.path}")
        schema = StructType.fromJson(manifest["schema"])
        folders = manifest["folders"]
        if partitions is not None:
            folders = list(filter(self._in_partitions(partitions), folders))
        if not folders:
            columns = [
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self._spark.range(0).select(*columns)
        reader = self._spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*[f"{self.path}/{name}" for name in folders]).select(
            *schema.names
        )

    def append(self, df: DataFrame, progress: int | None = None) -> None:
        """Append ``df`` to the table."""
        self._commit(df, lambda folder: False, progress)

    def replace(self, df: DataFrame, progress: int | None = None) -> None:
        """Overwrite the whole table with ``df``."""
        self._commit(df, lambda folder: True, progress)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Iterable[PartitionValue],
        progress: int | None = None,
    ) -> None:
        """Drop the given partitions and append ``df`` in a single commit."""
        self._commit(df, self._in_partitions(partitions), progress)

    def merge(
        self,
        updates: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        progress: int | None = None,
    ) -> None:
        """Upsert ``updates`` by rewriting affected partitions as ``merge_fn(existing + updates)``.

        Finding those partitions takes an extra pass, so materialize expensive ``updates`` first.
        """
        if not self.exists:
            self.replace(merge_fn(updates), progress)
        elif self.partition_by is None:
            self.replace(merge_fn(self.read().unionByName(updates)), progress)
        else:
            partitions = [
                row[0] for row in updates.select(self.partition_by).distinct().collect()
            ]
            merged = merge_fn(self.read(partitions).unionByName(updates))
            self.replace_partitions(merged, partitions, progress)

    def revert(self, version: int) -> None:
        """Restore the table to ``version``. This is a metadata-only operation."""
        if version != self.version:
            self._publish(
                {**self._manifest_of(version), "version": self._last_started + 1}
            )

    def compact(self) -> None:
        """Rewrite the table as a single version to consolidate many small appends."""
        self.replace(self.read())

    def unused_folders(self) -> list[str]:
        """List superseded or uncommitted directories, for cleanup while no job uses the table."""
        manifest = self._manifest()
        in_use = set(manifest.get("folders", []))
        unused = []
        for version in self._versions():
            folders = self._folders_of(version)
            if version != manifest.get("version") and in_use.isdisjoint(folders):
                folders = [f"{_VERSION_PREFIX}{version}"]
            unused += [f"{self.path}/{name}" for name in folders if name not in in_use]
        return unused

    def _folders_of(self, version: int) -> list[str]:
        root = f"{_VERSION_PREFIX}{version}"
        if self.partition_by is None:
            return [root]
        names = self._folder.children(root)
        return [
            f"{root}/{name}"
            for name in names
            if name.startswith(f"{self.partition_by}=")
        ]

    def _in_partitions(
        self, partitions: Iterable[PartitionValue]
    ) -> Callable[[str], bool]:
        """Return a predicate that matches the directories of the given partitions."""
        if self.partition_by is None:
            raise ValueError(f"The table at {self.path} has no partitions")
        suffixes = tuple(
            f"/{partition_name(self.partition_by, value)}" for value in partitions
        )
        return lambda folder: folder.endswith(suffixes)

    def _versions(self) -> list[int]:
        """Return all version numbers, newest first, including uncommitted ones."""
        names = [
            name for name in self._folder.children() if name.startswith(_VERSION_PREFIX)
        ]
        return sorted(
            (int(name.removeprefix(_VERSION_PREFIX)) for name in names), reverse=True
        )

    def _manifest(self) -> dict:
        """Return the latest manifest, checking only versions newer than the cached one."""
        while self._folder.exists(f"{_VERSION_PREFIX}{self._last_started + 1}"):
            self._last_started += 1
        newer_versions = range(self._last_started, self._latest.get("version", 0), -1)
        self._latest = next(
            filter(None, map(self._manifest_of, newer_versions)), self._latest
        )
        return self._latest

    def _manifest_of(self, version: int) -> dict:
        name = f"{_VERSION_PREFIX}{version}/{_MANIFEST}"
        return (
            json.loads(self._folder.read_text(name))
            if self._folder.exists(name)
            else {}
        )

    def _publish(self, manifest: dict) -> None:
        name = f"{_VERSION_PREFIX}{manifest['version']}/{_MANIFEST}"
        self._folder.publish_text(name, json.dumps(manifest))

    def _commit(
        self, df: DataFrame, should_drop: Callable[[str], bool], progress: int | None
    ) -> None:
        prev_manifest = self._manifest()
        retained_folders = [
            folder
            for folder in prev_manifest.get("folders", [])
            if not should_drop(folder)
        ]
        schema = (
            StructType.fromJson(prev_manifest["schema"])
            if retained_folders
            else df.schema
        )
        if dict(df.dtypes) != {
            field.name: field.dataType.simpleString() for field in schema
        }:
            raise ValueError(
                f"{df.schema.simpleString()} does not fit the table at {self.path}"
            )

        version = self._last_started + 1
        df.write.parquet(
            f"{self.path}/{_VERSION_PREFIX}{version}", partitionBy=self.partition_by
        )
        manifest = {
            "version": version,
            "schema": schema.jsonValue(),
            "partition_by": self.partition_by,
            "folders": retained_folders + self._folders_of(version),
            "progress": prev_manifest.get("progress") if progress is None else progress,
        }
        self._publish(manifest)
