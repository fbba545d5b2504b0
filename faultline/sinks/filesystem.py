"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def partition_name(column: str, value: int | bool | None) -> str:
    """Return the Hive-style partition directory name for a column value."""
    return f"{column}={'__HIVE_DEFAULT_PARTITION__' if value is None else str(value).lower()}"


class Folder:
    """A directory accessed with the session's Hadoop configuration. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._path_class(path)
        self._system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _path(self, name: str):
        return self._path_class(self._root, name)

    @property
    def mounted_path(self) -> str | None:
        """The directory's absolute path if it is on a local disk or a mount, otherwise None."""
        uri = self._system.makeQualified(self._root).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def exists(self, name: str) -> bool:
        return self._system.exists(self._path(name))

    def children(self, name: str = ".") -> list[str]:
        """Return the sorted entry names in ``name``, or an empty list if it doesn't exist."""
        if not self.exists(name):
            return []
        entries = self._system.listStatus(self._path(name))
        return sorted(entry.getPath().getName() for entry in entries)

    def make_folder(self, name: str) -> None:
        self._system.mkdirs(self._path(name))

    def rename(self, name: str, new_name: str, into: "Folder | None" = None) -> None:
        """Rename without overwriting, within this directory or ``into`` another."""
        target = (into or self)._path(new_name)
        if self._system.exists(target):
            raise FileExistsError(str(target))
        if not self._system.rename(self._path(name), target):
            raise OSError(f"Could not rename {self._path(name)} to {target}")

    def read_text(self, name: str) -> str:
        with closing(self._system.open(self._path(name))) as stream:
            return stream.readAllBytes().decode()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        with closing(self._system.create(self._path(temp_name), False)) as stream:
            stream.write(text.encode())
        self.rename(temp_name, name)
