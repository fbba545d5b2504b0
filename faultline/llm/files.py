"""Streaming PyArrow file I/O inside tasks, for formats that have no Spark writer.

The directory must be accessible to all executors: a shared mount, HDFS or an object store.
"""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from faultline.sinks.filesystem import Folder

_WRITE_BUFFER_BYTES = 1 << 20


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Fully qualify ``path`` using the session's Hadoop config so all executors resolve it alike."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def create_output_folder(spark: SparkSession, path: str) -> str:
    """Create an output directory and return its full URI. Raise ``FileExistsError`` if not empty."""
    output_dir = Folder(spark, path)
    if output_dir.children():
        raise FileExistsError(path)
    output_dir.make_folder(".")
    return resolve_uri(spark, path)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random access."""
    fs, path = _resolve_filesystem(uri)
    return fs.open_input_file(path)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically.

    Each attempt writes its own hidden temporary file and renames it on success, so a failed or
    duplicate task attempt never leaves a partial file at the final path.
    """
    fs, path = _resolve_filesystem(uri)
    parent_dir, filename = posixpath.split(path)
    temp_path = f"{parent_dir}/.{filename}.{uuid.uuid4().hex}"
    fs.create_dir(parent_dir)
    with fs.open_output_stream(temp_path, None, _WRITE_BUFFER_BYTES) as stream:
        yield stream
    fs.move(temp_path, path)
