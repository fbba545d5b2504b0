"""Restore archived deliveries to raw files so they can be ingested like new deliveries.

A data folder stores deliveries as tables: one row per line for logs, one row per file for exports.
"""

import uuid
from pathlib import Path

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    lit,
    regexp_extract,
    when,
    zeroifnull,
)

from faultline.functions.times import epoch_micros
from faultline.sinks.filesystem import Folder

# On a local filesystem, Hadoop writes a hidden checksum next to each file and then refuses to read
# files that were repaired manually. These writer options disable the checksums.
_NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def restore_log_files(log_lines: DataFrame, output_dir: str) -> str:
    """Write all archived lines to log files in a new ``output_dir`` and return its path."""
    line = col("line_text")
    # Readers strip a byte order mark at the start of a file. Prepend a blank line to preserve it.
    bom_safe = when(line.startswith("\ufeff"), concat(lit("\n"), line)).otherwise(line)
    log_lines.select(bom_safe).write.options(**_NO_CHECKSUM_FILES).text(output_dir)
    return output_dir


def restore_export_files(
    files: DataFrame, output_dir: str, keep_ids: bool = False
) -> str:
    """Write each archived export to its own file under a new ``output_dir`` and return that path.

    ``keep_ids`` encodes each file's ID in its path. On a local or mounted filesystem, the ID goes
    in the file name. Other filesystems need a subdirectory per file, which slows down listing.
    """
    # File creation dominates the cost, not data volume, so even a small table needs all cores.
    repartitioned = files.repartition(
        files.sparkSession.sparkContext.defaultParallelism, "file_id"
    )
    target = Folder(files.sparkSession, output_dir)
    if target.mounted_path and not target.exists("."):
        _write_to_mount(repartitioned, target, keep_ids)
        return output_dir
    # An unpartitioned write can emit an empty file, which would be mistaken for a failed export.
    partition_col = (col("file_id") if keep_ids else lit("any")).alias("file_id")
    writer = repartitioned.select(partition_col, "file_text").write.partitionBy(
        "file_id"
    )
    writer.options(maxRecordsPerFile=1, **_NO_CHECKSUM_FILES).text(
        output_dir, lineSep="\r\n"
    )
    return output_dir


def _write_to_mount(files: DataFrame, target: Folder, keep_ids: bool) -> None:
    """Write files directly from the tasks to a staging directory, then rename it to commit.

    On a mount, Spark's writer spawns a process per file and directory to set its permissions.
    """
    target.make_folder("_unfinished")
    staging_dir = Path(target.mounted_path, "_unfinished")

    # Nested so that it is pickled by value and executors don't need to import this package.
    def write_partition(rows):
        partition_id = TaskContext.get().partitionId()
        tmp_path = staging_dir / f".{uuid.uuid4().hex}"
        for index, (file_id, content) in enumerate(rows):
            id_suffix = f"-file_id={file_id}" if keep_ids else ""
            tmp_path.write_bytes((content or b"") + b"\r\n")
            tmp_path.replace(
                staging_dir / f"part-{partition_id:05}-{index:07}{id_suffix}.txt"
            )

    # Sort so that a retried task produces the same file names.
    contents = files.select("file_id", col("file_text").cast("binary"))
    contents.sortWithinPartitions(*contents.columns).foreachPartition(write_partition)
    target.rename("_unfinished", "files")


def with_archived_file_id(rows: DataFrame) -> DataFrame:
    """Replace the path in ``file_id`` with the archive ID that ``keep_ids`` encoded in it."""
    archive_id = regexp_extract("file_id", r"file_id=(-?\d+)(\.txt|/[^/=]*)$", 1).cast(
        "long"
    )
    return rows.withColumn("file_id", archive_id)


def delivery_number(rows: DataFrame, arrival_col: str, deliveries: int) -> Column:
    """Return a zero-based delivery index by splitting ``arrival_col`` into equal-width buckets."""
    bounds = [
        zeroifnull(epoch_micros(agg_fn(arrival_col))) for agg_fn in (F.min, F.max)
    ]
    min_micros, max_micros = rows.agg(*bounds).first()
    bucket_width = (max_micros - min_micros) // deliveries + 1
    return call_function(
        "div", epoch_micros(arrival_col) - min_micros, lit(bucket_width)
    )
