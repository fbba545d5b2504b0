"""Spark session utilities, including a shared directory for intermediate results.

The directory is ``spark.checkpoint.dir``, which is accessible to all executors and survives
executor loss. Each Spark application writes under its own ``faultline/APPLICATION_ID``. The library
never deletes these files, since returned DataFrames may still read them; set a retention policy.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in the driver process."""
    return spark.sparkContext.master.split("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    path = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if path is None:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="faultline-"))
        path = spark.sparkContext.getCheckpointDir()
    return path.rstrip("/")


def unique_name(label: str) -> str:
    """Return ``label`` with a random UUID suffix."""
    return f"{label}_{uuid.uuid4().hex}"


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique, unused path under the shared directory."""
    app_id = spark.sparkContext.applicationId
    return f"{shared_folder(spark)}/faultline/{app_id}/{unique_name(label)}"


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to the shared directory and return a DataFrame that reads it back.

    This truncates the lineage and survives executor loss. The Parquet copy also provides size
    statistics for join planning and enables column and partition pruning downstream.
    """
    spark = df.sparkSession
    path = new_folder(spark, "step")
    df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently so that a small step doesn't leave the cluster idle.

    Results are returned in input order. If a step fails, its error is raised after all finish.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


@contextmanager
def session_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session configuration, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
