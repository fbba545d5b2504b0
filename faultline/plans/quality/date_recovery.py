"""Impute unparseable or implausible log timestamps from neighbouring lines in the same file."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc,
    call_function,
    coalesce,
    col,
    desc,
    greatest,
    isnull,
    last,
    lit,
    max_by,
    min_by,
    when,
)

from faultline.functions.times import is_plausible_timestamp
from faultline.sinks.versioned import VersionedTable
from faultline.sources.dataset import Dataset
from faultline.sources.failure_log import clean_lines
from faultline.workspace import materialize, new_folder


def _last_non_null(
    value: Column | str, partition_keys: list[str], order_by: Column
) -> Column:
    """Return the last non-null value before each row. An expanding frame runs in linear time."""
    window = (
        Window.partitionBy(*partition_keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return last(value, ignorenulls=True).over(window)


def recover_dates(log_lines: DataFrame, block_lines: int = 1 << 16) -> DataFrame:
    """Return all cleaned lines, with a ``fault`` and ``recovered_date`` for invalid timestamps.

    The recovered date is the later of the nearest valid timestamps before and after the line in
    its file, at any distance. Each window partition holds at most ``block_lines`` lines; values
    are propagated across blocks through one summary row per block.
    """
    log_date = col("log_date")
    fault = (
        when(log_date.isNull(), "undated")
        .when(~is_plausible_timestamp(log_date), "reset")
        .when(log_date > col("received_at"), "ahead")
    )
    cleaned = clean_lines(log_lines, ["file_id", "line_no", "received_at"])
    lines = materialize(cleaned.withColumn("fault", fault))
    lines_with_block = lines.withColumn(
        "block", call_function("div", "line_no", lit(block_lines))
    )

    is_valid = isnull("fault")
    block_keys = ["file_id", "block"]
    valid_line_no = when(is_valid, col("line_no"))
    valid_date = when(is_valid, log_date)
    adjacent_block_dates = (
        lines_with_block.groupBy(*block_keys)
        .agg(
            min_by(log_date, valid_line_no).alias("first"),
            max_by(log_date, valid_line_no).alias("last"),
        )
        .select(
            *block_keys,
            _last_non_null("last", ["file_id"], asc("block")).alias("before"),
            _last_non_null("first", ["file_id"], desc("block")).alias("after"),
        )
    )
    previous_date = coalesce(
        _last_non_null(valid_date, block_keys, asc("line_no")), "before"
    )
    next_date = coalesce(
        _last_non_null(valid_date, block_keys, desc("line_no")), "after"
    )
    recovered_date = when(~is_valid, greatest(previous_date, next_date)).alias(
        "recovered_date"
    )
    return lines_with_block.join(adjacent_block_dates, block_keys).select(
        *lines.columns, recovered_date
    )


def recover_log_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all lines after date recovery; return those with a sensor ID and an invalid date."""
    table = VersionedTable(spark, new_folder(spark, "dated_lines"))
    table.replace(recover_dates(Dataset(spark, data_dir).log_lines))
    invalid_lines = table.read().filter("fault IS NOT NULL AND sensor_id != ''")
    return invalid_lines.select(
        "file_id", "line_no", "sensor_id", "log_date", "fault", "recovered_date"
    )
