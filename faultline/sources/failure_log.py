"""Parse failure logs, which have no header and six tab-separated fields per line.

Example line, with tabs shown as arrows::

    [2020-01-17 06:41:09]→ERROR→sensor[482]:→(temperature→118.36, vibration→-4.07)

All functions here also support streaming. Columns listed in ``keep`` pass through unchanged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import get, split, trim

from faultline.functions.fields import (
    parse_compact_timestamp,
    prevent_filter_pushdown,
    keep_digits_and_signs,
    extract_first_number,
    extract_first_timestamp,
    is_error_level,
    null_if_missing,
)
from faultline.schemas import LOG_FIELDS
from faultline.sources.files import read_lines


def split_fields(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Split each non-blank ``line_text`` into six string columns, ignoring extra fields.

    Spark's CSV reader is unsuitable because it interprets quotes and drops tab-only lines.
    """
    names = LOG_FIELDS.names
    fields = split("line_text", "\t", len(names) + 1).alias("_fields")
    field_cols = [
        null_if_missing(get("_fields", i)).alias(name) for i, name in enumerate(names)
    ]
    return (
        lines.filter(trim("line_text") != "")
        .select(*keep, fields)
        .select(*keep, *field_cols)
    )


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the log files under ``path`` and split each line into six string columns."""
    return split_fields(read_lines(spark, path))


def _cleaned_columns() -> list[Column]:
    return [
        prevent_filter_pushdown(extract_first_timestamp("log_date")).alias("log_date"),
        keep_digits_and_signs("sensor_id").alias("sensor_id"),
        extract_first_number("temperature").alias("temperature"),
        extract_first_number("vibration").alias("vibration"),
    ]


def clean_lines(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse non-blank lines of any log level into typed failures. Invalid fields become null."""
    return split_fields(lines, keep).select(*keep, *_cleaned_columns())


def clean_lines_with_level(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Like :func:`clean_lines`, plus ``is_error``: true for errors, false for warnings, else null."""
    is_error = is_error_level("error").alias("is_error")
    return split_fields(lines, keep).select(*keep, *_cleaned_columns(), is_error)


def scrub_lines(lines: DataFrame) -> DataFrame:
    """Parse failures with the legacy rules, which turn ``18.40`` into the string ``1840``."""
    text_cols = [
        keep_digits_and_signs(c).alias(c)
        for c in ("sensor_id", "temperature", "vibration")
    ]
    log_date = prevent_filter_pushdown(parse_compact_timestamp("log_date")).alias(
        "log_date"
    )
    return split_fields(lines).select(log_date, *text_cols)
