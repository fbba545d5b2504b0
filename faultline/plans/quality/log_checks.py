"""Data quality checks to run on incoming log lines before loading."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    count,
    count_distinct,
    expr,
    lit,
    min_by,
    nullif,
    regexp_replace,
    sha2,
    size,
    split,
    struct,
    substring,
    when,
    xxhash64,
)

from faultline.functions.fields import (
    parse_compact_timestamp,
    keep_digits_and_signs,
    extract_first_number,
    extract_first_timestamp,
)
from faultline.functions.readings import READING_COLUMNS
from faultline.operators.joins import skew_safe_join
from faultline.operators.ranking import with_row_number
from faultline.schemas import FAILURE, LOG_FIELDS
from faultline.sinks.layout import Screened, is_overlong
from faultline.sinks.versioned import VersionedTable
from faultline.sources.dataset import Dataset
from faultline.sources.failure_log import clean_lines, split_fields
from faultline.workspace import materialize, new_folder, run_concurrently

# An alphanumeric token containing a digit. Possessive quantifiers avoid backtracking on long lines.
_TOKEN_WITH_DIGIT = r"(?<![A-Za-z0-9])[A-Za-z]*+[0-9][A-Za-z0-9]*+"


def validate_lines(log_lines: DataFrame) -> Screened:
    """Split lines into cleaned failures and rejected lines with their first rejection ``reason``."""
    field_count = size(split("line_text", "\t", len(LOG_FIELDS)))
    is_sensor_missing = expr("sensor_id IS NULL OR sensor_id = ''")
    reason = (
        when(field_count < len(LOG_FIELDS), "short_line")
        .when(col("log_date").isNull(), "bad_date")
        .when(is_sensor_missing | is_overlong("sensor_id"), "bad_sensor")
        .when(expr("temperature IS NULL OR vibration IS NULL"), "bad_reading")
    )
    cleaned = clean_lines(log_lines, ["file_id", "line_no", "line_text"])
    rejected_text = when(col("reason").isNotNull(), col("line_text"))
    validated = materialize(
        cleaned.withColumn("reason", reason).withColumn("line_text", rejected_text)
    )
    return Screened(
        accepted=validated.filter("reason IS NULL").drop("line_text", "reason"),
        rejected=validated.filter("reason IS NOT NULL").drop(*FAILURE.names),
    )


def write_validated_lines(
    log_lines: DataFrame,
    accepted_table: VersionedTable,
    quarantine_table: VersionedTable,
) -> None:
    """Validate a batch of log lines and overwrite the accepted and quarantine tables."""
    validated = validate_lines(log_lines)
    run_concurrently(
        log_lines.sparkSession,
        lambda: accepted_table.replace(validated.accepted),
        lambda: quarantine_table.replace(validated.rejected),
    )


def _filter_duplicate_fingerprints(files: DataFrame) -> DataFrame:
    """Return files that share a ``fingerprint``, each with the lowest file ID in its group."""
    duplicate_groups = (
        files.groupBy("fingerprint")
        .agg(F.min("file_id").alias("original_file_id"), count("*").alias("files"))
        .filter("files > 1")
    )
    return skew_safe_join(files, duplicate_groups, "fingerprint")


def _compute_fingerprints(lines: DataFrame, hashes: list[Column]) -> DataFrame:
    """Fingerprint each file by line count and summed line hashes, without collecting its lines."""
    hash_sums = [
        F.sum(value.cast("decimal(20,0)")).alias(f"sum_{i}")
        for i, value in enumerate(hashes)
    ]
    fingerprint = struct(count("*").alias("n_lines"), *hash_sums).alias("fingerprint")
    return materialize(lines.groupBy("file_id").agg(fingerprint))


def find_duplicate_files(log_lines: DataFrame) -> DataFrame:
    """Find files with the same sequence of lines as a file with a lower ID.

    A cheap, order-independent fingerprint rules out nearly all files first. Only the remaining
    candidates have their lines numbered and compared using SHA-256 digests of position and text.
    """
    lines = log_lines.select("file_id", "line_no", "line_text")
    candidates = _filter_duplicate_fingerprints(
        _compute_fingerprints(lines, [xxhash64("line_text")])
    ).select("file_id")
    candidate_lines = skew_safe_join(lines, materialize(candidates), "file_id")
    line_digests = with_row_number(candidate_lines, ["file_id"], ["line_no"]).select(
        "file_id", sha2(concat_ws(":", "position", "line_text"), 256).alias("digest")
    )
    digest_chunks = [
        conv(substring("digest", start, 16), 16, 10) for start in range(1, 64, 16)
    ]
    return (
        _filter_duplicate_fingerprints(
            _compute_fingerprints(line_digests, digest_chunks)
        )
        .filter("file_id != original_file_id")
        .select("file_id", "original_file_id", "fingerprint.n_lines")
    )


def profile_line_patterns(log_lines: DataFrame) -> DataFrame:
    """Group lines by pattern, masking every token that contains a digit with ``9``."""
    pattern = regexp_replace("line_text", _TOKEN_WITH_DIGIT, "9").alias("shape")
    return log_lines.groupBy(pattern).agg(
        count("*").alias("n_lines"),
        count_distinct("file_id").alias("n_files"),
        F.min("received_at").alias("first_received_at"),
        min_by("line_text", struct("file_id", "line_no")).alias("example"),
    )


def count_cleaning_differences(log_lines: DataFrame) -> DataFrame:
    """Compare corrected and legacy cleaning of the date and each reading; count lines by outcome."""

    def compare_with_legacy(name: str) -> Column:
        corrected = col(name)
        legacy = col(f"legacy_{name}")
        comparison = (
            when(corrected.isNull() & legacy.isNull(), "both_missing")
            .when(corrected.isNull(), "only_as_written")
            .when(legacy.isNull(), "only_corrected")
            .when(corrected == legacy, "equal")
            .otherwise("different")
        )
        return comparison.alias(name)

    parsed_columns = {
        "log_date": extract_first_timestamp("log_date"),
        "legacy_log_date": parse_compact_timestamp("log_date"),
    }
    for name in READING_COLUMNS:
        parsed_columns[name] = extract_first_number(name)
        # Scrubbed text contains only digits and signs, so the cast succeeds only for integers.
        parsed_columns[f"legacy_{name}"] = nullif(
            keep_digits_and_signs(name), lit("")
        ).try_cast("double")
    compared_columns = ["log_date", *READING_COLUMNS]
    return (
        split_fields(log_lines)
        .withColumns(parsed_columns)
        .groupBy(*map(compare_with_legacy, compared_columns))
        .count()
        .unpivot("count", compared_columns, "column_name", "outcome")
        .groupBy("column_name", "outcome")
        .agg(F.sum("count").alias("n_lines"))
    )


def quarantine_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and write valid log lines; quarantine and return invalid lines with a reason."""
    output_dir = new_folder(spark, "validated_lines")
    accepted_table = VersionedTable(spark, f"{output_dir}/accepted")
    quarantine_table = VersionedTable(spark, f"{output_dir}/quarantine")
    write_validated_lines(
        Dataset(spark, data_dir).log_lines, accepted_table, quarantine_table
    )
    return quarantine_table.read()


def resent_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report log files redelivered under a different ID, which would be double-counted."""
    return find_duplicate_files(Dataset(spark, data_dir).log_lines)


def log_line_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile log line formats to detect new or malformed ones before loading."""
    return profile_line_patterns(Dataset(spark, data_dir).log_lines)


def compare_cleanings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dates and readings that the legacy cleaning drops or corrupts."""
    return count_cleaning_differences(Dataset(spark, data_dir).log_lines)
