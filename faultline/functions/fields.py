"""Column expressions for parsing raw text fields from input files."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    trim,
    when,
)

# Strings that represent a missing value in input files.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")

# Spark accepts year 0, which is not a valid calendar year, so neither timestamp pattern captures it.
_DASHED_TIMESTAMP_PATTERN = (
    r"0000-\d\d?-\d|(\d{4}-\d\d?-\d\d?(?:[ T]\d\d?:\d\d?:\d\d?)?)"
)
_COMPACT_TIMESTAMP_PATTERN = r"^(?:(?!0000)(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)|\d*)$"
_DECIMAL_NUMBER_PATTERN = r"[+-]?\d*\.?\d+"


def prevent_filter_pushdown(column: Column) -> Column:
    """Wrap ``column`` in a generator to block filter pushdown. Use at most once per ``select``.

    Pushdown inlines the expression behind each column that a predicate references, so a date range
    filter would parse every date three more times. The optimizer cannot push it past a generator.
    """
    return explode(array(column))


def null_if_missing(field: Column) -> Column:
    """Replace values in :data:`MISSING_TOKENS` with null."""
    return when(~field.isin(*MISSING_TOKENS), field)


def keep_digits_and_signs(field: Column | str) -> Column:
    """Remove all characters except ASCII digits, ``+`` and ``-``."""
    return regexp_replace(field, r"[^0-9+-]+", "")


def extract_first_number(field: Column | str) -> Column:
    """Return the first decimal number in the field, or null if there is none."""
    return regexp_substr(field, lit(_DECIMAL_NUMBER_PATTERN)).cast("double")


def parse_compact_timestamp(field: Column | str) -> Column:
    """Parse the field's digits as a ``yyyyMMddHHmmss`` timestamp, returning null if invalid."""
    formatted = regexp_replace(
        regexp_replace(field, r"\D+", ""),
        _COMPACT_TIMESTAMP_PATTERN,
        "$1-$2-$3 $4:$5:$6",
    )
    return nullif(formatted, lit("-- ::")).try_cast("timestamp_ntz")


def extract_first_timestamp(field: Column | str) -> Column:
    """Parse the first dashed date or timestamp, falling back to :func:`parse_compact_timestamp`."""
    dashed_match = nullif(regexp_extract(field, _DASHED_TIMESTAMP_PATTERN, 1), lit(""))
    return coalesce(
        dashed_match.try_cast("timestamp_ntz"), parse_compact_timestamp(field)
    )


def is_error_level(field: Column | str) -> Column:
    """Return true for ERROR, false for WARNING and null otherwise, ignoring case and padding."""
    level = lower(trim(field))
    return when(level.isin("error", "warning"), level == "error")
