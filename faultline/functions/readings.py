"""Validation and cleaning of the temperature and vibration readings in failure records."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnan, lit, stack, when

READING_COLUMNS = ("temperature", "vibration")

# A saturated sensor reports this magnitude or more.
SATURATION_LIMIT = 999


def is_finite(reading: Column | str) -> Column:
    """Check whether a reading is finite. NaN returns false as Spark orders it above infinity."""
    return F.abs(reading) < float("inf")


def null_if_not_finite(reading: str) -> Column:
    """Replace NaN and infinite readings with null."""
    return when(is_finite(reading), col(reading))


def is_in_sensor_range(reading: Column | str) -> Column:
    """Check whether a reading is within the sensor's measurement range."""
    return F.abs(reading) < SATURATION_LIMIT


def nan_to_null(reading: str) -> Column:
    """Replace NaN readings with null."""
    return when(~isnan(reading), col(reading))


def unpivot_readings() -> Column:
    """Return a generator that unpivots each failure into two ``(reading, reading_value)`` rows."""
    stack_args = [arg for name in READING_COLUMNS for arg in (lit(name), col(name))]
    return stack(lit(len(READING_COLUMNS)), *stack_args).alias(
        "reading", "reading_value"
    )
