"""A calendar month type and helpers for ``yyyyMM`` integer columns."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from faultline.functions.times import timestamp_ntz_literal


@dataclass(frozen=True, order=True)
class Month:
    """A calendar month."""

    year: int
    month: int

    def __post_init__(self) -> None:
        if not (date.min.year <= self.year <= date.max.year and 1 <= self.month <= 12):
            raise ValueError(f"Not a calendar month: {self.year}-{self.month}")

    def __str__(self) -> str:
        return f"{self.year:04}-{self.month:02}"

    @classmethod
    def parse(cls, text: str) -> "Month":
        """Parse a ``yyyy-MM`` string."""
        year, _, month = text.partition("-")
        return cls(int(year), int(month))

    @classmethod
    def from_number(cls, number: int) -> "Month":
        """Create a month from a ``yyyyMM`` integer."""
        return cls(*divmod(number, 100))

    @property
    def number(self) -> int:
        """The month as a ``yyyyMM`` integer."""
        return 100 * self.year + self.month

    @property
    def first_day(self) -> date:
        return date(self.year, self.month, 1)

    def holds(self, column: str) -> Column:
        """Return a timestamp range predicate for this month that Spark can push down to the scan."""
        start = timestamp_ntz_literal(self.first_day)
        return (col(column) >= start) & (col(column) < start + expr("INTERVAL 1 MONTH"))


# Reporting month used when the caller does not specify one.
DEFAULT_MONTH = Month(2020, 1)


def year_month(timestamp: Column | str) -> Column:
    """Convert a timestamp or date to a ``yyyyMM`` column named ``year_month``."""
    return (F.year(timestamp) * 100 + F.month(timestamp)).alias("year_month")


def previous_month(month: Column) -> Column:
    """Return the month before ``month`` as ``yyyyMM``."""
    return when(month % 100 == 1, month - 100 + 11).otherwise(month - 1)


def next_month(month: Column) -> Column:
    """Return the month after ``month`` as ``yyyyMM``."""
    return when(month % 100 == 12, month + 100 - 11).otherwise(month + 1)
