"""Explicit schemas. The library never uses schema inference.

IDs are strings and are compared exactly, so ``010`` is not ``10``. Timestamps have no time zone.
"""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_TIME = TimestampNTZType()
_NUMBER = DoubleType()
_INTEGER = LongType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Maximum string length, in characters, that a loaded table accepts.
MAX_TEXT_LENGTH = 100

LOG_LINES = _schema(
    file_id=_INTEGER, line_no=_INTEGER, received_at=_TIME, line_text=_TEXT
)
WHOLE_FILES = _schema(file_id=_INTEGER, file_text=_TEXT)

LOG_FIELDS = _schema(
    log_date=_TEXT,
    error=_TEXT,
    sensor_id=_TEXT,
    to_drop_column=_TEXT,
    temperature=_TEXT,
    vibration=_TEXT,
)
FAILURE = _schema(
    log_date=_TIME, sensor_id=_TEXT, temperature=_NUMBER, vibration=_NUMBER
)
STORED_FAILURES = StructType([*FAILURE.fields, StructField("loaded_at", _TIME)])

SENSOR_MAP = _schema(equipment_id=_TEXT, sensor_id=_TEXT)
EQUIPMENT = _schema(equipment_id=_TEXT, code=_TEXT, group_name=_TEXT)
SENSOR_MOVES = _schema(
    move_id=_INTEGER,
    sensor_id=_TEXT,
    equipment_id=_TEXT,
    moved_at=_TIME,
    received_at=_TIME,
)
