"""Column expressions shared by the readers and operators. Every function returns a ``Column``
built from Spark's built-in functions, so it stays inside whole-stage code generation."""
from fanpulse.functions.time import (
    archive_time,
    clock_minute,
    day_of,
    epoch_ms_to_ts,
    iso_time,
    month_index,
    month_of,
    ts_to_epoch_ms,
)

__all__ = [
    "archive_time",
    "clock_minute",
    "day_of",
    "epoch_ms_to_ts",
    "iso_time",
    "month_index",
    "month_of",
    "ts_to_epoch_ms",
]
