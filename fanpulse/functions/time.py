"""Decoding of the three time encodings and calendar keys, all in UTC.

- archive pages: text such as ``Sun Mar 01 12:00:00 +0000 2020``;
- timeline pages: epoch milliseconds;
- live envelopes: ISO-8601 text such as ``2020-11-19T22:05:06.000Z``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of an archive time: English day name, month name, day, clock, the fixed UTC offset, year.
ARCHIVE_TIME_SHAPE = (
    r"^(?i:Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Za-z]{3} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} \+0000 [0-9]{4}$"
)


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def archive_time(c: Column | str) -> Column:
    """Parse ``EEE MMM dd HH:mm:ss +0000 yyyy`` as a UTC timestamp; null when it does not parse.

    The day name carries no information beyond the date and the current parser refuses it in a
    pattern, so it is checked to be a day name and skipped; the rest is parsed with its offset,
    independent of the session zone.
    """
    s = _c(c)
    parsed = F.try_to_timestamp(F.substring(s, 5, 64), F.lit("MMM dd HH:mm:ss Z yyyy"))
    return F.when(s.rlike(ARCHIVE_TIME_SHAPE), parsed)


ISO_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?$"


def epoch_ms_to_ts(c: Column | str) -> Column:
    """Epoch milliseconds to a timestamp."""
    return F.timestamp_millis(_c(c))


def ts_to_epoch_ms(c: Column | str) -> Column:
    """A timestamp to epoch milliseconds."""
    return F.unix_millis(_c(c))


def iso_time(c: Column | str) -> Column:
    """ISO-8601 text to a timestamp: a full date, ``T``, a clock time, and ``Z`` or an offset, if any (else UTC);
    null for anything else, as for a clock time without a date."""
    s = _c(c)
    return F.when(s.rlike(ISO_TIME_SHAPE), F.try_to_timestamp(s))


def day_of(ts: Column | str) -> Column:
    """Calendar date of a timestamp in the session zone (the jobs run in UTC)."""
    return F.to_date(_c(ts))


def month_of(ts: Column | str) -> Column:
    """``yyyy-MM`` of a timestamp in the session zone (the jobs run in UTC)."""
    return F.date_format(_c(ts), "yyyy-MM")


def month_index(ts: Column | str, base_year: int = 2019) -> Column:
    """Months since January of ``base_year`` (January of that year is 0)."""
    t = _c(ts)
    return (F.year(t) - F.lit(base_year)) * 12 + F.month(t) - 1


def clock_minute(iso_text: Column | str) -> Column:
    """``HH:mm``: the five characters after the first ``T`` of an ISO time; the date is dropped.

    Null when the text has no ``T``.
    """
    s = _c(iso_text)
    pos = F.instr(s, "T")
    return F.when(pos > 0, F.substring(s, pos + 1, F.lit(5)))
