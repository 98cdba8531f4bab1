"""Date and time expressions.

Source timestamps are timezone-naive wall-clock times. These functions avoid Spark functions that
convert through the session time zone, which would shift values around daylight saving transitions.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartveil.errors import ConfigurationError
from chartveil.functions.values import ColumnOrName, as_column


def parse_timestamp(text: str) -> Column:
    """Parse an ISO string like ``2022-01-01`` or ``2022-01-01 08:30`` as ``timestamp_ntz``."""
    try:
        parsed = datetime.fromisoformat(text)
    except ValueError:
        raise ConfigurationError(f"{text!r} is not a day such as 2022-01-01.") from None
    return F.lit(parsed.isoformat()).cast("timestamp_ntz")


def day_of(moment: ColumnOrName) -> Column:
    """Return the date part of a timestamp."""
    return as_column(moment).cast("date")


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count calendar days from ``start`` to ``end``, ignoring the time of day."""
    return F.datediff(day_of(end), day_of(start))


def shift_day(moment: ColumnOrName, days: ColumnOrName = "date_shift") -> Column:
    """Return the date shifted by the patient's offset."""
    return F.date_add(day_of(moment), as_column(days))


def shift_timestamp(moment: ColumnOrName, days: ColumnOrName = "date_shift") -> Column:
    """Shift a timestamp by the patient's offset, preserving its time of day."""
    return as_column(moment) + F.make_dt_interval(as_column(days))


def time_of_day(moment: ColumnOrName) -> Column:
    """Format the time as 24-hour ``HH:mm``, such as ``14:07``."""
    hours, minutes = (
        F.lpad(extract_part(moment).cast("string"), 2, "0")
        for extract_part in (F.hour, F.minute)
    )
    return F.concat(hours, F.lit(":"), minutes)


def clock_seconds(moment: ColumnOrName) -> Column:
    """Return wall-clock seconds since 1970-01-01, truncating fractional seconds."""
    days = F.unix_date(day_of(moment)).cast("bigint")
    return ((days * 24 + F.hour(moment)) * 60 + F.minute(moment)) * 60 + F.second(
        moment
    )
