"""Calendar and clock parts of click times.

Click times are wall-clock values without a zone (``timestamp_ntz``), so every
part below is independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def parse_click_time(col: Column | str) -> Column:
    """Parse text such as ``2026-02-10 7:15:32`` or ``... UTC`` to ``timestamp_ntz``.

    A plain cast accepts one-digit hours and a trailing zone suffix; the value
    is kept as the same wall-clock time.  Text that is not a time gives null.
    """
    c = F.col(col) if isinstance(col, str) else col
    text = F.regexp_replace(F.trim(c.cast("string")), r"\s+UTC$", "")
    return text.try_cast("timestamp_ntz")


def calendar_parts(col: Column | str = "click_time") -> dict[str, Column]:
    """Hour (0-23), day of week (Monday = 0 .. Sunday = 6) and day of year (1-366)."""
    c = F.col(col) if isinstance(col, str) else col
    return {
        "hour": F.hour(c).cast("long"),
        "dow": F.weekday(c).cast("long"),
        "doy": F.dayofyear(c).cast("long"),
    }


def clock_parts(col: Column | str = "click_time") -> dict[str, Column]:
    """Day of month, hour, minute and whole second."""
    c = F.col(col) if isinstance(col, str) else col
    return {
        "day": F.dayofmonth(c).cast("long"),
        "hour": F.hour(c).cast("long"),
        "minute": F.minute(c).cast("long"),
        "second": F.floor(F.second(c)).cast("long"),
    }


def event_time(col: Column | str) -> Column:
    """Turn a wall-clock ``timestamp_ntz`` into a ``timestamp`` instant read as UTC.

    Streaming watermarks and time windows need ``timestamp``; going through
    epoch microseconds keeps the result independent of the session zone.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch_ntz(), c))


def wall_clock(col: Column | str) -> Column:
    """Inverse of :func:`event_time`: a UTC instant back to a ``timestamp_ntz``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), _epoch_ntz())
