"""Time windows, time-of-day slots and window labels for wall-clock timestamps.

This module avoids ``date_format`` and ``date_trunc``. They convert a timezone-naive timestamp
through the session time zone, which shifts it if it falls in a daylight saving time gap.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowcast.functions import ColumnOrName, as_column
from flowcast.functions.text import TIME_PATTERN, extract_as
from flowcast.schemas import WINDOW_MINUTES

# Separates the window start and end in count files.
LABEL_SEPARATOR = "||"


def minute_of_day(timestamp: ColumnOrName) -> Column:
    """Return the minutes since midnight (0 to 1439), which identify the time-of-day slot."""
    return F.hour(timestamp) * 60 + F.minute(timestamp)


def add_minutes(timestamp: ColumnOrName, minutes: Column | int) -> Column:
    """Add minutes to a timestamp. A date is treated as midnight on that day."""
    return F.timestamp_add(
        "MINUTE", F.lit(minutes), as_column(timestamp).cast("timestamp_ntz")
    )


def window_start(timestamp: ColumnOrName, minutes: int = WINDOW_MINUTES) -> Column:
    """Floor a timestamp to a multiple of ``minutes`` since midnight."""
    return add_minutes(
        F.to_date(timestamp), F.floor(minute_of_day(timestamp) / minutes) * minutes
    )


def window_end(start: ColumnOrName, minutes: int = WINDOW_MINUTES) -> Column:
    """Return the exclusive end of the window, which is the start of the next one."""
    return add_minutes(start, minutes)


def format_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return F.substring_index(as_column(timestamp).cast("string"), ".", 1)


def format_window_label(start: ColumnOrName, minutes: int = WINDOW_MINUTES) -> Column:
    """A label such as ``2025-03-28 07:20:00||2025-03-28 07:40:00``."""
    end = window_end(start, minutes)
    return F.concat(
        format_timestamp(start), F.lit(LABEL_SEPARATOR), format_timestamp(end)
    )


def parse_window_label(label: ColumnOrName) -> Column:
    """Parse the start timestamp from a window label, allowing an optional opening bracket."""
    return extract_as(label, rf"\A\s*\[?({TIME_PATTERN})", "timestamp_ntz")
