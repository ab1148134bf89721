"""Helpers for timezone-naive timestamps, independent of the session time zone and locale."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.text import quoted

SECONDS_PER_DAY = 86_400
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# A cast alone would also accept malformed values such as "2023" or "12345".
_ISO_TIME = "^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?$"


def parse_time(name: str) -> Column:
    """Parse a string column as ``yyyy-MM-dd HH:mm:ss`` (space or ``T`` separator) or a date; null if invalid."""
    column = quoted(name)
    return F.expr(
        f"CASE WHEN {column} RLIKE '{_ISO_TIME}' THEN try_cast({column} AS TIMESTAMP_NTZ) END"
    )


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the signed number of whole seconds from ``start_col`` to ``end_col``."""
    # Subtraction is timezone-independent, whereas timestamp_diff uses the session time zone and is affected by DST.
    return F.expr(f"CAST({quoted(end_col)} - {quoted(start_col)} AS BIGINT)")


def days_between(start_col: str, end_col: str) -> Column:
    """Return the signed number of fractional days from ``start_col`` to ``end_col``."""
    return seconds_between(start_col, end_col) / SECONDS_PER_DAY


def month_label(time: Column) -> Column:
    """Format a timestamp as year and month, e.g. ``2023-10``."""
    return F.substring(time.cast("date").cast("string"), 1, 7)


def quarter_label(time: Column) -> Column:
    """Format a timestamp as year and quarter, e.g. ``2023Q4``."""
    return F.concat(
        F.year(time).cast("string"), F.lit("Q"), F.quarter(time).cast("string")
    )


def weekday_name(time: Column) -> Column:
    """Return the full English name of the weekday."""
    return F.get(F.lit(list(WEEKDAYS)), F.weekday(time))
