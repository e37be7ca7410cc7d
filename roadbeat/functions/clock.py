"""Date and time arithmetic on timestamps without a time zone.

Spark's `date_trunc` and `timestampdiff` use the session time zone, so they shift or drop hours
around daylight-saving transitions. This module uses integer epoch hours instead.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# A time slot is an hour of the day on a weekday (0 to 23) or on a weekend (24 to 47).
NUM_TIME_SLOTS = 48


def extract_time_parts(*parts: str, time: str = "date_time") -> list[Column]:
    """Extract the given timestamp parts (`year`, `month`, `hour`) as columns of the same name."""
    return [F.expr(f"{part}({time}) AS {part}") for part in parts]


def day_of(time: str = "date_time") -> Column:
    """Cast a timestamp to a date."""
    return F.expr(f"CAST({time} AS DATE)")


def to_epoch_day(time: str = "date_time") -> Column:
    """Convert a timestamp to whole days since 1970-01-01."""
    return F.unix_date(day_of(time))


def epoch_day_to_month_index(day: str = "day_no") -> Column:
    """Convert an epoch day to a month index, `year * 12 + month`."""
    return F.year(F.date_from_unix_date(day)) * 12 + F.month(F.date_from_unix_date(day))


def is_weekend(time: str = "date_time") -> Column:
    """Check whether a timestamp falls on a Saturday or Sunday."""
    return F.expr(f"weekday({time}) >= 5")


def to_epoch_hour(time: str = "date_time") -> Column:
    """Convert a timestamp to whole wall-clock hours since 1970-01-01 00:00."""
    return F.expr(f"unix_date(CAST({time} AS DATE)) * 24L + hour({time})")


def epoch_hour_to_timestamp(epoch_hour: str = "hour_no") -> Column:
    """Return the start timestamp of an epoch hour."""
    return F.expr(
        f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + ({epoch_hour}) * INTERVAL '1' HOUR"
    )


def timestamp_to_slot(time: str = "date_time") -> Column:
    """Return the time slot of a timestamp."""
    return F.hour(time) + F.when(is_weekend(time), 24).otherwise(0)


def epoch_hour_to_slot(epoch_hour: str = "hour_no") -> Column:
    """Return the time slot of an epoch hour. Hour 0 is Thursday 00:00, 72 hours into its week."""
    return F.expr(
        f"INT(pmod({epoch_hour}, 24)) + IF(pmod({epoch_hour} + 72, 168) >= 120, 24, 0)"
    )


def year_start(year: int) -> Column:
    """Return the start of a year as a timestamp literal, allowing Parquet predicate pushdown."""
    return F.expr(f"TIMESTAMP_NTZ '{year:04}-01-01 00:00:00'")


def year_start_epoch_hour(year: int) -> int:
    """Return the first epoch hour of a year."""
    return (date(year, 1, 1) - date(1970, 1, 1)).days * 24
