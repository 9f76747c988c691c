"""Time expressions.

Epoch milliseconds are turned into ``TIMESTAMP_NTZ`` values holding UTC wall-clock time by
adding an interval to the zone-free epoch, so results do not depend on the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_millis(ms: Column | str) -> Column:
    """Epoch milliseconds to a UTC timestamp without zone, keeping the milliseconds."""
    return F.timestamp_add("MILLISECOND", _col(ms), F.expr(EPOCH_NTZ))


def epoch_to_seconds(ms: Column | str) -> Column:
    """Epoch milliseconds to a UTC timestamp without zone, truncated to the second."""
    return F.timestamp_add("SECOND", F.floor(_col(ms) / F.lit(1000)), F.expr(EPOCH_NTZ))


def epoch_to_date(ms: Column | str) -> Column:
    """UTC calendar date of epoch milliseconds."""
    return F.to_date(epoch_to_seconds(ms))


def epoch_to_hour(ms: Column | str) -> Column:
    """Start of the UTC hour holding epoch milliseconds, as a timestamp without zone."""
    return F.timestamp_add("HOUR", F.floor(_col(ms) / F.lit(3_600_000)), F.expr(EPOCH_NTZ))


def hour_floor(ts: Column | str) -> Column:
    """Start of the hour holding a timestamp without zone (no session zone involved)."""
    epoch = F.expr(EPOCH_NTZ)
    return F.timestamp_add("HOUR", F.timestamp_diff("HOUR", epoch, _col(ts)), epoch)


def calendar_parts(ts: Column | str) -> dict[str, Column]:
    """Hour, day of month, ISO week, month and calendar year of a timestamp."""
    t = _col(ts)
    return {
        "hour": F.hour(t),
        "day": F.dayofmonth(t),
        "week": F.weekofyear(t),
        "month": F.month(t),
        "year": F.year(t),
    }


def weekday_sunday_one(ts: Column | str) -> Column:
    """Weekday with Sunday = 1 through Saturday = 7."""
    return F.dayofweek(_col(ts))


def weekday_sunday_zero(ts: Column | str) -> Column:
    """Weekday with Sunday = 0 through Saturday = 6."""
    return F.dayofweek(_col(ts)) - 1


def weekday_monday_zero(ts: Column | str) -> Column:
    """Weekday with Monday = 0 through Sunday = 6."""
    return F.weekday(_col(ts))


def time_of_day(ts: Column | str) -> Column:
    """Clock time as ``HH:mm:ss.SSS``."""
    return F.date_format(_col(ts), "HH:mm:ss.SSS")


# Raw admission dates count days from this day.
SAS_EPOCH = "1960-01-01"


def day_offset_to_date(days: Column | str, epoch: str = SAS_EPOCH) -> Column:
    """Add a (double) day count to an epoch date; the fraction is truncated, NULL stays NULL."""
    return F.date_add(F.to_date(F.lit(epoch)), _col(days).try_cast("int"))


def split_date_parts(d: Column | str) -> dict[str, Column]:
    """Zero-padded text year, month and day of a date (NULL for a NULL date)."""
    c = _col(d)
    return {
        "year": F.date_format(c, "yyyy"),
        "month": F.date_format(c, "MM"),
        "day": F.date_format(c, "dd"),
    }
