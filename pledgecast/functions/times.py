"""Date and duration expressions on epoch seconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = "UTC"
_SECONDS_PER_DAY = 86_400
_SECONDS_PER_HOUR = 3_600


def local_time(epoch: Column, time_zone: str = UTC) -> Column:
    """Return the local time in ``time_zone`` as a ``TIMESTAMP_NTZ``."""
    utc_time = F.timestamp_add(
        "SECOND", epoch, F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
    return F.convert_timezone(F.lit(UTC), F.lit(time_zone), utc_time)


def local_time_text(epoch: Column, time_zone: str = UTC) -> Column:
    """Format the local time in ``time_zone`` as ``yyyy-MM-dd HH:mm:ss``."""
    return local_time(epoch, time_zone).cast("string")


def local_date(epoch: Column, time_zone: str = UTC) -> Column:
    """Return the calendar date in ``time_zone``."""
    if time_zone == UTC:
        return F.date_from_unix_date(F.floor(epoch / _SECONDS_PER_DAY).try_cast("int"))
    return local_time(epoch, time_zone).cast("date")


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return local_date(F.unix_seconds(timestamp))


def utc_month(epoch: Column) -> Column:
    """Return the first day of the UTC month."""
    return F.trunc(local_date(epoch), "month")


def days_between(start: Column, end: Column, time_zone: str = UTC) -> Column:
    """Return the difference in calendar days in ``time_zone``; negative if ``end`` is earlier."""
    return F.datediff(local_date(end, time_zone), local_date(start, time_zone))


def hours_between(start: Column, end: Column, decimals: int = 3) -> Column:
    """Return hours from ``start`` to ``end``, rounded half away from zero to ``decimals`` places.

    Integer-valued arithmetic rounds ties exactly and avoids allocating a decimal object per row.
    """
    scale_factor = 10**decimals
    seconds = end.cast("bigint") - start
    numerator = seconds * scale_factor + F.signum(seconds) * (_SECONDS_PER_HOUR // 2)
    return (numerator / _SECONDS_PER_HOUR).cast("bigint") / scale_factor
