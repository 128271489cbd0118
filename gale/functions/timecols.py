"""Clock conversions: local wall-clock text to UTC instants, and local calendar labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plant operators report on a fixed UTC-3 wall clock all year.
READINGS_OFFSET = "-03:00"
# Local calendar used for months and days of the bundled areas (UTC-3 throughout).
LOCAL_TZ = "America/Sao_Paulo"
HOUR_US = 3_600_000_000


def local_text_to_utc(c: Column | str, offset: str = READINGS_OFFSET) -> Column:
    """``'YYYY-MM-DD HH:MM:SS'`` on a fixed-offset wall clock, as a UTC instant.

    The offset is appended to the text, so the result does not depend on the session zone.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.try_to_timestamp(F.concat(col, F.lit(offset)), F.lit("yyyy-MM-dd HH:mm:ssXXX"))


def local_wall(ts: Column | str, tz: str = LOCAL_TZ) -> Column:
    """The wall-clock reading of a UTC instant in ``tz`` (formats as local time in a UTC session)."""
    return F.from_utc_timestamp(F.col(ts) if isinstance(ts, str) else ts, tz)


def local_day(ts: Column | str, tz: str = LOCAL_TZ) -> Column:
    return F.to_date(local_wall(ts, tz))


def local_month(ts: Column | str, tz: str = LOCAL_TZ) -> Column:
    """``'YYYY-MM'`` of the local calendar month holding the instant."""
    return F.date_format(local_wall(ts, tz), "yyyy-MM")


def month_bounds(ts: Column | str, tz: str = LOCAL_TZ) -> tuple[Column, Column]:
    """Half-open UTC bounds ``[start, end)`` of the local month that holds the instant."""
    first = F.trunc(local_day(ts, tz), "MM")
    start = F.to_utc_timestamp(first.cast("timestamp"), tz)
    end = F.to_utc_timestamp(F.add_months(first, 1).cast("timestamp"), tz)
    return start, end


def month_start_utc(year: int, month: int, tz: str = LOCAL_TZ) -> Column:
    """UTC instant of local midnight on the first day of ``year-month``."""
    return F.to_utc_timestamp(F.make_date(F.lit(year), F.lit(month), F.lit(1)).cast("timestamp"), tz)


def month_end_utc(year: int, month: int, tz: str = LOCAL_TZ) -> Column:
    y, m = (year + 1, 1) if month == 12 else (year, month + 1)
    return month_start_utc(y, m, tz)


def date_start_utc(c: Column | str) -> Column:
    """A calendar date read as 00:00 UTC of that day, whatever the session zone."""
    col = F.col(c) if isinstance(c, str) else c
    return F.timestamp_seconds(F.unix_date(col).cast("long") * 86400)
