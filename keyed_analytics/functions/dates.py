"""Date text predicates. Dates are stored as text and compared as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def in_text_range(date_text: Column, lo: str | Column, hi: str | Column) -> Column:
    """``lo <= date_text < hi`` as text; null never matches (the filter sees null as false)."""
    lo_c = lo if isinstance(lo, Column) else F.lit(lo)
    hi_c = hi if isinstance(hi, Column) else F.lit(hi)
    return (date_text >= lo_c) & (date_text < hi_c)


def is_valid_day(date_text: Column) -> Column:
    """True when the text is exactly ``yyyy-MM-dd`` naming a real calendar date; false for null.

    After the shape check, year (from 0001), month and day are checked with integer
    arithmetic (proleptic Gregorian leap years), which stays inside generated code and is several times cheaper
    than parsing and re-formatting a date per row. The digit groups use ``try_cast`` so no
    text can make the check raise.
    """
    year = F.substring(date_text, 1, 4).try_cast("int")
    month = F.substring(date_text, 6, 2).try_cast("int")
    day = F.substring(date_text, 9, 2).try_cast("int")
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    month_days = (F.when(month == 2, F.when(leap, F.lit(29)).otherwise(F.lit(28)))
                  .when(month.isin(4, 6, 9, 11), F.lit(30)).otherwise(F.lit(31)))
    real = (date_text.rlike(DAY_SHAPE) & (year >= 1) & month.between(1, 12) & day.between(1, 31)
            & (day <= month_days))
    return F.coalesce(real, F.lit(False))


def wall_clock_as_instant(ts_ntz: Column) -> Column:
    """A timestamp without time zone read as a UTC instant (``TIMESTAMP``), whatever the
    session time zone; streaming watermarks need instants."""
    seconds = F.date_format(ts_ntz, "ss.SSSSSS").cast("decimal(8,6)")
    return F.make_timestamp(F.year(ts_ntz), F.month(ts_ntz), F.dayofmonth(ts_ntz), F.hour(ts_ntz),
                            F.minute(ts_ntz), seconds, F.lit("UTC"))


def instant_as_wall_clock(ts: Column) -> Column:
    """A UTC instant back as a timestamp without time zone, whatever the session time zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
