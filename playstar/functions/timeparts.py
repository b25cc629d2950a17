"""Epoch milliseconds to wall-clock time, and calendar fields of a wall-clock timestamp.

All results are TIMESTAMP_NTZ or derived from it, so nothing depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def epoch_ms_to_timestamp(ms: Column | str) -> Column:
    """1970-01-01 00:00:00 plus ``ms`` milliseconds, without time zone, fraction kept."""
    ms = F.col(ms) if isinstance(ms, str) else ms
    return F.timestamp_add("MILLISECOND", ms, _epoch())


def epoch_ms_to_date(ms: Column | str) -> Column:
    """The calendar date of 1970-01-01 plus ``ms`` milliseconds (floor division, so negative
    values fall on the previous day)."""
    ms = F.col(ms) if isinstance(ms, str) else ms
    return F.date_from_unix_date(F.floor(ms / F.lit(MS_PER_DAY)).cast("int"))


def iso_week(ts: Column) -> Column:
    """ISO-8601 week number: weeks start on Monday, week 1 holds the year's first Thursday."""
    return F.weekofyear(ts)


def weekday_sunday_zero(ts: Column) -> Column:
    """Day of week from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(ts) - 1


def calendar_fields(ts: Column) -> dict[str, Column]:
    """hour, day, ISO week, month, calendar year and Sunday-zero weekday of a wall-clock time."""
    return {
        "hour": F.hour(ts).cast("int"),
        "day": F.dayofmonth(ts).cast("int"),
        "week": iso_week(ts).cast("int"),
        "month": F.month(ts).cast("int"),
        "year": F.year(ts).cast("int"),
        "weekday": weekday_sunday_zero(ts).cast("int"),
    }


def timestamp_text_ms(ts: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS.mmm', always three decimals, whatever the session time zone."""
    text = ts.cast("string")  # without a fraction if it is zero
    return F.rpad(F.when(F.length(text) == 19, F.concat(text, F.lit("."))).otherwise(text), 23, "0")
