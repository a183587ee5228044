"""Calendar parts of timestamps as stored, independent of the session time zone.

Trip timestamps are wall-clock values without a zone.  A ``timestamp_ntz`` column
already is one, so its parts are read directly; a zoned ``timestamp`` column holds
the same wall clock as a UTC instant, so its parts are taken from the epoch rather
than from the session's zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

SECONDS_PER_DAY = 86_400


def _is_ntz(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, TimestampNTZType)


def seconds_of_day(df: DataFrame, name: str) -> Column:
    col = F.col(name)
    if _is_ntz(df, name):
        return F.hour(col) * 3600 + F.minute(col) * 60 + F.second(col)
    return F.pmod(F.unix_seconds(col), F.lit(SECONDS_PER_DAY))


def hour_of_day(df: DataFrame, name: str) -> Column:
    col = F.col(name)
    if _is_ntz(df, name):
        return F.hour(col)
    return F.floor(seconds_of_day(df, name) / F.lit(3600)).cast("int")


def stored_date(df: DataFrame, name: str) -> Column:
    col = F.col(name)
    if _is_ntz(df, name):
        return F.to_date(col)
    return F.date_from_unix_date(F.floor(F.unix_seconds(col) / F.lit(SECONDS_PER_DAY)).cast("int"))


def hour_start(df: DataFrame, name: str) -> Column:
    """The timestamp cut to its full hour, of the same type."""
    col = F.col(name)
    if _is_ntz(df, name):
        return col - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(col), F.date_part(F.lit("SECOND"), col))
    return F.timestamp_seconds(F.floor(F.unix_seconds(col) / F.lit(3600)) * F.lit(3600))


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end`` (both of the same timestamp type)."""
    return F.timestamp_diff("MICROSECOND", start, end)
