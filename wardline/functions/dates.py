"""Dates held as text and UTC calendar buckets of timestamps.

Bucketing goes through epoch microseconds, so the result does not depend on
the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# \z, unlike $, allows no line break after the date; there is no year 0000.
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def strict_date(col: Column) -> Column:
    """The date named by text of exactly the form yyyy-MM-dd, or NULL.

    '2025-02-30', '24/06/2023' and '2023-6-5' give NULL instead of raising.
    """
    return F.when(col.rlike(_ISO_DATE), col.try_cast("date"))


def month_number(col: Column) -> Column:
    """Month 1-12 of a strict yyyy-MM-dd text date; NULL when the date is invalid."""
    return F.month(strict_date(col))


def month_start(col: Column) -> Column:
    """First day of the month of a strict yyyy-MM-dd text date; NULL when invalid."""
    return F.trunc(strict_date(col), "month")


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / _MICROS_PER_DAY).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding a timestamp."""
    hour = F.floor(F.unix_micros(ts) / _MICROS_PER_HOUR)
    return F.timestamp_micros(hour * _MICROS_PER_HOUR)
