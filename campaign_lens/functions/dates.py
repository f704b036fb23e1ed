"""Integer dates (``yyyyMMdd``) and monthly periods (``yyyyMM``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_INT_DATE = 10000101
MAX_INT_DATE = 99991231


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_yyyymmdd(c: Column | str) -> Column:
    """Date named by a ``yyyyMMdd`` integer, or null when it names no real day."""
    c = _col(c).cast("bigint")
    in_range = c.between(MIN_INT_DATE, MAX_INT_DATE)
    return F.when(in_range, F.try_to_date(c.cast("string"), "yyyyMMdd"))


def invalid_int_date(c: Column | str) -> Column:
    """True for a non-null integer date that names no real day; never null."""
    c = _col(c)
    return c.isNotNull() & decode_yyyymmdd(c).isNull()


def period_of(d: Column | str) -> Column:
    """``yyyyMM`` integer of a date or timestamp; null stays null."""
    d = _col(d)
    return (F.year(d) * 100 + F.month(d)).cast("int")


def period_first_day(p: Column | str) -> Column:
    """First day of a ``yyyyMM`` period; null when the period is not a real month."""
    return decode_yyyymmdd(_col(p).cast("bigint") * 100 + 1)


def period_last_day(p: Column | str) -> Column:
    """Last day of a ``yyyyMM`` period."""
    return F.last_day(period_first_day(p))


def month_index(p: Column | str) -> Column:
    """Months since year 0 of a ``yyyyMM`` period, so consecutive months differ by one."""
    p = _col(p).cast("int")
    return (F.floor(p / 100) * 12 + F.pmod(p, F.lit(100)) - 1).cast("int")


def period_of_month_index(i: Column | str) -> Column:
    """Inverse of :func:`month_index`."""
    i = _col(i).cast("int")
    return (F.floor(i / 12) * 100 + F.pmod(i, F.lit(12)) + 1).cast("int")
