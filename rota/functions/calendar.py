"""Calendar expressions: month names, periods and service dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spanish month names used by roster documents, January first.
MONTH_NAMES = [
    "Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio",
    "Julio", "Agosto", "Septiembre", "Octubre", "Noviembre", "Diciembre",
]


def month_number(month_name: Column) -> Column:
    """1..12 for an exact Spanish month name, else null."""
    pos = F.array_position(F.array(*[F.lit(m) for m in MONTH_NAMES]), month_name)
    return F.when(pos > 0, pos.cast("int"))


def period_of(month_name: Column, year: Column) -> Column:
    """First day of the named month, or null when the name or year is unusable."""
    month = month_number(month_name)
    ok = month.isNotNull() & year.isNotNull() & year.between(1, 9999)
    return F.when(ok, F.make_date(year, month, F.lit(1)))


def day_in_period(period: Column, day_text: Column) -> Column:
    """The date in ``period``'s month whose day is ``day_text``.

    ``day_text`` must be one or two ASCII digits naming a day that exists in
    that month; anything else (``00``, ``32``, ``31`` in June, letters) gives
    null instead of an error.
    """
    digits = day_text.rlike(r"\A[0-9]{1,2}\z")
    day = F.when(digits, day_text.cast("int"))
    ok = day.isNotNull() & (day >= 1) & (day <= F.dayofmonth(F.last_day(period)))
    return F.when(ok, F.date_add(period, day - 1))


def iso_weekday(date: Column) -> Column:
    """ISO day of week, Monday 1 .. Sunday 7."""
    return (F.weekday(date) + 1).cast("int")


def meeting_days(period: Column) -> Column:
    """All Sundays and Thursdays of the month that begins on ``period``."""
    return F.filter(F.sequence(period, F.last_day(period)), lambda d: F.dayofweek(d).isin(1, 5))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
