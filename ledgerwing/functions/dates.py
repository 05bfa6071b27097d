"""Date expressions. Only those that use the current date depend on the session time zone."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(day: Column | str) -> Column:
    """Return the first day of the date's calendar month."""
    return F.trunc(day, "month")


def month_index(day: Column | str) -> Column:
    """Return an index that increases by one each calendar month."""
    return F.year(day) * 12 + F.month(day)


def date_or_today(day: dt.date | None) -> Column:
    """Return the given date, or the current date at query time if it is None."""
    return F.current_date() if day is None else F.lit(day)


def months_before(day: dt.date | None, months: int) -> Column:
    """Subtract calendar months from a date, clamping to the last day of a shorter month."""
    return F.add_months(date_or_today(day), -months)


def first_day_outside_lookback(day: Column, months: int) -> Column:
    """Return the first date whose lookback of ``months`` calendar months has moved past ``day``."""
    candidate = F.add_months(F.date_add(day, 1), months)
    is_within_lookback = F.add_months(candidate, -months) <= day
    return F.date_add(candidate, is_within_lookback.cast("int"))
