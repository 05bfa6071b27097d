"""Arithmetic on HHMM clock times (1345 is 13:45), in whole minutes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTES_PER_HOUR = 60
MINUTES_PER_DAY = 1440


def is_valid_clock_time(clock: Column) -> Column:
    """Return whether an HHMM value is a valid time of day; 2400 is accepted as end of day."""
    return clock.between(0, 2400) & (clock % 100 < MINUTES_PER_HOUR)


def clock_hour(clock: Column) -> Column:
    """Extract the hour from an HHMM value, truncating toward zero."""
    return F.call_function("div", clock, F.lit(100)).cast("int")


def unchecked_minutes(clock: Column) -> Column:
    """Convert HHMM to minutes since midnight without validation, so 999 gives 639."""
    return clock_hour(clock) * MINUTES_PER_HOUR + clock % 100


def minute_of_day(clock: Column) -> Column:
    """Convert HHMM to minutes since midnight (0 to 1440); null if the time is invalid."""
    return F.when(is_valid_clock_time(clock), unchecked_minutes(clock))


def offset_minutes(hours: Column) -> Column:
    """Convert a possibly fractional UTC offset in hours to whole minutes; null if uncastable."""
    return F.round(hours * MINUTES_PER_HOUR).try_cast("int")


def wrap_day(minutes: Column) -> Column:
    """Wrap minutes modulo one day, into the range 0 to 1439."""
    return F.pmod(minutes, F.lit(MINUTES_PER_DAY)).cast("int")


def wrap_offset(minutes: Column) -> Column:
    """Wrap minutes to the equivalent offset in the range -720 to 719."""
    half_day = MINUTES_PER_DAY // 2
    return wrap_day(minutes.cast("long") + half_day) - half_day


def to_utc_minute_of_day(local_minutes: Column, offset: Column) -> Column:
    """Convert a local minute of the day to UTC."""
    return wrap_day(local_minutes.cast("long") - offset)


def rolled_over(duration: Column) -> Column:
    """Correct for midnight rollover by adding one day to a negative duration."""
    return F.when(duration < 0, duration + MINUTES_PER_DAY).otherwise(duration)


def minutes_interval(minutes: Column) -> Column:
    """Convert minutes to a signed day-time interval that does not wrap at 24 hours."""
    return F.make_dt_interval(mins=minutes)
