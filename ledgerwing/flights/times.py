"""Transformations from raw flight reports to comparable durations.

Each transformation preserves its input columns, so they can be chained freely and Spark prunes
any columns the final result does not need.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwing.errors import InvalidClockTimeError
from ledgerwing.functions.clocks import (
    is_valid_clock_time,
    minute_of_day,
    minutes_interval,
    offset_minutes,
    rolled_over,
    to_utc_minute_of_day,
    wrap_day,
)
from ledgerwing.operators.joins import broadcast_if_small

ROUTE_KEYS = ["origin", "dest"]


def has_clock_times() -> Column:
    """Return whether the departure and arrival times are both non-null."""
    return F.col("dep_time").isNotNull() & F.col("arr_time").isNotNull()


def has_required_times() -> Column:
    """Return whether the departure, arrival and elapsed times are all non-null."""
    return has_clock_times() & F.col("actual_elapsed_time").isNotNull()


def has_valid_clock_times() -> Column:
    """Return whether the departure and arrival times are both valid HHMM values."""
    return is_valid_clock_time(F.col("dep_time")) & is_valid_clock_time(
        F.col("arr_time")
    )


def reported_minutes() -> Column:
    """Return the reported elapsed time, cast to long so that subtraction cannot overflow."""
    return F.col("actual_elapsed_time").cast("long")


def filter_flown_flights(flights: DataFrame) -> DataFrame:
    """Return flights that were not cancelled and have departure, arrival and elapsed times."""
    return flights.filter((F.col("cancelled") == 0) & has_required_times())


def valid_flights(flights: DataFrame) -> DataFrame:
    """Return flown flights that were not diverted; only these have comparable durations."""
    return filter_flown_flights(flights).filter(F.col("diverted") == 0)


def validate_clock_times(flights: DataFrame) -> None:
    """Raise :class:`InvalidClockTimeError` if any flight has an invalid HHMM time such as 999."""
    invalid_df = flights.filter(~has_valid_clock_times())
    if invalid_row := invalid_df.select(
        "flight_date", *ROUTE_KEYS, "dep_time", "arr_time"
    ).first():
        raise InvalidClockTimeError(f"impossible HHMM clock in {invalid_row.asDict()}")


def with_typed_times(flights: DataFrame) -> DataFrame:
    """Add both clock times as minutes of the day (null if invalid) and the elapsed interval."""
    return flights.withColumns(
        {
            "dep_time_f": minute_of_day(F.col("dep_time")),
            "arr_time_f": minute_of_day(F.col("arr_time")),
            "actual_elapsed_time_f": minutes_interval(F.col("actual_elapsed_time")),
        }
    )


def with_airport_values(
    flights: DataFrame,
    airports: DataFrame,
    suffix: str,
    value: Column,
    how: str = "inner",
) -> DataFrame:
    """Add ``origin_<suffix>`` and ``dest_<suffix>`` by joining on the exact airport code.

    The default inner join drops flights with an unknown airport. Duplicate airport codes produce
    duplicate flight rows.
    """
    input_columns = flights.columns
    lookup_df = broadcast_if_small(airports.select("faa", value))
    for join_key in ROUTE_KEYS:
        flights = flights.join(
            lookup_df.toDF(join_key, f"{join_key}_{suffix}"), join_key, how
        )
    return flights.select(
        *input_columns, *(f"{join_key}_{suffix}" for join_key in ROUTE_KEYS)
    )


def with_offsets(
    flights: DataFrame, airports: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add both airports' fixed UTC offsets in minutes, as ``origin_tz`` and ``dest_tz``."""
    return with_airport_values(
        flights, airports, "tz", offset_minutes(F.col("tz")), how
    )


def get_unambiguous_airports(airports: DataFrame) -> DataFrame:
    """Return one ``(faa, tz)`` row per airport code that has exactly one distinct UTC offset."""
    return (
        airports.filter(F.col("faa").isNotNull())
        .groupBy("faa")
        .agg(F.when(F.min("tz") == F.max("tz"), F.min("tz")).alias("tz"))
        .filter(offset_minutes(F.col("tz")).isNotNull())
    )


def compute_utc_times(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Return valid flights with typed times, airport offsets and clock times converted to UTC."""
    return with_typed_times(with_offsets(valid_flights(flights), airports)).withColumns(
        {
            "dep_time_utc": to_utc_minute_of_day(
                F.col("dep_time_f"), F.col("origin_tz")
            ),
            "arr_time_utc": to_utc_minute_of_day(F.col("arr_time_f"), F.col("dest_tz")),
        }
    )


def with_differences(df: DataFrame, departure_col: str, arrival_col: str) -> DataFrame:
    """Add the duration between two time columns and its difference from the reported duration.

    ``signed_duration`` and ``signed_diff_minutes`` are 24 hours too low for flights that cross
    midnight; ``flight_duration`` and ``diff_minutes`` are corrected for that rollover.
    """
    signed_duration = F.col(arrival_col) - F.col(departure_col)
    duration = rolled_over(F.col("signed_duration"))
    return df.withColumn("signed_duration", signed_duration).withColumns(
        {
            "flight_duration": duration,
            "signed_diff_minutes": F.col("signed_duration") - reported_minutes(),
            "diff_minutes": duration - reported_minutes(),
        }
    )


def compute_local_differences(flights: DataFrame) -> DataFrame:
    """Return valid flights with durations and differences computed from local times."""
    return with_differences(
        with_typed_times(valid_flights(flights)), "dep_time_f", "arr_time_f"
    )


def compute_utc_differences(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Return valid flights with durations and differences computed from UTC times."""
    return with_differences(
        compute_utc_times(flights, airports), "dep_time_utc", "arr_time_utc"
    )


def scheduled_duration() -> Column:
    """Return the scheduled duration in minutes; requires ``origin_tz`` and ``dest_tz``."""
    local_duration = minute_of_day(F.col("sched_arr_time")) - minute_of_day(
        F.col("sched_dep_time")
    )
    return wrap_day(local_duration.cast("long") + F.col("origin_tz") - F.col("dest_tz"))


def get_scheduled_flights(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Return valid flights with non-null ``scheduled_minutes`` and their ``overrun`` against it."""
    return (
        with_offsets(valid_flights(flights), airports)
        .withColumn("scheduled_minutes", scheduled_duration())
        .filter(F.col("scheduled_minutes").isNotNull())
        .withColumn("overrun", reported_minutes() - F.col("scheduled_minutes"))
    )
