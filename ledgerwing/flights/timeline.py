"""Derive UTC timestamps from a flight's four HHMM clock times, which have no date or time zone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwing.flights import times
from ledgerwing.flights.punctuality import MAX_MINUTES_EARLY
from ledgerwing.flights.reports import get_latest_reports
from ledgerwing.flights.zones import iana_zone_or_null
from ledgerwing.functions.clocks import minute_of_day, minutes_interval
from ledgerwing.sources.schemas import FLIGHT_KEY_COLUMNS

_UTC_TIMESTAMP_COLUMNS = ("sched_dep_utc", "sched_arr_utc", "dep_utc", "arr_utc")


def build_flight_timeline(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Return scheduled and actual UTC departure and arrival times from each flight's latest report.

    The scheduled departure falls on the flight date. Every other clock time resolves to its
    earliest feasible instant, except that an arrival resolves to a later day if that matches the
    elapsed time to within a minute. Cancelled flights have no actual departure and diverted
    flights no actual arrival. An invalid clock time, or an airport without exactly one valid time
    zone, nulls only the timestamps derived from it.
    """
    zone = iana_zone_or_null(flights.sparkSession, F.col("tzone"))
    airport_zones = airports.groupBy("faa").agg(
        F.min(zone).alias("first"), F.max(zone).alias("last")
    )
    unique_zone = F.when(F.col("first") == F.col("last"), F.col("first"))
    zoned_df = times.with_airport_values(
        get_latest_reports(flights), airport_zones, "zone", unique_zone, "left"
    )

    sched_dep_utc = F.col("sched_dep_utc")
    dep_utc = F.col("dep_utc")
    departure = _next_matching_instant(
        "dep_time",
        "origin_zone",
        _add_minutes(sched_dep_utc, F.lit(-MAX_MINUTES_EARLY)),
    )
    expected_arr = _add_minutes(dep_utc, F.col("actual_elapsed_time"))
    reported_arr = _next_matching_instant(
        "arr_time",
        "dest_zone",
        F.greatest(dep_utc, _add_minutes(expected_arr, F.lit(-1))),
    )
    matches_elapsed = F.col("as_reported") <= _add_minutes(expected_arr, F.lit(1))
    arrival = F.when(matches_elapsed, F.col("as_reported")).otherwise(
        _next_matching_instant("arr_time", "dest_zone", dep_utc)
    )
    scheduled_departure = _to_utc_instant(
        "sched_dep_time", "origin_zone", F.col("flight_date")
    )
    return (
        zoned_df.withColumn("sched_dep_utc", scheduled_departure)
        .withColumn(
            "sched_arr_utc",
            _next_matching_instant("sched_arr_time", "dest_zone", sched_dep_utc),
        )
        .withColumn("dep_utc", F.when(F.col("cancelled") == 0, departure))
        .withColumn("as_reported", reported_arr)
        .withColumn("arr_utc", F.when(F.col("diverted") == 0, arrival))
        .select(*FLIGHT_KEY_COLUMNS, "dest", *_UTC_TIMESTAMP_COLUMNS)
    )


def _add_minutes(timestamp: Column, minutes: Column) -> Column:
    return timestamp + minutes_interval(minutes)


def _to_utc_instant(clock_col: str, zone_col: str, local_date: Column) -> Column:
    """Convert to UTC; a DST overlap resolves to the earlier instant and a gap shifts forward."""
    wall_time = _add_minutes(
        local_date.cast("timestamp_ntz"), minute_of_day(F.col(clock_col))
    )
    return F.convert_timezone(F.col(zone_col), F.lit("UTC"), wall_time)


def _next_matching_instant(clock_col: str, zone_col: str, not_before: Column) -> Column:
    local_date = F.convert_timezone(F.lit("UTC"), F.col(zone_col), not_before).cast(
        "date"
    )
    candidate_days = F.sequence(
        F.unix_date(local_date) - 1, F.unix_date(local_date) + 2
    )
    instants = F.transform(
        candidate_days,
        lambda day: _to_utc_instant(clock_col, zone_col, F.date_from_unix_date(day)),
    )
    return F.array_min(F.filter(instants, lambda instant: instant >= not_before))
