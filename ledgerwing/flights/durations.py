"""Flight-level views of raw time columns and the values derived from them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerwing.flights import times
from ledgerwing.functions.clocks import rolled_over, unchecked_minutes
from ledgerwing.functions.decimals import rounded_mean

_FLIGHT_COLUMNS = ["flight_date", *times.ROUTE_KEYS]
_DIFFERENCE_COLUMNS = [
    "signed_duration",
    "flight_duration",
    "signed_diff_minutes",
    "diff_minutes",
]


def clock_value_domains(flights: DataFrame) -> DataFrame:
    """Return the distinct raw values of each time column and arrival/departure pair, descending."""

    def build_domain_struct(
        domain: str, column_name: str, paired_value: Column
    ) -> Column:
        return F.struct(
            F.lit(domain).alias("domain"),
            F.col(column_name).alias("value"),
            paired_value.alias("paired_value"),
        )

    null_int = F.lit(None).cast("int")
    clock_domains = F.array(
        build_domain_struct("dep_time", "dep_time", null_int),
        build_domain_struct("arr_time", "arr_time", null_int),
        build_domain_struct("clock_pair", "arr_time", F.col("dep_time")),
    )
    elapsed_domain = F.array(
        build_domain_struct("actual_elapsed_time", "actual_elapsed_time", null_int)
    )
    return (
        flights.select("dep_time", "arr_time")
        .distinct()
        .select(F.inline(clock_domains))
        .union(flights.select(F.inline(elapsed_domain)))
        .distinct()
        .orderBy(
            "domain", F.desc_nulls_first("value"), F.desc_nulls_first("paired_value")
        )
    )


def clock_minutes(flights: DataFrame) -> DataFrame:
    """Return each report's times as unvalidated minutes, along with the naive HHMM difference.

    The HHMM difference is not a duration: 845 and 930 are 45 minutes apart, but differ by 85.
    """
    return flights.select(
        "dep_time",
        unchecked_minutes(F.col("dep_time")).alias("dep_minutes"),
        "arr_time",
        unchecked_minutes(F.col("arr_time")).alias("arr_minutes"),
        (F.col("arr_time").cast("long") - F.col("dep_time")).alias("hhmm_diff"),
        F.col("actual_elapsed_time").alias("flight_duration"),
    )


def airline_avg_duration(flights: DataFrame) -> DataFrame:
    """Rank airlines by average reported duration, including cancelled and diverted flights."""
    avg_duration = rounded_mean("actual_elapsed_time", DecimalType(11, 1))
    return (
        flights.filter(F.col("actual_elapsed_time").isNotNull())
        .groupBy("airline")
        .agg(avg_duration.alias("avg_flight_duration_minutes"))
        .orderBy(F.desc("avg_flight_duration_minutes"))
    )


def typed_flights(flights: DataFrame, *, strict: bool = False) -> DataFrame:
    """Return raw and parsed time columns for operated flights, including diverted ones.

    An invalid clock time becomes null, or raises an error if ``strict`` is set.
    """
    flown_flights = times.filter_flown_flights(flights)
    if strict:
        times.validate_clock_times(flown_flights)
    raw_columns = ("dep_time", "arr_time", "actual_elapsed_time")
    time_columns = [column for name in raw_columns for column in (name, f"{name}_f")]
    return times.with_typed_times(flown_flights).select(*_FLIGHT_COLUMNS, *time_columns)


def local_clock_durations(flights: DataFrame) -> DataFrame:
    """Compute signed and rollover-corrected local durations for reports with both clock times."""
    raw_duration = F.col("arr_time_f") - F.col("dep_time_f")
    return times.with_typed_times(flights.filter(times.has_clock_times())).select(
        *_FLIGHT_COLUMNS,
        "dep_time_f",
        "arr_time_f",
        raw_duration.alias("raw_duration"),
        rolled_over(raw_duration).alias("true_duration"),
    )


def overnight_flights(flights: DataFrame) -> DataFrame:
    """Return reports whose local arrival time is earlier than their departure time."""
    return (
        local_clock_durations(flights)
        .filter(F.col("raw_duration") < 0)
        .withColumnsRenamed(
            {"raw_duration": "overnight", "true_duration": "actual_duration"}
        )
    )


def local_duration_diff(flights: DataFrame) -> DataFrame:
    """Return the difference between local-time and reported duration for each valid flight."""
    return times.compute_local_differences(flights).select(
        *_FLIGHT_COLUMNS, "actual_elapsed_time", *_DIFFERENCE_COLUMNS
    )


def utc_flight_times(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Return raw, local and UTC times for each valid flight, with both airports' UTC offsets."""
    return times.compute_utc_times(flights, airports).select(
        *_FLIGHT_COLUMNS,
        "dep_time",
        "arr_time",
        "actual_elapsed_time",
        "dep_time_f",
        "arr_time_f",
        "origin_tz",
        "dest_tz",
        "dep_time_utc",
        "arr_time_utc",
    )


def utc_duration_diff(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Return the difference between UTC and reported duration for each valid flight."""
    return times.compute_utc_differences(flights, airports).select(
        *_FLIGHT_COLUMNS,
        "origin_tz",
        "dest_tz",
        "actual_elapsed_time",
        *_DIFFERENCE_COLUMNS,
    )
