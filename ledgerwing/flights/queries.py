"""Flight-duration queries over a folder of tables, using the default thresholds.

The underlying modules document each result in full and expose every threshold as an argument.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerwing.flights import (
    daylight,
    durations,
    mismatches,
    offsets,
    punctuality,
    repairs,
    routes,
    times,
    zones,
)
from ledgerwing.sources.tables import read_table


def clock_value_domains(spark: SparkSession, folder: str) -> DataFrame:
    """List the raw values of the time columns to show how they are encoded."""
    return durations.clock_value_domains(_read_flights(spark, folder))


def clock_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the naive HHMM difference and decoded minutes alongside the reported duration."""
    return durations.clock_minutes(_read_flights(spark, folder))


def airline_avg_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean reported duration per airline."""
    return durations.airline_avg_duration(_read_flights(spark, folder))


def typed_flights(
    spark: SparkSession, folder: str, *, strict: bool = False
) -> DataFrame:
    """Return the raw times of flown flights alongside their parsed values."""
    return durations.typed_flights(_read_flights(spark, folder), strict=strict)


def local_clock_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each flight's duration from local times, with and without midnight rollover."""
    return durations.local_clock_durations(_read_flights(spark, folder))


def overnight_flights(spark: SparkSession, folder: str) -> DataFrame:
    """List flights whose local arrival time is earlier than their local departure time."""
    return durations.overnight_flights(_read_flights(spark, folder))


def local_duration_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the difference between local and reported duration for each valid flight."""
    return durations.local_duration_diff(_read_flights(spark, folder))


def local_diff_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Count flights by duration difference in minutes, before any correction."""
    return mismatches.histogram(_load_local_differences(spark, folder), rollover=False)


def paired_t_statistic(spark: SparkSession, folder: str) -> DataFrame:
    """Test whether local durations are biased relative to the reported durations."""
    return mismatches.paired_t_statistic(_load_local_differences(spark, folder))


def utc_flight_times(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each valid flight's clock times to UTC using its airports' offsets."""
    return durations.utc_flight_times(*_read_flights_and_airports(spark, folder))


def utc_duration_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the difference between UTC and reported duration for each valid flight."""
    return durations.utc_duration_diff(*_read_flights_and_airports(spark, folder))


def utc_diff_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Count flights by duration difference in minutes, after UTC and rollover corrections."""
    return mismatches.histogram(_load_utc_differences(spark, folder))


def utc_mismatch_without_rollover(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mismatch rate after UTC conversion but without midnight rollover."""
    return mismatches.mismatch_rate(
        _load_utc_differences(spark, folder), rollover=False
    )


def utc_overnight_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count the flights that cross midnight UTC."""
    return mismatches.overnight_count(_load_utc_differences(spark, folder))


def exact_match_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Show how each correction affects the share of exactly matching durations."""
    return mismatches.exact_match_rates(*_read_flights_and_airports(spark, folder))


def mismatch_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify mismatches by cause: daylight saving, date rollover, missing data or other."""
    return mismatches.mismatch_causes(_load_utc_differences(spark, folder))


def airline_quality_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the data quality of reported durations per airline and month."""
    return mismatches.build_airline_scorecard(_load_utc_differences(spark, folder))


def mismatch_review_sample(
    spark: SparkSession, folder: str, *, seed: int = 0
) -> DataFrame:
    """Sample ten mismatched flights per airline for manual review."""
    return mismatches.sample_mismatches_for_review(
        _load_utc_differences(spark, folder), seed=seed
    )


def zoned_duration_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each valid flight's DST-aware duration and its difference from the reported one."""
    return zones.compute_zoned_duration_diff(*_read_flights_and_airports(spark, folder))


def zoned_mismatch_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the residual mismatch rate after also correcting for daylight saving."""
    return mismatches.mismatch_rate(
        zones.compute_zoned_differences(*_read_flights_and_airports(spark, folder))
    )


def leftover_mismatch_diagnosis(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the dominant cause of the mismatches that remain after DST correction."""
    differences = zones.compute_zoned_differences(
        *_read_flights_and_airports(spark, folder)
    )
    return mismatches.classify_residual_mismatches(differences)


def flight_punctuality(spark: SparkSession, folder: str) -> DataFrame:
    """Count cancelled, diverted and late flights per airline, origin and month."""
    return punctuality.compute_punctuality(_read_flights(spark, folder))


def duration_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the suspect time in each residual mismatch and propose a corrected duration."""
    return repairs.propose_duration_repairs(*_read_flights_and_airports(spark, folder))


def route_dst_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Find the routes and date ranges for which the fixed UTC offsets are off by one hour."""
    return routes.find_dst_periods(*_read_flights_and_airports(spark, folder))


def route_duration_proposal(spark: SparkSession, folder: str) -> DataFrame:
    """Propose a more accurate scheduled duration for each busy route and month."""
    return routes.propose_scheduled_durations(
        *_read_flights_and_airports(spark, folder)
    )


def duration_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """List flights whose reported duration is an outlier for their route."""
    return routes.find_duration_outliers(_read_flights(spark, folder))


def airport_offset_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Infer missing airport UTC offsets from the clock times of connecting flights."""
    return offsets.infer_missing_offsets(*_read_flights_and_airports(spark, folder))


def airport_offset_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find airports whose listed UTC offset is inconsistent with their flights' clock times."""
    return daylight.audit_offsets(*_read_flights_and_airports(spark, folder))


def dst_calendar_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Infer when each airport observes daylight saving, without using time zone names."""
    return daylight.infer_dst_calendar(*_read_flights_and_airports(spark, folder))


def _read_flights(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "flights")


def _read_flights_and_airports(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return _read_flights(spark, folder), read_table(spark, folder, "airports")


def _load_local_differences(spark: SparkSession, folder: str) -> DataFrame:
    return times.compute_local_differences(_read_flights(spark, folder))


def _load_utc_differences(spark: SparkSession, folder: str) -> DataFrame:
    return times.compute_utc_differences(*_read_flights_and_airports(spark, folder))
