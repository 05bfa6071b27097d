"""Batch job that runs the full flight-duration study and writes one table per answer."""

from collections.abc import Callable
from functools import cache, partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from ledgerwing.flights import durations, mismatches, routes, times
from ledgerwing.plans.editions import (
    count_answer_rows,
    prepare_snapshot,
    write_missing_tables,
)
from ledgerwing.quality.queries import column_profile
from ledgerwing.sources.schemas import FLIGHT_TABLES
from ledgerwing.sources.scratch import materialize
from ledgerwing.sources.tables import read_tables


def write_flight_study(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    tolerance_seconds: int = mismatches.TOLERANCE_SECONDS,
    month: int = 1,
    min_flights: int = routes.MIN_BUSY_ROUTE_FLIGHTS,
) -> DataFrame:
    """Write the study's twenty tables to a snapshot of ``target`` and return their row counts.

    A rerun computes only the tables missing from its snapshot; changing the source files or
    settings starts a new snapshot.
    """
    settings = (tolerance_seconds, month, min_flights)
    snapshot = prepare_snapshot(spark, source, FLIGHT_TABLES, target, str(settings))
    stages = _build_stages(spark, source, *settings)
    write_missing_tables(
        snapshot,
        {
            name: builder
            for builders in stages.values()
            for name, builder in builders.items()
        },
    )
    stage_by_table = {
        name: stage for stage, builders in stages.items() for name in builders
    }
    return count_answer_rows(snapshot, stage_by_table, "stage")


def _build_stages(
    spark: SparkSession,
    source: str,
    tolerance_seconds: int,
    month: int,
    min_flights: int,
) -> dict[str, dict[str, Callable[[], DataFrame]]]:
    """Return the table builders grouped by stage.

    Summaries of the duration differences share two materialized histograms; every other table
    scans only the columns it needs.
    """
    flights, airports = read_tables(spark, source, FLIGHT_TABLES).values()
    local_diffs = times.compute_local_differences(flights)
    utc_diffs = times.compute_utc_differences(flights, airports)
    get_local_histogram = _lazy_histogram(local_diffs)
    get_utc_histogram = _lazy_histogram(utc_diffs)
    duration_audit = partial(
        mismatches.duration_audit, tolerance_seconds=tolerance_seconds
    )
    mismatch_rate = partial(
        mismatches.mismatch_rate, tolerance_seconds=tolerance_seconds
    )
    match_rates = partial(mismatches.exact_match_rates, flights, airports)
    schedule_review = partial(
        routes.schedule_review, flights, airports, month, min_flights
    )
    return {
        "profile": {
            "column_profile": partial(column_profile, spark, source),
            "clock_value_domains": partial(durations.clock_value_domains, flights),
            "airline_avg_duration": partial(durations.airline_avg_duration, flights),
        },
        "local": {
            "clock_minutes": partial(durations.clock_minutes, flights),
            "typed_flights": partial(durations.typed_flights, flights),
            "local_clock_durations": partial(durations.local_clock_durations, flights),
            "overnight_flights": partial(durations.overnight_flights, flights),
            "local_duration_diff": partial(durations.local_duration_diff, flights),
            "flight_duration_audit": lambda: duration_audit(get_local_histogram()),
            "local_diff_histogram": lambda: mismatches.histogram(
                get_local_histogram(), rollover=False
            ),
            "paired_t_statistic": lambda: mismatches.paired_t_statistic(
                get_local_histogram()
            ),
        },
        "utc": {
            "utc_flight_times": partial(durations.utc_flight_times, flights, airports),
            "utc_duration_diff": partial(
                durations.utc_duration_diff, flights, airports
            ),
            "flight_utc_reconciliation": lambda: mismatch_rate(get_utc_histogram()),
            "utc_mismatch_without_rollover": lambda: mismatch_rate(
                get_utc_histogram(), rollover=False
            ),
            "utc_diff_histogram": lambda: mismatches.histogram(get_utc_histogram()),
            "exact_match_rates": lambda: match_rates(
                tallies=(get_local_histogram(), get_utc_histogram())
            ),
            "utc_overnight_count": lambda: mismatches.overnight_count(
                get_utc_histogram()
            ),
            "mismatch_causes": lambda: mismatches.mismatch_causes(get_utc_histogram()),
        },
        "schedule": {"route_schedule_review": schedule_review},
    }


def _lazy_histogram(differences: DataFrame) -> Callable[[], DataFrame]:
    """Return a thread-safe getter that materializes the histogram on first use."""
    lock = Lock()
    materialize_once = cache(
        lambda: materialize(mismatches.tally(differences), "tally")
    )

    def get_histogram() -> DataFrame:
        with lock:
            return materialize_once()

    return get_histogram
