"""Flight duration checks that read a source location and register temp views for follow-up SQL."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerwing.flights import mismatches, routes, times
from ledgerwing.plans.editions import prepare_snapshot, write_missing_tables
from ledgerwing.sources.schemas import FLIGHT_TABLES
from ledgerwing.sources.tables import read_table, validate_table_schemas

LOCAL_DURATIONS_VIEW = "local_flight_durations"
UTC_TIMES_VIEW = "utc_flight_clocks"
UTC_DURATIONS_VIEW = "utc_flight_durations"
UTC_HISTOGRAM_VIEW = "utc_difference_counts"


@dataclass(frozen=True)
class DurationCheckResult:
    """The summary of a duration check, with supporting data for drill-down analysis."""

    summary: DataFrame
    histogram: DataFrame
    durations: DataFrame
    view: str
    source_columns: list[tuple[str, str]]

    def preview(self, n_rows: int = 10) -> DataFrame:
        """Return up to ``n_rows`` flights from the view, with both raw and derived times."""
        return self.durations.limit(n_rows)


def audit_local_durations(
    spark: SparkSession,
    source: str,
    *,
    tolerance_seconds: int = mismatches.TOLERANCE_SECONDS,
    strict: bool = False,
) -> DurationCheckResult:
    """Compare reported elapsed times with local clock times: mismatch rate, bias and spread.

    With ``strict``, raise an error if an otherwise valid flight has an invalid clock time.
    """
    validate_table_schemas(spark, source, ["flights"])
    flights = read_table(spark, source, "flights")
    durations = _register_view(
        times.compute_local_differences(flights), LOCAL_DURATIONS_VIEW
    )
    if strict:
        times.validate_clock_times(durations)
    return DurationCheckResult(
        summary=mismatches.duration_audit(durations, tolerance_seconds),
        histogram=mismatches.histogram(durations),
        durations=durations,
        view=LOCAL_DURATIONS_VIEW,
        source_columns=flights.dtypes,
    )


def reconcile_utc_durations(
    spark: SparkSession,
    source: str,
    *,
    tolerance_seconds: int = mismatches.TOLERANCE_SECONDS,
    strict: bool = False,
    histogram_output: str | None = None,
) -> DurationCheckResult:
    """Compute the mismatch rate after correcting for time zones and midnight rollover.

    Registers three temp views: offsets and UTC times, the durations derived from them, and a
    histogram of flights per difference. If ``histogram_output`` is given, the histogram is also
    written as ``histogram`` in a snapshot there. With ``strict``, an invalid clock time raises an
    error.
    """
    flights, airports = _read_flights_and_airports(spark, source)
    utc_times = _register_view(
        times.compute_utc_times(flights, airports), UTC_TIMES_VIEW
    )
    if strict:
        times.validate_clock_times(utc_times)
    durations = _register_view(
        times.with_differences(utc_times, "dep_time_utc", "arr_time_utc"),
        UTC_DURATIONS_VIEW,
    )
    histogram = _register_view(mismatches.histogram(durations), UTC_HISTOGRAM_VIEW)
    if histogram_output is not None:
        snapshot = prepare_snapshot(spark, source, FLIGHT_TABLES, histogram_output)
        write_missing_tables(snapshot, {"histogram": lambda: histogram})
    return DurationCheckResult(
        summary=mismatches.mismatch_rate(
            durations, tolerance_seconds=tolerance_seconds
        ),
        histogram=histogram,
        durations=durations,
        view=UTC_DURATIONS_VIEW,
        source_columns=flights.dtypes,
    )


def review_schedules(
    spark: SparkSession,
    source: str,
    *,
    month: int = 1,
    min_flights: int = routes.MIN_BUSY_ROUTE_FLIGHTS,
) -> DataFrame:
    """Rank a month's busy routes by how often their flights take longer than scheduled."""
    return routes.schedule_review(
        *_read_flights_and_airports(spark, source), month, min_flights
    )


def _read_flights_and_airports(
    spark: SparkSession, source: str
) -> tuple[DataFrame, DataFrame]:
    validate_table_schemas(spark, source, FLIGHT_TABLES)
    return read_table(spark, source, "flights"), read_table(spark, source, "airports")


def _register_view(df: DataFrame, name: str) -> DataFrame:
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
