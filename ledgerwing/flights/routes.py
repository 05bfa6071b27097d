"""Route-level analysis of schedule accuracy, duration outliers and DST periods.

Flights are pre-aggregated by duration in minutes or by date before any window function runs, so
even a heavily skewed route contributes few rows.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwing.flights import times
from ledgerwing.flights.mismatches import difference, is_near_peak
from ledgerwing.flights.times import ROUTE_KEYS
from ledgerwing.functions.clocks import MINUTES_PER_HOUR
from ledgerwing.functions.dates import month_start
from ledgerwing.functions.decimals import percent
from ledgerwing.operators.joins import broadcast_if_small
from ledgerwing.operators.periods import with_run_number
from ledgerwing.operators.ranks import with_quantiles
from ledgerwing.sources.scratch import materialize

MIN_BUSY_ROUTE_FLIGHTS = 30

_ELAPSED_COLUMN = "actual_elapsed_time"


def schedule_review(
    flights: DataFrame,
    airports: DataFrame,
    month: int = 1,
    min_flights: int = MIN_BUSY_ROUTE_FLIGHTS,
) -> DataFrame:
    """Rank busy routes by the share of flights that took longer than scheduled, highest first.

    ``month`` matches that calendar month in any year. The mean difference includes flights that
    did not exceed their schedule.
    """
    if not 1 <= month <= 12:
        raise ValueError("month must be from 1 to 12")
    return (
        times.get_scheduled_flights(
            flights.filter(F.month("flight_date") == month), airports
        )
        .groupBy(ROUTE_KEYS)
        .agg(
            F.count("*").alias("n_flights"),
            percent(F.count_if(F.col("overrun") > 0), F.count("*")).alias(
                "percent_over"
            ),
            F.avg("overrun").alias("avg_diff_minutes"),
        )
        .filter(F.col("n_flights") >= min_flights)
        .orderBy(F.desc("percent_over"), *ROUTE_KEYS)
    )


def propose_scheduled_durations(
    flights: DataFrame, airports: DataFrame, min_flights: int = MIN_BUSY_ROUTE_FLIGHTS
) -> DataFrame:
    """Propose the median elapsed time as the scheduled duration for each busy route and month.

    ``schedule_error`` and ``proposed_error`` are the mean absolute errors of the current schedule
    and the proposal.
    """
    route_month_keys = [*ROUTE_KEYS, "month"]
    histogram = (
        times.get_scheduled_flights(
            flights.filter(F.col("flight_date").isNotNull()), airports
        )
        .groupBy(
            *ROUTE_KEYS, month_start("flight_date").alias("month"), _ELAPSED_COLUMN
        )
        .agg(F.count("*").alias("count"), F.sum(F.abs("overrun")).alias("schedule_gap"))
    )
    weighted_abs_error = F.abs(
        F.col(_ELAPSED_COLUMN).cast("long") - F.col("median")
    ) * F.col("count")
    return (
        with_quantiles(
            histogram, route_month_keys, _ELAPSED_COLUMN, {"median": Fraction(1, 2)}
        )
        .filter(F.col("total") >= min_flights)
        .groupBy(route_month_keys)
        .agg(
            F.sum("count").alias("n_flights"),
            F.max("median").alias("proposed_minutes"),
            (F.sum("schedule_gap") / F.sum("count")).alias("schedule_error"),
            (F.sum(weighted_abs_error) / F.sum("count")).alias("proposed_error"),
        )
    )


def find_duration_outliers(
    flights: DataFrame,
    min_flights: int = MIN_BUSY_ROUTE_FLIGHTS,
    iqr_multiplier: int = 3,
) -> DataFrame:
    """Return valid flights more than ``iqr_multiplier`` IQRs outside their route's quartiles."""
    valid_df = times.valid_flights(flights)
    bin_keys = [*ROUTE_KEYS, _ELAPSED_COLUMN]
    quartiles = {"q1": Fraction(1, 4), "q3": Fraction(3, 4)}
    margin = (F.col("q3").cast("long") - F.col("q1")) * iqr_multiplier
    outlier_values = (
        with_quantiles(
            valid_df.groupBy(bin_keys).count(), ROUTE_KEYS, _ELAPSED_COLUMN, quartiles
        )
        .filter(F.col("total") >= min_flights)
        .filter(
            ~F.col(_ELAPSED_COLUMN).between(F.col("q1") - margin, F.col("q3") + margin)
        )
    )
    # Materializing gives this small table a known size, so a broadcast can avoid shuffling flights.
    outlier_values = materialize(
        outlier_values.select(*bin_keys, *quartiles), "outlying-values"
    )
    return valid_df.join(broadcast_if_small(outlier_values), bin_keys).select(
        "flight_date", "airline", "flight_number", *bin_keys, *quartiles
    )


def find_dst_periods(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Find runs of flight dates on which most of a route's durations share a one-hour shift."""
    diff = difference()

    def is_majority_near(peak: int) -> Column:
        return F.count_if(is_near_peak(diff, peak)) * 2 > F.count(diff)

    shift = (
        F.when(is_majority_near(MINUTES_PER_HOUR), MINUTES_PER_HOUR)
        .when(is_majority_near(-MINUTES_PER_HOUR), -MINUTES_PER_HOUR)
        .otherwise(0)
    )
    daily_shifts = (
        times.compute_utc_differences(
            flights.filter(F.col("flight_date").isNotNull()), airports
        )
        .groupBy(*ROUTE_KEYS, "flight_date")
        .agg(shift.alias("shift_minutes"), F.count(diff).alias("n_flights"))
        .filter(F.col("n_flights") > 0)
    )
    return (
        with_run_number(daily_shifts, ROUTE_KEYS, "flight_date", "shift_minutes")
        .filter(F.col("shift_minutes") != 0)
        .groupBy(*ROUTE_KEYS, "run")
        .agg(
            F.min("flight_date").alias("first_date"),
            F.max("flight_date").alias("last_date"),
            F.max("shift_minutes").alias("shift_minutes"),
            F.sum("n_flights").alias("n_flights"),
        )
        .drop("run")
    )
