"""Rates, distributions and causes of mismatches between computed and reported durations.

The ``differences`` input comes from :mod:`ledgerwing.flights.times`, in either local time or UTC.
Flights with a null difference are included in totals but never counted as mismatches.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwing.flights import times
from ledgerwing.functions.clocks import MINUTES_PER_DAY, MINUTES_PER_HOUR
from ledgerwing.functions.dates import month_start
from ledgerwing.functions.decimals import percent
from ledgerwing.functions.weighted import WeightedAggregator
from ledgerwing.operators.sampling import sample_per_group

# Clock times are rounded to the minute, so a difference of up to one minute is not a mismatch.
TOLERANCE_SECONDS = 60

# Duration differences, in minutes, that indicate each cause.
CAUSE_PEAKS = {
    "match": (0,),
    "dst": (-MINUTES_PER_HOUR, MINUTES_PER_HOUR),
    "rollover": tuple(
        hours * MINUTES_PER_HOUR - MINUTES_PER_DAY for hours in (-1, 0, 1)
    ),
}

# Sentinel values that reporting systems use for a missing elapsed time.
DEFAULT_ELAPSED_TIMES = (0, 999)

_FLIGHT_COUNT_COLUMN = "tallied_flights"


def difference(rollover: bool = True) -> Column:
    """Return computed minus reported duration, with or without midnight rollover correction."""
    return F.col("diff_minutes" if rollover else "signed_diff_minutes")


def is_mismatch(diff: Column, tolerance_seconds: int = TOLERANCE_SECONDS) -> Column:
    """Return whether a difference in minutes exceeds the tolerance."""
    return F.abs(diff) * 60 > tolerance_seconds


def is_near_peak(diff: Column, *peaks: int) -> Column:
    """Return whether a difference is within one minute of any of the peaks."""
    return diff.isin([peak + delta for peak in peaks for delta in (-1, 0, 1)])


def tally(differences: DataFrame) -> DataFrame:
    """Pre-aggregate flights into ``tallied_flights`` counts by raw and corrected difference.

    The compact result can replace ``differences`` as input to the overall rates, the audit, the
    t-test, the histogram, the overnight count and :func:`mismatch_causes`. Only the sign of
    ``signed_duration`` is preserved.
    """
    diff_columns = [difference(rollover) for rollover in (False, True)]
    duration_sign = F.signum("signed_duration").cast("int").alias("signed_duration")
    return differences.groupBy(*diff_columns, duration_sign).agg(
        F.count("*").alias(_FLIGHT_COUNT_COLUMN)
    )


def mismatch_rate(
    differences: DataFrame,
    by: Sequence[str] = (),
    tolerance_seconds: int = TOLERANCE_SECONDS,
    rollover: bool = True,
) -> DataFrame:
    """Compute flight count, mismatch count and rate, overall or per group. Supports streaming."""
    metrics = _mismatch_rate_columns(
        _get_flight_aggregator(differences), difference(rollover), tolerance_seconds
    )
    return differences.groupBy(*by).agg(*metrics)


def duration_audit(
    differences: DataFrame, tolerance_seconds: int = TOLERANCE_SECONDS
) -> DataFrame:
    """Compute mismatch rate, mean, stddev and range, with and without rollover correction."""
    return _aggregate_by_rollover(
        differences,
        lambda aggregator, diff: [
            *_mismatch_rate_columns(aggregator, diff, tolerance_seconds),
            aggregator.avg(diff).alias("avg_diff_minutes"),
            _sample_stddev(aggregator, diff).alias("std_diff_minutes"),
            F.min(diff).alias("min_diff_minutes"),
            F.max(diff).alias("max_diff_minutes"),
        ],
    )


def paired_t_statistic(differences: DataFrame) -> DataFrame:
    """Run a paired t-test for systematic bias, with and without rollover correction."""
    return _aggregate_by_rollover(
        differences,
        lambda aggregator, diff: [
            aggregator.count(diff).alias("n"),
            aggregator.avg(diff).alias("mean_diff"),
            _sample_stddev(aggregator, diff).alias("std_diff"),
        ],
    ).withColumns(
        {
            "t_statistic": F.try_divide(
                F.col("mean_diff") * F.sqrt("n"), F.col("std_diff")
            ),
            "degrees_of_freedom": F.when(F.col("n") > 0, F.col("n") - 1),
        }
    )


def histogram(differences: DataFrame, rollover: bool = True) -> DataFrame:
    """Count flights by difference in minutes, sorted ascending with nulls last."""
    return (
        differences.groupBy(difference(rollover).alias("diff_minutes"))
        .agg(_get_flight_aggregator(differences).count().alias("num_flights"))
        .orderBy(F.asc_nulls_last("diff_minutes"))
    )


def exact_match_rates(
    flights: DataFrame,
    airports: DataFrame,
    tallies: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Compute the exact match rate for each combination of time zone and rollover correction.

    Pass ``tallies`` of the local and UTC differences to avoid rescanning the flights.
    """

    def build_metrics(aggregator: WeightedAggregator, diff: Column) -> list[Column]:
        total_count = aggregator.count()
        match_count = aggregator.count_if(diff == 0)
        return [
            total_count.alias("total_flights"),
            match_count.alias("matching_flights"),
            percent(match_count, total_count).alias("percent_matching"),
        ]

    def compute_rates(basis: str, differences: DataFrame) -> DataFrame:
        return _aggregate_by_rollover(differences, build_metrics).select(
            F.lit(basis).alias("basis"), "*"
        )

    local_diffs, utc_diffs = tallies or (
        times.compute_local_differences(flights),
        times.compute_utc_differences(flights, airports),
    )
    return compute_rates("local", local_diffs).union(compute_rates("utc", utc_diffs))


def overnight_count(differences: DataFrame) -> DataFrame:
    """Count flights whose arrival time is earlier than their departure time."""
    is_overnight = F.col("signed_duration") < 0
    return differences.agg(
        _get_flight_aggregator(differences).count_if(is_overnight).alias("num_flights")
    )


def mismatch_causes(differences: DataFrame) -> DataFrame:
    """Count flights by likely cause of their difference, with and without rollover correction.

    A one-hour difference indicates DST, and a one-day shortfall indicates a missed date rollover.
    """

    def build_metrics(aggregator: WeightedAggregator, diff: Column) -> list[Column]:
        counts = {
            cause: aggregator.count_if(is_near_peak(diff, *peaks))
            for cause, peaks in CAUSE_PEAKS.items()
        }
        counts["missing"] = aggregator.count_if(diff.isNull())
        counts["other"] = aggregator.count() - sum(counts.values())
        counts_by_cause = F.map_from_arrays(
            F.lit(list(counts)), F.array(*counts.values())
        )
        return [aggregator.count().alias("total"), counts_by_cause.alias("by_cause")]

    return (
        _aggregate_by_rollover(differences, build_metrics)
        .select(
            "rollover", F.explode("by_cause").alias("cause", "num_flights"), "total"
        )
        .filter(F.col("num_flights") > 0)
        .withColumn("percent", percent(F.col("num_flights"), F.col("total")))
        .drop("total")
    )


def classify_residual_mismatches(
    differences: DataFrame, rounding_minutes: int = 10
) -> DataFrame:
    """Count mismatches for each of six causes and flag the most frequent as ``dominant``.

    The first matching rule applies: sentinel elapsed or clock time, negative elapsed time,
    whole-day difference (clock times have no date), rounding error, one-hour difference, or other.
    """
    diff = difference()
    elapsed = F.col("actual_elapsed_time")
    has_default_clock = (F.col("dep_time") == 0) | (F.col("arr_time") == 0)
    rules = {
        "default_value": elapsed.isin(*DEFAULT_ELAPSED_TIMES) | has_default_clock,
        "negative_elapsed": elapsed < 0,
        "multi_day": (diff < 0)
        & is_near_peak(diff % MINUTES_PER_DAY, 0, -MINUTES_PER_DAY),
        "rounding": F.abs(diff) <= rounding_minutes,
        "one_hour": is_near_peak(diff, *CAUSE_PEAKS["dst"]),
        "other": F.lit(True),
    }
    cause = F.coalesce(*(F.when(condition, name) for name, condition in rules.items()))
    counts = F.array(*(F.count_if(F.col("cause") == name) for name in rules))
    counts_by_cause = F.explode(F.map_from_arrays(F.lit(list(rules)), "counts"))
    flight_count = F.col("num_flights")
    return (
        differences.filter(is_mismatch(diff))
        .select(cause.alias("cause"))
        .agg(counts.alias("counts"), F.count("*").alias("total"))
        .select(counts_by_cause.alias("cause", "num_flights"), "counts", "total")
        .withColumn("percent", percent(flight_count, F.col("total")))
        .withColumn(
            "dominant", (flight_count > 0) & (flight_count == F.array_max("counts"))
        )
        .drop("counts", "total")
    )


def build_airline_scorecard(differences: DataFrame) -> DataFrame:
    """Compute mismatch counts and the non-DST mismatch rate per airline and month."""
    diff = difference()
    unexplained_count = F.col("different_flights") - F.col("dst_flights")
    return (
        differences.groupBy("airline", month_start("flight_date").alias("month"))
        .agg(
            F.count("*").alias("total_flights"),
            F.count_if(diff.isNull()).alias("missing_flights"),
            F.count_if(is_mismatch(diff)).alias("different_flights"),
            F.count_if(is_near_peak(diff, *CAUSE_PEAKS["dst"])).alias("dst_flights"),
        )
        .withColumn(
            "percent_unexplained", percent(unexplained_count, F.col("total_flights"))
        )
    )


def sample_mismatches_for_review(
    differences: DataFrame, per_airline: int = 10, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of each airline's mismatches for manual review."""
    review_columns = [
        "flight_date",
        "flight_number",
        *times.ROUTE_KEYS,
        "dep_time",
        "arr_time",
        "actual_elapsed_time",
        "diff_minutes",
    ]
    mismatches = differences.filter(is_mismatch(difference())).select(
        "airline", *review_columns
    )
    return sample_per_group(mismatches, ["airline"], per_airline, seed).select(
        "airline", F.col("group_size").alias("n_mismatches"), *review_columns
    )


def _get_flight_aggregator(differences: DataFrame) -> WeightedAggregator:
    """Return an aggregator that counts each flight once, for raw rows or :func:`tally` output."""
    return WeightedAggregator(
        _FLIGHT_COUNT_COLUMN if _FLIGHT_COUNT_COLUMN in differences.columns else None
    )


def _mismatch_rate_columns(
    aggregator: WeightedAggregator, diff: Column, tolerance_seconds: int
) -> list[Column]:
    total_count = aggregator.count()
    mismatch_count = F.when(
        total_count > 0, aggregator.count_if(is_mismatch(diff, tolerance_seconds))
    )
    return [
        total_count.alias("total_flights"),
        mismatch_count.alias("different_flights"),
        percent(mismatch_count, total_count).alias("percent_different"),
    ]


def _sample_stddev(aggregator: WeightedAggregator, diff: Column) -> Column:
    """Return the sample stddev, forced to zero for constant input to avoid floating-point noise."""
    return aggregator.stddev_samp(diff) * (F.min(diff) < F.max(diff)).cast("int")


def _aggregate_by_rollover(
    differences: DataFrame,
    build_metrics: Callable[[WeightedAggregator, Column], list[Column]],
) -> DataFrame:
    """Compute one metrics row per ``rollover`` value in a single scan, even for empty input."""
    aggregator = _get_flight_aggregator(differences)
    metric_structs = [
        F.struct(
            F.lit(rollover).alias("rollover"),
            *build_metrics(aggregator, difference(rollover))
        )
        for rollover in (False, True)
    ]
    return differences.agg(F.array(metric_structs).alias("rows")).select(
        F.inline("rows")
    )
