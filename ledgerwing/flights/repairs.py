"""Resolve duration mismatches by deciding whether the clock times or the elapsed time is wrong."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwing.flights.mismatches import difference, is_mismatch
from ledgerwing.flights.times import ROUTE_KEYS
from ledgerwing.flights.zones import compute_zoned_differences
from ledgerwing.operators.joins import broadcast_if_small
from ledgerwing.operators.ranks import with_quantiles
from ledgerwing.sources.scratch import materialize

_ELAPSED_COLUMN = "actual_elapsed_time"


def propose_duration_repairs(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Propose a corrected duration for each flight that still mismatches after DST correction.

    ``typical_minutes`` is the lower median duration of the route's matching flights. Of the
    computed and reported durations, the one further from it is the ``suspect`` and the other
    becomes ``repaired_minutes``. Both are null on a tie or if the route has no matching flights.
    """
    differences = compute_zoned_differences(flights, airports)
    histogram = (
        differences.filter(~is_mismatch(difference()))
        .groupBy(*ROUTE_KEYS, _ELAPSED_COLUMN)
        .count()
    )
    medians = with_quantiles(
        histogram, ROUTE_KEYS, _ELAPSED_COLUMN, {"typical_minutes": Fraction(1, 2)}
    )
    medians = materialize(
        medians.select(*ROUTE_KEYS, "typical_minutes").distinct(), "typical-durations"
    )

    def abs_deviation(duration_col: str) -> Column:
        return F.abs(F.col(duration_col).cast("long") - F.col("typical_minutes"))

    def choose_by_suspect(if_elapsed: Column | str, if_clocks: Column | str) -> Column:
        deviation_diff = abs_deviation(_ELAPSED_COLUMN) - abs_deviation(
            "flight_duration"
        )
        return F.when(deviation_diff > 0, if_elapsed).when(
            deviation_diff < 0, if_clocks
        )

    return (
        differences.filter(is_mismatch(difference()))
        .join(broadcast_if_small(medians), ROUTE_KEYS, "left")
        .select(
            "flight_date",
            "airline",
            "flight_number",
            *ROUTE_KEYS,
            _ELAPSED_COLUMN,
            "flight_duration",
            "typical_minutes",
            choose_by_suspect("elapsed_time", "clocks").alias("suspect"),
            choose_by_suspect(F.col("flight_duration"), F.col(_ELAPSED_COLUMN)).alias(
                "repaired_minutes"
            ),
        )
    )
