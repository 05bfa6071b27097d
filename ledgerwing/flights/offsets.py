"""Infer airport UTC offsets from flight times.

Arrival time minus departure time minus elapsed time equals the destination's offset minus the
origin's, so every flight measures the offset difference between two airports.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwing.flights import times
from ledgerwing.functions.clocks import MINUTES_PER_HOUR, offset_minutes, wrap_offset
from ledgerwing.operators.propagation import add_reverse_edges, propagate_by_vote
from ledgerwing.sources.scratch import materialize


def infer_missing_offsets(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Infer offsets for airports in ``flights`` that are unlisted or have no unambiguous offset.

    Offsets propagate from known airports through the route graph, with one vote per flight.
    ``found_in_round`` is the number of hops on the shortest path from a known airport.
    Unreachable airports get nulls.
    """
    known_offsets = _get_known_offsets(airports)
    edges = _count_offset_diffs(flights).join(
        known_offsets, F.col("target") == F.col("node"), "left_anti"
    )
    edges = materialize(edges, "offset-steps")
    inferred_offsets = propagate_by_vote(edges, known_offsets, wrap_offset)
    return (
        edges.select(F.col("target").alias("node"))
        .distinct()
        .join(inferred_offsets, "node", "left")
        .toDF("faa", "offset_minutes", "found_in_round", "n_votes")
    )


def completed_airports(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Return one ``(faa, tz)`` row per airport with an unambiguous listed or inferred offset."""
    inferred_offsets = infer_missing_offsets(flights, airports).dropna()
    inferred_hours = inferred_offsets.select(
        "faa", F.col("offset_minutes") / MINUTES_PER_HOUR
    )
    return times.get_unambiguous_airports(airports).union(inferred_hours)


def _get_known_offsets(airports: DataFrame) -> DataFrame:
    return times.get_unambiguous_airports(airports).select(
        F.col("faa").alias("node"), offset_minutes(F.col("tz")).alias("value")
    )


def _count_offset_diffs(flights: DataFrame) -> DataFrame:
    """Count flights per airport pair and offset difference, as edges in both directions."""
    return add_reverse_edges(
        times.compute_local_differences(flights.filter(times.has_valid_clock_times()))
        .filter(F.col("origin") != F.col("dest"))
        .groupBy(
            *times.ROUTE_KEYS, wrap_offset(F.col("signed_diff_minutes")).cast("long")
        )
        .count()
        .toDF("source", "target", "step", "votes")
    )
