"""Infer DST calendars and detect incorrect UTC offsets from duration mismatches.

No time zone names are needed. With fixed offsets, a computed duration is an hour too long when
only the destination is on daylight saving time (DST), and an hour too short when only the origin
is. Flights therefore measure offset differences between airports, and each airport's offset is
inferred in three steps:

1. Detect the few DST transition dates from the days on which route mismatches change.
2. Offsets are constant within a season (the period between two transitions), so aggregate each
   season's flights and compute every airport's offset relative to the busiest airport in its
   network (connected component). This also covers airports that have few flights or that only
   connect to airports with the same DST calendar.
3. Take the lowest offset shared by enough airports in a network as its standard time.
"""

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from ledgerwing.flights import times
from ledgerwing.flights.mismatches import difference
from ledgerwing.flights.offsets import completed_airports
from ledgerwing.functions.clocks import MINUTES_PER_HOUR, offset_minutes, wrap_offset
from ledgerwing.operators.components import connected_components
from ledgerwing.operators.periods import with_run_number
from ledgerwing.operators.propagation import (
    add_reverse_edges,
    weighted_mode,
    propagate_by_vote,
)
from ledgerwing.sources.scratch import materialize

_AIRPORT_PAIR_KEYS = ["source", "target"]
_QUARTER_HOUR_MINUTES = 15

# Flights airborne during a transition can shift its observed date by this many days either way.
_TRANSITION_MARGIN_DAYS = 2


def infer_dst_calendar(
    flights: DataFrame,
    airports: DataFrame,
    min_evidence: int = 2,
    min_standard_share: float = 0.02,
) -> DataFrame:
    """Return date ranges per airport in ``flights``, with local time's shift from its UTC offset.

    The listed offset is used if available, otherwise the inferred one. A ``shift_minutes`` of 60
    sets ``daylight_saving``; any other nonzero value means the offset is incorrect. An airport
    with no usable flights gets one row of nulls. A transition date needs ``min_evidence``
    supporting flights across any number of routes, and standard time must be observed by at least
    ``min_standard_share`` of a network.
    """
    seasonal_offsets = _infer_seasonal_offsets(
        flights, airports, min_evidence, min_standard_share
    )
    periods = (
        with_run_number(seasonal_offsets, ["faa"], "season", "shift_minutes")
        .groupBy("faa", "run")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.max("shift_minutes").alias("shift_minutes"),
            (F.max("shift_minutes") == MINUTES_PER_HOUR).alias("daylight_saving"),
            F.sum("n_flights").alias("n_flights"),
        )
        .drop("run")
    )
    airport_codes = (
        flights.select(F.explode(F.array(*times.ROUTE_KEYS)).alias("faa"))
        .dropna()
        .distinct()
    )
    return airport_codes.join(periods, "faa", "left")


def audit_offsets(
    flights: DataFrame,
    airports: DataFrame,
    min_evidence: int = 2,
    min_standard_share: float = 0.02,
) -> DataFrame:
    """Return listed UTC offsets that disagree with the standard time inferred from flights.

    Every offset listed for an airport code is checked. It passes if the inferred offset is equal
    or one hour ahead in every season supported by more than ``min_evidence`` flights.
    ``implied_minutes`` is the lowest inferred offset. A listed offset that is always one hour too
    low is not detected, because it looks like permanent DST.
    """
    listed_offsets = airports.select(
        "faa", offset_minutes(F.col("tz")).alias("listed_minutes")
    )
    offset_diff = wrap_offset(F.col("clock_minutes") - F.col("listed_minutes"))
    return (
        _infer_seasonal_offsets(flights, airports, min_evidence, min_standard_share)
        .filter(F.col("votes") > min_evidence)
        .join(listed_offsets.distinct(), "faa")
        .groupBy("faa", "listed_minutes")
        .agg(
            F.min("clock_minutes").alias("implied_minutes"),
            F.count_if(~offset_diff.isin(0, MINUTES_PER_HOUR)).alias(
                "contradicting_seasons"
            ),
            F.count("*").alias("n_seasons"),
            F.sum("n_flights").alias("n_flights"),
        )
        .filter(F.col("contradicting_seasons") > 0)
    )


def _infer_seasonal_offsets(
    flights: DataFrame,
    airports: DataFrame,
    min_evidence: int,
    min_standard_share: float,
) -> DataFrame:
    """Infer the UTC offset (``clock_minutes``) and ``shift_minutes`` per airport and season."""
    offsets = materialize(completed_airports(flights, airports), "completed-airports")
    offset_diffs = materialize(
        _count_daily_offset_diffs(flights, offsets), "daily-steps"
    )
    transition_dates = _select_transition_dates(
        _find_transition_windows(offset_diffs).collect(), min_evidence
    )
    past_transitions = F.filter(
        F.lit(transition_dates).cast("array<date>"),
        lambda day: day <= F.col("flight_date"),
    )
    offset_diffs = offset_diffs.withColumn("season", F.size(past_transitions))
    seasons = offset_diffs.groupBy("season").agg(
        F.min("flight_date").alias("first_date"),
        F.max("flight_date").alias("last_date"),
    )
    relative_offsets = _compute_relative_offsets(offset_diffs)
    shift = wrap_offset(F.col("value") - F.col("standard"))
    return (
        relative_offsets.join(
            _infer_standard_offsets(relative_offsets, min_standard_share),
            "network",
            "left",
        )
        .join(seasons, "season")
        .join(offsets, "faa")
        .withColumn("shift_minutes", shift)
        .withColumn("clock_minutes", wrap_offset(offset_minutes(F.col("tz")) + shift))
    )


def _count_daily_offset_diffs(flights: DataFrame, offsets: DataFrame) -> DataFrame:
    """Count flights per airport pair, date and offset difference, combining both directions.

    Only mismatches that an offset could explain are counted: whole hours within one minute, or
    exact multiples of 15 minutes.
    """
    diff = difference()
    nearest_hour = F.rint(diff / MINUTES_PER_HOUR) * MINUTES_PER_HOUR
    offset_diff = F.when(F.abs(diff - nearest_hour) <= 1, nearest_hour).when(
        diff % _QUARTER_HOUR_MINUTES == 0, diff
    )
    direction = F.when(F.col("origin") < F.col("dest"), 1).otherwise(-1)
    return (
        times.compute_utc_differences(flights, offsets)
        .filter(F.col("flight_date").isNotNull() & (F.col("origin") != F.col("dest")))
        .groupBy(
            F.least(*times.ROUTE_KEYS).alias("source"),
            F.greatest(*times.ROUTE_KEYS).alias("target"),
            "flight_date",
            wrap_offset(offset_diff * direction).alias("step"),
        )
        .agg(F.count(offset_diff).alias("votes"))
        .filter(F.col("votes") > 0)
    )


def _find_transition_windows(offset_diffs: DataFrame) -> DataFrame:
    """Sum the ``evidence`` for each date range in which a route's offset difference changed.

    The result size is bounded by the number of date ranges. A single outlier may be a bad report,
    so a transition's evidence is the net supporting flight count on its weaker side, minus one.
    """
    daily_modes = offset_diffs.groupBy(*_AIRPORT_PAIR_KEYS, "flight_date").agg(
        weighted_mode("step", "votes").alias("step"),
        (2 * F.max("votes") - F.sum("votes")).alias("lead"),
    )
    run_window = Window.partitionBy(_AIRPORT_PAIR_KEYS).orderBy("run")
    return (
        with_run_number(
            daily_modes.filter(F.col("lead") > 0),
            _AIRPORT_PAIR_KEYS,
            "flight_date",
            "step",
        )
        .groupBy(*_AIRPORT_PAIR_KEYS, "run")
        .agg(
            F.min("flight_date").alias("latest"),
            F.max("flight_date").alias("last_date"),
            (F.sum("lead") - 1).alias("confirming"),
        )
        .withColumn("earliest", F.date_add(F.lag("last_date").over(run_window), 1))
        .withColumn(
            "evidence",
            F.least("confirming", F.lag("confirming", 1, 0).over(run_window)),
        )
        .groupBy("earliest", "latest")
        .agg(F.sum("evidence").alias("evidence"))
        .filter(F.col("evidence") > 0)
    )


def _select_transition_dates(windows: list[Row], min_evidence: int) -> list[dt.date]:
    """Greedily select the most likely dates, spreading each window's evidence over its days."""
    intervals = np.array(
        [(w.earliest.toordinal(), w.latest.toordinal(), w.evidence) for w in windows]
    )
    transition_dates = []
    while len(intervals):
        starts, ends, evidence = intervals.T
        density = evidence / (ends - starts + 1)
        best_day = max(
            np.unique(starts),
            key=lambda day: density[(starts <= day) & (day <= ends)].sum(),
        )
        is_covered = (starts - _TRANSITION_MARGIN_DAYS <= best_day) & (
            best_day <= ends + _TRANSITION_MARGIN_DAYS
        )
        if evidence[is_covered].sum() >= min_evidence:
            transition_dates.append(dt.date.fromordinal(best_day))
        intervals = intervals[~is_covered]
    return sorted(transition_dates)


def _compute_relative_offsets(offset_diffs: DataFrame) -> DataFrame:
    """Compute each airport's offset (``value``) per season, relative to its ``network`` hub."""
    endpoints = [
        F.struct("season", F.col(key).alias("faa")).alias(key)
        for key in _AIRPORT_PAIR_KEYS
    ]
    seasonal_diffs = offset_diffs.groupBy(*endpoints, "step").agg(
        F.sum("votes").alias("votes")
    )
    edges = materialize(add_reverse_edges(seasonal_diffs), "season-steps")
    components = connected_components(
        edges.select(*map(F.xxhash64, _AIRPORT_PAIR_KEYS))
    ).toDF("id", "network")
    flight_counts = (
        edges.groupBy(F.col("source").alias("node"))
        .agg(F.sum("votes").alias("n_flights"))
        .join(components, F.xxhash64("node") == F.col("id"))
    )
    hubs = (
        flight_counts.groupBy("network")
        .agg(F.max(F.struct("n_flights", "node")).alias("busiest"))
        .select(
            "busiest.node",
            F.lit(0).alias("value"),
            F.col("busiest.n_flights").alias("votes"),
        )
    )
    hubs = materialize(hubs, "season-hubs")
    node_offsets = hubs.union(
        propagate_by_vote(edges, hubs, wrap_offset).select(hubs.columns)
    )
    relative_offsets = flight_counts.join(node_offsets, "node").select(
        "node.*", "network", "value", "votes", "n_flights"
    )
    return materialize(relative_offsets, "season-clocks")


def _infer_standard_offsets(
    relative_offsets: DataFrame, min_standard_share: float
) -> DataFrame:
    """Return each network's most common offset, or one hour less if enough airports use that."""
    network_window = Window.partitionBy("network")
    return (
        relative_offsets.groupBy("network", "value")
        .count()
        .withColumn("share", F.col("count") / F.sum("count").over(network_window))
        .withColumn(
            "behind",
            weighted_mode("value", "count").over(network_window) - F.col("value"),
        )
        .filter(
            F.col("behind").isin(0, MINUTES_PER_HOUR)
            & (F.col("share") >= min_standard_share)
        )
        .groupBy("network")
        .agg(F.min("value").alias("standard"))
    )
