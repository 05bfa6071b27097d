"""Predict flight durations and schedule overruns from features available at scheduling time.

Both models use the airline's median elapsed time on the route as a baseline, which is robust to
misreported times, and then learn the effects of the schedule, airline and departure hour.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwing.flights import times
from ledgerwing.flights.times import ROUTE_KEYS
from ledgerwing.functions.clocks import clock_hour
from ledgerwing.models.fitting import FeatureColumns, predict_probability, predict_value
from ledgerwing.operators.joins import broadcast_if_small
from ledgerwing.sources.scratch import materialize

_FLIGHT_KEYS = ["flight_date", "airline", "flight_number", *ROUTE_KEYS]
_ELAPSED_COLUMN = "actual_elapsed_time"
_FEATURES = FeatureColumns(
    numeric=["slack", "doubtful_slack"], categorical=["airline", "hour"]
)

# Typical deviation of a flight's elapsed time from the median.
_TYPICAL_ERROR_MINUTES = 10
# Flight count at which an airline's median on a route and the route median get equal weight.
_MIN_RELIABLE_FLIGHTS = 3


def predict_durations(
    flights: DataFrame, airports: DataFrame, cutoff: dt.date
) -> DataFrame:
    """Return ``predicted_minutes`` for valid flights on or after the cutoff.

    The model trains on earlier flights. For unseen routes, the baseline falls back to the scheduled
    duration and then to the median across all routes.
    """
    offsets_df = times.get_unambiguous_airports(airports)
    valid_df = times.with_offsets(times.valid_flights(flights), offsets_df, "left")
    valid_df = valid_df.withColumn("scheduled_minutes", times.scheduled_duration())
    route_stats_df, service_stats_df = _compute_median_durations(flights, cutoff)
    train_df, test_df = _build_train_test_sets(
        valid_df, route_stats_df, service_stats_df, cutoff
    )

    global_median_expr = F.percentile(
        "route.all_days.median", 0.5, F.col("route.all_days.n_flights")
    )
    global_median = route_stats_df.agg(global_median_expr).scalar()
    baseline = F.coalesce("median", "scheduled_minutes")
    train_df = train_df.withColumn(
        "gap", F.rint(F.col(_ELAPSED_COLUMN) - baseline)
    ).dropna(subset=["gap"])
    predicted_minutes = F.coalesce(baseline, global_median, F.lit(0.0)) + F.col(
        "prediction"
    )
    return predict_value(
        train_df, test_df, _FEATURES, "gap", _TYPICAL_ERROR_MINUTES
    ).select(
        *_FLIGHT_KEYS,
        "sched_dep_time",
        _ELAPSED_COLUMN,
        predicted_minutes.alias("predicted_minutes")
    )


def predict_overruns(
    flights: DataFrame, airports: DataFrame, cutoff: dt.date
) -> DataFrame:
    """Predict the ``probability`` that each flight on or after the cutoff overruns its schedule.

    ``overran`` is the actual outcome. Only flights before the cutoff are used for training.
    """
    labeled_df = times.get_scheduled_flights(flights, airports).withColumn(
        "overran", F.col("overrun") > 0
    )
    train_df, test_df = _build_train_test_sets(
        labeled_df, *_compute_median_durations(labeled_df, cutoff), cutoff
    )
    return predict_probability(train_df, test_df, _FEATURES, "overran").select(
        *_FLIGHT_KEYS, "overran", F.col("prediction").alias("probability")
    )


def _compute_median_durations(
    flights: DataFrame, cutoff: dt.date
) -> tuple[DataFrame, DataFrame]:
    """Compute median duration and flight count per ``route`` and ``service`` (route and airline).

    Statistics use only flights before the cutoff and are computed for even, odd and all days.
    """
    histogram_df = materialize(
        times.valid_flights(flights)
        .filter(F.col("flight_date") < cutoff)
        .groupBy(*ROUTE_KEYS, "airline", _ELAPSED_COLUMN)
        .agg(
            F.count_if(_is_even_day()).alias("even_days"),
            F.count_if(~_is_even_day()).alias("odd_days"),
            F.count("*").alias("all_days"),
        ),
        "elapsed-times",
    )
    agg_exprs = [
        F.struct(
            F.percentile(_ELAPSED_COLUMN, 0.5, F.col(count_col)).alias("median"),
            F.sum(count_col).alias("n_flights"),
        ).alias(count_col)
        for count_col in ("even_days", "odd_days", "all_days")
    ]

    def aggregate_stats(name: str, *keys: str) -> DataFrame:
        return materialize(
            histogram_df.groupBy(*keys).agg(F.struct(*agg_exprs).alias(name)), name
        )

    return aggregate_stats("route", *ROUTE_KEYS), aggregate_stats(
        "service", *ROUTE_KEYS, "airline"
    )


def _build_train_test_sets(
    flights: DataFrame,
    route_stats_df: DataFrame,
    service_stats_df: DataFrame,
    cutoff: dt.date,
) -> tuple[DataFrame, DataFrame]:
    """Add features and split flights into train and test sets at the cutoff.

    ``slack`` is the scheduled duration minus the median, asinh-scaled because values of several
    hours mostly come from incorrect UTC offsets. ``doubtful_slack`` is ``slack`` weighted toward
    routes with few flights. Training rows use out-of-fold statistics (odd days for an even-day
    flight and vice versa), since a median that included the flight itself would leak the target.
    """
    is_training = F.col("flight_date") < cutoff

    def select_fold_stats(stats: Column) -> Column:
        out_of_fold = F.when(_is_even_day(), stats["odd_days"]).otherwise(
            stats["even_days"]
        )
        return F.when(is_training, out_of_fold).otherwise(stats["all_days"])

    route, service = F.col("route"), F.col("service")
    service_weight = service["n_flights"] ** 2 / (
        service["n_flights"] ** 2 + _MIN_RELIABLE_FLIGHTS**2
    )
    median = route["median"] + F.zeroifnull(
        service_weight * (service["median"] - route["median"])
    )
    slack = _TYPICAL_ERROR_MINUTES * F.asinh(
        (F.col("scheduled_minutes") - F.col("median")) / _TYPICAL_ERROR_MINUTES
    )
    features_df = (
        flights.join(broadcast_if_small(route_stats_df), ROUTE_KEYS, "left")
        .join(broadcast_if_small(service_stats_df), [*ROUTE_KEYS, "airline"], "left")
        .withColumns(
            {"route": select_fold_stats(route), "service": select_fold_stats(service)}
        )
        .withColumns({"median": median, "hour": clock_hour(F.col("sched_dep_time"))})
        .withColumns(
            {
                "slack": F.rint(F.zeroifnull(slack)),
                "n": F.zeroifnull(route["n_flights"]),
            }
        )
        .withColumn("doubtful_slack", F.rint(F.col("slack") / (F.col("n") + 1)))
    )
    return features_df.filter(is_training), features_df.filter(~is_training)


def _is_even_day() -> Column:
    return F.unix_date("flight_date") % 2 == 0
