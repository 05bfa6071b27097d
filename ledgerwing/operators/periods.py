"""Operations on overlapping date periods, with ``start_date`` and ``end_date`` both inclusive.

Periods are first aggregated to one row per key and date, so a window partition has at most one
row per calendar day, regardless of how many periods a key has.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def filter_valid_periods(periods: DataFrame) -> DataFrame:
    """Keep periods with non-null dates and ``start_date <= end_date``."""
    return periods.filter(F.col("start_date") <= F.col("end_date"))


def merge_periods(periods: DataFrame, key: str) -> DataFrame:
    """Merge each key's overlapping or adjacent periods, counting them in ``n_periods``."""
    window = Window.partitionBy(key).orderBy("start_date")
    prev_max_end = F.max("end_date").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        filter_valid_periods(periods)
        .groupBy(key, "start_date")
        .agg(F.max("end_date").alias("end_date"), F.count("*").alias("n_periods"))
        .withColumn("after_gap", F.datediff("start_date", prev_max_end) > 1)
        .withColumn("run", F.count_if("after_gap").over(window))
        .groupBy(key, "run")
        .agg(
            F.min("start_date").alias("start_date"),
            F.max("end_date").alias("end_date"),
            F.sum("n_periods").alias("n_periods"),
        )
        .drop("run")
    )


def timeline(periods: DataFrame, key: str) -> DataFrame:
    """Split each key's timeline into disjoint intervals, counting active periods in ``n_active``.

    No interval crosses a period boundary. The first has a null ``start_date``, and the last ends
    on the key's latest ``end_date``. Each day falls in at most one interval, so joining to the
    result never causes fan-out.
    """
    start_event = F.struct(
        F.unix_date("start_date").alias("day"), F.lit(1).alias("change")
    )
    end_event = F.struct(
        (F.unix_date("end_date") + 1).alias("day"), F.lit(-1).alias("change")
    )
    window = Window.partitionBy(key).orderBy("day")
    return (
        filter_valid_periods(periods)
        .select(key, F.inline(F.array(start_event, end_event)))
        .groupBy(key, "day")
        .agg(F.sum("change").alias("change"))
        .select(
            key,
            F.date_from_unix_date(F.lag("day").over(window)).alias("start_date"),
            F.date_from_unix_date(F.col("day") - 1).alias("end_date"),
            (F.sum("change").over(window) - F.col("change")).alias("n_active"),
        )
    )


def get_covered_intervals(periods: DataFrame, key: str) -> DataFrame:
    """Return the :func:`timeline` intervals covered by at least one period."""
    return timeline(periods, key).filter(F.col("n_active") > 0)


def with_run_number(
    daily_df: DataFrame, keys: Sequence[str], day: str, state: str
) -> DataFrame:
    """Add a ``run`` column numbering each key's runs of consecutive rows with the same state.

    ``daily_df`` must have at most one row per key and day. Missing days do not end a run.
    """
    window = Window.partitionBy(*keys).orderBy(day)
    return (
        daily_df.withColumn(
            "_changed", ~F.col(state).eqNullSafe(F.lag(state).over(window))
        )
        .withColumn("run", F.count_if("_changed").over(window))
        .drop("_changed")
    )
