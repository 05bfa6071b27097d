"""On-time performance metrics: cancellations, diversions and delays."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwing.flights.reports import get_latest_reports
from ledgerwing.functions.clocks import minute_of_day, wrap_day
from ledgerwing.functions.dates import month_start

# Clock times have no date, so a time more than this many minutes early is treated as the next day.
MAX_MINUTES_EARLY = 120


def compute_punctuality(
    flights: DataFrame, late_threshold_minutes: int = 15
) -> DataFrame:
    """Compute on-time metrics per airline, origin and month from each flight's latest report.

    ``n_timed`` counts flights that were neither cancelled nor diverted and have non-null departure
    and arrival delays. Such a flight is late if its arrival delay is at least
    ``late_threshold_minutes``, and late en route if its departure delay was also below that
    threshold. Average delays cover all flights in ``n_timed``, including early ones.
    """

    def compute_delay(time_column: str) -> Column:
        raw_delay = minute_of_day(F.col(time_column)) - minute_of_day(
            F.col(f"sched_{time_column}")
        )
        return wrap_day(raw_delay + MAX_MINUTES_EARLY) - MAX_MINUTES_EARLY

    dep_delay = F.col("dep_delay")
    arr_delay = F.col("arr_delay")
    is_completed = (F.col("cancelled") == 0) & (F.col("diverted") == 0)
    has_valid_delays = is_completed & dep_delay.isNotNull() & arr_delay.isNotNull()
    is_late = has_valid_delays & (arr_delay >= late_threshold_minutes)
    return (
        get_latest_reports(flights)
        .withColumns(
            {
                "dep_delay": compute_delay("dep_time"),
                "arr_delay": compute_delay("arr_time"),
            }
        )
        .groupBy("airline", "origin", month_start("flight_date").alias("month"))
        .agg(
            F.count("*").alias("n_flights"),
            F.count_if(F.col("cancelled") == 1).alias("n_cancelled"),
            F.count_if(F.col("diverted") == 1).alias("n_diverted"),
            F.count_if(has_valid_delays).alias("n_timed"),
            F.count_if(is_late).alias("n_late"),
            F.count_if(is_late & (dep_delay < late_threshold_minutes)).alias(
                "n_late_en_route"
            ),
            F.avg(F.when(has_valid_delays, dep_delay)).alias("avg_dep_delay"),
            F.avg(F.when(has_valid_delays, arr_delay)).alias("avg_arr_delay"),
        )
    )
