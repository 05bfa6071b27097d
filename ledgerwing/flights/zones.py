"""DST-aware flight durations, based on the airports' IANA time zones."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwing.flights import times
from ledgerwing.functions.clocks import MINUTES_PER_DAY, minutes_interval
from ledgerwing.operators.joins import broadcast_if_small
from ledgerwing.sources.scratch import materialize

# Candidate local arrival dates, as day offsets from the flight date.
_ARRIVAL_DAY_OFFSETS = range(-1, 3)

# IANA names that Spark resolves even though Java omits them from its available zone IDs.
_UNLISTED_ZONES = ("EST", "GMT+0", "GMT-0", "HST", "MST")


def compute_zoned_differences(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Return valid flights with DST-aware ``flight_duration`` and ``diff_minutes``.

    The arrival is the earliest instant at or after departure whose local time at the destination
    matches the arrival time. A wall time in a DST overlap resolves to the earlier instant, and one
    in a DST gap shifts forward. Both columns are null unless the flight has a date, valid clock
    times and a valid time zone for both airports.
    """
    zone = iana_zone_or_null(flights.sparkSession, F.col("tzone"))
    zoned_df = times.with_airport_values(
        times.valid_flights(flights), airports, "zone", zone
    )
    offset_rules = broadcast_if_small(
        materialize(_build_daily_offset_rules(zoned_df), "zone-rules")
    )
    for endpoint in times.ROUTE_KEYS:
        join_keys = [f"{endpoint}_zone", "flight_date"]
        zoned_df = zoned_df.join(
            offset_rules.toDF(*join_keys, f"{endpoint}_rule"), join_keys, "left"
        )

    def to_utc_minutes(endpoint: str, wall_minutes: Column) -> Column:
        rule = F.col(f"{endpoint}_rule")
        offset = F.when(wall_minutes <= rule["until"], rule["before"]).otherwise(
            rule["after"]
        )
        return wall_minutes - offset

    departure = to_utc_minutes("origin", F.col("dep_time_f"))
    candidates = {
        f"on_day_{index}": to_utc_minutes(
            "dest", F.col("arr_time_f") + day_offset * MINUTES_PER_DAY
        )
        - departure
        for index, day_offset in enumerate(_ARRIVAL_DAY_OFFSETS)
    }
    # Use a generator expression so Spark evaluates the candidates once instead of in every filter.
    candidate_columns = F.inline(F.array(F.struct(*candidates.values()))).alias(
        *candidates
    )
    min_duration = F.least(
        *(F.when(F.col(name) >= 0, F.col(name)) for name in candidates)
    )
    return (
        times.with_typed_times(zoned_df)
        .select("*", candidate_columns)
        .withColumn("flight_duration", min_duration.cast("int"))
        .withColumn("diff_minutes", F.col("flight_duration") - times.reported_minutes())
        .drop(*candidates, "origin_rule", "dest_rule")
    )


def compute_zoned_duration_diff(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Return each valid flight's DST-aware duration and its difference from the reported one."""
    return compute_zoned_differences(flights, airports).select(
        "flight_date",
        *times.ROUTE_KEYS,
        "actual_elapsed_time",
        "flight_duration",
        "diff_minutes",
    )


def _build_daily_offset_rules(zoned_df: DataFrame) -> DataFrame:
    """Build a UTC offset ``rule`` per time zone and flight date, covering all candidate days.

    Wall times are minutes from the start of the flight date. The offset is ``before`` up to and
    including ``until`` and ``after`` beyond it, since no zone has two transitions within these few
    days. Time zone conversions are slow, so they run on this small lookup table instead of on
    every flight.
    """
    range_start = F.lit(_ARRIVAL_DAY_OFFSETS.start * MINUTES_PER_DAY)
    range_end = F.lit(_ARRIVAL_DAY_OFFSETS.stop * MINUTES_PER_DAY)

    def binary_search_step(lower_bound: Column, step: Column) -> Column:
        probe = F.least(lower_bound + step, range_end)
        return F.when(_utc_offset_minutes(probe) == F.col("before"), probe).otherwise(
            lower_bound
        )

    n_bits = (len(_ARRIVAL_DAY_OFFSETS) * MINUTES_PER_DAY).bit_length()
    step_sizes = F.lit([1 << bit for bit in reversed(range(n_bits))])
    zones = F.explode(F.array(*(f"{endpoint}_zone" for endpoint in times.ROUTE_KEYS)))
    return (
        zoned_df.select(zones.alias("zone"), "flight_date")
        .distinct()
        .withColumns(
            {
                "before": _utc_offset_minutes(range_start),
                "after": _utc_offset_minutes(range_end),
            }
        )
        .withColumn("until", F.aggregate(step_sizes, range_start, binary_search_step))
        .select(
            "zone", "flight_date", F.struct("before", "until", "after").alias("rule")
        )
    )


def _utc_offset_minutes(wall_minutes: Column) -> Column:
    wall_time = F.col("flight_date").cast("timestamp_ntz") + minutes_interval(
        wall_minutes
    )
    utc_offset = wall_time - F.convert_timezone(F.col("zone"), F.lit("UTC"), wall_time)
    return utc_offset.cast("long") / 60


def iana_zone_or_null(spark: SparkSession, zone_name: Column) -> Column:
    """Return ``zone_name`` if it is an IANA time zone that Spark supports, otherwise null.

    Spark fails the whole query on an unknown zone, and accepts non-IANA values such as "+01:00".
    """
    java = spark._jvm.java
    java_zone_ids = java.lang.String.join(
        " ", java.time.ZoneId.getAvailableZoneIds()
    ).split()
    valid_zones = sorted(
        {*_UNLISTED_ZONES, *(z for z in java_zone_ids if not z.startswith("SystemV/"))}
    )
    return F.when(
        F.array_contains(F.split(F.lit(" ".join(valid_zones)), " "), zone_name),
        zone_name,
    )
