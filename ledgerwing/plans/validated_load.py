"""Validate raw flight reports for duration checks and quarantine the rejected rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwing.flights import times
from ledgerwing.functions.dates import month_start
from ledgerwing.plans.editions import prepare_snapshot, write_missing_tables
from ledgerwing.sources.schemas import FLIGHT_TABLES
from ledgerwing.sources.tables import read_table, table_path

ACCEPTED = "accepted"


def with_validation_status(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Add an ``outcome`` column with each report's first rejection reason, or "accepted".

    Every input row appears exactly once in the result.
    """
    airport_flags = airports.groupBy("faa").agg(
        (F.count("*") > 1).alias("is_ambiguous"),
        (F.count("tz") == 0).alias("lacks_offset"),
    )
    flags_struct = F.struct("is_ambiguous", "lacks_offset")
    origin_flags = F.col("origin_listing")
    dest_flags = F.col("dest_listing")

    def either_airport_has(flag: str) -> Column:
        return origin_flags[flag] | dest_flags[flag]

    outcome = (
        F.when(F.col("cancelled") != 0, "cancelled")
        .when(F.col("diverted") != 0, "diverted")
        .when(F.col("cancelled").isNull() | F.col("diverted").isNull(), "missing_flag")
        .when(~times.has_required_times(), "missing_time")
        .when(~times.has_valid_clock_times(), "bad_clock")
        .when(origin_flags.isNull() | dest_flags.isNull(), "unknown_airport")
        .when(either_airport_has("is_ambiguous"), "ambiguous_airport")
        .when(either_airport_has("lacks_offset"), "missing_offset")
        .otherwise(ACCEPTED)
    )
    joined = times.with_airport_values(
        flights, airport_flags, "listing", flags_struct, "left"
    )
    return joined.select(*flights.columns, outcome.alias("outcome"))


def load_validated_flights(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write each report to the ``flights`` or ``quarantine`` table in a snapshot of ``target``.

    Returns the written row counts by month and outcome. A rerun writes only the tables missing
    from its snapshot; changing the source files starts a new snapshot.
    """
    snapshot = prepare_snapshot(spark, source, FLIGHT_TABLES, target)
    validated = with_validation_status(
        *(read_table(spark, source, name) for name in FLIGHT_TABLES)
    )
    is_accepted = F.col("outcome") == ACCEPTED
    table_builders = {
        "flights": lambda: validated.filter(is_accepted).drop("outcome"),
        "quarantine": lambda: validated.filter(~is_accepted),
    }
    write_missing_tables(snapshot, table_builders)

    # Accepted rows are written without the outcome column, so it reads back as null.
    paths = [table_path(snapshot.path, name) for name in table_builders]
    written = spark.read.schema("flight_date date, outcome string").parquet(*paths)
    return (
        written.fillna(ACCEPTED, "outcome")
        .groupBy(month_start("flight_date").alias("month"), "outcome")
        .agg(F.count("*").alias("n_rows"))
    )
