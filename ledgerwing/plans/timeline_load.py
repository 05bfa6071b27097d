"""Batch job that writes every flight with full UTC timestamps."""

from pyspark.sql import DataFrame, SparkSession

from ledgerwing.flights.reports import has_incomplete_flight_key
from ledgerwing.flights.timeline import build_flight_timeline
from ledgerwing.plans.editions import prepare_snapshot, write_missing_tables
from ledgerwing.sources.schemas import FLIGHT_TABLES
from ledgerwing.sources.tables import read_raw_table, read_tables


def load_flight_timeline(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write the flight ``timeline`` table to a snapshot of ``target`` and return it.

    Reports with an incomplete flight key are written to ``quarantine``.
    """
    snapshot = prepare_snapshot(spark, source, FLIGHT_TABLES, target)
    flights, airports = read_tables(spark, source, FLIGHT_TABLES).values()
    table_builders = {
        "timeline": lambda: build_flight_timeline(flights, airports),
        "quarantine": lambda: flights.filter(has_incomplete_flight_key()),
    }
    write_missing_tables(snapshot, table_builders)
    return read_raw_table(spark, snapshot.path, "timeline")
