"""Upsert duplicate, late and corrected flight reports, keeping the latest report per flight."""

from pyspark.sql import DataFrame, SparkSession

from ledgerwing.flights.reports import (
    PRECEDENCE_COLUMNS,
    get_latest_reports,
    has_incomplete_flight_key,
)
from ledgerwing.operators.joins import null_safe_anti_join
from ledgerwing.sources.files import Location
from ledgerwing.sources.keyed import KeyedTable
from ledgerwing.sources.outputs import run_concurrently
from ledgerwing.sources.schemas import FLIGHT_KEY_COLUMNS, SCHEMAS
from ledgerwing.sources.scratch import materialized
from ledgerwing.sources.tables import read_table, validate_table_schemas
from ledgerwing.sources.versioned import VersionedTable, week_bucket

_SCHEMA = SCHEMAS["flights"]


class FlightReportStore:
    """A table with one report per flight, plus a quarantine for rows with an incomplete key.

    Merges are idempotent and independent of batch order, and each writes only the flights that it
    changes.
    """

    def __init__(self, spark: SparkSession, target: str):
        root = Location(spark, target)
        by_week = week_bucket("flight_date")
        self.reports = KeyedTable(
            root / "reports", _SCHEMA, FLIGHT_KEY_COLUMNS, by_week
        )
        self.quarantine = VersionedTable(root / "quarantine", _SCHEMA)

    def merge(self, batch: DataFrame) -> None:
        """Upsert a batch of reports, ignoring any that are older than the stored report."""
        rejected = batch.filter(has_incomplete_flight_key())
        run_concurrently(
            batch.sparkSession,
            [
                lambda: self._apply(batch),
                lambda: self.quarantine.append(
                    null_safe_anti_join(rejected, self.quarantine.read())
                ),
            ],
        )

    def read(self) -> DataFrame:
        """Return the latest report for each flight."""
        return self.reports.read()

    def _apply(self, batch: DataFrame) -> None:
        # The batch is only read again to look up existing reports, and a new table has none.
        read_once = not self.reports.has_files
        with materialized(get_latest_reports(batch), "load", read_once) as incoming:
            self.reports.append(self.reports.improvements(incoming, PRECEDENCE_COLUMNS))


def merge_flight_reports(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Upsert flight reports into the table at ``target`` and return the merged table."""
    validate_table_schemas(spark, source, ["flights"])
    store = FlightReportStore(spark, target)
    store.merge(read_table(spark, source, "flights"))
    return store.read()
