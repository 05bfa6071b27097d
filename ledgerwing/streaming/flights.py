"""Streaming jobs that monitor and deduplicate flight reports."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwing.flights import mismatches, times
from ledgerwing.operators.joins import null_safe_anti_join
from ledgerwing.sources.schemas import SCHEMAS
from ledgerwing.sources.versioned import VersionedTable, week_bucket
from ledgerwing.streaming.job import StreamJob

LATE_AFTER_DAYS = 2


class DailyMismatchRate(StreamJob):
    """Streaming version of the batch duration mismatch rate, grouped by flight date."""

    output_mode = "complete"

    @cached_property
    def rates(self) -> VersionedTable:
        return self._table(
            "rates",
            "flight_date date, total_flights long, different_flights long, "
            "percent_different decimal(5,2)",
        )

    def result(self) -> DataFrame:
        return self.rates.read()

    def _input(self) -> DataFrame:
        differences_df = times.compute_utc_differences(
            self._stream("flights"), self._fixed("airports")
        )
        return mismatches.mismatch_rate(differences_df, by=["flight_date"])

    def _apply(self, batch_df: DataFrame, version: int) -> None:
        if version < self.rates.next_version:
            # Spark only commits aggregation state when the batch runs, so force it on a replay too.
            batch_df.write.format("noop").mode("append").save()
        self.rates.replace(batch_df, version)


class FlightDedup(StreamJob):
    """Deduplicate flight reports into a stored table, however late a duplicate arrives.

    Duplicates share the original's ``reported_at``, so the lookup is limited to those timestamps.
    """

    @cached_property
    def reports(self) -> VersionedTable:
        return self._table("reports", SCHEMAS["flights"], week_bucket("reported_at"))

    def result(self) -> DataFrame:
        """Return the total and late report counts per flight date."""
        delay_days = F.datediff(F.col("reported_at").cast("date"), "flight_date")
        return (
            self.reports.read()
            .groupBy("flight_date")
            .agg(
                F.count("*").alias("n_reports"),
                F.count_if(delay_days > LATE_AFTER_DAYS).alias("n_late"),
            )
        )

    def _input(self) -> DataFrame:
        return self._stream("flights")

    def _apply(self, batch_df: DataFrame, version: int) -> None:
        existing_df = self.reports.look_up(batch_df, "reported_at", before=version)
        self.reports.append(
            null_safe_anti_join(batch_df.distinct(), existing_df), version
        )
