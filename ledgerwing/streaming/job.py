"""Shared streaming job logic: startup, checkpoint recovery and running totals."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerwing.sources.files import Location
from ledgerwing.sources.keyed import KeyedTable
from ledgerwing.sources.tables import read_stream, read_table
from ledgerwing.sources.versioned import VersionedTable, id_bucket


class StreamJob(ABC):
    """Base class for jobs that read ``source`` and write their checkpoint and tables to ``target``.

    Micro-batch n commits version n + 1 of each table and reads the snapshot before that version.
    This makes replays idempotent: after a restart, the batch computes the same rows and writes
    only the tables it had not yet committed. Version 0 is reserved for the initial load.
    """

    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        target: str,
        files_per_batch: int | None = 1000,
    ):
        self.spark = spark
        self._source = source
        self._target = Location(spark, target)
        self._files_per_batch = files_per_batch

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as "1 minute".

        Without an interval, the query processes all available files and then stops.
        """
        self._prepare()
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self._input()
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(
                lambda batch_df, batch_id: self._apply(batch_df, batch_id + 1)
            )
            .option("checkpointLocation", (self._target / "checkpoint").path)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all pending files and return the result."""
        self.start().awaitTermination()
        return self.result()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed micro-batch."""

    @abstractmethod
    def _input(self) -> DataFrame:
        """Return the streaming DataFrame to process."""

    @abstractmethod
    def _apply(self, batch_df: DataFrame, version: int) -> None:
        """Process a micro-batch and commit ``version`` of each of the job's tables."""

    def _prepare(self) -> None:
        """Run the initial load, if the job has one."""

    def _stream(self, name: str) -> DataFrame:
        return read_stream(self.spark, self._source, name, self._files_per_batch)

    def _fixed(self, name: str) -> DataFrame:
        return read_table(self.spark, self._source, name)

    def _table(
        self, name: str, schema: StructType | str, partition: Column | None = None
    ) -> VersionedTable:
        return VersionedTable(self._target / name, schema, partition)

    def _table_by_id(self, name: str, schema: StructType | str, key: str) -> KeyedTable:
        return KeyedTable(self._target / name, schema, [key], id_bucket(key))


def update_running_totals(
    totals_df: DataFrame, deltas_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add deltas to the running totals by summing each non-key column, ignoring nulls."""
    sum_exprs = [
        F.sum(name).alias(name) for name in totals_df.columns if name not in keys
    ]
    return (
        totals_df.union(deltas_df.select(totals_df.columns))
        .groupBy(*keys)
        .agg(*sum_exprs)
    )
