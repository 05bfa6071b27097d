"""A versioned merge-on-read table with one row per key, where loads write only changed rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerwing.operators.joins import broadcast_if_small
from ledgerwing.sources.files import Location
from ledgerwing.sources.versioned import VersionedTable


class KeyedTable(VersionedTable):
    """A versioned table where appends are upserts by key.

    Reads merge deltas into each partition's base, which is not shuffled while the deltas are
    small. A partition is compacted once its deltas exceed ``max_delta_ratio`` of its base size in
    bytes. Keys must be non-null and unique per commit, and the first must determine the partition.
    """

    def __init__(
        self,
        location: Location,
        schema: StructType | str,
        keys: Sequence[str],
        partition: Column,
        max_delta_ratio: float = 0.25,
    ):
        super().__init__(location, schema, partition)
        self._keys = list(keys)
        self._values = [name for name in self.schema.names if name not in keys]
        self._change_share = max_delta_ratio

    def improvements(
        self, incoming: DataFrame, precedence: Sequence[str], before: int | None = None
    ) -> DataFrame:
        """Return incoming rows that are new or supersede an existing row, with its values as ``old``.

        ``incoming`` must have one row per key. Rows are compared by ``precedence``, nulls lowest.
        """
        existing = self.matching(incoming, self._keys, before)
        existing = existing.select(*self._keys, F.struct(*self._values).alias("old"))
        old_precedence = F.struct(*(f"old.{name}" for name in precedence))
        should_upsert = F.col("old").isNull() | (F.struct(*precedence) > old_precedence)
        return incoming.join(existing, self._keys, "left").filter(should_upsert)

    def _combined(self, existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return existing.join(incoming, self._keys, "anti").unionByName(incoming)

    def _rows_in(self, partitions: list[list[str]]) -> DataFrame:
        base = self._scan([paths[0] for paths in partitions])
        if not (delta_paths := [path for paths in partitions for path in paths[1:]]):
            return base
        deltas = self._scan(delta_paths)
        # File paths sort by commit version, so the maximum path holds the latest record.
        latest = F.max_by(F.struct(*self._values), "_metadata.file_path").alias(
            "newest"
        )
        changed = deltas.groupBy(self._keys).agg(latest).select(*self._keys, "newest.*")
        unchanged = base.join(
            broadcast_if_small(deltas.select(self._keys)), self._keys, "anti"
        )
        return unchanged.unionByName(changed).select(self.schema.names)

    def _is_crowded(self, paths: list[str]) -> bool:
        base_size, *delta_sizes = (
            Location(self.location.spark, path).size() for path in paths
        )
        return (
            super()._is_crowded(paths)
            or sum(delta_sizes) > self._change_share * base_size
        )
