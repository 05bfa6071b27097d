"""A versioned Parquet table with exactly-once writes for batch loads and micro-batches."""

import re
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerwing.errors import StorageError
from ledgerwing.operators.joins import broadcast_if_small
from ledgerwing.sources.files import Location
from ledgerwing.sources.outputs import publish

_MAX_PARTITIONS = 1024
_PARTITION_COLUMN = "part"
_WHOLE_TABLE_PARTITION = ""
_COMPACTED_SUFFIX = "-compacted"
_COMMIT_NAME_PATTERN = re.compile(r"\d{10}-(append|replace)")


def id_bucket(column: str) -> Column:
    """Return a partition expression that buckets IDs into ranges of about a million.

    A load of mostly recent IDs then touches few partitions, regardless of table size.
    """
    return _bucket(F.shiftright(column, 20))


def week_bucket(column: str) -> Column:
    """Return a partition expression that buckets dates or timestamps by week."""
    return _bucket(F.floor(F.unix_date(F.col(column).cast("date")) / 7))


def _bucket(value: Column) -> Column:
    return F.zeroifnull(F.pmod(value, F.lit(_MAX_PARTITIONS)))


class VersionedTable:
    """A table made of numbered commits, each an atomically published Parquet directory.

    A commit either appends to partitions or overwrites them, and writes only the affected
    partitions. Committing the latest version again is a no-op, and ``read(before=version)``
    returns the table as it was before that version. Together these make batch replay idempotent,
    even if the batch had already updated some of its tables.

    Only one job may write at a time; readers must reopen the table to see its later commits.
    ``partition`` must produce a bounded number of distinct, non-null integer values.
    """

    def __init__(
        self,
        location: Location,
        schema: StructType | str,
        partition: Column | None = None,
        compact_after: int = 64,
    ):
        self.location = location
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._partition = partition
        self._compact_after = compact_after
        self._commits = {
            name: self._folders_of(name)
            for name in location.names()
            if _COMMIT_NAME_PATTERN.fullmatch(name)
        }
        self._own_commits: list[str] = []

    @property
    def next_version(self) -> int:
        """The lowest version that can still be committed; 0 for a new table."""
        return max(map(_parse_commit_version, self._commits), default=-1) + 1

    @property
    def has_files(self) -> bool:
        """Whether the table has any files to scan; false for a new table."""
        return bool(self._live_folders(None))

    def read(
        self, before: int | None = None, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table, optionally limited to some partitions or as it was before a version."""
        live = self._live_folders(before)
        selected = [part for part in live if partitions is None or part in partitions]
        return self._rows_in([live[part] for part in selected])

    def look_up(self, df: DataFrame, key: str, before: int | None = None) -> DataFrame:
        """Return a pruned scan that includes every existing row whose ``key`` appears in ``df``.

        The key must determine the partition. Each partition is filtered to the min/max key range
        in ``df``, which also lets Parquet skip files and row groups outside that range.
        """
        if not self._live_folders(before):
            return self.read(before)
        bounds = [agg_func(key).cast("string") for agg_func in (F.min, F.max)]
        ranges = df.groupBy(self._partition.cast("string")).agg(*bounds).collect()
        key_type = self.schema[key].dataType
        range_filters = [
            F.col(key).between(F.lit(low).cast(key_type), F.lit(high).cast(key_type))
            for _, low, high in ranges
        ]
        return self.read(before, {part for part, _, _ in ranges}).filter(
            _any_of(range_filters)
        )

    def matching(
        self, df: DataFrame, keys: Sequence[str], before: int | None = None
    ) -> DataFrame:
        """Semi-join the table to ``df`` on ``keys``; the first key must determine the partition.

        If ``df`` is materialized and small, its keys are broadcast to avoid shuffling the table.
        """
        lookup_keys = broadcast_if_small(df.select(*keys))
        return self.look_up(df, keys[0], before).join(
            lookup_keys, list(keys), "left_semi"
        )

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the partitions present in ``df``, or the whole table if it is unpartitioned."""
        self._commit(df, version, "replace")

    def append(
        self,
        df: DataFrame,
        version: int | None = None,
        retention_filter: Callable[[DataFrame], DataFrame] = lambda existing: existing,
    ) -> None:
        """Append rows, compacting any partition that has accumulated many small commits.

        ``retention_filter`` may drop existing rows during compaction.
        """
        live = self._live_folders(version)
        to_compact = [part for part in live if self._is_crowded(live[part])]
        if to_compact:
            existing = retention_filter(self.read(version, to_compact))
            df = self._combined(existing, df.select(self.schema.names))
        is_full_rewrite = to_compact and self._partition is None
        self._commit(
            df, version, "replace" if is_full_rewrite else "append", to_compact
        )

    def superseded_folders(self) -> list[str]:
        """Return the directories no longer needed by readers or by a replay of the latest version.

        The table deletes those it wrote in the current run. The ones listed here come from earlier
        runs and are left to the owner's retention policy.
        """
        referenced = {
            path
            for before in (None, self.next_version - 1)
            for paths in self._live_folders(before).values()
            for path in paths
        }
        all_paths = (
            path for paths in self._commits.values() for path in paths.values()
        )
        return [path for path in all_paths if path not in referenced]

    def _is_crowded(self, paths: list[str]) -> bool:
        return len(paths) >= self._compact_after

    def _combined(self, existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return existing.unionByName(incoming)

    def _rows_in(self, partitions: list[list[str]]) -> DataFrame:
        """Read the given partitions, each a list of directories in commit order."""
        return self._scan([path for paths in partitions for path in paths])

    def _scan(self, paths: list[str]) -> DataFrame:
        spark = self.location.spark
        if not paths:
            columns = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            return spark.range(0).select(columns).limit(0)
        return spark.read.schema(self.schema).parquet(*paths)

    def _commit(
        self,
        df: DataFrame,
        version: int | None,
        kind: str,
        compacted: Sequence[str] = (),
    ) -> None:
        latest = self.next_version - 1
        version = latest + 1 if version is None else version
        if version == latest:
            return
        if version < latest:
            raise StorageError(
                f"{self.location.path} is at version {latest}, past {version}"
            )
        name = f"{version:010d}-{kind}"
        df = df.to(self.schema)
        if self._partition is None:
            publish(df, self.location / name)
        else:
            part = self._partition.cast("string")
            part = F.concat_ws(
                "", part, F.when(part.isin(list(compacted)), _COMPACTED_SUFFIX)
            )
            # Rebalance to avoid small files and split skewed partitions across tasks.
            output_df = df.withColumn(_PARTITION_COLUMN, part).hint(
                "rebalance", _PARTITION_COLUMN
            )
            publish(output_df, self.location / name, [_PARTITION_COLUMN])
        self._commits[name] = self._folders_of(name)
        self._own_commits.append(name)
        self._remove_own_superseded_folders()

    def _remove_own_superseded_folders(self) -> None:
        superseded = set(self.superseded_folders())
        for name in self._own_commits[:-1]:
            paths = self._commits[name]
            for part in [part for part in paths if paths[part] in superseded]:
                Location(self.location.spark, paths.pop(part)).delete()
            if not paths:
                (self.location / name).delete()
                del self._commits[name]
                self._own_commits.remove(name)

    def _folders_of(self, name: str) -> dict[str, str]:
        commit = self.location / name
        if self._partition is None:
            return {_WHOLE_TABLE_PARTITION: commit.path}
        prefix = f"{_PARTITION_COLUMN}="
        return {
            entry.removeprefix(prefix)
            .removesuffix(_COMPACTED_SUFFIX): (commit / entry)
            .path
            for entry in commit.names()
            if entry.startswith(prefix)
        }

    def _live_folders(self, before: int | None) -> dict[str, list[str]]:
        live: dict[str, list[str]] = {}
        for name, paths in self._commits.items():
            if before is not None and _parse_commit_version(name) >= before:
                break
            for part, path in paths.items():
                if name.endswith("replace") or path.endswith(_COMPACTED_SUFFIX):
                    live[part] = []
                live.setdefault(part, []).append(path)
        return live


def _parse_commit_version(commit_name: str) -> int:
    return int(commit_name.partition("-")[0])


def _any_of(conditions: list[Column]) -> Column:
    """Combine conditions with OR as a balanced tree; a long chain would overflow Spark's stack."""
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(False)
    middle = len(conditions) // 2
    return _any_of(conditions[:middle]) | _any_of(conditions[middle:])
