"""Join helpers that handle skewed keys."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES = 10 * 1024 * 1024

_DAYS_PER_SLOT = 16
SLOTS = 64


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching by name."""
    return reduce(DataFrame.unionByName, dfs)


def is_broadcastable(lookup: DataFrame, copies: int = 1) -> bool:
    """Check whether estimated size times ``copies`` fits ``BROADCAST_BYTES``; false if unknown."""
    size_bytes = lookup._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size_bytes * copies <= BROADCAST_BYTES


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint to a lookup table if it is small enough.

    This avoids shuffling the large side, even when automatic broadcasts are disabled. Larger
    tables fall back to a shuffle join with adaptive skew handling.
    """
    return F.broadcast(lookup) if is_broadcastable(lookup) else lookup


def group_after_join(
    joined: DataFrame, keys: Sequence[Column | str], *totals: Column
) -> DataFrame:
    """Aggregate a join result by ``keys``, which include the join key.

    Returns the distinct keys if no ``totals`` are given. A plain ``groupBy`` would reuse the
    join's partitioning, preventing adaptive query execution (AQE) from splitting a hot key.
    Grouping by a struct forces a separate shuffle.
    """
    group_key = F.struct(*keys).alias("_group")
    grouped = (
        joined.groupBy(group_key).agg(*totals)
        if totals
        else joined.select(group_key).distinct()
    )
    return grouped.select("_group.*", *grouped.columns[1:])


def join_summary(
    df: DataFrame, summary: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a summary that was aggregated by the join key.

    AQE splits a hot key only when both sides come directly from a shuffle. The summary is
    already partitioned by the key and would skip that shuffle, so it is rebalanced first.
    """
    return df.join(
        summary.hint("rebalance"), on if isinstance(on, str) else list(on), how
    )


def range_join_periods(
    df: DataFrame,
    periods: DataFrame,
    key: str,
    day: str,
    how: str = "inner",
    salts: Mapping[int, int] | None = None,
    salt_by: str | None = None,
) -> DataFrame:
    """Join each row to the periods with the same key where ``start_date <= day <= end_date``.

    Dates are binned into slots that become part of the join key. This spreads a hot key across
    tasks and compares each row only with nearby periods. Slot numbers wrap around, so even an
    open-ended period is replicated a bounded number of times. ``salts`` maps hot keys to a
    number of salt buckets, across which their rows are spread by hashing the ``salt_by`` column.
    """

    def date_slot(column: str) -> Column:
        return F.floor(F.unix_date(column) / _DAYS_PER_SLOT)

    first_slot = date_slot("start_date")
    covered_slots = F.sequence(
        first_slot, F.least(date_slot("end_date"), first_slot + (SLOTS - 1))
    )
    binned_periods = (
        periods.filter(F.col("start_date") <= F.col("end_date"))
        .withColumnRenamed(key, "_key")
        .withColumn("_slot", F.explode(covered_slots))
    )
    conditions = [
        F.col(key) == F.col("_key"),
        F.pmod(date_slot(day), F.lit(SLOTS)) == F.pmod("_slot", F.lit(SLOTS)),
        F.col(day).between(F.col("start_date"), F.col("end_date")),
    ]
    if salts:
        salts_by_key = F.map_from_arrays(
            F.lit(list(salts)), F.lit(list(salts.values()))
        )

        def n_salts(column: str) -> Column:
            return F.coalesce(F.try_element_at(salts_by_key, F.col(column)), F.lit(1))

        binned_periods = binned_periods.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), n_salts("_key") - 1))
        )
        conditions.append(F.pmod(F.xxhash64(salt_by), n_salts(key)) == F.col("_salt"))
    if not is_broadcastable(periods, copies=SLOTS):
        # Spark's size estimate ignores the explode, so it would broadcast the replicated periods.
        binned_periods = binned_periods.hint("merge")
    return df.join(binned_periods, conditions, how).drop("_key", "_slot", "_salt")


def salts_for_hot_keys(
    df: DataFrame, key: str, n_buckets: int = 256, weight: str | None = None
) -> dict[int, int]:
    """Return the number of salts for each key with more than ``1 / n_buckets`` of the rows.

    There are always fewer than ``n_buckets`` such keys. For pre-aggregated input, ``weight``
    names the column with the row counts.
    """
    counts = df.groupBy(key).agg(
        (F.sum(weight) if weight else F.count("*")).alias("count")
    )
    n_salts = F.ceil(
        F.col("count") * n_buckets / counts.agg(F.sum("count")).scalar()
    ).alias("n")
    return dict(counts.select(key, n_salts).filter(F.col("n") > 1).dropna().collect())


def tiled_join(
    probes: DataFrame,
    entries: DataFrame,
    key: str,
    entry_id: str,
    entries_per_tile: int,
) -> DataFrame:
    """Run a salted many-to-many inner join on ``key``.

    AQE detects skew by input size, so it misses keys with small input but huge output. The
    entries of such keys are salted into tiles of about ``entries_per_tile`` rows, and their
    probe rows are replicated to every tile.
    """
    hot_keys = (
        entries.groupBy(key)
        .agg(F.ceil(F.count("*") / entries_per_tile).alias("_tiles"))
        .filter(F.col("_tiles") > 1)
    )
    n_tiles = F.coalesce("_tiles", F.lit(1))
    replicated_probes = join_summary(probes, hot_keys, key, "left").withColumn(
        "_tile", F.explode(F.sequence(F.lit(0), n_tiles - 1))
    )
    salted_entries = join_summary(entries, hot_keys, key, "left").withColumn(
        "_tile", F.pmod(F.xxhash64(entry_id), n_tiles)
    )
    # A broadcast join would process all tiles of a key in the task that read its probe rows.
    salted_entries = salted_entries.drop("_tiles").hint("merge")
    return (
        replicated_probes.drop("_tiles")
        .join(salted_entries, [key, "_tile"])
        .drop("_tile")
    )


def null_safe_anti_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the rows of ``left`` not in ``right``, keeping duplicates; nulls compare equal."""
    conditions = [
        F.col(f"new.{name}").eqNullSafe(F.col(f"old.{name}")) for name in left.columns
    ]
    return left.alias("new").join(right.alias("old"), conditions, "left_anti")
