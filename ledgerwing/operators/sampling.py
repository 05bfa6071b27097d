"""Reproducible random samples of a fixed size per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwing.operators.ranks import top_n_per_group

_MANTISSA_BITS = 52


def sample_per_group(
    df: DataFrame, group_cols: Sequence[str], sample_size: int, seed: int
) -> DataFrame:
    """Sample ``sample_size`` rows per group without replacement and add the exact ``group_size``.

    Each row gets an exponentially distributed sort key derived from a hash of its content, and
    the rows with the smallest keys are selected, so the result is independent of row order and
    partitioning. Duplicate rows are still sampled independently: the gaps between the order
    statistics of n exponential variables are themselves exponential with rates n, n - 1 and so
    on, and only the first ``sample_size`` copies can be selected.
    """
    columns = df.columns
    row_counts = df.groupBy(columns).agg(F.count("*").alias("_copies"))
    copy_numbers = F.sequence(F.lit(1), F.least("_copies", F.lit(sample_size)))
    # xxhash64 skips nulls, so hash the row as JSON to preserve which column each value is in.
    uniform = _hash_to_unit_interval(
        F.xxhash64(F.lit(seed), F.to_json(F.struct(columns)), "_copy")
    )
    gap = -F.log(uniform) / (F.col("_copies") - F.col("_copy") + 1)
    with_sort_key = row_counts.withColumn("_copy", F.explode(copy_numbers)).withColumn(
        "_wait", F.sum(gap).over(Window.partitionBy(columns).orderBy("_copy"))
    )
    sampled = top_n_per_group(
        with_sort_key, group_cols, ["_wait", *columns], sample_size
    )
    group_sizes = row_counts.groupBy(*group_cols).agg(
        F.sum("_copies").alias("group_size")
    )
    join_condition = [
        F.col(f"drawn.{name}").eqNullSafe(F.col(f"sizes.{name}")) for name in group_cols
    ]
    return (
        sampled.select(columns)
        .alias("drawn")
        .join(group_sizes.alias("sizes"), join_condition)
        .select("drawn.*", "group_size")
    )


def _hash_to_unit_interval(hash_col: Column) -> Column:
    """Map a 64-bit hash to the open interval (0, 1)."""
    return (
        F.shiftrightunsigned(hash_col, 64 - _MANTISSA_BITS) + 0.5
    ) / 2.0**_MANTISSA_BITS
