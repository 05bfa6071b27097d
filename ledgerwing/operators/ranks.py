"""Exact ranks, quantiles and top rows per key, without sorting a table or group in one task."""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwing.functions.decimals import MONEY_TOTAL
from ledgerwing.sources.scratch import materialize

# monotonically_increasing_id stores the row number in these low bits and the partition ID above.
_ROW_NUMBER_BITS = 33


def with_quantiles(
    histogram: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Add each group's ``total`` and its exact, named quantiles to a histogram.

    ``histogram`` has one row per group and value with its ``count``. Intended for low-cardinality
    values such as minutes, where the histogram stays small regardless of group size.
    """
    window = Window.partitionBy(*group_cols)
    cumulative = histogram.withColumns(
        {
            "total": F.sum("count").over(window),
            "running": F.sum("count").over(window.orderBy(value_col)),
        }
    )
    return cumulative.withColumns(
        {
            name: F.min(_quantile_candidate(p, value_col)).over(window)
            for name, p in quantiles.items()
        }
    ).drop("running")


def exact_quantiles(
    df: DataFrame, measures: Mapping[str, Column], probabilities: Sequence[Fraction]
) -> dict[str, list[Decimal]]:
    """Compute exact quantiles of non-null counts or amounts; empty input gives empty lists.

    Values are aggregated into a histogram, then bucketed into blocks by the square root of the
    value in cents. This keeps both the number of blocks and the distinct values per block small.
    """
    measure_structs = [
        F.struct(F.lit(name).alias("measure"), measure.cast(MONEY_TOTAL).alias("value"))
        for name, measure in measures.items()
    ]
    histogram = (
        df.select(F.inline(F.array(measure_structs)))
        .groupBy("measure", "value")
        .count()
        .withColumn("block", F.floor(F.signum("value") * F.sqrt(F.abs("value") * 100)))
    )
    measure_window = Window.partitionBy("measure")
    block_keys = ["measure", "block"]
    offsets = (
        histogram.groupBy(block_keys)
        .agg(F.sum("count").alias("count"))
        .select(
            *block_keys,
            (
                F.sum("count").over(measure_window.orderBy("block")) - F.col("count")
            ).alias("offset"),
            F.sum("count").over(measure_window).alias("total"),
        )
    )
    block_running_count = F.sum("count").over(
        Window.partitionBy(block_keys).orderBy("value")
    )
    cumulative = histogram.join(offsets, block_keys).withColumn(
        "running", F.col("offset") + block_running_count
    )
    quantiles = F.array([F.min(_quantile_candidate(p, "value")) for p in probabilities])
    quantiles_by_measure = dict(cumulative.groupBy("measure").agg(quantiles).collect())
    return {name: quantiles_by_measure.get(name, []) for name in measures}


def with_rank(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a global ``rank`` column starting at 1. The ordering must have no ties.

    Rows are range-partitioned, sorted and numbered within each partition. Only the partition
    sizes are collected to the driver, to compute each partition's offset.
    """
    numbered = df.orderBy(*order_by).withColumn("_id", F.monotonically_increasing_id())
    materialized = materialize(numbered, "ranks")
    partition_id = F.shiftright("_id", _ROW_NUMBER_BITS)
    sizes = dict(materialized.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(n, 0) for n in range(max(sizes, default=0))), initial=1
    )
    offset = F.get(F.lit(list(offsets)), partition_id.cast("int"))
    return materialized.withColumn(
        "rank", offset + F.col("_id") % (1 << _ROW_NUMBER_BITS)
    ).drop("_id")


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``position``.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark applies the limit
    to each input partition before the shuffle, so a skewed group is never sent whole to one task.
    """
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= limit)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], precedence: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return each key's greatest row, comparing ``precedence`` columns in order with nulls lowest.

    All ``precedence`` values come from the same row. As a max aggregate, this is unaffected by
    row order or duplicates, can be applied incrementally, and is combined before the shuffle.
    """
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(*precedence)).alias("_winner"), *aggregates
    )
    return latest.select("*", "_winner.*").drop("_winner")


def _quantile_candidate(probability: Fraction, value_col: str) -> Column:
    """Return the value if its running count is at least ``probability`` of the total, else null."""
    meets_threshold = (
        F.col("running") * probability.denominator
        >= F.col("total") * probability.numerator
    )
    return F.when(meets_threshold, F.col(value_col))
