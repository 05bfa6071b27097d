"""Exact Jaccard set-similarity self-join with candidate pruning.

Candidates are generated by positional prefix filtering (Xiao et al., 2008): with each set's items
sorted by ascending frequency, a similar pair must share an item early enough for the remaining
items to reach the required overlap. Frequent items sort last and so generate no candidates. A
bitmap filter (Sandes et al., 2020) then prunes most candidates before their overlap is counted.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwing.operators.joins import tiled_join, join_summary
from ledgerwing.sources.scratch import materialize

_BITMAP_WORDS = [f"bits_{word}" for word in range(4)]


def find_similar_sets(
    members: DataFrame,
    threshold: Fraction,
    min_size: int = 1,
    largest_sorted_set: int = 100_000,
    sets_per_tile: int = 1024,
) -> DataFrame:
    """Return all owner pairs ``a < b`` whose sets have a Jaccard similarity of ``threshold`` or more.

    ``members`` must contain distinct, non-null ``(owner, item)`` rows. The result includes the
    number of ``shared`` items and the ``similarity``. Sets are never collected into arrays.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    members = materialize(members, "set-members")
    prefixes = materialize(
        _build_prefixes(members, threshold, min_size, largest_sorted_set), "prefixes"
    )
    candidates = _generate_candidate_pairs(prefixes, threshold, sets_per_tile)
    overlaps = (
        candidates.join(
            members.select(F.col("owner").alias("small_owner"), "item"), "small_owner"
        )
        .join(members, ["owner", "item"], "left_semi")
        .groupBy("owner", "small_owner", "both_sizes")
        .agg(F.count("*").alias("shared"))
    )
    union_size = F.col("both_sizes") - F.col("shared")
    return overlaps.filter(_meets_ratio(F.col("shared"), threshold, union_size)).select(
        F.least("owner", "small_owner").alias("a"),
        F.greatest("owner", "small_owner").alias("b"),
        "shared",
        (F.col("shared") / union_size).alias("similarity"),
    )


def _meets_ratio(part: Column, min_ratio: Fraction, total: Column) -> Column:
    return part * min_ratio.denominator >= total * min_ratio.numerator


def _build_prefixes(
    members: DataFrame, threshold: Fraction, min_size: int, largest_sorted_set: int
) -> DataFrame:
    """Return each set's prefix items, with ``rest`` counting the items from that position on."""
    bit_index = F.pmod(F.hash("item"), F.lit(64 * len(_BITMAP_WORDS)))
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index % 64)
    bitmap = [
        F.bit_xor(
            F.when(F.shiftright(bit_index, 6) == word, bit_mask).otherwise(0)
        ).alias(name)
        for word, name in enumerate(_BITMAP_WORDS)
    ]
    set_stats = members.groupBy("owner").agg(F.count("*").alias("size"), *bitmap)
    with_set_stats = join_summary(
        members, set_stats.filter(F.col("size") >= min_size), "owner"
    )
    with_item_counts = join_summary(
        with_set_stats, members.groupBy("item").count(), "item"
    )

    # Sets too large to sort in one task are partitioned by item instead. Every item then gets
    # position 1, which can add candidates but never drops any.
    split_key = F.when(F.col("size") > largest_sorted_set, F.col("item"))
    position = F.row_number().over(
        Window.partitionBy("owner", split_key).orderBy("count", "item")
    )
    return (
        with_item_counts.withColumn("rest", F.col("size") - position + 1)
        .filter(_meets_ratio(F.col("rest"), threshold, F.col("size")))
        .drop("count")
    )


def _generate_candidate_pairs(
    prefixes: DataFrame, threshold: Fraction, sets_per_tile: int
) -> DataFrame:
    """Return the (larger, smaller) set pairs that pass the positional and bitmap filters."""
    min_overlap_ratio = threshold / (1 + threshold)
    small_prefixes = prefixes.filter(
        _meets_ratio(F.col("rest"), 2 * min_overlap_ratio, F.col("size"))
    )
    small_prefixes = small_prefixes.withColumnsRenamed(
        {name: f"small_{name}" for name in prefixes.columns if name != "item"}
    )
    is_smaller = (F.col("small_size") < F.col("size")) | (
        (F.col("small_size") == F.col("size")) & (F.col("small_owner") < F.col("owner"))
    )
    combined_size = F.col("size") + F.col("small_size")
    hamming_distance = sum(
        F.bit_count(F.col(name).bitwiseXOR(F.col(f"small_{name}")))
        for name in _BITMAP_WORDS
    )
    max_overlap = F.least(
        "rest", "small_rest", F.shiftright(combined_size - hamming_distance, 1)
    )
    return (
        tiled_join(prefixes, small_prefixes, "item", "small_owner", sets_per_tile)
        .filter(
            is_smaller & _meets_ratio(max_overlap, min_overlap_ratio, combined_size)
        )
        .select("owner", "small_owner", combined_size.alias("both_sizes"))
        .distinct()
    )
