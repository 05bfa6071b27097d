"""Exact item co-occurrence counts for baskets of any size.

Pair generation is quadratic in basket size, so only small baskets are fully expanded. Large
baskets go through a prefix filter. A pair with support s occurs in at least one basket outside
both items' s - 1 largest, so each item can defer those baskets without missing a frequent pair.
Deferred baskets, whatever their size, are only probed for existing candidate pairs.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwing.operators.joins import (
    broadcast_if_small,
    is_broadcastable,
    tiled_join,
    join_summary,
    union_all,
)
from ledgerwing.operators.ranks import top_n_per_group
from ledgerwing.sources.scratch import materialize

MAX_SMALL_BASKET_SIZE = 64

# Bounds the probes per pair. Deferring fewer baskets than allowed still gives exact counts.
_MAX_DEFERRED = 1000
_PAIR_COLUMNS = ["a", "b", "support_a", "support_b"]


class Baskets:
    """Itemset counting over non-null ``(basket, item)`` rows; duplicate rows count once.

    The input is read once. Only baskets of at most ``small_basket`` items are fully expanded into
    pairs. Set ``prepared`` to avoid copying input that is already materialized and deduplicated.
    """

    def __init__(
        self,
        df: DataFrame,
        small_basket: int = MAX_SMALL_BASKET_SIZE,
        prepared: bool = False,
    ):
        df = df.select("basket", "item")
        self._rows = df if prepared else materialize(df.distinct(), "basket-items")
        self._small_basket = small_basket

    @cached_property
    def _large_sizes(self) -> DataFrame:
        sizes = self._rows.groupBy("basket").agg(F.count("*").alias("size"))
        return materialize(
            sizes.filter(F.col("size") > self._small_basket), "large-sizes"
        )

    @cached_property
    def _small(self) -> DataFrame:
        return self._rows.join(
            broadcast_if_small(self._large_sizes), "basket", "left_anti"
        )

    @cached_property
    def _large(self) -> DataFrame:
        return self._rows.join(broadcast_if_small(self._large_sizes), "basket")

    @cached_property
    def _large_items(self) -> DataFrame:
        """Large-basket rows, materialized separately so that probes do not scan small baskets."""
        return materialize(self._large.select("basket", "item"), "large-items")

    def count(self) -> Column:
        """Return the number of baskets as a scalar subquery."""
        return self._rows.agg(F.count_distinct("basket")).scalar()

    def frequent_pairs(self, min_support: int) -> DataFrame:
        """Return pairs ``a < b`` with ``n_baskets >= min_support``, and each item's support."""
        return self._count_pairs(self._set_aside(min_support), min_support)

    def top_pairs(self, k: int, extra_candidates: int = 1000) -> DataFrame:
        """Return the ``k`` most frequent pairs ``a < b``, breaking ties by ascending item.

        Pairs are counted in small baskets first, keeping the top ``k + extra_candidates``. If
        large baskets cannot move any other pair into the top ``k``, they are probed for these
        candidates only. Otherwise the ``k``-th highest count is a lower bound for a full search.
        The result is exact in both cases.
        """
        n_candidates = k + extra_candidates
        shortlist = _top_k_pairs(
            _sum_counts(_with_unit_counts(_explode_pairs(self._small))), n_candidates
        ).toArrow()
        counts = shortlist["n_baskets"].to_pylist()
        kth_count = counts[k - 1] if 0 < k <= len(counts) else 0
        max_excluded_count = counts[-1] if 0 < n_candidates == len(counts) else 0
        max_gain = self._most_large_baskets_shared()
        if max_excluded_count + max_gain < kth_count:
            candidates = self._rows.sparkSession.createDataFrame(shortlist)
            candidates = candidates.filter(F.col("n_baskets") + max_gain >= kth_count)
            return _top_k_pairs(
                _sum_counts(
                    candidates.unionByName(
                        _with_unit_counts(self._in_large(candidates))
                    )
                ),
                k,
            )
        pairs = self.frequent_pairs(max(kth_count, 2)).select("a", "b", "n_baskets")
        if kth_count < 2:
            # Pairs with support 1 may be needed to fill the top k. They all tie, so only the
            # smallest qualify, and a basket's k smallest pairs come from its k + 1 smallest items.
            smallest_items = top_n_per_group(self._large, ["basket"], ["item"], k + 1)
            smallest_items = smallest_items.select("basket", "item")
            pairs = (
                pairs.union(
                    _with_unit_counts(_explode_pairs(self._small.union(smallest_items)))
                )
                .groupBy("a", "b")
                .agg(F.max("n_baskets").alias("n_baskets"))
            )
        return _top_k_pairs(pairs, k)

    def frequent_sets(self, min_support: int, max_size: int) -> DataFrame:
        """Return sorted arrays of 2 to ``max_size`` ``items`` with ``n_baskets >= min_support``.

        Ordered by ascending support, a frequent itemset's items form a chain of frequent pairs.
        Itemsets are therefore extended along the frequent pairs in each basket. Very common
        items sort last, so they generate few extensions.
        """
        large_baskets = self._set_aside(min_support)
        frequent = materialize(
            self._count_pairs(large_baskets, min_support), "frequent-pairs"
        )
        seen_pairs = self._seen_pairs(large_baskets).join(
            frequent.select(_PAIR_COLUMNS), ["a", "b"]
        )
        a_is_rarer = F.col("support_a") <= F.col("support_b")
        ordered_pairs = seen_pairs.unionByName(
            _probe_large_baskets(frequent, large_baskets)
        ).select(
            "basket",
            F.when(a_is_rarer, F.col("a")).otherwise(F.col("b")).alias("a"),
            F.when(a_is_rarer, F.col("b")).otherwise(F.col("a")).alias("b"),
        )
        ordered_pairs = materialize(ordered_pairs, "pair-baskets")

        item_cols = ["a", "b"]
        itemsets = [_to_itemsets(frequent, item_cols)]
        occurrences = ordered_pairs
        for size in range(3, max_size + 1):
            last_col, new_col = item_cols[-1], f"item_{size}"
            item_cols = [*item_cols, new_col]
            extended = occurrences.join(
                ordered_pairs.toDF("basket", last_col, new_col), ["basket", last_col]
            )
            frequent = _sum_counts(_with_unit_counts(extended)).filter(
                F.col("n_baskets") >= min_support
            )
            itemsets.append(_to_itemsets(frequent, item_cols))
            occurrences = join_summary(extended, frequent, item_cols, "left_semi")
        return union_all(itemsets)

    def _most_large_baskets_shared(self) -> int:
        """Return an upper bound on any pair's large-basket count: the second-highest item count."""
        top_items = (
            self._large_items.groupBy("item").count().orderBy(F.desc("count")).take(2)
        )
        return top_items[1]["count"] if len(top_items) == 2 else 0

    def _in_large(self, candidates: DataFrame) -> DataFrame:
        """Find large-basket occurrences of candidate pairs, which must fit in a broadcast."""
        large_items = self._large_items
        left = large_items.toDF("basket", "a").join(
            F.broadcast(candidates.select("a", "b")), "a"
        )
        # Force a sort-merge join: these rows compress so well that Spark would broadcast too many.
        right = large_items.toDF("basket", "b").hint("merge")
        return left.join(right, ["basket", "b"], "left_semi")

    def _set_aside(self, min_support: int) -> DataFrame:
        """Return large-basket rows, with ``aside`` marking each item's largest as deferred."""
        if min_support < 2:
            raise ValueError(
                "min_support must be at least 2, or every pair would be frequent"
            )
        max_deferred = min(min_support - 1, _MAX_DEFERRED)
        largest = top_n_per_group(
            self._large, ["item"], [F.desc("size"), "basket"], max_deferred
        )
        joined = self._large.join(largest, ["basket", "item", "size"], "left")
        is_deferred = F.col("position").isNotNull().alias("aside")
        return materialize(
            joined.select("basket", "item", is_deferred), "large-baskets"
        )

    def _seen_pairs(self, large_baskets: DataFrame) -> DataFrame:
        """Generate pair occurrences from small baskets and prefix-filtered large baskets."""
        prefixes = large_baskets.filter(~F.col("aside")).select("basket", "item")
        left = prefixes.toDF("basket", "a")
        right = prefixes.toDF("basket", "b")
        prefix_pairs = tiled_join(left, right, "basket", "b", self._small_basket)
        return _explode_pairs(self._small).union(
            prefix_pairs.filter(F.col("a") < F.col("b"))
        )

    def _count_pairs(self, large_baskets: DataFrame, min_support: int) -> DataFrame:
        """Count candidate pairs, probing deferred baskets too, and return the frequent ones."""
        frequent_items = (
            self._small.select("item")
            .unionByName(
                large_baskets.select("item", "aside"), allowMissingColumns=True
            )
            .groupBy("item")
            .agg(F.count("*").alias("support"), F.count("aside").alias("n_large"))
            .filter(F.col("support") >= min_support)
        )
        frequent_items = materialize(frequent_items, "item-supports")
        seen_pairs = self._seen_pairs(large_baskets)
        if is_broadcastable(frequent_items):
            # Broadcast the frequent items to prune the other pairs before the shuffle.
            for side in "ab":
                seen_pairs = seen_pairs.join(
                    F.broadcast(frequent_items.select("item").toDF(side)),
                    side,
                    "left_semi",
                )
        candidates = _sum_counts(_with_unit_counts(seen_pairs))
        # Probing can raise a pair's count by at most the large-basket count of either item.
        for side in "ab":
            candidates = (
                candidates.join(
                    frequent_items.toDF(side, f"support_{side}", "n_large"), side
                )
                .filter(F.col("n_baskets") + F.col("n_large") >= min_support)
                .drop("n_large")
            )
        candidates = materialize(
            candidates.select(*_PAIR_COLUMNS, "n_baskets"), "hopeful-pairs"
        )
        counts = _sum_counts(
            candidates.union(
                _with_unit_counts(_probe_large_baskets(candidates, large_baskets))
            )
        )
        return counts.filter(F.col("n_baskets") >= min_support)


def twin_items(df: DataFrame) -> DataFrame:
    """Map each ``item`` to its ``twin``, the smallest item in exactly the same ``n_baskets``.

    ``df`` must contain distinct ``(basket, item)`` pairs. Items that map to themselves are
    omitted. Using one representative per group avoids generating pairs for the many items that
    occur only in a few huge baskets. Basket sets are compared by a 128-bit fingerprint.
    """
    hashes = [
        F.bit_xor(F.xxhash64(F.lit(seed), "basket")).alias(seed)
        for seed in ("high", "low")
    ]
    fingerprints = df.groupBy("item").agg(F.count("*").alias("n_baskets"), *hashes)
    fingerprint_cols = fingerprints.columns[1:]
    groups = fingerprints.groupBy(fingerprint_cols).agg(
        F.min("item").alias("twin"), F.count("*").alias("n")
    )
    equivalent_items = join_summary(
        fingerprints, groups.filter(F.col("n") > 1), fingerprint_cols
    )
    duplicates = equivalent_items.filter(F.col("item") != F.col("twin"))
    return materialize(duplicates.select("item", "twin", "n_baskets"), "twin-items")


def _top_k_pairs(pairs: DataFrame, k: int) -> DataFrame:
    return pairs.orderBy(F.desc("n_baskets"), "a", "b").limit(k)


def _explode_pairs(basket_items: DataFrame) -> DataFrame:
    """Self-join baskets into ``(basket, a, b)`` rows. The caller must bound the basket size."""
    left = basket_items.toDF("basket", "a")
    right = basket_items.toDF("basket", "b")
    return left.join(right.hint("merge"), "basket").filter(F.col("a") < F.col("b"))


def _with_unit_counts(occurrences: DataFrame) -> DataFrame:
    return occurrences.drop("basket").withColumn("n_baskets", F.lit(1))


def _sum_counts(counts: DataFrame) -> DataFrame:
    group_cols = [name for name in counts.columns if name != "n_baskets"]
    return counts.groupBy(group_cols).agg(F.sum("n_baskets").alias("n_baskets"))


def _probe_large_baskets(pairs: DataFrame, large_baskets: DataFrame) -> DataFrame:
    """Return one row per pair and large basket that contains it and was deferred by either item."""
    directions = F.array(
        F.struct(F.col("a").alias("owner"), F.col("b").alias("item")),
        F.struct(F.col("b").alias("owner"), F.col("a").alias("item")),
    )
    deferred = large_baskets.filter("aside").select(
        "basket", F.col("item").alias("owner")
    )
    is_duplicate_match = F.col("aside") & (F.col("owner") == F.col("b"))
    return (
        pairs.select(*_PAIR_COLUMNS, F.inline(directions))
        .join(deferred, "owner")
        .join(large_baskets, ["basket", "item"])
        .filter(~is_duplicate_match)
        .select("basket", *_PAIR_COLUMNS)
    )


def _to_itemsets(counts: DataFrame, item_cols: list[str]) -> DataFrame:
    return counts.select(F.sort_array(F.array(item_cols)).alias("items"), "n_baskets")
