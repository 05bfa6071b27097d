"""Test the relational operators against brute-force reference implementations."""

import datetime as dt
import math
import random
from collections import Counter
from decimal import Decimal
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from ledgerwing.operators import joins, periods, ranks
from ledgerwing.operators.components import connected_components
from ledgerwing.operators.itemsets import Baskets
from ledgerwing.operators.sampling import sample_per_group
from ledgerwing.operators.similarity import find_similar_sets
from tests.compare import assert_same_rows, explain_plan, collect_rows
from tests.tables import make_df

FORCE_SHUFFLE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def random_sets(seed: int, count: int, universe_size: int) -> dict[int, set[int]]:
    """Generate sets with skewed item frequencies: most small, a few large, one with every item."""
    rng = random.Random(seed)
    items = rng.sample(range(-universe_size, universe_size), universe_size)
    weights = [1 / (rank + 1) for rank in range(universe_size)]
    sizes = [rng.choice([1, 2, 3, 4, 6, 9, 25]) for _ in range(count)]
    return dict(
        enumerate([set(items), *(set(rng.choices(items, weights, k=k)) for k in sizes)])
    )


def sets_to_df(spark, sets, id_col="basket"):
    rows = [(key, item) for key, items in sets.items() for item in items]
    return make_df(spark, f"{id_col} long, item long", rows)


def count_subsets(sets, size: int) -> Counter:
    return Counter(
        subset
        for items in sets.values()
        for subset in combinations(sorted(items), size)
    )


def random_periods(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    starts = [
        dt.date(1969, 6, 1) + dt.timedelta(rng.randrange(2500)) for _ in range(60)
    ]
    lengths = [-1, 0, 1, 15, 16, 90, 1023, 1024]
    spans = [(start, start + dt.timedelta(rng.choice(lengths))) for start in starts]
    spans += [spans[0], (None, starts[0]), (starts[0], None), (starts[1], dt.date.max)]
    return [(rng.choice([1, 2, 3, None]), *span) for span in spans]


def find_covering_periods(spans, key, date) -> list[tuple]:
    non_null_spans = (span for span in spans if None not in span)
    return [
        span for span in non_null_spans if span[0] == key and span[1] <= date <= span[2]
    ]


@pytest.mark.parametrize(
    "min_support, small_basket", [(2, 3), (5, 3), (40, 2), (3, 64)]
)
def test_frequent_pairs(spark, min_support, small_basket):
    baskets = random_sets(min_support, 150, 30)
    support = count_subsets(baskets, 1)
    expected = [
        (a, b, support[a,], support[b,], count)
        for (a, b), count in count_subsets(baskets, 2).items()
        if count >= min_support
    ]
    assert expected
    df = sets_to_df(spark, baskets)
    with_duplicates_df = df.union(df.filter("item % 3 = 0"))
    assert_same_rows(
        Baskets(with_duplicates_df, small_basket).frequent_pairs(min_support), expected
    )


def test_frequent_sets(spark, settings):
    settings(FORCE_SHUFFLE_CONF)
    baskets = random_sets(7, 150, 22)
    counts = sum((count_subsets(baskets, size) for size in (2, 3, 4)), Counter())
    expected = [(list(subset), count) for subset, count in counts.items() if count >= 8]
    assert {len(subset) for subset, _ in expected} == {2, 3, 4}
    assert_same_rows(
        Baskets(sets_to_df(spark, baskets), small_basket=5).frequent_sets(8, 4),
        expected,
    )


@pytest.mark.parametrize(
    "baskets",
    [
        pytest.param(random_sets(3, 100, 30), id="popular pairs"),
        pytest.param(
            {1: set(range(50)), 2: {40, 41}, 3: {-5, 60}}, id="filled with single pairs"
        ),
        pytest.param({1: {1, 2}, 2: {3}}, id="fewer than k"),
        pytest.param(
            {n: {n % 5} for n in range(50)}
            | {-n: {7, 8, 9, 10, 11} for n in range(1, 4)},
            id="best pairs among rare items",
        ),
    ],
)
def test_top_pairs(spark, baskets):
    ranked = sorted(
        count_subsets(baskets, 2).items(), key=lambda pair: (-pair[1], pair[0])
    )
    result = Baskets(sets_to_df(spark, baskets), small_basket=4).top_pairs(6)
    assert collect_rows(result) == [(*pair, count) for pair, count in ranked[:6]]


@pytest.mark.parametrize("runners_up", [0, 1, 10])
@pytest.mark.parametrize("n_large", [0, 4, 9])
def test_top_pairs_ranking_includes_support_from_large_baskets(
    spark, runners_up, n_large
):
    small_baskets = [{1, 2}] * 8 + [{3, 4}] * 7 + [{5, 6}] * 5 + [{7, 8}]
    baskets = dict(enumerate(small_baskets + [{5, 6, 20, 21, 22}] * n_large))
    ranked = sorted(
        count_subsets(baskets, 2).items(), key=lambda pair: (-pair[1], pair[0])
    )
    result = Baskets(sets_to_df(spark, baskets), small_basket=4).top_pairs(
        2, runners_up
    )
    assert collect_rows(result) == [(*pair, count) for pair, count in ranked[:2]]


def test_frequent_pairs_avoids_pair_explosion_on_huge_basket(spark):
    # Every item is frequent, so enumerating the pairs in basket -1 would produce five billion rows.
    items = spark.range(100_000).select(F.col("id").alias("item"))
    two_item_baskets = items.withColumn("basket", F.shiftright("item", 1))
    pairs = Baskets(
        two_item_baskets.union(items.withColumn("basket", F.lit(-1)))
    ).frequent_pairs(2)
    assert collect_rows(
        pairs.groupBy("n_baskets", F.col("b") - F.col("a")).count()
    ) == [(2, 1, 50_000)]


@pytest.mark.parametrize(
    "threshold, limits",
    [
        (Fraction(2, 5), {}),
        (Fraction(3, 4), {"largest_sorted_set": 6, "sets_per_tile": 3}),
    ],
)
def test_find_similar_sets(spark, threshold, limits):
    sets = random_sets(11, 400, 40)
    sets |= {-1: sets[0], -2: set(list(sets[0])[:30]), -3: set(list(sets[0])[:16])}
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sorted(key for key in sets if len(sets[key]) >= 3), 2)
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]
    assert len(expected) > 20
    assert_same_rows(
        find_similar_sets(sets_to_df(spark, sets, "owner"), threshold, 3, **limits),
        expected,
    )


def test_connected_components_handles_long_chains_and_hubs_across_tasks(
    spark, settings, monkeypatch
):
    settings(
        {**FORCE_SHUFFLE_CONF, "spark.sql.execution.arrow.maxRecordsPerBatch": "30"}
    )
    monkeypatch.setattr("ledgerwing.operators.components.LINKS_PER_CHUNK", 60)
    rng = random.Random(5)
    nodes = rng.sample(range(-(10**15), 10**15), 900)
    chain = nodes[:600]
    star = sorted(nodes[600:897])
    ring = nodes[897:]
    edges = [*zip(chain, chain[1:]), *((star[-1], leaf) for leaf in star[:-1])]
    edges += [*combinations(ring, 2), (ring[1], ring[0])]
    result = connected_components(
        make_df(spark, "a long, b long", rng.sample(edges, len(edges)))
    )
    assert_same_rows(
        result, [(node, min(group)) for group in (chain, star, ring) for node in group]
    )


def test_range_join_returns_each_match_once(spark):
    spans = random_periods(1)
    points = [
        (k, dt.date(1969, 5, 1) + dt.timedelta(n))
        for k in (1, 2)
        for n in range(0, 4000, 3)
    ]
    expected = [
        (key, date, *span[1:])
        for key, date in points
        for span in find_covering_periods(spans, key, date) or [(None,) * 3]
    ]
    joined = joins.range_join_periods(
        make_df(spark, "key int, day date", [*points, (1, None), (None, points[0][1])]),
        make_df(spark, "key int, start_date date, end_date date", spans),
        "key",
        "day",
        "left",
    )
    assert_same_rows(
        joined, [*expected, (1, None, None, None), (None, points[0][1], None, None)]
    )


def test_range_join_skips_broadcast_when_exploded_periods_are_too_large(spark):
    start = F.lit(dt.date(2025, 1, 1))
    spans = spark.range(50_000).withColumns(
        {"start_date": start, "end_date": start + 1000}
    )
    points = spark.range(10**10).withColumn("day", start)
    assert "Broadcast" not in explain_plan(
        joins.range_join_periods(points, spans, "id", "day")
    )


def test_covered_intervals_and_merged_periods_cover_the_same_days(spark):
    spans = random_periods(2)
    periods_df = make_df(spark, "key int, start_date date, end_date date", spans)
    intervals = collect_rows(periods.get_covered_intervals(periods_df, "key"))
    merged = collect_rows(periods.merge_periods(periods_df, "key"))
    for date in (dt.date(1969, 5, 1) + dt.timedelta(n) for n in range(3600)):
        n_active = len(find_covering_periods(spans, 1, date))
        assert [row[3] for row in find_covering_periods(intervals, 1, date)] == [
            n_active
        ] * bool(n_active)
        assert len(find_covering_periods(merged, 1, date)) == bool(n_active)
    for key, start, *_ in merged:
        assert not find_covering_periods(spans, key, start - dt.timedelta(1))


def test_tiled_join_matches_inner_join(spark):
    probes = [(n % 3 // 2, n) for n in range(30)]
    entries = [(n // 40, n) for n in range(42)] + [(7, 0)]
    joined = joins.tiled_join(
        make_df(spark, "key int, probe int", probes),
        make_df(spark, "key int, entry int", entries),
        "key",
        "entry",
        entries_per_tile=4,
    )
    assert_same_rows(
        joined,
        [(k, p, e) for k, p in probes for entry_key, e in entries if k == entry_key],
    )


def test_only_small_lookup_tables_are_broadcast(spark, settings):
    settings(FORCE_SHUFFLE_CONF)
    for n_rows, is_broadcast in ((100, True), (10**9, False)):
        joined = spark.range(10**12).join(
            joins.broadcast_if_small(spark.range(n_rows)), "id"
        )
        assert ("BroadcastHashJoin" in explain_plan(joined)) == is_broadcast


def test_null_safe_anti_join_keeps_duplicates_and_matches_nulls(spark):
    df = make_df(spark, "a int, b int", [(1, None), (None, 1), (None, 1), (2, 2)])
    unmatched_df = joins.null_safe_anti_join(
        df, make_df(spark, "a int, b int", [(1, None), (2, 3)])
    )
    assert_same_rows(unmatched_df, [(None, 1), (None, 1), (2, 2)])


def test_exact_quantiles(spark):
    rng = random.Random(3)
    values = sorted(
        Decimal(rng.choice([0, rng.randrange(-999, 10**9)])) / 100 for _ in range(501)
    )
    probabilities = [Fraction(n, 7) for n in range(1, 8)]
    df = make_df(spark, "x decimal(12,2)", [(value,) for value in values])
    quantiles = ranks.exact_quantiles(
        df, {"up": F.col("x"), "down": -F.col("x")}, probabilities
    )
    assert quantiles["up"] == [values[math.ceil(501 * p) - 1] for p in probabilities]
    assert quantiles["down"] == [-values[-math.ceil(501 * p)] for p in probabilities]


def test_latest_per_key_keeps_entire_row_and_ranks_nulls_lowest(spark):
    rows = [(1, 5, None), (1, 4, 9), (2, 5, None), (2, 5, -3), (2, None, 8)]
    latest = ranks.latest_per_key(
        make_df(spark, "k int, at int, x int", rows), ["k"], ["at", "x"]
    )
    assert_same_rows(latest, [(1, 5, None), (2, 5, -3)])


def test_sample_depends_on_seed_but_not_row_order(spark):
    rows = [(n % 2 or None, n // 3) for n in range(300)] + [(7, 1), (7, 1)]

    def draw_sample(input_rows, seed):
        sample = sample_per_group(
            make_df(spark, "g int, x int", input_rows), ["g"], 5, seed
        )
        return Counter(collect_rows(sample))

    sampled = draw_sample(rows, 1)
    assert Counter((g, size) for g, _, size in sampled.elements()) == {
        (None, 150): 5,
        (1, 150): 5,
        (7, 2): 2,
    }
    assert draw_sample(rows[::-1], 1) == sampled
    assert draw_sample(rows, 2) != sampled


def test_sample_treats_duplicates_as_separate_rows(spark):
    # In each of 500 groups, half of the 40 rows are duplicates of one another.
    df = spark.range(20_000).selectExpr("id div 40 AS g", "least(id % 40, 20) AS x")
    duplicate_counts = (
        sample_per_group(df, ["g"], 4, 0).groupBy("g").agg(F.count_if(F.col("x") == 20))
    )
    histogram = Counter(count for _, count in duplicate_counts.collect())
    for count in range(5):
        expected = (
            500 * math.comb(20, count) * math.comb(20, 4 - count) / math.comb(40, 4)
        )
        assert abs(histogram[count] - expected) < 4 * math.sqrt(expected)
