"""Test that the business report reuses intermediate results and avoids array aggregations."""

from decimal import Decimal

import pytest

from ledgerwing.operators import joins
from ledgerwing.operators.itemsets import Baskets
from ledgerwing.plans.business_report import write_business_report
from ledgerwing.retail import baskets, customers, products, promotions, revenue
from ledgerwing.retail.shop import Shop
from ledgerwing.sources import scratch
from ledgerwing.sources.outputs import run_concurrently
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    explain_plan,
    collect_rows,
)
from tests.tables import make_df, make_shop


@pytest.mark.parametrize(
    "analyses",
    [
        (customers.multi_category_customers, customers.category_penetration),
        (products.top_products, products.category_volume_discounts),
        (promotions.promotion_revenue, promotions.incremental_revenue),
    ],
)
def test_related_analyses_share_one_materialized_aggregate(spark, odd_folder, analyses):
    base_shop = Shop.from_folder(spark, odd_folder)
    shop = base_shop.with_stored_joins()
    first, second = run_concurrently(spark, [lambda fn=fn: fn(shop) for fn in analyses])
    assert set(first.inputFiles()) == set(second.inputFiles())
    assert not set(first.inputFiles()) & {
        *shop.lines.inputFiles(),
        *shop.purchases.inputFiles(),
    }
    assert_same_rows(second, collect_rows(analyses[1](base_shop)))


def test_pairs_are_counted_without_collecting_baskets_into_arrays(spark, monkeypatch):
    plans = []
    original_write = scratch._write_to_new_folder

    def write_spy(df, purpose):
        plans.append(explain_plan(df))
        return original_write(df, purpose)

    monkeypatch.setattr(scratch, "_write_to_new_folder", write_spy)
    items_df = make_df(
        spark,
        "basket long, item long",
        [(1, 1), (1, 2), (1, 2), (2, 1), (2, 2), (2, 3)],
    )
    assert collect_rows(
        Baskets(items_df).frequent_pairs(2).select("a", "b", "n_baskets")
    ) == [(1, 2, 2)]
    assert "ObjectHashAggregate" not in " ".join(plans)


@pytest.fixture
def stored_steps(monkeypatch):
    """Record the intermediate DataFrames materialized during a test."""
    materialized_dfs = []
    original_write = scratch._write_to_new_folder

    def write_spy(df, purpose):
        materialized_dfs.append(df)
        return original_write(df, purpose)

    monkeypatch.setattr(scratch, "_write_to_new_folder", write_spy)
    return materialized_dfs


def shares_input_files(df, table_df) -> bool:
    return bool(set(df.inputFiles()) & set(table_df.inputFiles()))


@pytest.mark.parametrize(
    "table, analyses",
    [
        (
            "lines",
            (
                products.top_products,
                products.unsold_products,
                products.high_discount_categories,
            ),
        ),
        ("lines", (products.orders_per_product, baskets.product_pairs)),
        (
            "customers",
            (
                revenue.avg_order_by_region,
                revenue.regions_over_target,
                customers.above_average_customers,
            ),
        ),
    ],
)
def test_related_analyses_scan_table_once(
    spark, odd_folder, stored_steps, table, analyses
):
    shop = Shop.from_folder(spark, odd_folder).with_stored_joins()
    stored_steps.clear()
    results = [analysis(shop) for analysis in analyses]
    assert (
        sum(
            shares_input_files(df, getattr(shop, table))
            for df in [*stored_steps, *results]
        )
        == 1
    )
    for analysis, result in zip(analyses, results):
        assert_matches_sql(result, analysis.__name__, odd_folder)


def test_hot_keys_are_salted_without_rescanning_order_lines(
    spark, odd_folder, monkeypatch
):
    shop = Shop.from_folder(spark, odd_folder).with_stored_joins()
    calls = []

    def salts_spy(df, key, **options):
        salts = joins.salts_for_hot_keys(df, key, **options)
        calls.append((salts, shares_input_files(df, shop.lines)))
        return salts

    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(promotions, "salts_for_hot_keys", salts_spy)
    assert_matches_sql(
        promotions.promotion_orders(shop), "promotion_orders", odd_folder
    )
    expected = joins.salts_for_hot_keys(shop.lines, "product_id")
    assert expected and calls == [(expected, False)]


def test_report_join_prunes_line_price_and_discount_columns(
    spark, empty_folder, tmp_path, stored_steps
):
    write_business_report(spark, empty_folder, str(tmp_path))
    expected_schema = (
        "order_item_id:bigint,order_id:bigint,product_id:bigint,quantity:int"
    )
    assert f"ReadSchema: struct<{expected_schema}>" in explain_plan(stored_steps[0])


def test_probing_large_baskets_does_not_scan_small_baskets(spark):
    small_rows = [(basket, item) for basket in range(3) for item in (1, 2)]
    large_rows = [(9, item) for item in range(5)]
    df = make_df(spark, "basket long, item long", small_rows + large_rows)
    top_pairs_df = Baskets(df, small_basket=2).top_pairs(1)
    assert collect_rows(top_pairs_df) == [(1, 2, 4)]
    assert_same_rows(spark.read.parquet(*top_pairs_df.inputFiles()), large_rows)


@pytest.mark.parametrize("storing", [False, True])
def test_shared_aggregates_preserve_null_unmatched_and_duplicate_ids(spark, storing):
    # Synthetic data: customer 1, product 1 and line 1 are duplicated; product 9 is not in products.
    shop = make_shop(
        spark,
        customers=[(1, None, None, "North")] * 2 + [(2,)],
        products=[(1, "Toys", "Kite", 5)] * 2
        + [(2, None, "Mug"), (3, "Toys", "Top"), (None,)],
        shop_orders=[(1, 1, None, 30), (2, 2, None, 10), (3, None, None, 5), (4, 2)],
        order_items=[
            *[(1, 1, 1, 1, 5, "0.2")] * 2,
            (2, 2, 1, 1, 5, "-0.5"),
            (3, None, 2, 1, 5, 0),
            (4, 1, 9, 1, 5, "0.9"),
            (5, 1, None, 1, 5, "0.9"),
        ],
    )
    shop = shop.with_stored_joins() if storing else shop
    assert_same_rows(products.unsold_products(shop), [(3, "Top"), (None, None)])
    assert_same_rows(
        products.high_discount_categories(shop), [("Toys", Decimal("0.2"))]
    )
    assert_same_rows(
        products.orders_per_product(shop), [(1, 2), (2, 0), (9, 1), (None, 1)]
    )
    assert_same_rows(
        products.top_products(shop), [("Toys", "Kite", 6, 30), (None, "Mug", 1, None)]
    )
    assert_same_rows(baskets.product_pairs(shop), [(1, 9, 1)])
    assert_same_rows(
        revenue.regions_over_target(shop, Decimal(0)), [("North", 60), (None, 10)]
    )
    assert_same_rows(customers.above_average_customers(shop), [(1, 30)] * 2)
