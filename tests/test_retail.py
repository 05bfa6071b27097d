"""Test the retail analyses with worked examples, including boundary cases and options."""

import datetime as dt
from decimal import Decimal

from ledgerwing.retail import customers, products, promotions, revenue
from ledgerwing.retail.shop import Shop
from tests.compare import assert_same_rows, day, collect_rows
from tests.tables import make_shop


def make_shop_with_promotion(spark) -> Shop:
    """Build a shop with one product at 10.00, sold before, at both ends of and after a 3-day promotion."""
    sales = [("01", 1), ("05", 3), ("11", 4), ("13", 6), ("14", 50)]
    return make_shop(
        spark,
        customers=[(1,)],
        products=[(1, "Toys", "Ball", 10)],
        shop_orders=[
            (n, 1, f"2025-03-{day_of_month}")
            for n, (day_of_month, _) in enumerate(sales)
        ],
        order_items=[(n, n, 1, units, 7) for n, (_, units) in enumerate(sales)],
        promotions=[
            (1, 1, "2025-03-11", "2025-03-13"),
            (2, 1, "2025-03-13", "2025-03-13"),
        ],
    )


def test_promotion_start_and_end_dates_are_inclusive(spark):
    assert collect_rows(
        promotions.promotion_revenue(make_shop_with_promotion(spark))
    ) == [(1, 100), (2, 60)]


def test_overlapping_promotions_double_count_lines_by_default(spark):
    shop = make_shop_with_promotion(spark)
    assert collect_rows(promotions.top_promotion_spenders(shop)) == [(1, 160)]
    assert collect_rows(
        promotions.top_promotion_spenders(shop, count_lines_once=True)
    ) == [(1, 100)]
    expected_calendar = [(1, day("2025-03-11"), day("2025-03-13"), 2, 100)]
    assert collect_rows(promotions.promotion_calendar(shop)) == expected_calendar


def test_baselines_per_line_and_per_day(spark):
    shop = make_shop_with_promotion(spark)
    assert (1, 40.0) in collect_rows(promotions.incremental_revenue(shop))
    assert (1, 3, 10, 1, 100, 4.0, 88.0) in collect_rows(
        promotions.promotion_scorecard(shop)
    )


def test_discounted_sales_are_compared_with_mean_total_sales(spark):
    shop = make_shop(
        spark,
        products=[(1, "Toys"), (2, "Toys"), (3, "Toys")],
        order_items=[(1, 1, 1, 1, 10, "0.5"), (2, 1, 1, 1, 90, 0), (3, 1, 2, 1, 20)],
    )
    assert collect_rows(products.underperforming_promoted(shop)) == [
        (1, "Toys", 10, 60)
    ]


def test_top_products_groups_by_name_and_breaks_ties_alphabetically(spark):
    shop = make_shop(
        spark,
        products=[
            (1, "A", "Ball", 1),
            (2, "A", "Ball", 2),
            (3, None, "Ax", 1),
            (4, "B", "Bat", 1),
        ],
        order_items=[(1, 1, 1, 3), (2, 1, 2, 3), (3, 1, 3, 5), (4, 1, 4, 5)],
    )
    assert collect_rows(products.top_products(shop, k=2)) == [
        ("A", "Ball", 6, 9),
        ("B", "Bat", 5, 5),
    ]


def test_most_discounted_products_includes_ties(spark):
    discounts = ["0.3", "0.2", "0.2", "0.1", None]
    shop = make_shop(
        spark,
        products=[(n,) for n in range(5)],
        order_items=[
            (n, 1, n, 1, 10, discount) for n, discount in enumerate(discounts)
        ],
    )
    result = products.most_discounted_products(shop, k=2).select(
        "product_id", "discount_amount"
    )
    assert_same_rows(result, [(0, 3), (1, 2), (2, 2)])


def test_high_discount_categories_accepts_order_item_id_as_join_key(spark):
    shop = make_shop(
        spark,
        products=[(1, "Toys"), (2, "Tools")],
        order_items=[
            (1, 1, 2, 1, 1, "0.30"),
            (2, 1, 1, 1, 1, "0.10"),
            (3, 1, 2, 1, 1, 0),
        ],
    )
    assert collect_rows(products.high_discount_categories(shop)) == [
        ("Tools", Decimal("0.30"))
    ]
    by_line_id = products.high_discount_categories(shop, line_key="order_item_id")
    assert collect_rows(by_line_id) == [("Toys", Decimal("0.30"))]


def test_boundary_values_pass_only_inclusive_thresholds(spark):
    shop = make_shop(
        spark,
        customers=[(1, "Ann", "Lee", "North")],
        products=[(1, "Toys")],
        shop_orders=[(1, 1, "2025-12-01", 1500), (2, 1, "2025-12-01", 500)],
        order_items=[(1, 1, 1, 500)],
    )
    assert collect_rows(revenue.large_orders_by_region(shop)) == []
    assert collect_rows(revenue.regions_over_target(shop, Decimal(2000))) == []
    assert collect_rows(revenue.regions_over_target(shop, Decimal("1999.99"))) == [
        ("North", 2000)
    ]
    assert collect_rows(customers.repeat_customers(shop, day("2025-12-31"))) == []
    assert collect_rows(customers.multi_category_customers(shop, more_than=1)) == []
    assert collect_rows(customers.category_penetration(shop, at_least=1)) == [
        ("Toys", 1)
    ]
    assert collect_rows(customers.bought_all_categories(shop, ["Toys", "Toys"])) == [
        (1,)
    ]
    assert collect_rows(products.category_volume_discounts(shop)) == [
        ("Toys", 500, None, True)
    ]


def test_report_date_defaults_to_today_and_is_not_an_upper_bound(spark):
    ages_in_days = [400, 170, 0, -30]
    orders = [
        (n, 1, dt.date.today() - dt.timedelta(age))
        for n, age in enumerate(ages_in_days)
    ]
    shop = make_shop(spark, customers=[(1,)], shop_orders=orders)
    assert collect_rows(customers.repeat_customers(shop)) == [(1, 3)]


def test_order_value_growth_requires_consecutive_months(spark):
    amounts = {"2024-12": 10, "2025-01": 20, "2025-03": 30, "2025-04": 30}
    orders = [(n, 1, f"{month}-09", amounts[month]) for n, month in enumerate(amounts)]
    shop = make_shop(spark, customers=[(1,)], shop_orders=orders)
    assert collect_rows(revenue.order_value_growth(shop)) == [
        (None, day("2025-01-01"), 20.0, 10.0)
    ]


def test_order_total_reconciliation_has_one_cent_tolerance(spark):
    shop = make_shop(
        spark,
        shop_orders=[
            (1, 1, None, "0.96"),
            (2, 1, None, "0.93"),
            (3, 1, None, 1),
            (4, 1, None, 1),
        ],
        order_items=[
            (1, 1, 1, 1, "1.05", "0.1"),
            (2, 2, 1, 1, "1.05", "0.1"),
            (3, 3, 1, 1, None),
        ],
    )
    assert_same_rows(
        revenue.order_total_reconciliation(shop).select(
            "order_id", "problem", "difference"
        ),
        [
            (2, "mismatch", Decimal("-0.02")),
            (3, "incomplete", None),
            (4, "no_lines", None),
        ],
    )


def test_revenue_bridge_reconciles_list_revenue_to_order_revenue(spark):
    shop = make_shop(
        spark,
        products=[(1, "Toys", "Ball", 50)],
        shop_orders=[(1, 1, "2025-01-09", 75)],
        order_items=[(1, 1, 1, 2, 40, "0.1")],
    )
    assert collect_rows(revenue.revenue_bridge(shop)) == [
        (day("2025-01-01"), 100, -20, -8, 3, 75)
    ]


def test_promotion_analyses_handle_hot_key_with_hundreds_of_promotions(
    spark, monkeypatch
):
    # One unit at 10.00 sells on each of 400 days, and promotion n covers days n to n + 9.
    monkeypatch.setattr("ledgerwing.operators.joins.BROADCAST_BYTES", 0)
    days = [day("2024-01-01") + dt.timedelta(n) for n in range(400)]
    shop = make_shop(
        spark,
        customers=[(1,)],
        products=[(1, "Toys", "Ball", 10)],
        shop_orders=[(n, 1, order_date) for n, order_date in enumerate(days)],
        order_items=[(n, n, 1, 1) for n in range(400)],
        promotions=[(n, 1, days[n], days[n + 9]) for n in range(300)],
    )
    assert_same_rows(promotions.promotion_revenue(shop), [(n, 100) for n in range(300)])
    assert_same_rows(
        promotions.incremental_revenue(shop), [(n, 0.0) for n in range(1, 300)]
    )
    assert collect_rows(promotions.top_promotion_spenders(shop)) == [(1, 30_000)]


def test_cohort_retention_starts_at_signup_month(spark):
    customer_rows = [(n, None, None, None, "2025-01-20") for n in range(4)]
    orders = [
        (0, "01-19", 99),
        (0, "01-20", 10),
        (0, "03-01", 5),
        (0, "03-31", 5),
        (1, "03-02", 7),
    ]
    orders = [
        (n, customer, f"2025-{date}", amount)
        for n, (customer, date, amount) in enumerate(orders)
    ]
    result = customers.cohort_retention(
        make_shop(spark, customers=customer_rows, shop_orders=orders)
    )
    assert_same_rows(
        result.drop("cohort_month"), [(0, 4, 1, 25, 10), (2, 4, 2, 50, 17)]
    )


def test_abc_class_boundaries(spark):
    shop = make_shop(
        spark,
        products=[(n, None, None, 1) for n in range(6)],
        order_items=[(n, n, n, units) for n, units in enumerate([40, 40, 15, 5, -3])],
    )
    result = [row[3:] for row in sorted(collect_rows(products.abc_classes(shop)))]
    assert result == [
        (0, "A"),
        (0, "A"),
        (0.8, "B"),
        (0.95, "C"),
        (None, "none"),
        (None, "none"),
    ]
