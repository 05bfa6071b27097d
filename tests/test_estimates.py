"""Tests that sketch-based approximate queries stay within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from ledgerwing.plans.buyer_sketches import read_buyer_sketches, store_buyer_sketches
from ledgerwing.quality.queries import approx_column_profile
from ledgerwing.retail import estimates, queries
from ledgerwing.sources.schemas import RETAIL_TABLES, SCHEMAS
from tests.compare import day, collect_rows, run_reference_sql


@pytest.fixture(params=["large", "odd"])
def folder(request, data_dir, odd_folder) -> str:
    return odd_folder if request.param == "odd" else str(data_dir / "sf0.1")


def approx_estimate(exact):
    return pytest.approx(exact, rel=0.05, abs=2)


def test_column_profile(spark, folder):
    profile = collect_rows(approx_column_profile(spark, folder))
    columns = [
        (table, column) for table in RETAIL_TABLES for column in SCHEMAS[table].names
    ]
    assert [row[:2] for row in profile] == columns
    for table, column, n_rows, n_null, n_distinct in profile:
        counts_sql = (
            f"SELECT count(*), count(*) - count({column}), count(DISTINCT {column})"
        )
        [exact] = run_reference_sql(folder, f"{counts_sql} FROM {table}")
        assert (n_rows, n_null, n_distinct) == (*exact[:2], approx_estimate(exact[2]))


def test_category_buyers_by_month_and_date_range(spark, folder, tmp_path):
    monthly_buyers = run_reference_sql(
        folder,
        "SELECT category, date_trunc('month', order_date)::DATE, list(DISTINCT customer_id) "
        "FROM purchases WHERE order_date IS NOT NULL GROUP BY ALL",
    )

    def count_buyers(category, start, end) -> int:
        id_lists = (
            ids
            for name, month, ids in monthly_buyers
            if name == category and start <= month <= end
        )
        return len(set().union(*id_lists))

    monthly_estimates = collect_rows(store_buyer_sketches(spark, folder, str(tmp_path)))
    assert len(monthly_estimates) == len(monthly_buyers)
    assert {row[:2] for row in monthly_estimates} == {row[:2] for row in monthly_buyers}
    for category, month, monthly_count, cumulative_count in monthly_estimates:
        assert monthly_count == approx_estimate(count_buyers(category, month, month))
        assert cumulative_count == approx_estimate(
            count_buyers(category, day("2000-01-01"), month)
        )

    date_range = day("2024-08-01"), day("2025-02-01")
    range_estimates = collect_rows(
        estimates.buyers_between(read_buyer_sketches(spark, str(tmp_path)), *date_range)
    )
    assert range_estimates
    for category, estimate in range_estimates:
        assert estimate == approx_estimate(count_buyers(category, *date_range))


def test_order_value_quantiles(spark, folder):
    amounts = dict(
        run_reference_sql(
            folder,
            "SELECT region, list_sort(list(total_amount)) FROM known_orders "
            "WHERE total_amount IS NOT NULL GROUP BY region",
        )
    )
    quantiles = collect_rows(queries.approx_order_value_quantiles(spark, folder))
    assert {row[:2] for row in quantiles} == {
        (r, p) for r in amounts for p in (25, 50, 75, 90, 99)
    }
    for region, percentile, n_orders, amount in quantiles:
        assert n_orders == len(amounts[region]) and amount in amounts[region]
        assert (
            100 * bisect_left(amounts[region], amount) <= (percentile + 0.5) * n_orders
        )
        assert (
            100 * bisect_right(amounts[region], amount) >= (percentile - 0.5) * n_orders
        )


def test_best_sellers(spark, folder):
    counts_sql = (
        "SELECT product_id, count(product_id) FROM order_items GROUP BY product_id"
    )
    line_counts = dict(run_reference_sql(folder, counts_sql))
    total = sum(line_counts.values())
    best_sellers = collect_rows(queries.approx_best_sellers(spark, folder))
    assert {row[0] for row in best_sellers} >= {
        key for key in line_counts if line_counts[key] >= 0.005 * total
    }
    for product_id, n_lines, total_lines in best_sellers:
        assert total_lines == total and line_counts[product_id] >= 0.004 * total
        assert abs(n_lines - line_counts[product_id]) <= 0.001 * total
