"""Check every named query's rows, sort order and plan on sample, edge-case and empty tables."""

from pathlib import Path

import pytest

from ledgerwing.catalog import load_equivalent_sql, get_named_queries
from ledgerwing.sources import scratch
from tests.compare import assert_matches_sql, explain_plan

QUERIES = get_named_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in load_equivalent_sql()]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]

# Sort columns per query; a "-" prefix means descending. Null sorts as the largest value.
EXPECTED_ORDERINGS = {
    "above_average_customers": ["-avg_value"],
    "airline_avg_duration": ["-avg_flight_duration_minutes"],
    "avg_order_by_region": ["-avg_order_total"],
    "avg_price_by_category": ["-avg_unit_price"],
    "avg_price_by_region_category": ["region", "-avg_price"],
    "category_volume_discounts": ["-avg_discount"],
    "clock_value_domains": ["domain", "-value"],
    "customers_per_region": ["-customer_count"],
    "high_discount_categories": ["-avg_order_disc"],
    "large_orders_by_region": ["-num_large_orders"],
    "local_diff_histogram": ["diff_minutes"],
    "monthly_revenue": ["month"],
    "multi_category_customers": ["-num_categories"],
    "orders_per_product": ["n_orders"],
    "product_pairs": ["-n_orders", "product_a", "product_b"],
    "promotion_revenue": ["-promo_revenue"],
    "recent_category_region_revenue": ["-total_revenue"],
    "regions_over_target": ["-total_sales"],
    "repeat_customers": ["-num_orders"],
    "route_schedule_review": ["-percent_over"],
    "top_products": ["-tot_sales_quant", "category", "product_name"],
    "top_promotion_spenders": ["-total_spent", "customer_id"],
    "unsold_products": ["product_name"],
    "utc_diff_histogram": ["diff_minutes"],
}

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)

EXPECTED_COLUMNS = dict(
    line.split(": ")
    for line in Path(__file__).with_name("columns.txt").read_text().splitlines()
)


@pytest.fixture
def run_query(spark, monkeypatch):
    """Return a query runner that checks the output schema and the final and intermediate plans."""
    plans = []
    original_write = scratch._write_to_new_folder

    def write_spy(df, purpose):
        plans.append(explain_plan(df))
        return original_write(df, purpose)

    def run(name, folder):
        result = QUERIES[name](spark, folder)
        plan_text = " ".join([*plans, explain_plan(result)])
        assert not [
            operator for operator in UNSCALABLE_OPERATORS if operator in plan_text
        ]
        assert ", ".join(map(" ".join, result.dtypes)) == EXPECTED_COLUMNS[name]
        return result

    monkeypatch.setattr(scratch, "_write_to_new_folder", write_spy)
    return run


def assert_in_order(rows, columns, ordering):
    expected = list(rows)
    for key in reversed(ordering):
        index = columns.index(key.lstrip("-"))
        expected.sort(
            key=lambda row: (row[index] is None, row[index]), reverse=key[0] == "-"
        )
    assert rows == expected


def test_every_sql_file_has_a_named_query():
    assert set(load_equivalent_sql()) <= set(QUERIES)


@pytest.mark.parametrize("tables", ["sample_folder", "odd_folder", "empty_folder"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_equivalent_sql(run_query, request, name, tables):
    folder = request.getfixturevalue(tables)
    result = run_query(name, folder)
    rows = assert_matches_sql(result, name, folder)
    assert rows or tables != "sample_folder"
    assert_in_order(rows, result.columns, EXPECTED_ORDERINGS.get(name, []))


def test_retail_scans_push_down_date_filter_and_prune_columns(spark, sample_folder):
    plan = explain_plan(QUERIES["recent_category_region_revenue"](spark, sample_folder))
    assert "GreaterThanOrEqual(order_date,2025-06-30)" in plan
    assert "product_name" not in plan and "first_name" not in plan


def test_mismatch_rate_pushes_down_filters_and_avoids_shuffle(
    spark, sample_folder, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = explain_plan(QUERIES["flight_utc_reconciliation"](spark, sample_folder))
    assert "EqualTo(cancelled,0)" in plan and "EqualTo(diverted,0)" in plan
    assert "reported_at" not in plan and "hashpartitioning" not in plan
