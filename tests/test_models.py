"""Model tests: holdout accuracy, no data leakage, and complete output on edge-case data."""

import datetime as dt
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerwing.flights.times import get_scheduled_flights
from ledgerwing.models import (
    customers,
    flight_times,
    forecast,
    queries,
    recommendations,
    uplift,
)
from ledgerwing.models.discounts import fit_discount_response
from ledgerwing.models.fitting import FeatureColumns
from ledgerwing.retail.baskets import product_bundles
from ledgerwing.sources.tables import read_tables
from tests.compare import assert_same_rows, day, collect_rows, run_reference_sql
from tests.odd_rows import generate_edge_case_tables
from tests.tables import make_flight, make_df, make_shop, write_tables


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    n_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - n_positives * (n_positives + 1) / 2
    return u_statistic / (n_positives * (~labels).sum())


@pytest.fixture
def without_orders_from(tmp_path):
    """Return a function that writes the edge-case tables with only the orders before a cutoff date."""

    def write_snapshot(cutoff: dt.date) -> str:
        tables = generate_edge_case_tables()
        prior_orders = [
            order for order in tables["shop_orders"] if str(order[2]) < str(cutoff)
        ]
        return write_tables(tmp_path, **tables | {"shop_orders": prior_orders})

    return write_snapshot


@pytest.mark.parametrize("tables", ["sample_folder", "odd_folder"])
def test_segments_are_compact_and_converged(spark, request, tables):
    folder = request.getfixturevalue(tables)
    buyers = to_pandas(queries.customer_segments(spark, folder))
    expected_sql = (
        "SELECT DISTINCT customer_id FROM known_orders WHERE order_date <= '2025-12-31'"
    )
    assert_same_rows(
        [(key,) for key in buyers.customer_id], run_reference_sql(folder, expected_sql)
    )

    spend = buyers.monetary.astype(float).clip(lower=0)
    features = np.c_[
        np.log1p(buyers.recency_days), np.log(buyers.frequency), np.log1p(spend)
    ]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[buyers.segment == segment].mean(axis=0) for segment in range(4)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert list(centroids[:, 2]) == sorted(centroids[:, 2])
    assert (distances.argmin(axis=1) == buyers.segment).mean() >= 0.95
    assert (
        distances[range(len(buyers)), buyers.segment].sum() <= 0.4 * (features**2).sum()
    )


@pytest.mark.parametrize(
    "amounts, expected", [([10] * 3, [0] * 3), ([90, 10, 90], [1, 0, 1])]
)
def test_identical_customers_share_a_segment(spark, amounts, expected):
    orders = [(n, n, "2025-01-01", amount) for n, amount in enumerate(amounts)]
    shop = make_shop(spark, customers=[(n,) for n in range(3)], shop_orders=orders)
    result = customers.segment_customers(shop, day("2025-12-31"))
    assert_same_rows(result.select("customer_id", "segment"), enumerate(expected))


def test_repeat_purchase_model_meets_auc_and_brier_thresholds(spark, sample_folder):
    result = to_pandas(queries.repeat_purchase_model(spark, sample_folder))
    assert roc_auc(result.ordered_again, result.probability) >= 0.85
    assert (
        (result.probability - result.ordered_again) ** 2
    ).mean() < result.ordered_again.var(ddof=0)


def test_repeat_purchase_model_has_no_data_leakage(
    spark, odd_folder, without_orders_from
):
    result = queries.repeat_purchase_model(spark, odd_folder)
    labels_sql = (
        "SELECT customer_id, count(*) FILTER (order_date < '2025-07-01') AS past,"
        " bool_or(order_date BETWEEN '2025-07-01' AND '2025-12-31')"
        " FROM known_orders GROUP BY ALL HAVING past > 0"
    )
    assert_same_rows(
        result.drop("probability"), run_reference_sql(odd_folder, labels_sql)
    )
    snapshot_result = queries.repeat_purchase_model(
        spark, without_orders_from(queries.LAST_HALF_YEAR_START)
    )
    assert_same_rows(
        result.drop("ordered_again"),
        collect_rows(snapshot_result.drop("ordered_again")),
    )


def test_repeat_purchase_probability_defaults_to_half_without_training_data(spark):
    shop = make_shop(spark, customers=[(1,)], shop_orders=[(1, 1, "2025-06-01")])
    predictions = customers.predict_repeat_purchases(shop, day("2025-07-01"))
    assert collect_rows(predictions) == [(1, 1, False, 0.5)]


def products_by_customer(folder, date_predicate: str) -> dict[int, set[int]]:
    purchased = defaultdict(set)
    purchases_sql = f"SELECT customer_id, product_id FROM purchases WHERE order_date {date_predicate}"
    for customer_id, product_id in run_reference_sql(folder, purchases_sql):
        purchased[customer_id].add(product_id)
    return purchased


def test_recommendations_beat_popularity_baseline(spark, sample_folder):
    train = products_by_customer(sample_folder, "< '2025-10-01'")
    holdout = products_by_customer(sample_folder, ">= '2025-10-01'")
    buyer_counts = Counter(
        product for purchased in train.values() for product in purchased
    )
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_hits = sum(
        len(
            holdout[customer].intersection(
                [p for p in popular if p not in purchased][:5]
            )
        )
        for customer, purchased in train.items()
    )
    recs = queries.product_recommendations(spark, sample_folder).collect()
    assert (
        sum(rec.product_id in holdout[rec.customer_id] for rec in recs)
        > 1.3 * baseline_hits
    )


def test_recommendations_are_unpurchased_ranked_and_free_of_data_leakage(
    spark, odd_folder, without_orders_from
):
    train = products_by_customer(odd_folder, "< '2025-10-01'")
    sold_products = set().union(*train.values())
    recs = sorted(collect_rows(queries.product_recommendations(spark, odd_folder)))
    assert {rec[0] for rec in recs} <= set(train)
    for customer, purchased in train.items():
        customer_recs = [rec for rec in recs if rec[0] == customer]
        assert [rec[1] for rec in customer_recs] == [1, 2, 3, 4, 5][
            : len(sold_products - purchased)
        ]
        assert len(
            {rec[2] for rec in customer_recs} & (sold_products - purchased)
        ) == len(customer_recs)
        assert [rec[3] for rec in customer_recs] == sorted(
            (rec[3] for rec in customer_recs), reverse=True
        )
    snapshot_result = queries.product_recommendations(
        spark, without_orders_from(queries.LAST_QUARTER_START)
    )
    assert_same_rows(snapshot_result, recs)


def test_recommends_all_remaining_products_when_few_are_unpurchased(spark):
    sales = [(1, product) for product in range(40)] * 2 + [(2, 40), (2, 41)]
    shop = make_shop(
        spark,
        customers=[(1,), (2,)],
        products=[(product,) for product in range(50)],
        shop_orders=[
            (n, customer, "2025-01-01") for n, (customer, _) in enumerate(sales)
        ],
        order_items=[(n, n, product) for n, (_, product) in enumerate(sales)],
    )
    recs = recommendations.recommend_products(shop, day("2025-10-01")).collect()
    assert sorted(rec.product_id for rec in recs if rec.customer_id == 1) == [40, 41]
    assert len(recs) == 2 + 5


def test_forecast_beats_naive_baseline(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    last_month_sql = "SELECT region, sum(total_amount) FROM known_orders"
    last_month_sql += (
        " WHERE order_date BETWEEN '2025-09-01' AND '2025-09-30' GROUP BY region"
    )
    september_revenue = dict(run_reference_sql(folder, last_month_sql))
    rows = queries.revenue_forecast(spark, folder).collect()
    forecast_error = sum(
        abs(float(row.actual_revenue) - row.forecast_revenue) for row in rows
    )
    naive_error = sum(
        abs(row.actual_revenue - (september_revenue.get(row.region) or 0))
        for row in rows
    )
    assert forecast_error < 0.6 * float(naive_error)


def run_forecasts(spark, **histories) -> dict[str, list[float]]:
    """Forecast Q1 2025 for each region from monthly revenue histories ending in December 2024."""
    orders = [
        (
            100 * customer_id + lag,
            customer_id,
            dt.date(2024 - lag // 12, 12 - lag % 12, 5),
            amount,
        )
        for customer_id, history in enumerate(histories.values())
        for lag, amount in enumerate(reversed(history))
    ]
    customer_rows = [
        (customer_id, None, None, region)
        for customer_id, region in enumerate(histories)
    ]
    shop = make_shop(spark, customers=customer_rows, shop_orders=orders)
    rows = forecast.forecast_revenue(shop, day("2025-01-01")).orderBy("month").collect()
    return {
        region: [r.forecast_revenue for r in rows if r.region == region]
        for region in histories
    }


@pytest.mark.parametrize("months", [2, 11, 12, 13])
def test_forecast_extrapolates_trend_for_any_history_length(spark, months):
    forecasts = run_forecasts(spark, north=[100 * n for n in range(1, months + 1)])
    assert forecasts["north"] == pytest.approx([100 * (months + n) for n in (1, 2, 3)])


def test_forecast_for_new_region_uses_only_its_own_history(spark):
    forecasts = run_forecasts(spark, old=[1000] * 24, young=[1000] * 3, new=[1000])
    assert forecasts == {region: pytest.approx([1000] * 3) for region in forecasts}


@pytest.mark.parametrize("months, growth", [(24, 10), (12, 0)])
def test_forecast_extrapolates_trend_and_seasonality(spark, months, growth):
    # February revenue is three times that of a normal month.
    revenues = [
        (200 + growth * n) * (3 if n % 12 == 1 else 1) for n in range(months + 3)
    ]
    assert run_forecasts(spark, north=revenues[:-3])["north"] == pytest.approx(
        revenues[-3:]
    )


def test_forecast_covers_all_regions_without_data_leakage(
    spark, odd_folder, without_orders_from
):
    result = queries.revenue_forecast(spark, odd_folder)
    actuals_sql = (
        "SELECT region, month,"
        " coalesce(sum(total_amount) FILTER (date_trunc('month', order_date) = month), 0)"
        " FROM (SELECT *, make_date(2025, unnest([10, 11, 12]), 1) AS month FROM known_orders)"
        " GROUP BY region, month HAVING min(order_date) < '2025-10-01'"
    )
    assert_same_rows(
        result.drop("forecast_revenue"), run_reference_sql(odd_folder, actuals_sql)
    )
    assert np.isfinite(to_pandas(result).forecast_revenue).all()
    snapshot_result = queries.revenue_forecast(
        spark, without_orders_from(queries.LAST_QUARTER_START)
    )
    assert_same_rows(
        result.drop("actual_revenue"),
        collect_rows(snapshot_result.drop("actual_revenue")),
    )


def test_uplift_controls_for_seasonality(spark):
    # Each of 20 products has one 10.00 line item a day, and three from the 21st on. Product 1's
    # promotion has no effect. Product 2's promotion, which is duplicated, doubles its sales.
    sales = [
        (day_of_month, product)
        for day_of_month in range(1, 31)
        for product in range(1, 21)
        for _ in range(
            (3 if day_of_month > 20 else 1)
            * (2 if product == 2 and day_of_month > 25 else 1)
        )
    ]
    shop = make_shop(
        spark,
        products=[(product,) for product in range(1, 21)],
        shop_orders=[
            (day_of_month, 1, dt.date(2025, 4, day_of_month))
            for day_of_month in range(1, 31)
        ],
        order_items=[(n, *sale, 1, 10) for n, sale in enumerate(sales)],
        promotions=[
            *(
                (n, product, "2025-04-26", "9999-12-31")
                for n, product in enumerate([1, 2, 2])
            ),
            (3, 3, "2026-01-01", "2026-01-05"),
            (4, 3, "2025-04-09", "2025-04-01"),
        ],
    )
    rows = sorted(uplift.estimate_promotion_uplift(shop).collect())
    assert [row.observed_days for row in rows] == [5, 5, 5, 0]
    assert [row.uplift_revenue for row in rows[:3]] == pytest.approx([0, 75, 75], abs=5)
    assert rows[3].uplift_revenue is None


def test_uplift_covers_all_promotions_with_valid_dates(spark, odd_folder):
    result = to_pandas(queries.promotion_causal_uplift(spark, odd_folder))
    expected_sql = "SELECT promotion_id FROM promotions WHERE start_date <= end_date"
    assert_same_rows(
        [(key,) for key in result.promotion_id],
        run_reference_sql(odd_folder, expected_sql),
    )
    assert np.isfinite(result.uplift_revenue).mean() > 0.7


def test_duration_model_beats_route_mean_baseline(spark, sample_folder):
    [(baseline_mae,)] = run_reference_sql(
        sample_folder,
        "WITH past AS (SELECT * FROM valid_flights WHERE flight_date < '2025-03-01'),"
        " means AS (SELECT origin, dest, avg(actual_elapsed_time) AS mean FROM past GROUP BY ALL)"
        " SELECT avg(abs(actual_elapsed_time"
        "                - coalesce(mean, (SELECT avg(actual_elapsed_time) FROM past))))"
        " FROM valid_flights LEFT JOIN means USING (origin, dest)"
        " WHERE flight_date >= '2025-03-01'",
    )
    result = to_pandas(queries.flight_duration_model(spark, sample_folder))
    assert (
        result.predicted_minutes - result.actual_elapsed_time
    ).abs().mean() < 0.95 * baseline_mae


def test_overrun_model_meets_auc_and_calibration_thresholds(spark, sample_folder):
    result = to_pandas(queries.schedule_overrun_model(spark, sample_folder))
    assert roc_auc(result.overran, result.probability) >= 0.78
    assert result.probability.mean() == pytest.approx(result.overran.mean(), abs=0.05)


def test_overrun_model_is_robust_to_heavily_duplicated_report(spark, sample_folder):
    flights, airports = read_tables(
        spark, sample_folder, ["flights", "airports"]
    ).values()
    overruns = get_scheduled_flights(flights, airports).where(
        "overrun > 0 AND flight_date < '2025-03-01'"
    )
    report = overruns.select(flights.columns).orderBy(flights.columns).limit(1)
    duplicates = report.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(20_000)))
    )
    skewed_flights = flights.union(duplicates.drop("copy"))
    result = to_pandas(
        flight_times.predict_overruns(skewed_flights, airports, day("2025-03-01"))
    )
    assert roc_auc(result.overran, result.probability) >= 0.7


@pytest.mark.parametrize(
    "model, known_columns",
    [
        (
            queries.flight_duration_model,
            "sched_dep_time, actual_elapsed_time FROM valid_flights",
        ),
        (
            queries.schedule_overrun_model,
            "actual_elapsed_time > scheduled FROM utc_flights",
        ),
    ],
)
def test_flight_models_cover_all_flights_without_target_leakage(
    spark, odd_folder, tmp_path, model, known_columns
):
    rows = collect_rows(model(spark, odd_folder))
    expected = run_reference_sql(
        odd_folder,
        f"SELECT flight_date, airline, flight_number, origin, dest, {known_columns}"
        " WHERE flight_date >= '2025-03-01'",
    )
    assert_same_rows(
        [row[:-1] for row in rows], [row for row in expected if row[-1] is not None]
    )
    assert np.isfinite([row[-1] for row in rows]).all()

    def perturb_holdout_times(report: tuple) -> tuple:
        if report[0] is None or report[0] < queries.LAST_FLIGHT_MONTH_START:
            return report
        return (
            *report[:7],
            *(None if t is None else 111 for t in report[7:10]),
            *report[10:],
        )

    tables = generate_edge_case_tables()
    tables["flights"] = [perturb_holdout_times(report) for report in tables["flights"]]
    perturbed_rows = collect_rows(model(spark, write_tables(tmp_path, **tables)))
    assert_same_rows(
        [row[:-2] + row[-1:] for row in perturbed_rows], [r[:-2] + r[-1:] for r in rows]
    )


def test_duration_model_falls_back_to_schedule_without_history(spark):
    flights = make_df(
        spark, "flights", [make_flight(sched_dep_time=800, sched_arr_time=1030)]
    )
    airports = make_df(spark, "airports", [("AAA", None, 0), ("BBB", None, 1)])
    result = flight_times.predict_durations(flights, airports, day("2025-01-01"))
    assert collect_rows(result.select("predicted_minutes")) == [(90.0,)]


def test_duration_model_distinguishes_much_slower_airline(spark):
    reports = [
        make_flight(
            800,
            arrival,
            minutes,
            airline=airline,
            flight_date=date,
            sched_arr_time=arrival,
        )
        | {"sched_dep_time": 800}
        for date in (day("2025-01-20") + dt.timedelta(n) for n in range(41))
        for airline, arrival, minutes in [("A", 940, 100)] * 3 + [("B", 1120, 200)]
    ]
    airports = make_df(spark, "airports", [("AAA", None, 0), ("BBB", None, 0)])
    flights = make_df(spark, "flights", reports)
    rows = flight_times.predict_durations(
        flights, airports, day("2025-03-01")
    ).collect()
    predicted = {row.airline: row.predicted_minutes for row in rows}
    assert predicted == pytest.approx({"A": 100, "B": 200}, abs=5)


def test_categorical_encoding_has_no_collisions(spark):
    train_df = make_df(
        spark, "airline string", [(None,), ("",), *((f"C{n}",) for n in range(400))]
    )
    test_df = train_df.union(make_df(spark, "airline string", [("unseen",)]))
    encoded = FeatureColumns([], ["airline"]).encoder(train_df)(test_df).collect()
    assert len({tuple(row.features.indices) for row in encoded}) == 403


def test_large_orders_do_not_explode_into_product_pairs(spark):
    # Generating all pairs of these products would produce 200 million rows.
    line_items = [
        (order, product) for order in range(3) for product in range(20_000)
    ] + [(3, 20_000)]
    shop = make_shop(
        spark,
        customers=[(0,), (1,)],
        products=[(product,) for product in range(20_001)],
        shop_orders=[(order, order // 3, "2025-01-01") for order in range(4)],
        order_items=[(n, *item) for n, item in enumerate(line_items)],
    )
    assert collect_rows(product_bundles(shop).drop("product_id").distinct()) == [
        (0, 20_000)
    ]
    recs = recommendations.recommend_products(shop, day("2025-10-01")).drop("score")
    assert_same_rows(recs, [(0, 1, 20_000), *((1, n + 1, n) for n in range(5))])


def test_discount_response_fits_three_valid_line_items(spark):
    sales = [(1, None), (2, 0.1), (6, 0.2), (-5, 0.5)]
    line_items = [
        (n, n, 1, units, 10, discount) for n, (units, discount) in enumerate(sales)
    ]
    shop = make_shop(spark, products=[(1, "Toys")], order_items=line_items)
    assert_same_rows(fit_discount_response(shop), [("Toys", 3, 25.0, 0.5, 12.5 / 14)])
