"""Query entry points that run each model on a folder of tables.

The default cutoffs hold out the last months of each table so that predictions can be evaluated.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerwing.models import (
    customers,
    discounts,
    flight_times,
    forecast,
    recommendations,
    uplift,
)
from ledgerwing.retail.shop import Shop
from ledgerwing.retail.thresholds import YEAR_END
from ledgerwing.sources.schemas import FLIGHT_TABLES
from ledgerwing.sources.tables import read_tables

LAST_HALF_YEAR_START = dt.date(2025, 7, 1)
LAST_QUARTER_START = dt.date(2025, 10, 1)
LAST_FLIGHT_MONTH_START = dt.date(2025, 3, 1)


def customer_segments(
    spark: SparkSession, folder: str, *, report_date: dt.date | None = YEAR_END
) -> DataFrame:
    """Cluster customers into four segments by recency, frequency and monetary value (RFM)."""
    return customers.segment_customers(Shop.from_folder(spark, folder), report_date)


def repeat_purchase_model(
    spark: SparkSession, folder: str, *, cutoff: dt.date = LAST_HALF_YEAR_START
) -> DataFrame:
    """Predict each customer's probability of ordering again within six months."""
    return customers.predict_repeat_purchases(Shop.from_folder(spark, folder), cutoff)


def product_recommendations(
    spark: SparkSession, folder: str, *, cutoff: dt.date = LAST_QUARTER_START
) -> DataFrame:
    """Recommend five products that each customer has not purchased yet."""
    return recommendations.recommend_products(Shop.from_folder(spark, folder), cutoff)


def revenue_forecast(
    spark: SparkSession, folder: str, *, cutoff: dt.date = LAST_QUARTER_START
) -> DataFrame:
    """Forecast three months of each region's order revenue."""
    return forecast.forecast_revenue(Shop.from_folder(spark, folder), cutoff)


def discount_response(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate how order line quantity changes with discount in each category."""
    return discounts.fit_discount_response(Shop.from_folder(spark, folder))


def promotion_causal_uplift(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each promotion's uplift, net of seasonality, trend and overlapping promotions."""
    return uplift.estimate_promotion_uplift(Shop.from_folder(spark, folder))


def flight_duration_model(
    spark: SparkSession, folder: str, *, cutoff: dt.date = LAST_FLIGHT_MONTH_START
) -> DataFrame:
    """Predict each flight's elapsed minutes from its route, airline and schedule."""
    tables = read_tables(spark, folder, FLIGHT_TABLES)
    return flight_times.predict_durations(tables["flights"], tables["airports"], cutoff)


def schedule_overrun_model(
    spark: SparkSession, folder: str, *, cutoff: dt.date = LAST_FLIGHT_MONTH_START
) -> DataFrame:
    """Predict each flight's probability of taking longer than scheduled."""
    tables = read_tables(spark, folder, FLIGHT_TABLES)
    return flight_times.predict_overruns(tables["flights"], tables["airports"], cutoff)
