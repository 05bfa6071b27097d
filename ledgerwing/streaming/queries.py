"""Query wrappers that run a streaming job over all files in a folder and return its result.

Each call starts from a new checkpoint in the cluster's shared scratch directory. To resume across
runs or run continuously, instantiate the job directly with a target location.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerwing.sources.scratch import new_scratch_path
from ledgerwing.streaming.flights import DailyMismatchRate, FlightDedup
from ledgerwing.streaming.loyalty import LoyaltyAlerts
from ledgerwing.streaming.revenue import (
    CorrectedRevenue,
    PromotionRevenue,
    RegionRevenue,
)


def stream_region_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally aggregate order count, large order count and revenue by region and month."""
    return RegionRevenue(
        spark, folder, new_scratch_path(spark, "region-revenue")
    ).catch_up()


def stream_promotion_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally aggregate revenue by promotion, whether a line or its order arrives first."""
    return PromotionRevenue(
        spark, folder, new_scratch_path(spark, "promotion-revenue")
    ).catch_up()


def stream_corrected_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally aggregate monthly revenue as the feed inserts and corrects orders."""
    return CorrectedRevenue(
        spark, folder, new_scratch_path(spark, "corrected-revenue")
    ).catch_up()


def stream_loyalty_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Flag the date on which each customer first has three orders within six months."""
    return LoyaltyAlerts(
        spark, folder, new_scratch_path(spark, "loyalty-alerts")
    ).catch_up()


def stream_daily_mismatch_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally compute the daily duration mismatch rate."""
    return DailyMismatchRate(
        spark, folder, new_scratch_path(spark, "mismatch-rate")
    ).catch_up()


def stream_flight_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate flight reports and count total and late reports per day."""
    return FlightDedup(
        spark, folder, new_scratch_path(spark, "flight-dedup")
    ).catch_up()
