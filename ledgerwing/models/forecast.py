"""Monthly revenue forecasts using per-region linear trends and shared multiplicative seasonality."""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwing.functions.dates import month_index
from ledgerwing.functions.decimals import money_or_zero
from ledgerwing.retail.shop import Shop
from ledgerwing.sources.scratch import materialize

_MONTHS_PER_YEAR = 12


def forecast_revenue(shop: Shop, first_month: dt.date, months: int = 3) -> DataFrame:
    """Forecast revenue for ``months`` months starting at ``first_month``, alongside actual revenue.

    Each region's trend is fitted on the months in which it had orders. A calendar month's seasonal
    index is the ratio of actual to trend revenue across all regions, and the trends are then refitted
    on deseasonalized revenue. Any length of history is handled the same way: unseen calendar months
    get an index of 1. For regions with intermittent demand, the forecast is scaled by the fraction
    of months with orders.
    """
    if not 1 <= months <= _MONTHS_PER_YEAR:
        raise ValueError("months must be from 1 to 12")
    start = F.lit(first_month.replace(day=1))
    # Age in months is 1 for the last month of history and 0 or less within the forecast horizon.
    age = (month_index(start) - month_index("order_date")).alias("age")
    # Wrap the region in a struct to make the join key null-safe.
    monthly_df = materialize(
        shop.known_orders.groupBy(F.struct("region").alias("area"), age).agg(
            money_or_zero(F.sum("total_amount")).alias("revenue")
        ),
        "monthly-revenue",
    )
    history_df = monthly_df.filter(F.col("age") > 0)
    revenue = F.col("revenue").cast("double")
    seasonality = _seasonal_index(
        history_df.join(_fit_trends(history_df, revenue), "area")
    )
    return (
        _fit_trends(history_df, revenue / seasonality)
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(1 - months))))
        .join(monthly_df, ["area", "age"], "left")
        .select(
            "area.region",
            F.add_months(start, -F.col("age")).alias("month"),
            money_or_zero(F.col("revenue")).alias("actual_revenue"),
            (_trend_value() * seasonality * F.col("activity")).alias(
                "forecast_revenue"
            ),
        )
    )


def _fit_trends(history_df: DataFrame, value: Column) -> DataFrame:
    """Fit an outlier-resistant ``level`` and ``slope`` per region with a Theil-Sen-style estimator.

    The slope is the median of the pairwise slopes between each month and the previous twelve observed
    months, weighted by their lag. ``activity`` is the fraction of the region's months with orders.
    """
    series_df = history_df.withColumn("value", value)
    lookback_window = (
        Window.partitionBy("area").orderBy("age").rowsBetween(1, _MONTHS_PER_YEAR)
    )
    lag_months = F.col("earlier.age") - F.col("age")
    slope = F.percentile(
        (F.col("value") - F.col("earlier.value")) / lag_months, 0.5, lag_months
    )
    slopes_df = (
        series_df.withColumn(
            "earlier", F.collect_list(F.struct("age", "value")).over(lookback_window)
        )
        .withColumn("earlier", F.explode("earlier"))
        .groupBy("area")
        .agg(slope.alias("slope"))
    )
    return (
        series_df.join(slopes_df, "area", "left")
        .fillna({"slope": 0.0})
        .groupBy("area", "slope")
        .agg(
            F.median(F.col("value") + F.col("slope") * F.col("age")).alias("level"),
            (F.count("*") / F.max("age")).alias("activity"),
        )
    )


def _trend_value() -> Column:
    return F.col("level") - F.col("slope") * F.col("age")


def _seasonal_index(fitted_df: DataFrame) -> Column:
    """Return the seasonal index of each row's month, or 1 if revenue or trend is not positive."""
    month = F.pmod("age", F.lit(_MONTHS_PER_YEAR))
    index_by_month = dict(
        fitted_df.filter(_trend_value() > 0)
        .groupBy(month)
        .agg((F.sum("revenue") / F.sum(_trend_value())).alias("index"))
        .filter(F.col("index") > 0)
        .collect()
    )
    return F.get(
        F.lit([index_by_month.get(i, 1.0) for i in range(_MONTHS_PER_YEAR)]), month
    )
