"""Estimate promotion revenue uplift against a counterfactual no-promotion baseline.

A product's expected sales without a promotion are its baseline rate times the shop's daily
demand index. Both factors are fitted on unpromoted product-days only, which makes this a
multiplicative difference-in-differences: the index, measured on the products that were not
promoted that day, absorbs weekday, seasonal and trend effects. The model assumes that promotions
are not timed to product-specific demand changes and do not cannibalize other products' sales.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwing.operators.joins import broadcast_if_small, join_summary
from ledgerwing.operators.periods import get_covered_intervals, filter_valid_periods
from ledgerwing.retail.promotions import join_sales_to_periods
from ledgerwing.retail.shop import Shop, net_revenue
from ledgerwing.sources.scratch import materialize

_PRODUCT_DAY_KEYS = ["product_id", "order_date"]
_PERIOD_KEYS = ["product_id", "start_date", "end_date"]


def estimate_promotion_uplift(shop: Shop) -> DataFrame:
    """Compare each valid promotion's net revenue with the revenue expected without it.

    Days with overlapping promotions are split equally between them, so uplifts add up without
    double counting. Only promotion days with a demand index are included, and ``observed_days``
    counts them. The estimates are null if there are no such days, or if the product is not in
    the catalog or has no unpromoted sales. ``std_error`` is the standard error of the uplift
    under the null hypothesis that the promotion had no effect.
    """
    intervals = materialize(
        get_covered_intervals(shop.promotions, "product_id"), "promoted-pieces"
    )
    sales = materialize(_aggregate_daily_sales(shop, intervals), "daily-net-sales")
    unpromoted_sales = sales.filter(F.col("n_active").isNull())
    index = materialize(
        _compute_demand_index(unpromoted_sales, intervals), "demand-index"
    )
    exposure = materialize(_compute_exposure(intervals, index), "promoted-demand")
    baselines = _compute_baselines(
        unpromoted_sales, exposure, index.agg(F.sum("demand")).scalar()
    )

    promoted_sales = (
        sales.filter(F.col("n_active").isNotNull())
        .join(F.broadcast(index), "order_date", "left_semi")
        .select(*_PRODUCT_DAY_KEYS, "n_active", "revenue")
    )
    # An interval is entirely inside or outside a promotion, so joining on its start date suffices.
    metrics = exposure.withColumnRenamed("start_date", "order_date")
    metrics = metrics.unionByName(promoted_sales, allowMissingColumns=True).repartition(
        "product_id"
    )
    metrics = materialize(
        metrics.sortWithinPartitions(_PRODUCT_DAY_KEYS), "promoted-sales"
    )
    share = 1 / F.col("n_active")
    promotions = filter_valid_periods(shop.promotions)
    period_totals = (
        join_sales_to_periods(metrics, promotions.select(_PERIOD_KEYS).distinct())
        .groupBy(_PERIOD_KEYS)
        .agg(
            F.sum("observed_days").alias("observed_days"),
            F.sum(F.zeroifnull("revenue") * share).alias("revenue"),
            F.sum(F.col("demand") * share).alias("demand"),
            F.sum(F.col("demand") * share * share).alias("noise_demand"),
        )
        .join(baselines.hint("merge"), "product_id", "left")
    )

    scale = F.try_divide("demand", "plain_demand")
    expected = F.col("plain_revenue") * scale
    variance = F.col("plain_squares") * (
        F.try_divide("noise_demand", "plain_demand") + scale**2
    )
    return join_summary(promotions, period_totals, _PERIOD_KEYS, "left").select(
        "promotion_id",
        "product_id",
        F.zeroifnull("observed_days").cast("int").alias("observed_days"),
        F.col("revenue").alias("actual_revenue"),
        expected.alias("expected_revenue"),
        (F.col("revenue") - expected).alias("uplift_revenue"),
        F.sqrt(variance).alias("std_error"),
    )


def _aggregate_daily_sales(shop: Shop, intervals: DataFrame) -> DataFrame:
    """Aggregate net sales by catalog product and day.

    ``n_active`` is the number of active promotions, or null if there are none.
    """
    revenue = net_revenue().cast("double")
    daily_sales = (
        shop.dated_lines.filter(F.col("order_date").isNotNull() & revenue.isNotNull())
        .groupBy(_PRODUCT_DAY_KEYS)
        .agg(
            F.count("*").alias("n_lines"),
            F.sum(revenue).alias("revenue"),
            F.sum(revenue * revenue).alias("squares"),
        )
        .join(shop.products.select("product_id").hint("merge"), "product_id")
    )
    return join_sales_to_periods(daily_sales, intervals, "left").drop(
        "start_date", "end_date"
    )


def _explode_promotion_days(intervals: DataFrame, calendar: DataFrame) -> DataFrame:
    """Explode each interval into one row per ``order_date`` within the calendar's date range.

    Spark estimates the result to be as small as the input, so it would broadcast it in a join.
    """
    min_date, max_date = calendar.agg(F.min("order_date"), F.max("order_date")).first()
    start = F.greatest("start_date", F.lit(min_date))
    end = F.least("end_date", F.lit(max_date))
    in_range = intervals.filter(F.lit(min_date).isNotNull() & (start <= end))
    return in_range.withColumn("order_date", F.explode(F.sequence(start, end)))


def _compute_exposure(intervals: DataFrame, index: DataFrame) -> DataFrame:
    """Count each interval's days in ``index`` (one row per day) and sum their demand."""
    return (
        _explode_promotion_days(intervals, index)
        .join(F.broadcast(index), "order_date")
        .groupBy("product_id", "start_date", "n_active")
        .agg(F.count("*").alias("observed_days"), F.sum("demand").alias("demand"))
    )


def _compute_baselines(
    unpromoted_sales: DataFrame, exposure: DataFrame, total_demand: Column
) -> DataFrame:
    """Compute each product's unpromoted sales and the total demand on its unpromoted days.

    Subtracting promoted demand from the total avoids a product-by-day cross join.
    """
    promoted_demand = exposure.groupBy("product_id").agg(
        F.sum("demand").alias("promoted_demand")
    )
    return (
        unpromoted_sales.groupBy("product_id")
        .agg(
            *(
                F.sum(name).alias(f"plain_{name}")
                for name in ("n_lines", "revenue", "squares")
            )
        )
        .join(promoted_demand.hint("merge"), "product_id", "left")
        .withColumn("plain_demand", total_demand - F.zeroifnull("promoted_demand"))
    )


def _compute_demand_index(
    unpromoted_sales: DataFrame, intervals: DataFrame
) -> DataFrame:
    """Compute the daily ratio of actual to expected order lines for unpromoted products."""
    daily_lines = unpromoted_sales.groupBy("order_date").agg(
        F.sum("n_lines").alias("n_lines")
    )
    daily_lines = materialize(daily_lines, "daily-lines")
    unit_exposure = _compute_exposure(
        intervals, daily_lines.select("order_date", F.lit(1).alias("demand"))
    )
    rates = _compute_baselines(
        unpromoted_sales, unit_exposure, daily_lines.agg(F.count("*")).scalar()
    ).select(
        "product_id", (F.col("plain_n_lines") / F.col("plain_demand")).alias("rate")
    )
    rates = materialize(rates, "product-rates")
    promoted_rates = (
        _explode_promotion_days(
            intervals.join(rates.hint("merge"), "product_id"), daily_lines
        )
        .groupBy("order_date")
        .agg(F.sum("rate").alias("promoted_rate"))
    )
    expected_lines = rates.agg(F.sum("rate")).scalar() - F.zeroifnull("promoted_rate")
    return daily_lines.join(promoted_rates, "order_date", "left").select(
        "order_date", F.try_divide(F.col("n_lines"), expected_lines).alias("demand")
    )
