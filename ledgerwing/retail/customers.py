"""Customer metrics: segmentation, retention and category coverage."""

import datetime as dt
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwing.functions.dates import (
    date_or_today,
    month_index,
    month_start,
    months_before,
)
from ledgerwing.functions.decimals import MONEY, money_or_zero, percent, rounded_ratio
from ledgerwing.operators.ranks import exact_quantiles
from ledgerwing.retail.revenue import amount_aggregates, customer_amounts
from ledgerwing.retail.shop import Shop
from ledgerwing.retail.thresholds import Thresholds
from ledgerwing.sources.scratch import materialize


def customers_per_region(shop: Shop) -> DataFrame:
    """Count customers per region, including those with no orders, largest count first."""
    return (
        shop.customers.groupBy("region")
        .agg(F.count("*").alias("customer_count"))
        .orderBy(F.desc("customer_count"))
    )


def repeat_customers(
    shop: Shop,
    report_date: dt.date | None = None,
    months: int = Thresholds.recent_months,
    more_than: int = Thresholds.repeat_orders,
) -> DataFrame:
    """Return customers whose recent order count exceeds ``more_than``, most orders first.

    The lookback starts ``months`` before the report date (default: today) and has no upper bound.
    """
    is_recent = F.col("order_date") >= months_before(report_date, months)
    return (
        shop.per_customer(F.count("*").alias("num_orders"), where=is_recent)
        .filter(F.col("num_orders") > more_than)
        .select("customer_id", "num_orders")
        .orderBy(F.desc("num_orders"), "customer_id")
    )


def above_average_customers(shop: Shop, k: int = Thresholds.top_customers) -> DataFrame:
    """Return the top ``k`` customers by mean order value, among those above the overall mean."""
    amount = F.col("amount")
    n_amounts = F.col("n_amounts")
    overall = shop.orders.agg(F.struct(*amount_aggregates())).scalar()
    return (
        shop.shared(customer_amounts)
        # Cross-multiply to compare the two means without rounding error.
        .filter(amount * overall["n_amounts"] > overall["amount"] * n_amounts)
        .orderBy(F.try_divide(amount, n_amounts).desc(), "customer_id")
        .limit(k)
        .select(
            "customer_id", rounded_ratio(amount, n_amounts, MONEY).alias("avg_value")
        )
    )


def multi_category_customers(
    shop: Shop, more_than: int = Thresholds.many_categories
) -> DataFrame:
    """Return customers who bought from over ``more_than`` non-null categories, most first."""
    return (
        shop.shared(_distinct_customer_categories)
        .groupBy("customer_id")
        .agg(F.count("category").alias("num_categories"))
        .filter(F.col("num_categories") > more_than)
        .orderBy(F.desc("num_categories"), "customer_id")
    )


def bought_all_categories(
    shop: Shop, categories: Sequence[str] = Thresholds.cross_sell_categories
) -> DataFrame:
    """Return customers who bought from every listed category, across any number of orders."""
    if not categories:
        raise ValueError("at least one category is needed")
    category_flags = F.array(
        [F.bool_or(F.col("category") == category) for category in categories]
    )
    return (
        shop.shared(_distinct_customer_categories)
        .filter(F.col("category").isin(list(categories)))
        .groupBy("customer_id")
        .agg(F.array_min(category_flags).alias("bought_all"))
        .filter("bought_all")
        .select("customer_id")
    )


def category_penetration(
    shop: Shop, at_least: int = Thresholds.category_buyers
) -> DataFrame:
    """Return the exact distinct buyer count of each category with ``at_least`` or more buyers."""
    return (
        shop.shared(_distinct_customer_categories)
        .groupBy("category")
        .agg(F.count("customer_id").alias("unique_customers"))
        .filter(F.col("unique_customers") >= at_least)
    )


def recency_frequency_monetary(
    shop: Shop, report_date: dt.date | None = None
) -> DataFrame:
    """Return days since last order, order count and spend per customer as of the report date."""
    as_of_date = date_or_today(report_date)
    return shop.per_customer(
        F.datediff(as_of_date, F.max("order_date")).alias("recency_days"),
        F.count("*").alias("frequency"),
        money_or_zero(F.sum("total_amount")).alias("monetary"),
        where=F.col("order_date") <= as_of_date,
    ).select("customer_id", "recency_days", "frequency", "monetary")


def rfm_scores(
    shop: Shop, report_date: dt.date | None = None, levels: int = 5
) -> DataFrame:
    """Score each buyer from 1 to ``levels`` by the share of buyers who rank strictly lower.

    A score is one plus the number of quantile boundaries that the customer's metric exceeds.
    Only those few boundaries are needed, which avoids a global sort or rank of the customers.
    """
    buyers = materialize(recency_frequency_monetary(shop, report_date), "buyers")
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    boundaries = exact_quantiles(
        buyers, metrics, [Fraction(n, levels) for n in range(1, levels)]
    )

    def score(name: str) -> Column:
        return sum(
            ((metrics[name] > boundary).cast("int") for boundary in boundaries[name]),
            F.lit(1),
        )

    return buyers.withColumns({name: score(name) for name in metrics})


def cohort_retention(shop: Shop) -> DataFrame:
    """Return active customers and revenue by signup cohort and months since signup.

    Orders placed before the customer's signup date are excluded.
    """
    cohort_members = shop.customers.withColumn(
        "cohort_month", month_start("signup_date")
    )
    cohort_sizes = cohort_members.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    months_since = month_index("order_date") - month_index("cohort_month")
    activity = (
        # Pre-aggregate to limit join skew: even a guest account has at most one row per day.
        shop.orders.groupBy("customer_id", "order_date")
        .agg(F.sum("total_amount").alias("amount"))
        .join(cohort_members, "customer_id")
        .filter(F.col("order_date") >= F.col("signup_date"))
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(
            F.count_distinct("customer_id").alias("active_customers"),
            money_or_zero(F.sum("amount")).alias("revenue"),
        )
    )
    return activity.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        percent(F.col("active_customers"), F.col("cohort_size")).alias(
            "percent_active"
        ),
        "revenue",
    )


def _distinct_customer_categories(shop: Shop) -> DataFrame:
    return shop.purchases.select("customer_id", "category").distinct()
