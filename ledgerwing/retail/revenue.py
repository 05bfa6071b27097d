"""Revenue and order values by region, category and month."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwing.functions.dates import month_start, months_before
from ledgerwing.functions.decimals import (
    MONEY,
    MONEY_TOTAL,
    money_or_zero,
    money_sum,
    ratio,
    rounded_ratio,
)
from ledgerwing.retail.shop import Shop, line_revenue, list_revenue, net_revenue
from ledgerwing.retail.thresholds import Thresholds


def amount_aggregates() -> list[Column]:
    """Return the sum and count of non-null order amounts, used to compute an exact mean."""
    return [
        F.sum("total_amount").alias("amount"),
        F.count("total_amount").alias("n_amounts"),
    ]


def customer_amounts(shop: Shop) -> DataFrame:
    """Return the region and :func:`amount_aggregates` for each known customer with an order."""
    totals = shop.per_customer(*amount_aggregates())
    return totals.select("customer_id", "region", "amount", "n_amounts")


def avg_order_by_region(shop: Shop) -> DataFrame:
    """Return the average order value per customer region, highest first."""
    mean = rounded_ratio(F.sum("amount"), F.sum("n_amounts"), MONEY)
    return (
        shop.shared(customer_amounts)
        .groupBy("region")
        .agg(mean.alias("avg_order_total"))
        .orderBy(F.desc_nulls_first("avg_order_total"))
    )


def monthly_revenue(shop: Shop) -> DataFrame:
    """Return order revenue per calendar month with orders; null dates form the last row."""
    return (
        shop.orders.groupBy(month_start("order_date").alias("month"))
        .agg(money_sum("total_amount").alias("total_revenue"))
        .select(
            "month",
            F.year("month").alias("year"),
            F.month("month").alias("month_number"),
            F.monthname("month").alias("month_name"),
            "total_revenue",
        )
        .orderBy(F.asc_nulls_last("month"))
    )


def order_value_summary(
    shop: Shop, large_order: Decimal = Thresholds.large_order
) -> DataFrame:
    """Return the max, min and average order value and the count of orders above ``large_order``."""
    return shop.orders.agg(
        F.max("total_amount").alias("max_order"),
        F.min("total_amount").alias("min_order"),
        ratio(F.sum("total_amount"), F.count("total_amount")).alias("avg_order"),
        F.count_if(F.col("total_amount") > large_order).alias("num_large_orders"),
    )


def regions_over_target(
    shop: Shop, target: Decimal = Thresholds.regional_target
) -> DataFrame:
    """Return regions whose all-time order revenue exceeds ``target``, highest first."""
    return (
        shop.shared(customer_amounts)
        .groupBy("region")
        .agg(money_sum("amount").alias("total_sales"))
        .filter(F.col("total_sales") > target)
        .orderBy(F.desc("total_sales"))
    )


def large_orders_by_region(
    shop: Shop, large_order: Decimal = Thresholds.large_order
) -> DataFrame:
    """Count orders above ``large_order`` per region, highest first, omitting regions with none."""
    return (
        shop.per_customer(
            F.count("*").alias("n"), where=F.col("total_amount") > large_order
        )
        .groupBy("region")
        .agg(F.sum("n").alias("num_large_orders"))
        .orderBy(F.desc("num_large_orders"))
    )


def recent_category_region_revenue(
    shop: Shop,
    report_date: dt.date | None = None,
    months: int = Thresholds.recent_months,
    above: Decimal = Thresholds.recent_revenue,
) -> DataFrame:
    """Return list revenue per category and region where it exceeds ``above``, highest first.

    The date range starts ``months`` before the report date (default: today) and has no upper bound.
    """
    return (
        shop.purchases.filter(F.col("order_date") >= months_before(report_date, months))
        .groupBy("category", "region")
        .agg(money_sum(list_revenue()).alias("total_revenue"))
        .filter(F.col("total_revenue") > above)
        .orderBy(F.desc("total_revenue"))
    )


def order_value_growth(shop: Shop) -> DataFrame:
    """Return region-months whose average order value exceeds the previous calendar month's."""
    region_window = Window.partitionBy("region").orderBy("month")
    amount = F.col("amount")
    n_amounts = F.col("n_amounts")
    previous = F.col("previous")
    return (
        shop.known_orders.filter(
            F.col("order_date").isNotNull() & F.col("total_amount").isNotNull()
        )
        .groupBy("region", month_start("order_date").alias("month"))
        .agg(*amount_aggregates())
        .withColumn(
            "previous",
            F.lag(F.struct("month", "amount", "n_amounts")).over(region_window),
        )
        .filter(previous["month"] == F.add_months("month", -1))
        # Cross-multiply to compare the two averages without rounding error.
        .filter(amount * previous["n_amounts"] > previous["amount"] * n_amounts)
        .select(
            "region",
            "month",
            ratio(amount, n_amounts).alias("avg_order_value"),
            ratio(previous["amount"], previous["n_amounts"]).alias(
                "prev_avg_order_value"
            ),
        )
    )


def revenue_cube(shop: Shop) -> DataFrame:
    """Build a cube of orders, units, list revenue and line revenue by region, category and month.

    ``level`` is the grouping ID: it adds 4 when region is rolled up, 2 for category, 1 for month.

    An order has one region and one month, so order counts are additive along those dimensions.
    Flagging one category per order makes them additive across categories too. The cube then needs
    no distinct count and runs on a small pre-aggregate instead of eight copies of the order lines.
    """
    dimensions = ["region", "category", "month"]
    measures = ["units", "list_revenue", "line_revenue"]
    # The window runs on one row per order and category, regardless of the order's line count.
    category_rank = F.row_number().over(
        Window.partitionBy("order_id").orderBy("category")
    )
    pre_aggregated = (
        shop.lines.join(shop.products, "product_id")
        .groupBy("order_id", "category")
        .agg(
            F.sum("quantity").alias("units"),
            F.sum(list_revenue()).alias("list_revenue"),
            F.sum(line_revenue()).alias("line_revenue"),
        )
        .withColumn("is_marked", category_rank == 1)
        .join(
            shop.known_orders.withColumn("month", month_start("order_date")), "order_id"
        )
        .groupBy(dimensions)
        .agg(
            F.count("*").alias("in_category"),
            F.count_if("is_marked").alias("marked"),
            *(F.sum(measure).alias(measure) for measure in measures),
        )
    )
    n_orders = F.when(F.grouping("category") == 1, F.sum("marked")).otherwise(
        F.sum("in_category")
    )
    return (
        pre_aggregated.cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("level"),
            n_orders.alias("n_orders"),
            F.sum("units").alias("units"),
            money_sum("list_revenue").alias("list_revenue"),
            money_sum("line_revenue").alias("line_revenue"),
        )
        .select("level", *dimensions, "n_orders", *measures)
    )


def order_total_reconciliation(
    shop: Shop, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Return orders with no lines, missing values, or a total that differs from their net lines."""
    is_complete = F.every(
        F.col("quantity").isNotNull() & F.col("unit_price").isNotNull()
    )
    line_totals = shop.lines.groupBy("order_id").agg(
        F.count("*").alias("n_lines"),
        F.when(is_complete, money_sum(net_revenue())).alias("lines_total"),
    )
    difference = (F.col("total_amount") - F.col("lines_total")).cast(MONEY_TOTAL)
    problem = (
        F.when(F.col("n_lines").isNull(), "no_lines")
        .when(difference.isNull(), "incomplete")
        .when(F.abs(difference) > tolerance, "mismatch")
    )
    return (
        shop.orders.join(line_totals, "order_id", "left")
        .select(
            "order_id",
            problem.alias("problem"),
            F.zeroifnull("n_lines").alias("n_lines"),
            "total_amount",
            "lines_total",
            difference.alias("difference"),
        )
        .filter(F.col("problem").isNotNull())
    )


def revenue_bridge(shop: Shop) -> DataFrame:
    """Reconcile list revenue to order revenue for each month.

    ``price_changes`` is line revenue minus list revenue, so it also includes lines for products
    with no catalog price. ``discounts`` is negative, and ``unexplained`` is the order totals minus
    net line revenue. The first four amounts sum exactly to the fifth; nulls are treated as 0.
    """
    month = month_start("order_date").alias("month")
    lines = shop.dated_lines.join(shop.products, "product_id", "left").select(
        month,
        list_revenue().alias("listed"),
        line_revenue().alias("sold"),
        net_revenue().alias("net"),
    )
    amounts = lines.unionByName(
        shop.orders.select(month, "total_amount"), allowMissingColumns=True
    )
    listed, gross, net, charged = (
        money_or_zero(F.sum(name)) for name in amounts.columns[1:]
    )
    return (
        amounts.groupBy("month")
        .agg(
            listed.alias("list_revenue"),
            (gross - listed).alias("price_changes"),
            (net - gross).alias("discounts"),
            (charged - net).alias("unexplained"),
            charged.alias("order_revenue"),
        )
        .orderBy(F.asc_nulls_last("month"))
    )
