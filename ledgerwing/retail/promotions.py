"""Sales during promotions and uplift over the pre-promotion baseline.

A line matches every promotion of its product whose inclusive date range contains the order date.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwing.functions.decimals import MONEY_TOTAL, money_or_zero, money_sum, ratio
from ledgerwing.operators.joins import (
    SLOTS,
    broadcast_if_small,
    group_after_join,
    is_broadcastable,
    range_join_periods,
    join_summary,
    salts_for_hot_keys,
)
from ledgerwing.operators.periods import (
    get_covered_intervals,
    merge_periods,
    filter_valid_periods,
)
from ledgerwing.retail.products import product_totals
from ledgerwing.retail.shop import Shop, is_discounted, line_revenue, list_revenue
from ledgerwing.retail.thresholds import Thresholds
from ledgerwing.sources.scratch import materialize

_PERIOD_COLUMNS = ["product_id", "start_date", "end_date"]


def join_sales_to_periods(
    sales: DataFrame, periods: DataFrame, how: str = "inner"
) -> DataFrame:
    """Range join sales to each period of their product that contains the order date."""
    return range_join_periods(sales, periods, "product_id", "order_date", how)


def join_lines_to_periods(
    shop: Shop, lines: DataFrame, periods: DataFrame, how: str = "inner"
) -> DataFrame:
    """Like :func:`join_sales_to_periods`, for order lines that may be skewed by product and day.

    Broadcast the periods if they are small enough. Otherwise, salt hot product keys by order id.
    """
    periods = materialize(periods, "periods")
    if is_broadcastable(periods, copies=SLOTS):
        return join_sales_to_periods(lines, F.broadcast(periods), how)
    line_counts = shop.shared(
        product_totals, alone=shop.lines.withColumn("n_lines", F.lit(1))
    )
    salts = salts_for_hot_keys(line_counts, "product_id", weight="n_lines")
    return range_join_periods(
        lines, periods, "product_id", "order_date", how, salts, "order_id"
    )


def promotion_orders(shop: Shop) -> DataFrame:
    """Return one row per order line and matching promotion, with the order's customer and total."""
    return join_lines_to_periods(
        shop, _filter_to_promoted_products(shop, shop.customer_lines), shop.promotions
    ).select("order_item_id", "promotion_id", "customer_id", "total_amount")


def top_promotion_spenders(
    shop: Shop, k: int = Thresholds.top_customers, count_lines_once: bool = False
) -> DataFrame:
    """Return the top ``k`` customers by list revenue on products under promotion.

    A line counts once per matching promotion, unless ``count_lines_once`` is set.
    """
    line_spend = (
        list_revenue() if count_lines_once else list_revenue() * F.col("n_active")
    )
    return (
        _promoted_purchases(shop)
        .groupBy("customer_id")
        .agg(money_sum(line_spend).alias("total_spent"))
        .filter(F.col("total_spent").isNotNull())
        .orderBy(F.desc("total_spent"), "customer_id")
        .limit(k)
    )


def promotion_spend_per_order(shop: Shop) -> DataFrame:
    """Return each customer's promoted list revenue, in total and per promoted order.

    ``total_spent`` counts a line once per matching promotion; ``spent_once`` counts it only once.
    """
    order_totals = group_after_join(
        _promoted_purchases(shop),
        ["customer_id", "order_id"],
        money_sum(list_revenue() * F.col("n_active")).alias("spent"),
        money_sum(list_revenue()).alias("spent_once"),
    )
    return (
        order_totals.groupBy("customer_id")
        .agg(
            money_sum(F.col("spent")).alias("total_spent"),
            money_sum(F.col("spent_once")).alias("spent_once"),
            F.count("*").alias("num_promoted_orders"),
        )
        .withColumn(
            "spend_per_order", ratio(F.col("total_spent"), F.col("num_promoted_orders"))
        )
    )


def promotion_revenue(shop: Shop) -> DataFrame:
    """Return the product's list revenue during each promotion that has sales, highest first."""
    return (
        shop.shared(_promotion_sales)
        .filter(F.col("n_lines") > 0)
        .select(
            "promotion_id",
            list_revenue("units").cast(MONEY_TOTAL).alias("promo_revenue"),
        )
        .orderBy(F.desc_nulls_first("promo_revenue"), "promotion_id")
    )


def incremental_revenue(shop: Shop) -> DataFrame:
    """Return each promotion's list revenue minus its days times the prior mean revenue per line.

    Only promotions with sales both before and during the period are included. The baseline is
    per order line; :func:`promotion_scorecard` computes the same metric with a daily baseline.
    """
    uplift = _uplift_over_baseline(F.col("earlier_n_quantities"))
    return (
        shop.shared(_promotion_sales)
        .filter((F.col("n_lines") > 0) & (F.col("earlier_n_lines") > 0))
        .select("promotion_id", uplift.alias("incremental_revenue"))
    )


def promotion_scorecard(shop: Shop) -> DataFrame:
    """Return units, buyers, list revenue and uplift over the daily baseline for each promotion.

    The baseline runs from the product's first sale to the start of the promotion. Promotions
    with the same product and dates are deduplicated before counting buyers.
    """
    promotions = filter_valid_periods(shop.promotions)
    sales = shop.dated_lines.select(
        "product_id", "order_date", "customer_id", "quantity"
    )
    sales = materialize(_filter_to_promoted_products(shop, sales), "promoted-sales")
    buyer_counts = _count_distinct_buyers(
        promotions.select(_PERIOD_COLUMNS).distinct(), sales
    )
    totals = join_summary(
        _promotion_totals(shop, sales), buyer_counts, _PERIOD_COLUMNS, "left"
    )
    baseline_days = F.col("earlier_days")
    return (
        promotions.join(totals.drop(*_PERIOD_COLUMNS), "promotion_id", "left")
        .fillna(0, ["units", "buyers", "earlier_units", "list_price"])
        .withColumn("promo_days", _period_days())
        .select(
            "promotion_id",
            "promo_days",
            "units",
            "buyers",
            list_revenue("units").cast(MONEY_TOTAL).alias("promo_revenue"),
            ratio(list_revenue("earlier_units"), baseline_days).alias(
                "baseline_per_day"
            ),
            _uplift_over_baseline(baseline_days).alias("incremental_revenue"),
        )
    )


def promotion_calendar(shop: Shop) -> DataFrame:
    """Return each product's merged promotion periods with list revenue, counting each line once."""
    periods = merge_periods(shop.promotions, "product_id")
    sales = (
        join_sales_to_periods(shop.dated_lines, periods)
        .groupBy(_PERIOD_COLUMNS)
        .agg(F.sum("quantity").alias("units"))
    )
    return (
        periods.join(sales, _PERIOD_COLUMNS, "left")
        .join(shop.products, "product_id")
        .select(*_PERIOD_COLUMNS, "n_periods", money_or_zero(list_revenue("units")))
        .toDF(
            "product_id", "period_start", "period_end", "n_promotions", "period_revenue"
        )
    )


def discount_promotion_audit(shop: Shop) -> DataFrame:
    """Return line count and line revenue by category, promotion flag and discount flag."""
    lines = shop.dated_lines.join(shop.products, "product_id")
    return (
        join_sales_to_periods(
            lines, get_covered_intervals(shop.promotions, "product_id"), "left"
        )
        .groupBy(
            "category",
            F.col("n_active").isNotNull().alias("in_promotion"),
            is_discounted().alias("discounted"),
        )
        .agg(
            F.count("*").alias("n_lines"),
            money_sum(line_revenue()).alias("line_revenue"),
        )
    )


def _filter_to_promoted_products(shop: Shop, lines: DataFrame) -> DataFrame:
    """Keep dated lines of promoted products. Spark pushes the semi-join below the orders join."""
    promoted_ids = broadcast_if_small(shop.promotions.select("product_id"))
    return lines.join(promoted_ids, "product_id", "left_semi").dropna(
        subset=["order_date"]
    )


def _promoted_purchases(shop: Shop) -> DataFrame:
    """Return one row per promoted purchase, with its count of matching promotions, ``n_active``."""
    prices = shop.products.select("product_id", "list_price")
    priced_intervals = get_covered_intervals(shop.promotions, "product_id").join(
        prices, "product_id"
    )
    return join_lines_to_periods(
        shop, _filter_to_promoted_products(shop, shop.customer_lines), priced_intervals
    )


def _promotion_sales(shop: Shop) -> DataFrame:
    totals = _promotion_totals(
        shop, _filter_to_promoted_products(shop, shop.dated_lines)
    )
    return totals.drop("category", "product_name")


def _promotion_totals(shop: Shop, sales: DataFrame) -> DataFrame:
    """Aggregate sales during and before each promotion of a catalog product, without a range join.

    Daily sales per product are accumulated into running totals, which each promotion looks up on
    the day before its start and on its end date. ``units`` is null if no line has a quantity.
    """
    boundary_days = F.array(F.unix_date("start_date") - 1, F.unix_date("end_date"))
    boundaries = filter_valid_periods(shop.promotions).select(
        "*", F.posexplode(boundary_days).alias("is_end", "day")
    )
    measures = {
        "units": F.zeroifnull(F.sum("quantity")),
        "n_quantities": F.count("quantity"),
        "n_lines": F.count("order_date"),
    }
    cumulative_window = Window.partitionBy("product_id").orderBy("day")
    running_totals = (
        sales.withColumn("day", F.unix_date("order_date"))
        .unionByName(boundaries.select("product_id", "day"), allowMissingColumns=True)
        .groupBy("product_id", "day")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .withColumn(
            "first_day",
            F.min(F.when(F.col("n_lines") > 0, F.col("day"))).over(cumulative_window),
        )
        .withColumns({name: F.sum(name).over(cumulative_window) for name in measures})
    )
    is_before_start = F.col("is_end") == 0
    return (
        boundaries.join(running_totals, ["product_id", "day"])
        .groupBy("promotion_id", *_PERIOD_COLUMNS)
        .agg(
            *(
                (
                    _sum_if(~is_before_start, name) - _sum_if(is_before_start, name)
                ).alias(name)
                for name in measures
            ),
            *(
                _sum_if(is_before_start, name).alias(f"earlier_{name}")
                for name in measures
            ),
            F.max(F.when(is_before_start, F.col("day") + 1 - F.col("first_day"))).alias(
                "earlier_days"
            ),
        )
        .withColumn("units", F.when(F.col("n_quantities") > 0, F.col("units")))
        .withColumn("promo_days", _period_days())
        .join(shop.products, "product_id")
    )


def _count_distinct_buyers(periods: DataFrame, sales: DataFrame) -> DataFrame:
    """Count distinct customers for each period that has sales.

    A purchase date counts only if the customer has no earlier purchase of the product within the
    period, which turns a distinct count per promotion into a plain sum.
    """
    purchase_window = Window.partitionBy("product_id", "customer_id").orderBy(
        "order_date"
    )
    purchase_counts = (
        sales.select("product_id", "customer_id", "order_date")
        .dropna()
        .distinct()
        .withColumn("previous_date", F.lag("order_date").over(purchase_window))
        .groupBy("product_id", "order_date", "previous_date")
        .count()
    )
    is_first_in_period = F.coalesce(
        F.col("previous_date") < F.col("start_date"), F.lit(True)
    )
    buyer_count = _sum_if(is_first_in_period, "count").alias("buyers")
    return (
        join_sales_to_periods(purchase_counts, periods)
        .groupBy(_PERIOD_COLUMNS)
        .agg(buyer_count)
    )


def _period_days() -> Column:
    return F.datediff("end_date", "start_date") + 1


def _sum_if(condition: Column, measure: str) -> Column:
    return F.sum(F.when(condition, F.col(measure)))


def _uplift_over_baseline(baseline_divisor: Column) -> Column:
    """Compute ``revenue - promo_days * prior revenue / baseline_divisor``, dividing only once."""
    actual = F.col("units").cast("decimal(19,0)") * baseline_divisor
    expected = F.col("earlier_units").cast("decimal(19,0)") * F.col("promo_days")
    return ratio((actual - expected) * F.col("list_price"), baseline_divisor)
