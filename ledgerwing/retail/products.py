"""Price, sales and discount metrics by product and category."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerwing.functions.decimals import (
    MONEY,
    MONEY_TOTAL,
    money_or_zero,
    money_sum,
    ratio,
    rounded_mean,
    rounded_ratio,
)
from ledgerwing.operators.joins import join_summary
from ledgerwing.operators.ranks import top_n_per_group
from ledgerwing.retail.shop import Shop, is_discounted, line_revenue, list_revenue
from ledgerwing.retail.thresholds import Thresholds
from ledgerwing.sources.scratch import materialize


def avg_price_by_category(shop: Shop) -> DataFrame:
    """Return the unweighted mean list price per category, unsold products included, highest first."""
    return (
        shop.products.groupBy("category")
        .agg(rounded_mean("list_price", MONEY).alias("avg_unit_price"))
        .orderBy(F.desc_nulls_first("avg_unit_price"))
    )


def avg_price_by_region_category(shop: Shop) -> DataFrame:
    """Return the mean list price per region and category, weighting order lines equally."""
    return (
        shop.purchases.groupBy("region", "category")
        .agg(rounded_mean("list_price", MONEY).alias("avg_price"))
        .orderBy(F.asc_nulls_last("region"), F.desc_nulls_first("avg_price"))
    )


def top_products(shop: Shop, k: int = Thresholds.top_products) -> DataFrame:
    """Return the top ``k`` products by units with list revenue, grouped by category and name."""
    group_keys = ["category", "product_name"]
    return (
        _product_sales(shop)
        .groupBy(group_keys)
        .agg(
            F.sum("units").alias("tot_sales_quant"),
            money_sum(list_revenue("units")).alias("total_revenue"),
        )
        .filter(F.col("tot_sales_quant").isNotNull())
        .orderBy(F.desc("tot_sales_quant"), *map(F.asc_nulls_last, group_keys))
        .limit(k)
    )


def orders_per_product(shop: Shop) -> DataFrame:
    """Count distinct orders per ordered product id, in the catalog or not, fewest first."""
    return (
        shop.shared(order_products)
        .groupBy("product_id")
        .agg(F.count("order_id").alias("n_orders"))
        .orderBy("n_orders", "product_id")
    )


def unsold_products(shop: Shop) -> DataFrame:
    """Return catalog products with no order lines, sorted by name."""
    sold_ids = (
        shop.shared(product_totals, alone=shop.lines).select("product_id").distinct()
    )
    return (
        shop.products.join(sold_ids, "product_id", "left_anti")
        .select("product_id", "product_name")
        .orderBy(F.asc_nulls_last("product_name"), "product_id")
    )


def high_discount_categories(
    shop: Shop, above: Decimal = Thresholds.high_discount, line_key: str = "product_id"
) -> DataFrame:
    """Return categories whose mean discount on discounted lines exceeds ``above``, highest first.

    ``line_key`` is the order line column used as the join key to products. Passing
    ``order_item_id`` reproduces reports that joined lines to products on the line's own id.
    """
    totals = (
        shop.lines.filter(F.col("discount") > 0)
        .groupBy(F.col(line_key).alias("product_id"))
        .agg(*_discount_aggregates(F.col("discount"), "markdowns"))
        .join(shop.products.withColumn("has_product", F.lit(True)), "product_id")
    )
    if line_key == "product_id":
        totals = shop.shared(product_totals, alone=totals)
    return (
        totals.filter("has_product")
        .groupBy("category")
        .agg(
            _mean_discount("markdowns", DecimalType(4, 2)).alias("avg_order_disc"),
            (F.sum("markdowns") > F.sum("n_markdowns") * above).alias("is_high"),
        )
        .filter("is_high")
        .drop("is_high")
        .orderBy(F.desc("avg_order_disc"))
    )


def category_volume_discounts(
    shop: Shop, high_volume_units: int = Thresholds.high_volume_units
) -> DataFrame:
    """Return units sold, mean discount over all lines and a high-volume flag per category."""
    return (
        _product_sales(shop)
        .groupBy("category")
        .agg(
            F.sum("units").alias("total_items_sold"),
            _mean_discount("discounts", DecimalType(7, 5)).alias("avg_discount"),
            F.coalesce(F.sum("units") >= high_volume_units, F.lit(False)).alias(
                "high_volume"
            ),
        )
        .orderBy(F.desc_nulls_first("avg_discount"))
    )


def discounted_vs_full_price(shop: Shop) -> DataFrame:
    """Sum units, unit prices and line revenue for discounted (YES) and other (NO) lines."""
    label = F.when(is_discounted(), "YES").otherwise("NO")
    return shop.lines.groupBy(label.alias("promotion")).agg(
        F.sum("quantity").alias("tot_q"),
        money_sum("unit_price").alias("tot_px"),
        money_sum(line_revenue()).alias("total_revenue"),
    )


def underperforming_promoted(shop: Shop) -> DataFrame:
    """Return products whose discounted line revenue is below their category's mean product revenue.

    The mean covers all lines of the category's sold products and is rounded to cents first.
    Products with a null category are excluded.
    """
    sales = _product_sales(shop)
    sales = materialize(
        sales.select("product_id", "category", "sales", "all_sales"), "sales"
    )
    category_means = sales.groupBy("category").agg(
        rounded_mean("all_sales", MONEY_TOTAL).alias("avg_sales")
    )
    return (
        join_summary(sales, category_means, "category")
        .filter(F.col("sales") < F.col("avg_sales"))
        .select("product_id", "category", "sales", "avg_sales")
    )


def most_discounted_products(shop: Shop, k: int = 1) -> DataFrame:
    """Return the top ``k`` products per category by total discount amount, including ties."""
    amounts = materialize(
        _product_sales(shop)
        .filter(F.col("discount_amount").isNotNull())
        .select("category", "product_id", "product_name", "discount_amount"),
        "discount-amounts",
    )
    # Semi-join on the top amounts to keep any number of ties without collecting them.
    top_amounts = top_n_per_group(amounts, ["category"], [F.desc("discount_amount")], k)
    top_amounts = top_amounts.select("category", "discount_amount").toDF(
        "within", "largest"
    )
    join_condition = [
        F.col("category").eqNullSafe(F.col("within")),
        F.col("discount_amount") == F.col("largest"),
    ]
    return amounts.join(top_amounts, join_condition, "left_semi")


def abc_classes(shop: Shop, a_below: int = 80, b_below: int = 95) -> DataFrame:
    """Assign each product an ABC class by cumulative revenue share within its category.

    ``share_ahead`` is the share of category revenue from products with strictly higher revenue.
    Class A is below ``a_below`` percent, B is below ``b_below``, and C is the rest. A product
    without positive list revenue has class "none". Equal revenues are aggregated together and
    bucketed by square root for the cumulative sum, so no task sorts a whole category.
    """
    units = shop.lines.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    product_revenue = shop.products.join(units, "product_id", "left").select(
        "product_id",
        # Wrap the category in a struct to make the join key null-safe.
        F.struct("category").alias("group"),
        money_or_zero(list_revenue("units")).alias("revenue"),
    )
    product_revenue = materialize(product_revenue, "product-revenue")
    revenue_levels = (
        product_revenue.filter(F.col("revenue") > 0)
        .groupBy("group", F.floor(F.sqrt("revenue")).alias("block"), "revenue")
        .agg(F.sum("revenue").alias("amount"))
    )

    def sum_preceding(order_col: str, *partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(F.desc(order_col))
        return F.sum("amount").over(window) - F.col("amount")

    buckets = revenue_levels.groupBy("group", "block").agg(
        F.sum("amount").alias("amount")
    )
    total = F.sum("amount").over(Window.partitionBy("group")).alias("total")
    buckets = buckets.select(
        "group", "block", sum_preceding("block", "group").alias("ahead"), total
    )
    cumulative_revenue = revenue_levels.join(buckets, ["group", "block"]).withColumn(
        "ahead", F.col("ahead") + sum_preceding("revenue", "group", "block")
    )
    preceding_revenue = F.col("ahead")
    total = F.col("total")
    abc_class = F.when(preceding_revenue.isNull(), "none").when(
        100 * preceding_revenue < a_below * total, "A"
    )
    return product_revenue.join(
        cumulative_revenue, ["group", "revenue"], "left"
    ).select(
        "product_id",
        "group.category",
        "revenue",
        ratio(preceding_revenue, total).alias("share_ahead"),
        abc_class.when(100 * preceding_revenue < b_below * total, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def order_products(shop: Shop) -> DataFrame:
    """Return the distinct (order_id, product_id) pairs on the order lines, including nulls."""
    return shop.lines.select("order_id", "product_id").distinct()


def product_totals(shop: Shop) -> DataFrame:
    """Aggregate order lines by product id; Spark prunes any unused aggregates.

    ``markdowns`` covers only discounts greater than 0.
    """
    return shop.per_product(
        F.count("*").alias("n_lines"),
        F.sum("quantity").alias("units"),
        *_discount_aggregates(F.col("discount"), "discounts"),
        *_discount_aggregates(F.when(is_discounted(), F.col("discount")), "markdowns"),
        money_sum(F.when(is_discounted(), line_revenue())).alias("sales"),
        money_sum(line_revenue()).alias("all_sales"),
        F.sum(line_revenue() * F.col("discount"))
        .cast(DecimalType(38, 4))
        .alias("discount_amount"),
        keep_unlisted=True,
    )


def _product_sales(shop: Shop) -> DataFrame:
    """Return the totals for each catalog product with at least one order line."""
    return shop.shared(product_totals).filter("has_product")


def _discount_aggregates(discount: Column, name: str) -> list[Column]:
    return [F.sum(discount).alias(name), F.count(discount).alias(f"n_{name}")]


def _mean_discount(name: str, result_type: DecimalType) -> Column:
    return rounded_ratio(F.sum(name), F.sum(f"n_{name}"), result_type)
