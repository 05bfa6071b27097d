"""Retail queries over a folder of tables, with the default thresholds.

The underlying modules document each result in full and accept every threshold as an argument.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerwing.retail import (
    baskets,
    customers,
    estimates,
    products,
    promotions,
    revenue,
)
from ledgerwing.retail.shop import Shop
from ledgerwing.retail.thresholds import YEAR_END


def customers_per_region(spark: SparkSession, folder: str) -> DataFrame:
    """Count customers per region."""
    return customers.customers_per_region(Shop.from_folder(spark, folder))


def avg_order_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean order value per region."""
    return revenue.avg_order_by_region(Shop.from_folder(spark, folder))


def avg_price_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean list price per category."""
    return products.avg_price_by_category(Shop.from_folder(spark, folder))


def avg_price_by_region_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean list price of purchased products by region and category."""
    return products.avg_price_by_region_category(Shop.from_folder(spark, folder))


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Total the order revenue of each calendar month."""
    return revenue.monthly_revenue(Shop.from_folder(spark, folder))


def order_value_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the range and mean of order values and the number of large orders."""
    return revenue.order_value_summary(Shop.from_folder(spark, folder))


def regions_over_target(spark: SparkSession, folder: str) -> DataFrame:
    """Find the regions that exceed the sales target."""
    return revenue.regions_over_target(Shop.from_folder(spark, folder))


def large_orders_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Count large orders per region."""
    return revenue.large_orders_by_region(Shop.from_folder(spark, folder))


def recent_category_region_revenue(
    spark: SparkSession, folder: str, *, report_date: dt.date | None = YEAR_END
) -> DataFrame:
    """Return the last six months' list revenue by category and region."""
    return revenue.recent_category_region_revenue(
        Shop.from_folder(spark, folder), report_date
    )


def order_value_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Find the months in which a region's mean order value increased."""
    return revenue.order_value_growth(Shop.from_folder(spark, folder))


def revenue_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate orders, units and revenue over a cube of region, category and month."""
    return revenue.revenue_cube(Shop.from_folder(spark, folder))


def revenue_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Break down the monthly difference between list revenue and the amount charged."""
    return revenue.revenue_bridge(Shop.from_folder(spark, folder))


def order_total_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Find the orders whose total does not reconcile with their lines."""
    return revenue.order_total_reconciliation(Shop.from_folder(spark, folder))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """List the top ten products by units sold."""
    return products.top_products(Shop.from_folder(spark, folder))


def orders_per_product(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct orders per product."""
    return products.orders_per_product(Shop.from_folder(spark, folder))


def unsold_products(spark: SparkSession, folder: str) -> DataFrame:
    """List the products that have never been ordered."""
    return products.unsold_products(Shop.from_folder(spark, folder))


def high_discount_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Find the categories whose mean discount on discounted lines exceeds ten percent."""
    return products.high_discount_categories(Shop.from_folder(spark, folder))


def category_volume_discounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return units sold, mean discount and a high-volume flag per category."""
    return products.category_volume_discounts(Shop.from_folder(spark, folder))


def discounted_vs_full_price(spark: SparkSession, folder: str) -> DataFrame:
    """Compare discounted order lines with those sold at full price."""
    return products.discounted_vs_full_price(Shop.from_folder(spark, folder))


def underperforming_promoted(spark: SparkSession, folder: str) -> DataFrame:
    """Find products whose discounted sales are below their category's mean sales."""
    return products.underperforming_promoted(Shop.from_folder(spark, folder))


def most_discounted_products(spark: SparkSession, folder: str) -> DataFrame:
    """Find the products with the highest total discount amount in each category."""
    return products.most_discounted_products(Shop.from_folder(spark, folder))


def repeat_customers(
    spark: SparkSession, folder: str, *, report_date: dt.date | None = YEAR_END
) -> DataFrame:
    """Find the customers with three or more orders in the last six months."""
    return customers.repeat_customers(Shop.from_folder(spark, folder), report_date)


def above_average_customers(spark: SparkSession, folder: str) -> DataFrame:
    """List the top five customers by mean order value, among those above the overall mean."""
    return customers.above_average_customers(Shop.from_folder(spark, folder))


def multi_category_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Find the customers who bought from four or more categories."""
    return customers.multi_category_customers(Shop.from_folder(spark, folder))


def bought_all_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Find the customers who bought both Electronics and Sports products."""
    return customers.bought_all_categories(Shop.from_folder(spark, folder))


def category_penetration(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct buyers per category, keeping categories with at least forty."""
    return customers.category_penetration(Shop.from_folder(spark, folder))


def rfm_scores(
    spark: SparkSession, folder: str, *, report_date: dt.date | None = YEAR_END
) -> DataFrame:
    """Score each buyer from one to five on recency, frequency and monetary value."""
    return customers.rfm_scores(Shop.from_folder(spark, folder), report_date)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly retention and revenue for each signup cohort."""
    return customers.cohort_retention(Shop.from_folder(spark, folder))


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each product an ABC class by cumulative revenue share within its category."""
    return products.abc_classes(Shop.from_folder(spark, folder))


def promotion_orders(spark: SparkSession, folder: str) -> DataFrame:
    """List the order lines placed while their product was promoted."""
    return promotions.promotion_orders(Shop.from_folder(spark, folder))


def top_promotion_spenders(spark: SparkSession, folder: str) -> DataFrame:
    """List the five customers who spent the most on promoted products."""
    return promotions.top_promotion_spenders(Shop.from_folder(spark, folder))


def promotion_spend_per_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's spend during promotions, in total and per order."""
    return promotions.promotion_spend_per_order(Shop.from_folder(spark, folder))


def promotion_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return the promoted product's list revenue for each promotion."""
    return promotions.promotion_revenue(Shop.from_folder(spark, folder))


def incremental_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return each promotion's revenue uplift over its product's per-line baseline."""
    return promotions.incremental_revenue(Shop.from_folder(spark, folder))


def promotion_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return units, buyers, revenue and uplift over a daily baseline for each promotion."""
    return promotions.promotion_scorecard(Shop.from_folder(spark, folder))


def promotion_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each product's promotions into contiguous periods, with their revenue."""
    return promotions.promotion_calendar(Shop.from_folder(spark, folder))


def discount_promotion_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize order lines by category, promotion flag and discount flag."""
    return promotions.discount_promotion_audit(Shop.from_folder(spark, folder))


def product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """List the ten pairs of products most often ordered together."""
    return baskets.product_pairs(Shop.from_folder(spark, folder))


def product_association_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return confidence and lift for product pairs that share five or more orders."""
    return baskets.association_rules(Shop.from_folder(spark, folder).lines)


def frequent_product_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find the itemsets of two to four products that appear in ten or more orders."""
    return baskets.frequent_product_sets(Shop.from_folder(spark, folder))


def product_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """Group products into bundles using connected components of the co-purchase graph."""
    return baskets.product_bundles(Shop.from_folder(spark, folder))


def approx_similar_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Find customer pairs with similar purchased product sets, with no false negatives."""
    return baskets.similar_customers(Shop.from_folder(spark, folder))


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each region's order-value percentiles."""
    return estimates.order_value_quantiles(Shop.from_folder(spark, folder))


def approx_best_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Find the products on at least 0.5% of order lines, using a frequent-items sketch."""
    return estimates.best_sellers(Shop.from_folder(spark, folder))
