"""Market basket analysis: co-purchased products and customers with similar purchases.

A basket is the set of distinct products on an order's lines. Quantities are ignored, and
neither the order nor the product has to exist in its own table.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwing.operators.components import connected_components
from ledgerwing.operators.itemsets import Baskets, twin_items
from ledgerwing.operators.joins import (
    broadcast_if_small,
    group_after_join,
    join_summary,
)
from ledgerwing.operators.similarity import find_similar_sets
from ledgerwing.retail.products import order_products
from ledgerwing.retail.shop import Shop
from ledgerwing.retail.thresholds import Thresholds
from ledgerwing.sources.scratch import materialize


def build_order_baskets(lines: DataFrame, prepared: bool = False) -> Baskets:
    """Build baskets from the order lines with a non-null order id and product id.

    Set ``prepared`` if the lines are already materialized and deduplicated by order and product.
    """
    return Baskets(_select_basket_items(lines), prepared=prepared)


def association_rules(lines: DataFrame, min_orders: int = 5) -> DataFrame:
    """Return rules in both directions for product pairs sharing at least ``min_orders`` orders."""
    baskets = build_order_baskets(lines)

    def build_rule(antecedent: str, consequent: str) -> Column:
        return F.struct(
            F.col(antecedent).alias("antecedent"),
            F.col(consequent).alias("consequent"),
            F.col("n_baskets").alias("n_orders"),
            (F.col("n_baskets") / F.col(f"support_{antecedent}")).alias("confidence"),
            F.col(f"support_{consequent}").alias("support"),
        )

    return (
        baskets.frequent_pairs(min_orders)
        .select(F.inline(F.array(build_rule("a", "b"), build_rule("b", "a"))))
        .withColumn("lift", F.col("confidence") * baskets.count() / F.col("support"))
        .drop("support")
    )


def product_pairs(shop: Shop, k: int = Thresholds.top_pairs) -> DataFrame:
    """Return the top ``k`` product pairs by shared order count, breaking ties by smallest id."""
    baskets = build_order_baskets(shop.stored(order_products), prepared=True)
    return baskets.top_pairs(k).toDF("product_a", "product_b", "n_orders")


def frequent_product_sets(
    shop: Shop, min_orders: int = 10, max_size: int = 4
) -> DataFrame:
    """Return itemsets of 2 to ``max_size`` products found in at least ``min_orders`` orders."""
    itemsets = build_order_baskets(shop.lines).frequent_sets(min_orders, max_size)
    return itemsets.select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("product_ids"),
        F.size("items").alias("set_size"),
        F.col("n_baskets").alias("n_orders"),
    )


def product_bundles(
    shop: Shop, min_orders: int = 3, min_share: Fraction = Fraction(5, 100)
) -> DataFrame:
    """Return connected components of the co-purchase graph, labeled by smallest product id.

    Two products have an edge when they share at least ``min_orders`` orders and their order sets
    have a Jaccard similarity of at least ``min_share``. Products with identical order sets have
    the same edges, so pairs are generated for one representative and the rest are linked to it.
    """
    basket_items = materialize(
        _select_basket_items(shop.lines).distinct(), "order-products"
    )
    equivalent_items = twin_items(basket_items)
    intersection_size = F.col("n_baskets")
    union_size = F.col("support_a") + F.col("support_b") - intersection_size
    pairs = Baskets(
        basket_items.join(broadcast_if_small(equivalent_items), "item", "anti")
    ).frequent_pairs(min_orders)
    edges = pairs.filter(
        intersection_size * min_share.denominator >= union_size * min_share.numerator
    )
    equivalence_edges = equivalent_items.filter(intersection_size >= min_orders).select(
        "item", "twin"
    )
    members = connected_components(edges.select("a", "b").union(equivalence_edges))
    members = members.toDF("product_id", "bundle_id")
    bundle_sizes = members.groupBy("bundle_id").agg(F.count("*").alias("bundle_size"))
    return join_summary(members, bundle_sizes, "bundle_id").select(
        *members.columns, "bundle_size"
    )


def similar_customers(
    shop: Shop, min_similarity: Fraction = Fraction(2, 5), min_products: int = 5
) -> DataFrame:
    """Return all customer pairs whose purchased product sets meet a Jaccard threshold."""
    customer_products = group_after_join(shop.purchases, ["customer_id", "product_id"])
    return find_similar_sets(
        customer_products.toDF("owner", "item"), min_similarity, min_products
    ).toDF("customer_a", "customer_b", "shared_products", "similarity")


def _select_basket_items(lines: DataFrame) -> DataFrame:
    return lines.select("order_id", "product_id").dropna().toDF("basket", "item")
