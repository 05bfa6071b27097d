"""Product recommendations based on association rules mined from order history.

A product's score estimates the probability that it appears in the customer's next order. The
baseline is the product's support (its share of all orders). Each product the customer has bought
then boosts its associated products, weighted by its share of the customer's purchases.
"""

import datetime as dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwing.operators.itemsets import twin_items
from ledgerwing.operators.joins import broadcast_if_small, join_summary
from ledgerwing.operators.ranks import top_n_per_group, with_rank
from ledgerwing.retail.baskets import association_rules
from ledgerwing.retail.shop import Shop
from ledgerwing.sources.outputs import run_concurrently
from ledgerwing.sources.scratch import materialize

ROWS_PER_TASK = 1_000_000

_PURCHASES_PER_PART = 1000


def recommend_products(
    shop: Shop,
    cutoff: dt.date,
    k: int = 5,
    min_orders: int = 3,
    shrinkage: float = 10.0,
    gain_penalty: float = 0.01,
) -> DataFrame:
    """Return each customer's top ``k`` unpurchased products, using only orders before the cutoff.

    A rule requires two products to co-occur in at least ``min_orders`` orders. Its gain over the
    baseline is shrunk by adding ``shrinkage`` pseudo-orders with no gain, then reduced by
    ``gain_penalty``. This limits a product to ``1 / gain_penalty`` rules per item in its average
    order; a penalty of 0 keeps every rule with a positive gain.

    Products that appear in exactly the same orders have equal scores, so only one representative
    of each group is scored.
    """
    lines_df = shop.purchases.filter(F.col("order_date") < cutoff)
    lines_df = lines_df.select("customer_id", "order_id", "product_id")
    lines_df = _repartition_for_aggregation(
        lines_df, shop.lines.count(), "order_id", "product_id"
    ).distinct()
    lines_df = materialize(lines_df, "training-lines")
    equivalents_df = twin_items(
        lines_df.select("order_id", "product_id").toDF("basket", "item")
    )
    equivalents_df = equivalents_df.select("item", "twin").toDF(
        "product_id", "stand_in"
    )
    training = lines_df.join(
        broadcast_if_small(equivalents_df), "product_id", "left_anti"
    )
    rules_df, popularity_df, purchases_df = run_concurrently(
        training.sparkSession,
        [
            lambda: materialize(
                _mine_association_rules(training, min_orders, shrinkage, gain_penalty),
                "rules",
            ),
            lambda: _rank_by_popularity(training),
            lambda: materialize(
                _compute_purchase_weights(training), "purchase-weights"
            ),
        ],
    )
    # Upper bound on the join size: a rule matches once per customer who bought its antecedent,
    # so at most once per order containing it.
    max_matches = rules_df.agg(F.sum("n_seen")).first()[0] or 0
    boosted_df = _join_rules(purchases_df, rules_df, max_matches).select(
        "customer_id",
        "n_purchases",
        F.col("consequent").alias("product_id"),
        "share",
        (F.col("weight") * F.col("gain")).alias("gain"),
    )
    popular_df = _generate_popular_candidates(
        purchases_df, popularity_df, k
    ).withColumn("gain", F.lit(0.0))
    # Give purchased products a gain of -inf to exclude them in the same aggregation pass.
    excluded_df = purchases_df.select(
        *boosted_df.columns[:3], F.lit(0.0), F.lit(-math.inf)
    )
    # Keep a customer's candidates in one partition, but salt skewed keys such as guest accounts.
    salt = F.pmod(
        F.xxhash64("product_id"), F.ceil(F.col("n_purchases") / _PURCHASES_PER_PART)
    )
    candidates_df = (
        boosted_df.union(popular_df)
        .union(excluded_df)
        .withColumn("part", salt)
        .drop("n_purchases")
    )
    # Round so that floating-point summation order does not break ties between equal scores.
    score = F.rint((F.max("share") + F.sum("gain")) * 1e12) / 1e12
    scored_df = (
        _repartition_for_aggregation(
            candidates_df, max_matches + k * purchases_df.count(), "customer_id", "part"
        )
        .groupBy("customer_id", "part", "product_id")
        .agg(score.alias("score"))
        .filter(F.col("score") >= 0)
    )
    return _top_k_per_customer(
        _expand_equivalent_products(
            _top_k_per_customer(scored_df, k), equivalents_df, k
        ),
        k,
    )


def _repartition_for_aggregation(
    df: DataFrame, estimated_rows: float, *keys: str
) -> DataFrame:
    """Repartition by key, using ``estimated_rows`` to limit the rows aggregated per task.

    Aggregating directly after a join would build a hash table as large as the task's join output.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(math.ceil(estimated_rows / ROWS_PER_TASK), n_cores), *keys
    )


def _join_rules(
    purchases_df: DataFrame, rules_df: DataFrame, estimated_rows: float
) -> DataFrame:
    """Join purchases to their product's rules, sizing partitions by the estimated output rows.

    Skewed products with too many matches for one task are salted. There are fewer such products
    than tasks, so their salt counts are safe to broadcast.
    """
    salt_counts_df = rules_df.groupBy("product_id").agg(
        F.ceil(F.sum("n_seen") / ROWS_PER_TASK).alias("salts")
    )
    skewed_keys_df = F.broadcast(salt_counts_df.filter(F.col("salts") > 1))
    n_salts = F.coalesce("salts", F.lit(1))

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        df = df.join(skewed_keys_df, "product_id", "left").withColumn("salt", salt)
        return _repartition_for_aggregation(
            df.drop("salts"), estimated_rows, "product_id", "salt"
        )

    salted_purchases_df = salt_and_repartition(
        purchases_df, F.pmod(F.xxhash64("customer_id"), n_salts)
    )
    replicated_rules_df = salt_and_repartition(
        rules_df, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_purchases_df.join(
        replicated_rules_df.hint("merge"), ["product_id", "salt"]
    )


def _top_k_per_customer(scored_df: DataFrame, k: int) -> DataFrame:
    top_k_df = top_n_per_group(
        scored_df, ["customer_id"], [F.desc("score"), "product_id"], k
    )
    return top_k_df.select("customer_id", "position", "product_id", "score")


def _expand_equivalent_products(
    recommendations_df: DataFrame, equivalents_df: DataFrame, k: int
) -> DataFrame:
    """Expand each recommendation to include its ``k`` equivalent products with the lowest IDs.

    Ties are broken by product ID, so no other equivalents can reach the top ``k``.
    """
    top_equivalents_df = (
        top_n_per_group(equivalents_df, ["stand_in"], ["product_id"], k)
        .groupBy("stand_in")
        .agg(F.collect_list("product_id"))
        .toDF("product_id", "twins")
    )
    product_ids = F.array_append(F.coalesce("twins", F.array()), F.col("product_id"))
    joined_df = join_summary(
        recommendations_df, top_equivalents_df, "product_id", "left"
    )
    return joined_df.select(
        "customer_id", F.explode(product_ids).alias("product_id"), "score"
    )


def _mine_association_rules(
    training: DataFrame, min_orders: int, shrinkage: float, gain_penalty: float
) -> DataFrame:
    """Mine rules with a positive ``gain``: confidence minus consequent support, regularized."""
    confidence = F.col("confidence")
    consequent_support = confidence / F.col("lift")
    antecedent_count = F.col("n_orders") / confidence
    gain = (confidence - consequent_support) * antecedent_count / (
        antecedent_count + shrinkage
    ) - gain_penalty
    return (
        association_rules(training, min_orders)
        .select("antecedent", "consequent", consequent_support, gain, antecedent_count)
        .toDF("product_id", "consequent", "share", "gain", "n_seen")
        .filter(F.col("gain") > 0)
    )


def _rank_by_popularity(training: DataFrame) -> DataFrame:
    """Return each sold product's ``share`` of orders and a unique ``rank`` (1 is most popular)."""
    n_orders = training.agg(F.count_distinct("order_id")).scalar()
    shares_df = (
        training.groupBy("product_id")
        .count()
        .withColumn("share", F.col("count") / n_orders)
    )
    return with_rank(shares_df.drop("count"), [F.desc("share"), "product_id"])


def _compute_purchase_weights(training: DataFrame) -> DataFrame:
    """Compute each purchased product's ``weight`` as its share of the customer's ``n_purchases``."""
    totals_df = training.groupBy("customer_id").agg(F.count("*").alias("n_purchases"))
    counts_df = training.groupBy("customer_id", "product_id").count()
    return join_summary(counts_df, totals_df, "customer_id").select(
        "customer_id",
        "product_id",
        "n_purchases",
        (F.col("count") / F.col("n_purchases")).alias("weight"),
    )


def _generate_popular_candidates(
    purchases_df: DataFrame, popularity_df: DataFrame, k: int
) -> DataFrame:
    """Generate a superset of each customer's ``k`` most popular unpurchased products.

    Each such product is either in the overall top ``k`` or within ``k`` ranks after a product the
    customer has purchased, and its rank is at most ``n_purchases + k``.
    """
    purchased_ranks_df = (
        purchases_df.join(popularity_df, "product_id")
        .filter(F.col("rank") < F.col("n_purchases") + k)
        .select("customer_id", "n_purchases", "rank")
    )
    rank_zero_df = purchases_df.select(
        "customer_id", "n_purchases", F.lit(0).alias("rank")
    ).distinct()
    next_ranks = F.explode(F.sequence(F.col("rank") + 1, F.col("rank") + k))

    def get_next_k_products(
        start_ranks_df: DataFrame, ranked_df: DataFrame
    ) -> DataFrame:
        return (
            start_ranks_df.withColumn("rank", next_ranks)
            .join(ranked_df, "rank")
            .select("customer_id", "n_purchases", "product_id", "share")
        )

    rank_zero_df = _repartition_for_aggregation(
        rank_zero_df, purchases_df.count() * k, "customer_id"
    )
    best_sellers_df = F.broadcast(popularity_df.filter(F.col("rank") <= k))
    return get_next_k_products(purchased_ranks_df, popularity_df).union(
        get_next_k_products(rank_zero_df, best_sellers_df)
    )
