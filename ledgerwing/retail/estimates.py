"""Approximate retail metrics that shuffle fixed-size sketches instead of rows."""

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwing.functions.dates import month_start
from ledgerwing.operators.profile import SKETCH_BITS
from ledgerwing.retail.shop import Shop

# A frequent-items sketch with m counters has a count error of at most this factor * rows / m.
_FREQUENT_ITEMS_ERROR = 3.5


def monthly_buyer_sketches(shop: Shop) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of buyers per category and month, ready to be persisted."""
    return (
        shop.purchases.filter(F.col("order_date").isNotNull())
        .groupBy("category", month_start("order_date").alias("month"))
        .agg(F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("sketch"))
    )


def buyers_by_month(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct buyers per category."""
    cumulative_window = Window.partitionBy("category").orderBy("month")
    return sketches.select(
        "category",
        "month",
        F.hll_sketch_estimate("sketch").alias("buyers"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)).alias(
            "buyers_to_date"
        ),
    )


def buyers_between(
    sketches: DataFrame, first_month: dt.date, last_month: dt.date
) -> DataFrame:
    """Estimate distinct buyers per category over a month range without scanning order lines."""
    return (
        sketches.filter(F.col("month").between(first_month.replace(day=1), last_month))
        .groupBy("category")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buyers"))
    )


def order_value_quantiles(
    shop: Shop, percentiles: Sequence[int] = (25, 50, 75, 90, 99), accuracy: int = 2000
) -> DataFrame:
    """Estimate order value percentiles per region, with relative rank error up to 1/``accuracy``."""
    amounts = F.percentile_approx(
        "total_amount", [p / 100 for p in percentiles], accuracy
    )
    return (
        shop.known_orders.filter(F.col("total_amount").isNotNull())
        .groupBy("region")
        .agg(F.count("*").alias("n_orders"), amounts.alias("amounts"))
        .select(
            "*", F.posexplode(F.lit(list(percentiles))).alias("index", "percentile")
        )
        .select(
            "region",
            "percentile",
            "n_orders",
            F.get("amounts", "index").alias("amount"),
        )
    )


def best_sellers(
    shop: Shop, min_share: float = 0.005, error: float = 0.0005
) -> DataFrame:
    """Find every product on at least ``min_share`` of the order lines in a single pass.

    Counts are accurate to within ``error`` times the total line count, so false positives with
    a share as low as ``min_share - 2 * error`` are possible.
    """
    if not 0 < 2 * error < min_share:
        raise ValueError("error must be above 0 and below half of min_share")
    max_candidates = math.ceil(1 / (min_share - 2 * error))
    num_counters = max(max_candidates, math.ceil(_FREQUENT_ITEMS_ERROR / error))
    top_items = F.call_function(
        "approx_top_k", F.col("product_id"), F.lit(max_candidates), F.lit(num_counters)
    )
    return (
        shop.lines.filter(F.col("product_id").isNotNull())
        .agg(top_items.alias("leaders"), F.count("*").alias("total_lines"))
        .select(F.inline("leaders").alias("product_id", "n_lines"), "total_lines")
        .filter(F.col("n_lines") >= F.col("total_lines") * (min_share - error))
    )
