"""Linear regression of order line quantity on discount."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwing.functions.decimals import ratio
from ledgerwing.retail.shop import Shop


def fit_discount_response(shop: Shop) -> DataFrame:
    """Fit a least-squares regression of quantity on discount per category, excluding returns.

    The sums of squares are exact integers. They can be pre-aggregated per product before joining
    the catalog, and a category with constant values has a variance of exactly zero.
    """
    discount_pct = F.zeroifnull((F.col("discount") * 100).cast("long"))
    quantity = F.col("quantity").cast("long")
    terms = {
        "n": F.lit(1),
        "x": discount_pct,
        "y": quantity,
        "xx": discount_pct * discount_pct,
        "xy": discount_pct * quantity,
        "yy": (quantity * quantity).cast("decimal(19,0)"),
    }

    def exact_sum(name: str) -> Column:
        return F.sum(name).cast("decimal(38,0)")

    def scaled_covariance(a: str, b: str) -> Column:
        return exact_sum("n") * exact_sum(a + b) - exact_sum(a) * exact_sum(b)

    slope_per_pct = ratio(scaled_covariance("x", "y"), scaled_covariance("x", "x"))
    intercept = ratio(
        exact_sum("y") * exact_sum("xx") - exact_sum("x") * exact_sum("xy"),
        scaled_covariance("x", "x"),
    )
    sums = [F.sum(term).alias(name) for name, term in terms.items()]
    return (
        shop.per_product(*sums, where=F.col("quantity") > 0)
        .groupBy("category")
        .agg(
            F.sum("n").alias("n_lines"),
            (slope_per_pct * 100).alias("slope"),
            intercept.alias("intercept"),
            (
                slope_per_pct
                * ratio(scaled_covariance("x", "y"), scaled_covariance("y", "y"))
            ).alias("r_squared"),
        )
    )
