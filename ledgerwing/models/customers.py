"""Customer segmentation and repeat purchase prediction."""

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwing.models.fitting import FeatureColumns, predict_probability
from ledgerwing.retail.customers import recency_frequency_monetary
from ledgerwing.retail.shop import Shop
from ledgerwing.sources.scratch import materialize

_HISTORY_FEATURES = FeatureColumns(
    ["log_orders", "log_recent_orders", "log_recency", "log_tenure"]
)


def segment_customers(
    shop: Shop, report_date: dt.date | None = None, n_segments: int = 4, seed: int = 0
) -> DataFrame:
    """Cluster customers with k-means on standardized log recency, frequency and monetary value.

    Segments are numbered from 0 in ascending order of spend, so labels are comparable across runs.
    """
    rfm_df = materialize(recency_frequency_monetary(shop, report_date), "buyers")
    spend = F.greatest(F.col("monetary").cast("double"), F.lit(0.0))
    log_features = [F.log1p("recency_days"), F.log("frequency"), F.log1p(spend)]
    n_customers, means, stddevs = rfm_df.agg(
        F.count("*"),
        F.array(*map(F.avg, log_features)),
        F.array(*map(F.stddev_pop, log_features)),
    ).first()
    if n_customers == 0:
        return rfm_df.withColumn("segment", F.lit(0))

    standardized = [
        (feature - mean) / (stddev or 1.0)
        for feature, mean, stddev in zip(log_features, means, stddevs, strict=True)
    ]
    features_df = rfm_df.withColumn("features", array_to_vector(F.array(standardized)))
    # The block solver fails when there are fewer distinct points than clusters.
    model = KMeans(k=n_segments, seed=seed, maxIter=100, tol=0.02, solver="row").fit(
        features_df
    )
    centers = [tuple(reversed(center)) for center in model.clusterCenters()]
    segment_ids = [sorted(centers).index(center) for center in centers]
    return model.transform(features_df).select(
        *rfm_df.columns, F.get(F.lit(segment_ids), "prediction").alias("segment")
    )


def predict_repeat_purchases(shop: Shop, cutoff: dt.date, months: int = 6) -> DataFrame:
    """Predict each existing customer's probability of reordering within ``months`` of the cutoff.

    The model trains on a snapshot taken ``months`` earlier, so all its labels are known by the
    cutoff. The returned ``ordered_again`` is the actual outcome and is not used for training.
    """
    train_df = _build_customer_features(
        shop, F.add_months(F.lit(cutoff), -months), months
    )
    test_df = _build_customer_features(shop, F.lit(cutoff), months)
    return predict_probability(
        train_df, test_df, _HISTORY_FEATURES, "ordered_again"
    ).select(
        "customer_id",
        "past_orders",
        "ordered_again",
        F.col("prediction").alias("probability"),
    )


def _build_customer_features(shop: Shop, cutoff: Column, months: int) -> DataFrame:
    """Build per-customer features from orders before the cutoff, plus the repeat purchase label."""
    order_date = F.col("order_date")
    past_date = F.when(order_date < cutoff, order_date)
    return shop.per_customer(
        F.count(past_date).alias("past_orders"),
        F.log1p(F.count(past_date)).alias("log_orders"),
        F.log1p(F.count_if(past_date >= F.add_months(cutoff, -months))).alias(
            "log_recent_orders"
        ),
        F.log1p(F.datediff(cutoff, F.max(past_date)) / 30).alias("log_recency"),
        F.log1p(F.datediff(cutoff, F.min(past_date)) / 30).alias("log_tenure"),
        F.bool_or(order_date >= cutoff).alias("ordered_again"),
        where=order_date < F.add_months(cutoff, months),
    ).filter(F.col("past_orders") > 0)
