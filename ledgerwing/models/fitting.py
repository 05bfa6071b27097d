"""Robust linear and logistic regression with MLlib, handling small or single-class training sets.

Duplicate training rows are collapsed into one weighted example to keep each iteration fast.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwing.sources.scratch import materialized

_RIDGE_PENALTY = 1e-4
_IRLS_ITERATIONS = 4


@dataclass(frozen=True)
class FeatureColumns:
    """Names of the numeric (non-null) and categorical (nullable) feature columns."""

    numeric: Sequence[str]
    categorical: Sequence[str] = ()

    @property
    def names(self) -> list[str]:
        return [*self.numeric, *self.categorical]

    def encoder(self, examples_df: DataFrame) -> Callable[[DataFrame], DataFrame]:
        """Fit the encoding pipeline and return a function that adds the ``features`` vector.

        Every category in ``examples_df``, including null, is one-hot encoded. Unseen categories
        are encoded as all zeros.
        """
        text_cols, index_cols, vector_cols = (
            [f"{name}_{suffix}" for name in self.categorical]
            for suffix in ("text", "index", "vector")
        )
        text_exprs = {
            text_col: F.to_json(F.array(name))
            for text_col, name in zip(text_cols, self.categorical)
        }
        stages = [
            VectorAssembler(
                inputCols=[*self.numeric, *vector_cols], outputCol="features"
            )
        ]
        if self.categorical:
            stages[:0] = [
                StringIndexer(
                    inputCols=text_cols, outputCols=index_cols, handleInvalid="keep"
                ),
                OneHotEncoder(inputCols=index_cols, outputCols=vector_cols),
            ]
        pipeline_model = Pipeline(stages=stages).fit(
            examples_df.withColumns(text_exprs)
        )
        return lambda df: pipeline_model.transform(df.withColumns(text_exprs))


def predict_probability(
    training: DataFrame, df: DataFrame, features: FeatureColumns, label: str
) -> DataFrame:
    """Fit a logistic regression and add ``prediction``, the probability of a true label, to ``df``."""
    with _materialize_examples(
        training, features, F.col(label).cast("int")
    ) as examples_df:
        class_counts = dict(examples_df.groupBy("label").sum("count").collect())
        if len(class_counts) < 2:
            # A classifier needs both classes, so fall back to the smoothed positive rate.
            positive_rate = (class_counts.get(1, 0) + 0.5) / (
                sum(class_counts.values()) + 1
            )
            return df.withColumn("prediction", F.lit(positive_rate))
        regression = LogisticRegression(
            weightCol="count", regParam=_RIDGE_PENALTY, standardization=False, tol=1e-4
        )
        encode = features.encoder(examples_df)
        model = regression.fit(encode(examples_df))
    probability = vector_to_array(F.col("probability"))[1]
    return model.transform(encode(df)).select(
        *df.columns, probability.alias("prediction")
    )


def predict_value(
    training: DataFrame,
    df: DataFrame,
    features: FeatureColumns,
    label: str,
    huber_delta: float,
) -> DataFrame:
    """Fit a robust linear regression and add its ``prediction`` to ``df``.

    The label should be centered near 0, which is also the prediction if ``training`` is empty.
    The fit approximates the Huber loss with iteratively reweighted least squares (IRLS): residuals
    beyond ``huber_delta`` are downweighted to cap their influence. Labels are not clipped.
    """
    with _materialize_examples(
        training, features, F.col(label).cast("double")
    ) as examples_df:
        min_label, max_label = examples_df.agg(F.min("label"), F.max("label")).first()
        if min_label == max_label:
            return df.withColumn("prediction", F.lit(min_label or 0.0))
        encode = features.encoder(examples_df)
        encoded_df = encode(examples_df)
        weight_divisor = F.greatest(
            F.abs(F.col("label") - F.col("prediction")) / huber_delta, F.lit(1.0)
        )
        regression = LinearRegression(weightCol="weight", regParam=_RIDGE_PENALTY)
        fitted_df = encoded_df.withColumn("prediction", F.lit(0.0))
        for _ in range(_IRLS_ITERATIONS):
            weighted_df = fitted_df.select(
                "features", "label", (F.col("count") / weight_divisor).alias("weight")
            )
            model = regression.fit(weighted_df)
            fitted_df = model.transform(encoded_df)
    return model.transform(encode(df)).select(*df.columns, "prediction")


@contextmanager
def _materialize_examples(
    training: DataFrame, features: FeatureColumns, label: Column
) -> Iterator[DataFrame]:
    counts_df = training.groupBy(*features.names, label.alias("label")).count()
    # Sort for reproducibility: rounding error depends on row order and grows with each iteration.
    with materialized(
        counts_df.sortWithinPartitions(counts_df.columns), "examples"
    ) as examples_df:
        yield examples_df
