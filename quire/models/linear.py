"""Linear models for manually entered data, trained with Spark ML.

Training aggregates statistics whose size depends only on the features, so it scales like a scan.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.sources.scratch import stage

# Each categorical value gets a coefficient. Hashing into this many buckets bounds the model size.
CATEGORY_HASH_BUCKETS = 1 << 20
# Ridge penalty as a pseudo-count of rows: it shrinks rare values and barely affects frequent ones.
_PRIOR_ROWS = 3.0
# Huber threshold: log-scale residuals above this are penalized linearly, not quadratically.
_OUTLIER_ERROR = 0.25
_REWEIGHT_ITERATIONS = 1

Features = Sequence[Column]


def assign_split(label: Column) -> Column:
    """Return ``unknown`` if unlabelled, ``test`` for every fifth row number, else ``train``."""
    is_test = F.col("row_no") % 5 == 0
    return F.when(label.isNull(), "unknown").when(is_test, "test").otherwise("train")


def log_ratio(
    value: Column, typical: float, spread: float
) -> tuple[Column, Column, Column]:
    """Split ``log(value / typical)`` into three additive features, for positive, finite values.

    Returns the log ratio clipped to a factor of ``spread``, the excess above and the excess below.
    Each gets its own coefficient, so a misplaced decimal point cannot bias the fit for inliers.
    """
    ratio = F.when((value > 0) & (value < math.inf), F.log(value) - math.log(typical))
    upper_tail = F.greatest(ratio - math.log(spread), F.lit(0.0))
    lower_tail = F.least(ratio + math.log(spread), F.lit(0.0))
    return ratio - upper_tail - lower_tail, upper_tail, lower_tail


class _DesignMatrix:
    """Input rows with a ``label`` and sparse ``features``, plus training set statistics.

    Missing numeric features are imputed as 0 with a missing indicator, so they should be centred.
    """

    def __init__(
        self, df: DataFrame, label: Column, numbers: Features, categories: Features
    ) -> None:
        buckets = [
            F.when(
                value.isNotNull(),
                F.pmod(F.xxhash64(F.lit(i), value), F.lit(CATEGORY_HASH_BUCKETS)),
            )
            for i, value in enumerate(categories)
        ]
        imputed = [F.nvl(feature.cast("double"), F.lit(0.0)) for feature in numbers]
        model_columns = {
            "label": label.cast("double"),
            "numbers": F.array(
                *imputed, *[feature.isNull().cast("double") for feature in numbers]
            ),
            "slots": F.array_compact(F.array(*buckets)).cast("array<string>"),
        }
        self.rows = stage(df.withColumns(model_columns))
        label_stats = _filter_train_rows(self.rows).agg(
            F.count("*"), F.min("label"), F.max("label")
        )
        self.size, self.low, self.high = label_stats.first()

    def with_features(self) -> DataFrame:
        encoder = CountVectorizer(
            inputCol="slots", outputCol="one_hot", vocabSize=CATEGORY_HASH_BUCKETS
        )
        encoded = encoder.fit(_filter_train_rows(self.rows)).transform(self.rows)
        assembler = VectorAssembler(
            inputCols=["terms", "one_hot"], outputCol="features"
        )
        return assembler.transform(
            encoded.withColumn("terms", array_to_vector("numbers"))
        )


def _filter_train_rows(df: DataFrame) -> DataFrame:
    return df.filter("split = 'train'")


def predict_quantity(
    df: DataFrame, known: str, output: str, numbers: Features, categories: Features
) -> DataFrame:
    """Fit a regression for a positive target on the training split and predict it for all rows.

    The model is log-linear. Iterative reweighting makes it robust to misparsed and mistyped
    labels, and predictions are clipped to the range seen in training.
    """
    design = _DesignMatrix(df, F.log(known), numbers, categories)
    if design.low == design.high:
        return design.rows.select(
            *df.columns, F.exp(F.lit(design.low or 0.0)).alias(output)
        )

    penalty = _PRIOR_ROWS / design.size
    estimator = LinearRegression(
        regParam=penalty, standardization=False, weightCol="weight"
    )
    weighted_df = stage(design.with_features()).withColumn("weight", F.lit(1.0))
    error = F.greatest(F.expr("abs(label - prediction)"), F.lit(_OUTLIER_ERROR))
    for _ in range(1 + _REWEIGHT_ITERATIONS):
        predictions = estimator.fit(_filter_train_rows(weighted_df)).transform(
            weighted_df
        )
        weighted_df = predictions.withColumn("weight", _OUTLIER_ERROR / error).drop(
            "prediction"
        )
    clipped = F.least(F.greatest("prediction", F.lit(design.low)), F.lit(design.high))
    return predictions.select(*df.columns, F.exp(clipped).alias(output))


def predict_probability(
    df: DataFrame, known: str, output: str, numbers: Features, categories: Features
) -> DataFrame:
    """Fit a binary classifier on the training split and add the positive-class probability."""
    design = _DesignMatrix(df, F.col(known), numbers, categories)
    if design.low == design.high:
        constant = F.lit(0.5 if design.low is None else design.low)
        return design.rows.select(*df.columns, constant.alias(output))

    penalty = _PRIOR_ROWS / design.size
    features_df = design.with_features()
    estimator = LogisticRegression(
        regParam=penalty, standardization=False, maxIter=25, tol=1e-4
    )
    predictions = estimator.fit(_filter_train_rows(features_df)).transform(features_df)
    return predictions.select(
        *df.columns, vector_to_array("probability")[1].alias(output)
    )
