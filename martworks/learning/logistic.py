"""Logistic regression on column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, exp, lit

from martworks.session import cached

L2_PENALTY = 1e-3
MAX_ITERATIONS = 30
TOLERANCE = 1e-4


def fit_logistic_regression(
    df: DataFrame, label: Column, features: Sequence[Column]
) -> Column:
    """Fit a logistic regression and return the probability of ``label`` as an expression over the feature columns.

    Scoring then runs as plain column arithmetic during the scan. Features must not be null. If the training
    data does not contain both classes, return the Laplace-smoothed positive rate as a constant.
    """
    feature_vector = array_to_vector(
        array(*[feature.cast("double") for feature in features])
    )
    with cached(
        df.select(label.cast("double").alias("label"), feature_vector.alias("features"))
    ) as train_df:
        row_count, positive_count = train_df.agg(
            count("*"), count_if(col("label") == 1)
        ).first()
        if positive_count in (0, row_count):
            return lit((positive_count + 1) / (row_count + 2))
        model = LogisticRegression(
            regParam=L2_PENALTY, maxIter=MAX_ITERATIONS, tol=TOLERANCE
        ).fit(train_df)
    terms = (
        feature * float(weight)
        for feature, weight in zip(features, model.coefficients.toArray())
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
