"""Logistic regression that returns the fitted model as a column expression."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, exp, lit

from daytally.session import cached

REG_PARAM = 0.01
# Floating-point summation order is nondeterministic, so the last digits of fitted weights vary.
WEIGHT_DECIMALS = 5


def fit_logistic_regression(
    df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Column:
    """Fit the boolean `label_col` on non-null `feature_cols` and return a probability column.

    If either class is missing, no model is fitted. The probability falls back to the
    Laplace-smoothed positive rate, which is 0.5 for empty input.
    """
    assembled = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(df)
    with cached(
        assembled.select("features", col(label_col).cast("double").alias("label"))
    ) as training:
        total, positive = training.agg(count("*"), count_if(col("label") == 1)).first()
        if positive in (0, total):
            return lit((positive + 1) / (total + 2))
        model = GeneralizedLinearRegression(family="binomial", regParam=REG_PARAM).fit(
            training
        )

    logit = lit(round(model.intercept, WEIGHT_DECIMALS))
    for name, weight in zip(
        feature_cols, model.coefficients.toArray().tolist(), strict=True
    ):
        logit += col(name) * round(weight, WEIGHT_DECIMALS)
    return 1 / (1 + exp(-logit))
