"""Logistic regression on low-cardinality features."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_repeat, col, expr, lit


def fit_logistic(
    counts: DataFrame, features: Sequence[str], label: str
) -> LogisticRegressionModel:
    """Fit a model on rows weighted by ``count``. ``features`` are SQL expressions.

    Pre-aggregating identical examples means the source data is scanned once, and the optimizer
    iterates over a table whose size doesn't grow with the input.
    """
    examples = counts.select(
        array(*[expr(f"double({feature})") for feature in features]).alias("values"),
        col(label).cast("double").alias("label"),
        "count",
    )
    # Laplace smoothing: add one all-zero example per class so single-class data can still be fit.
    prior = counts.sparkSession.range(2, numPartitions=1).select(
        array_repeat(lit(0.0), len(features)), col("id").cast("double"), lit(1)
    )
    training_data = examples.union(prior).withColumn(
        "features", array_to_vector("values")
    )
    return LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-4).fit(
        training_data
    )


def probability(model: LogisticRegressionModel, features: Sequence[str]) -> Column:
    """Return the positive-class probability as a SQL expression over the training features."""
    terms = [
        f"{weight:.17e} * double({f})"
        for weight, f in zip(model.coefficients, features)
    ]
    return expr(f"1 / (1 + exp(-({model.intercept:.17e} + {' + '.join(terms)})))")
