"""Helpers for fitting a linear model on training data and scoring another DataFrame.

Both models have a unique optimum and are solved from aggregate sums in a few passes. The result is
therefore independent of partitioning, and no random seed is needed.
"""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    expr,
    greatest,
    lit,
    log1p,
    posexplode,
)

from tierwright.functions.columns import ColumnOrName, as_column

_RIDGE_PENALTY = 1e-3


def feature_array(cols: Sequence[ColumnOrName]) -> Column:
    """Build the `features` array column used by the prediction functions. Values must not be null."""
    return array(*(as_column(col).cast("double") for col in cols)).alias("features")


def log_size(amount: ColumnOrName) -> Column:
    """Return ln(1 + amount), treating null and negative amounts as 0."""
    return log1p(greatest(amount, lit(0)))


def with_predicted_probability(
    df: DataFrame, train_df: DataFrame, label_col: ColumnOrName, output_col: str
) -> DataFrame:
    """Fit a logistic regression on `train_df` and add the predicted probability of the binary label to `df`."""
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=_RIDGE_PENALTY, tol=1e-3
    )
    return _with_prediction(
        df, train_df, label_col, output_col, estimator, uninformed=0.5
    )


def with_predicted_value(
    df: DataFrame, train_df: DataFrame, label_col: ColumnOrName, output_col: str
) -> DataFrame:
    """Fit a least-squares regression on `train_df` and add the predicted value of the numeric label to `df`."""
    estimator = GeneralizedLinearRegression(family="gaussian", regParam=_RIDGE_PENALTY)
    return _with_prediction(
        df, train_df, label_col, output_col, estimator, uninformed=0.0
    )


def _with_prediction(
    df: DataFrame,
    train_df: DataFrame,
    label_col: ColumnOrName,
    output_col: str,
    estimator: Estimator,
    uninformed: float,
) -> DataFrame:
    """Fit `estimator` on `train_df` and add its predictions to `df` as `output_col`.

    Constant features are dropped because they carry no information and would make the system singular.
    If no model can be fitted, the prediction falls back to a constant: `uninformed` when the training set is
    empty, or the label mean when the label or all features are constant.
    """
    train_df = train_df.select(
        "features", as_column(label_col).cast("double").alias("label")
    )
    column_stats = sorted(
        train_df.select(
            posexplode(array_append("features", F.col("label"))).alias(
                "position", "value"
            )
        )
        .groupBy("position")
        .agg(expr("avg(value) AS mean"), expr("min(value) < max(value) AS varies"))
        .collect()
    )
    if not column_stats:
        return df.withColumn(output_col, lit(uninformed))
    *feature_stats, label_stats = column_stats
    varying_features = [
        F.col("features")[stats.position] for stats in feature_stats if stats.varies
    ]
    if not (label_stats.varies and varying_features):
        return df.withColumn(output_col, lit(label_stats.mean))
    feature_vector = array_to_vector(array(*varying_features))
    model = estimator.fit(
        train_df.withColumn("features", feature_vector)
    ).setPredictionCol(output_col)
    return model.transform(df.withColumn("features", feature_vector))
