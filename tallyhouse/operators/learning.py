"""Small models trained on large tables with Spark ML and applied as column expressions.

The regressions expect non-null, low-cardinality features, such as flags and whole degrees. Rows
with identical features are aggregated into one weighted row, so the table is scanned once and
training iterates only over the aggregated rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.workspace import Workspace

# Just enough regularization to keep weights finite with constant features or perfect separation.
L2_REG_PARAM = 1e-4


def fit_linear_regression(
    df: DataFrame, features: Mapping[str, Column], label: Column
) -> Column:
    """Fit a linear regression and return its prediction expression, or 0 for empty input."""
    train_df = df.groupBy(*_as_doubles(features)).agg(
        F.avg(label).alias("label"), F.count("*").alias("count")
    )
    return _fit_linear_predictor(
        LinearRegression(weightCol="count", regParam=L2_REG_PARAM), train_df, features
    )


def fit_logistic_regression(
    df: DataFrame, features: Mapping[str, Column], label: Column
) -> Column:
    """Fit a logistic regression and return an expression for the probability of a true label."""
    train_df = df.groupBy(
        *_as_doubles(features), label.cast("double").alias("label")
    ).count()
    estimator = LogisticRegression(weightCol="count", regParam=L2_REG_PARAM, maxIter=20)
    return 1 / (1 + F.exp(-_fit_linear_predictor(estimator, train_df, features)))


def fit_kmeans(
    df: DataFrame, feature_cols: Sequence[str], k: int, seed: int = 1
) -> Column:
    """Fit k-means and return an expression for the 0-based index of the nearest centroid."""
    point = F.array(*feature_cols)
    min_point, max_point = df.agg(F.min(point), F.max(point)).first()
    if min_point == max_point:
        # Spark's k-means fails with fewer than two distinct points.
        return F.lit(0)
    features_df = df.select(array_to_vector(point).alias("features"))
    centroids = (
        KMeans(k=k, seed=seed, maxIter=50, tol=1e-2).fit(features_df).clusterCenters()
    )
    distances = F.array(
        *(
            sum(
                (F.col(name) - float(coord)) ** 2
                for name, coord in zip(feature_cols, centroid)
            )
            for centroid in sorted(centroids, key=sum)
        )
    )
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _fit_linear_predictor(
    estimator: LinearRegression | LogisticRegression,
    train_df: DataFrame,
    features: Mapping[str, Column],
) -> Column:
    """Fit the estimator and return its intercept plus the weighted sum of the features."""
    with Workspace(train_df.sparkSession) as workspace:
        # A fixed row order makes the floating-point sums, and so the model, deterministic.
        train_df = workspace.materialize(
            train_df.sortWithinPartitions(*train_df.columns)
        )
        if train_df.isEmpty():
            return F.lit(0.0)
        model = estimator.fit(
            train_df.withColumn("features", array_to_vector(F.array(*features)))
        )
    terms = zip(model.coefficients, _as_doubles(features))
    return sum(
        (float(weight) * value for weight, value in terms), F.lit(model.intercept)
    )


def _as_doubles(features: Mapping[str, Column]) -> list[Column]:
    return [feature.cast("double").alias(name) for name, feature in features.items()]
