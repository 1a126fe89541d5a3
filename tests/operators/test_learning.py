import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.learning import (
    fit_kmeans,
    fit_logistic_regression,
    fit_linear_regression,
)
from tests.helpers import collect_tuples


@pytest.fixture
def features(spark):
    return {"step": F.col("id") % 5, "constant": F.lit(1)}


def collect_predictions(spark, model):
    return [value for (value,) in collect_tuples(spark.range(5).select(model))]


def test_linear_regression_recovers_linear_function(spark, features):
    model = fit_linear_regression(spark.range(1000), features, 3 + 2 * features["step"])
    assert collect_predictions(spark, model) == pytest.approx(
        [3, 5, 7, 9, 11], abs=0.01
    )


def test_logistic_regression_is_confident_on_linearly_separable_data(spark, features):
    model = fit_logistic_regression(
        spark.range(1_000_000), features, features["step"] > 2
    )
    assert collect_predictions(spark, model) == pytest.approx([0, 0, 0, 1, 1], abs=0.05)


@pytest.mark.parametrize("flag", [True, False])
def test_predicts_constant_label_exactly(spark, features, flag):
    df = spark.range(10)
    assert (
        collect_predictions(spark, fit_logistic_regression(df, features, F.lit(flag)))
        == [flag] * 5
    )
    assert (
        collect_predictions(
            spark, fit_linear_regression(df, features, F.lit(int(flag)))
        )
        == [flag] * 5
    )


def test_kmeans_assigns_cluster_ids_in_ascending_centroid_order(spark):
    points_df = spark.range(90).selectExpr(
        "id % 3 AS group", "id % 3 * 100 + id / 90 AS x", "1D AS y"
    )
    clustered_df = points_df.select("group", fit_kmeans(points_df, ["x", "y"], 3))
    assert set(collect_tuples(clustered_df)) == {(0, 0), (1, 1), (2, 2)}
