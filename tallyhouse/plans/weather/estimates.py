"""Models that impute missing values in weather readings.

Each job assigns every reading a ``subset``: ``missing`` if the label is null, ``test`` if it is
known but held out (every fifth day of the month), and ``train`` otherwise.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import look_up
from tallyhouse.operators.learning import fit_logistic_regression, fit_linear_regression
from tallyhouse.plans.weather.current import clean_temperature
from tallyhouse.workspace import Workspace

MODEL_INPUTS = ("station_number", "max_temperature", "known_min", "rain", "snow")
HOLDOUT_DAY_INTERVAL = 5
# Shrinkage prior: a station's offset gets half weight at this many training readings.
STATION_PRIOR_READINGS = 3
# Knots of the snow model's piecewise linear temperature features, in degrees Fahrenheit.
SNOW_TEMPERATURE_KNOTS = (20, 32, 38, 44, 56)
MAX_TEMPERATURE_SPREAD = 30


def estimate_minimums(inserts: DataFrame) -> DataFrame:
    """Return ``estimated_min`` and ``known_min`` for every reading with a valid maximum.

    The model predicts the daily spread between maximum and minimum, which cloud cover narrows,
    using linear regression plus a per-station offset.
    """
    readings = _prepare_model_data(inserts, wanted="known_min")
    train_df = readings.filter(F.col("subset") == "train")
    spread = F.col("max_temperature") - F.col("known_min")
    has_precipitation = _is_true("rain") | _is_true("snow")
    features = {
        "wet": has_precipitation,
        "maybe_rain": ~has_precipitation & F.isnull("rain"),
        "maybe_snow": ~has_precipitation & F.isnull("snow"),
        "warmth": F.rint("max_temperature") / 100,
    }
    predicted_spread = fit_linear_regression(train_df, features, spread)
    offsets = train_df.groupBy("station_number").agg(
        (
            F.sum(spread - predicted_spread) / (F.count("*") + STATION_PRIOR_READINGS)
        ).alias("offset")
    )
    estimate = F.col("max_temperature") - predicted_spread - F.zeroifnull("offset")
    return look_up(readings, offsets, "station_number", "left").select(
        "row_id", "subset", "known_min", estimate.alias("estimated_min")
    )


def estimate_snow(inserts: DataFrame) -> DataFrame:
    """Predict ``snow_probability`` by logistic regression for every reading with a valid maximum.

    Snow requires low temperatures and cloud cover. When no rain is reported, a narrow temperature
    spread serves as a proxy for cloud cover.
    """
    readings = _prepare_model_data(inserts, wanted="snow")
    max_temp = F.rint("max_temperature")
    spread = F.rint(F.col("max_temperature") - F.col("known_min"))
    no_rain = ~_is_true("rain")
    features = {
        "rain": _is_true("rain"),
        "maybe_rain": F.isnull("rain"),
        "spread_unknown": no_rain & spread.isNull(),
        "spread": _min_max_scale(F.when(no_rain, spread), 0, MAX_TEMPERATURE_SPREAD),
    }
    for low, high in zip(SNOW_TEMPERATURE_KNOTS, SNOW_TEMPERATURE_KNOTS[1:]):
        features[f"warmer_than_{low}"] = _min_max_scale(max_temp, low, high)
    train_df = readings.filter(F.col("subset") == "train")
    probability = fit_logistic_regression(train_df, features, F.col("snow"))
    return readings.select(
        "row_id", "subset", "snow", probability.alias("snow_probability")
    )


def _prepare_model_data(inserts: DataFrame, wanted: str) -> DataFrame:
    """Materialize the distinct readings with a valid maximum, adding ``known_min`` and ``subset``."""
    subset = (
        F.when(F.isnull(wanted), "missing")
        .when(F.col("day") % HOLDOUT_DAY_INTERVAL == 0, "test")
        .otherwise("train")
    )
    return Workspace(inserts.sparkSession).materialize(
        inserts.filter(clean_temperature("max_temperature").isNotNull())
        .withColumn("known_min", clean_temperature("min_temperature"))
        .select("row_id", subset.alias("subset"), *MODEL_INPUTS)
        .distinct()
    )


def _is_true(col_name: str) -> Column:
    return F.col(col_name).eqNullSafe(True)


def _min_max_scale(value: Column, low: float, high: float) -> Column:
    """Clip ``value`` to ``[low, high]`` and scale it linearly to [0, 1]. Null maps to 0."""
    return (F.least(F.greatest(value, F.lit(low)), F.lit(high)) - low) / (high - low)
