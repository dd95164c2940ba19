"""Forecast each sensor's CO2 30 minutes ahead so that rooms can be ventilated in time.

The model is a linear regression on the current value's deviations from its trailing means. It predicts
the change without using the absolute level as a feature, so stable CO2 gives a flat forecast even in
unseen room types. It minimizes absolute error for robustness to spikes.
"""

from collections.abc import Iterable
from datetime import UTC, datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, zeroifnull

from roomair.functions.times import MICROS, MINUTE, add_seconds, timestamp_literal
from roomair.operators.series import time_range_window, with_bounded_window
from roomair.plans.inputs import load_co2_series
from roomair.session import cached
from roomair.sources.dataset import Dataset

HORIZON = 30 * MINUTE

_MEAN_MINUTES = (4, 10, 30, 90)
_LOOKBACK_SECONDS = max(_MEAN_MINUTES) * MINUTE
# Sensor measurement range in ppm. Out-of-range values are faults and are clamped for modelling.
_SENSOR_RANGE = (0.0, 10_000.0)
# Deviations from a trailing mean beyond this many ppm are fitted with a separate slope.
_TYPICAL_DEVIATION = 100.0
# Residuals below this many ppm are treated as sensor noise and weighted equally.
_NOISE = 10.0
_REWEIGHTINGS = 2


def _clamp(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))


def _clamped_co2(co2: str) -> Column:
    return _clamp(col(co2), *_SENSOR_RANGE)


def _features() -> dict[str, Column]:
    features = {}
    for minutes in _MEAN_MINUTES:
        deviation = col(f"above_mean_{minutes}")
        features[f"departure_{minutes}"] = deviation
        features[f"rise_{minutes}"] = greatest(deviation, lit(0.0))
        features[f"usual_{minutes}"] = _clamp(
            deviation, -_TYPICAL_DEVIATION, _TYPICAL_DEVIATION
        )
    return features


def _predicted_change(
    model: LinearRegressionModel, features: Iterable[Column]
) -> Column:
    terms = (
        feature * coef
        for feature, coef in zip(features, model.coefficients.tolist(), strict=True)
    )
    return sum(terms, lit(model.intercept))


def with_context(readings: DataFrame) -> DataFrame:
    """Add trailing-mean deviations and the forecast target ``actual_co2``, if known, to finite CO2 readings."""
    co2 = _clamped_co2("co2")

    def build_window_cols(window: WindowSpec) -> dict[str, Column]:
        def trailing_total(aggregate: Column, minutes: int) -> Column:
            # Subtract running totals: Spark updates expanding frames incrementally but recomputes sliding ones.
            preceding_window = window.rangeBetween(
                Window.unboundedPreceding, -minutes * MINUTE * MICROS - 1
            )
            return aggregate.over(window) - zeroifnull(aggregate.over(preceding_window))

        deviations = {
            f"above_mean_{minutes}": co2
            - trailing_total(F.sum(co2), minutes) / trailing_total(count("*"), minutes)
            for minutes in _MEAN_MINUTES
        }
        return deviations | {
            "actual_co2": F.max("co2").over(time_range_window(window, HORIZON, HORIZON))
        }

    return with_bounded_window(
        readings,
        ["device_id"],
        build_window_cols,
        before=_LOOKBACK_SECONDS,
        after=HORIZON,
    )


def train(readings: DataFrame) -> Column:
    """Fit the model on finite CO2 readings and return a forecast expression over ``with_context`` columns.

    Iteratively reweighted least squares approximates least absolute deviations, with one pass over the
    data per fit. Falls back to the current CO2 value if there are no training examples.
    """
    features = _features()
    change = _clamped_co2("actual_co2") - _clamped_co2("co2")
    labelled_df = with_context(readings).filter(col("actual_co2").isNotNull())
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    regression = LinearRegression(
        labelCol="change", weightCol="weight", fitIntercept=False, regParam=1e-3
    )

    with cached(
        labelled_df.withColumns({**features, "change": change}).select(
            *features, "change"
        )
    ) as train_df:
        if train_df.isEmpty():
            return col("co2")
        weight = lit(1.0)
        for _ in range(1 + _REWEIGHTINGS):
            model = regression.fit(
                assembler.transform(train_df.withColumn("weight", weight))
            )
            abs_error = F.abs(
                col("change") - _predicted_change(model, map(col, features))
            )
            weight = 1 / greatest(abs_error, lit(_NOISE))
    return col("co2") + _predicted_change(model, features.values())


def co2_forecast(
    spark: SparkSession,
    data_dir: str,
    train_before: datetime = datetime(2021, 10, 1, tzinfo=UTC),
) -> DataFrame:
    """Train on readings before ``train_before`` and score the remaining readings that have a known target."""
    readings_df = load_co2_series(Dataset(spark, data_dir))
    cutoff = timestamp_literal(train_before)
    forecast = train(readings_df.filter(col("time_") < cutoff))
    recent_df = readings_df.filter(
        col("time_") >= add_seconds(cutoff, -_LOOKBACK_SECONDS)
    )
    test_df = with_context(recent_df).filter(
        (col("time_") >= cutoff) & col("actual_co2").isNotNull()
    )
    return test_df.select(
        "device_id", "time_", "co2", "actual_co2", forecast.alias("predicted_co2")
    )
