"""Train a classifier on sensor-reported air quality labels so that missing labels can be imputed."""

from datetime import UTC, datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit, lower, rint, when

from roomair.functions.columns import is_finite
from roomair.functions.times import timestamp_literal
from roomair.schemas import CLIMATE_METRICS
from roomair.session import materialize
from roomair.sources.dataset import Dataset

# Sensor-reported labels, ordered from best to worst.
LABELS = ["excellent", "good", "fair", "poor"]
# Bin widths in ppm, % and degrees Celsius, all finer than sensor accuracy.
_GRID_STEPS = {"co2": 10.0, "humidity": 2.0, "temperature": 0.5}


def with_label(readings: DataFrame) -> DataFrame:
    """Add a ``label`` column: lowercased ``air_quality`` if it is in ``LABELS``, otherwise null."""
    label = lower("air_quality")
    return readings.withColumn("label", when(label.isin(LABELS), label))


def train(labelled_df: DataFrame) -> PipelineModel:
    """Fit a decision tree on readings with finite metrics. Sensor labels are threshold-based, which suits a tree.

    Readings are binned and counted first, so the tree's repeated passes scan few rows at any input size.
    """
    binned_cols = [
        (rint(col(metric) / step) * step).alias(metric)
        for metric, step in _GRID_STEPS.items()
    ]
    counts_df = materialize(
        labelled_df.filter(col("label").isNotNull())
        .groupBy("label", *binned_cols)
        .count(),
        "labels",
    )
    if counts_df.isEmpty():
        raise ValueError("There are no labelled readings to learn from")
    label_metadata = {"ml_attr": {"type": "nominal", "vals": LABELS}}
    label_index = (array_position(lit(LABELS), col("label")) - 1).alias(
        "class", metadata=label_metadata
    )
    assembler = VectorAssembler(inputCols=list(CLIMATE_METRICS), outputCol="features")
    tree = DecisionTreeClassifier(
        labelCol="class", weightCol="count", maxDepth=5, maxBins=256, seed=1
    )
    return Pipeline(stages=[assembler, tree]).fit(
        counts_df.select(*CLIMATE_METRICS, "count", label_index)
    )


def predict(model: PipelineModel, readings: DataFrame) -> DataFrame:
    """Add a ``predicted_label`` column. The readings must have finite metrics."""
    predicted_label = lit(LABELS)[col("prediction").cast("int")]
    return model.transform(readings).select(
        *readings.columns, predicted_label.alias("predicted_label")
    )


def air_quality_classifier(
    spark: SparkSession,
    data_dir: str,
    train_before: datetime = datetime(2021, 10, 1, tzinfo=UTC),
) -> DataFrame:
    """Train on labelled readings before ``train_before`` and predict labels for readings from then on."""
    readings_df = with_label(
        Dataset(spark, data_dir).clean_readings.filter(is_finite(*CLIMATE_METRICS))
    )
    is_train = col("time_") < timestamp_literal(train_before)
    predictions_df = predict(
        train(readings_df.filter(is_train)), readings_df.filter(~is_train)
    )
    return predictions_df.select("device_id", "time_", "label", "predicted_label")
