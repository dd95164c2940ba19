"""Cluster device-days into indoor climate profiles with k-means."""

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit

from roomair.functions.columns import is_finite
from roomair.functions.times import local_date
from roomair.schemas import CLIMATE_METRICS
from roomair.session import materialize
from roomair.sources.dataset import Dataset


def with_cluster(
    df: DataFrame, feature_cols: Sequence[str], clusters: int
) -> DataFrame:
    """Add a zero-based ``cluster`` column by fitting k-means on the standardized features."""
    if df.isEmpty():
        return df.withColumn("cluster", lit(0))
    stages = [
        VectorAssembler(inputCols=list(feature_cols), outputCol="point"),
        StandardScaler(inputCol="point", outputCol="features", withMean=True),
        # One initialization step per cluster finds enough distinct centroids even with many duplicate points.
        KMeans(
            k=clusters,
            predictionCol="cluster",
            initSteps=clusters,
            maxIter=50,
            tol=0.01,
            seed=1,
        ),
    ]
    return Pipeline(stages=stages).fit(df).transform(df).select(*df.columns, "cluster")


def device_day_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 4, min_readings: int = 30
) -> DataFrame:
    """Return mean CO2, humidity and temperature per device and local day, with the assigned cluster."""
    means = {f"{metric}_mean": avg(metric) for metric in CLIMATE_METRICS}
    daily_df = (
        Dataset(spark, data_dir)
        .clean_readings.filter(is_finite(*CLIMATE_METRICS))
        .groupBy("device_id", local_date("time_").alias("day"))
        .agg(
            count("*").alias("readings"),
            *(mean.alias(name) for name, mean in means.items()),
        )
        .filter(col("readings") >= min_readings)
        .drop("readings")
    )
    return with_cluster(materialize(daily_df, "device-days"), list(means), clusters)
