"""Test that a hot key holding half of all rows is split across tasks when broadcast joins are disabled."""

import pytest
from pyspark.sql.functions import (
    col,
    floor,
    format_string,
    lag,
    spark_partition_id,
    timestamp_seconds,
    when,
)

from roomair import schemas
from roomair.operators.keyed import join_on
from roomair.operators.placement import join_deployments
from roomair.operators.series import with_bounded_window
from roomair.operators.views import with_daily_stats, with_rolling_co2
from tests.builders import deployment, device, make_dataframe, make_uuid

ROWS = 80_000
SENSORS = 40


@pytest.fixture(autouse=True)
def small_tasks(spark, nothing_is_small):
    """Use Spark's default AQE skew handling, with size thresholds scaled down for the test data."""
    settings = {
        # A partition counts as skewed at five times the median size, so detection needs enough partitions.
        "spark.sql.shuffle.partitions": "48",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_settings.items():
        spark.conf.set(name, value)


def readings(spark, interval_seconds):
    device_number = when(col("id") % 2 == 0, 0).otherwise(
        floor(col("id") / 2) % SENSORS
    )
    return spark.range(0, ROWS, 1, 16).select(
        format_string(make_uuid(0)[:-12] + "%012d", device_number).alias("device_id"),
        timestamp_seconds(1_625_788_800 + col("id") * interval_seconds).alias("time_"),
        *((col("id") * 1.5).alias(metric) for metric in schemas.CLIMATE_METRICS),
    )


def make_single_day_located_readings(spark):
    deployment_cols = {
        "area": col("device_id"),
        "zone": col("device_id"),
        "start_time": col("time_utc"),
    }
    return (
        readings(spark, 1)
        .withColumnRenamed("time_", "time_utc")
        .withColumns(deployment_cols)
    )


def assert_no_skew(df):
    partition_sizes = (
        df.withColumn("task", spark_partition_id())
        .toArrow()
        .to_pandas()
        .task.value_counts()
    )
    assert partition_sizes.sum() == ROWS
    assert partition_sizes.max() < ROWS / 3


def test_deployment_join_avoids_skew(spark):
    devices_df = make_dataframe(spark, schemas.DEVICES, map(device, range(SENSORS)))
    deployments_df = make_dataframe(
        spark, schemas.DEPLOYMENTS, map(deployment, range(SENSORS))
    )
    assert_no_skew(
        join_deployments(readings(spark, 60), devices_df, deployments_df, None, "left")
    )


def test_aggregate_self_join_avoids_skew(spark):
    readings_df = readings(spark, 60)
    assert_no_skew(
        join_on(readings_df, readings_df.groupBy("device_id").count(), ["device_id"])
    )


def test_bounded_window_avoids_skew_on_input_partitioned_by_device(spark):
    partitioned_df = readings(spark, 60).repartition("device_id")
    assert_no_skew(
        with_bounded_window(
            partitioned_df,
            ["device_id"],
            lambda window: {"last": lag("co2").over(window)},
        )
    )


def test_daily_stats_avoid_skew_within_single_day(spark):
    located_df = make_single_day_located_readings(spark)
    assert_no_skew(with_daily_stats(located_df, located_df))


def test_rolling_stats_avoid_skew_within_single_day(spark):
    assert_no_skew(with_rolling_co2(make_single_day_located_readings(spark)))
