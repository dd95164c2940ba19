"""Reports on the placement sheet: device history, data quality issues and per-placement statistics."""

from datetime import datetime
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    try_divide,
    when,
)

from roomair.functions.columns import first_matching_case, is_finite
from roomair.functions.times import local_date
from roomair.operators.keyed import join_on
from roomair.operators.placement import (
    PLACEMENT_BLOCK_SECONDS,
    PLACEMENT_KEY,
    co2_excess,
)
from roomair.operators.series import with_row_number, with_preceding_aggregates
from roomair.operators.statistics import exact_quantiles, most_frequent
from roomair.plans.inputs import (
    load_readings_with_location,
    load_placed_readings,
    load_placed_co2,
)
from roomair.sources.dataset import Dataset


def device_placement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's placements, numbered newest first. A device with no placements gets one row."""
    dataset = Dataset(spark, data_dir)
    detail_columns = ("start_time", "end_time", "site", "area", "room", "zone")
    ranked_placements = with_row_number(
        dataset.deployments.select("serial_number", *detail_columns),
        ["serial_number"],
        ["start_time"],
        "latest_",
        descending=True,
        block_seconds=PLACEMENT_BLOCK_SECONDS,
    )
    # Use an inner join plus an anti join: an outer join could not split a skewed key (a sensor with many placements).
    unplaced_devices = dataset.devices.join(
        dataset.deployments.select("serial_number").distinct(),
        "serial_number",
        "left_anti",
    )
    history = dataset.devices.join(ranked_placements, "serial_number").unionByName(
        unplaced_devices.withColumn("latest_", lit(1)), allowMissingColumns=True
    )
    return history.select(
        "device_id", "serial_number", "verbose_name", *detail_columns, "latest_"
    )


def placement_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find placements that duplicate readings or leave them without a location.

    The ``issue`` is ``inverted`` for a period that ends before it starts. Any other period is compared
    with the latest end time of the sensor's earlier periods (``covered_until``, null if any is open-ended)
    and classified as an ``overlap``, a ``handover`` (it starts exactly at that time) or a ``gap``.
    """
    is_inverted = coalesce(col("end_time") < col("start_time"), lit(False))
    periods = with_preceding_aggregates(
        Dataset(spark, data_dir).deployments.select(*PLACEMENT_KEY, "end_time"),
        ["serial_number"],
        ["start_time"],
        {
            "any_open": (F.max, isnull("end_time")),
            "reach": (F.max, when(~is_inverted, col("end_time"))),
        },
        block_seconds=PLACEMENT_BLOCK_SECONDS,
    )
    any_open = col("any_open")
    max_prior_end = col("reach")
    start = col("start_time")
    issue = first_matching_case(
        {
            "inverted": is_inverted,
            "overlap": any_open | (max_prior_end > start),
            "handover": max_prior_end == start,
            "gap": max_prior_end < start,
        }
    )
    covered_until = when(~is_inverted & ~any_open, max_prior_end)
    return periods.filter(issue.isNotNull()).select(
        *PLACEMENT_KEY,
        "end_time",
        issue.alias("issue"),
        covered_until.alias("covered_until"),
    )


def unplaced_readings(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Summarize readings with no location by device and reason, to help fix the device registry or the sheet."""
    dataset = Dataset(spark, data_dir)
    first_starts = dataset.deployments.groupBy("serial_number").agg(
        F.min("start_time").alias("first_start")
    )
    unmatched_readings = (
        load_readings_with_location(dataset, as_of)
        .filter(isnull("start_time"))
        .withColumnRenamed("time_utc", "time_")
    )
    reason = first_matching_case(
        {
            "unknown_device": isnull("serial_number"),
            "never_deployed": isnull("first_start"),
            "before_first": col("time_") < col("first_start"),
        },
        otherwise="outside_periods",
    )
    return (
        join_on(unmatched_readings, first_starts, ["serial_number"], "left")
        .groupBy("device_id", reason.alias("reason"))
        .agg(
            count("*").alias("readings"),
            F.min("time_").alias("first_time"),
            F.max("time_").alias("last_time"),
        )
    )


def placement_summary(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return reading statistics for each placement, including placements with no readings."""
    dataset = Dataset(spark, data_dir)
    excess = when(is_finite("co2"), co2_excess())
    daily_label_stats = (
        load_placed_readings(dataset, as_of)
        .groupBy(*PLACEMENT_KEY, "air_quality", local_date("time_").alias("day"))
        .agg(
            count("*").alias("readings"),
            F.min("time_").alias("first_time"),
            F.max("time_").alias("last_time"),
            F.sum(excess).alias("excess_sum"),
            count(excess).alias("excess_count"),
        )
        .withColumn(
            "label_readings",
            F.sum("readings").over(Window.partitionBy(*PLACEMENT_KEY, "air_quality")),
        )
    )
    placement_stats = daily_label_stats.groupBy(*PLACEMENT_KEY).agg(
        F.sum("readings").alias("readings"),
        count_distinct("day").alias("days"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        try_divide(F.sum("excess_sum"), F.sum("excess_count")).alias("excess_mean"),
        most_frequent("air_quality", "label_readings").alias("usual_air_quality"),
    )
    placements = dataset.deployments.select(*PLACEMENT_KEY, "site", "zone")
    return placements.join(placement_stats, list(PLACEMENT_KEY), "left").fillna(
        {"readings": 0, "days": 0}
    )


def co2_baseline_estimate(
    spark: SparkSession,
    data_dir: str,
    min_readings: int = 30,
    as_of: datetime | None = None,
) -> DataFrame:
    """Estimate each placement's fresh-air CO2 as its exact 5th percentile and compare it with the sheet's baseline."""
    readings = load_placed_co2(Dataset(spark, data_dir), as_of)
    estimates = exact_quantiles(
        readings, [*PLACEMENT_KEY, "co2_baseline"], "co2", {"co2": Fraction(1, 20)}
    )
    return estimates.filter(col("row_count") >= min_readings).select(
        *PLACEMENT_KEY,
        col("row_count").alias("readings"),
        col("co2").alias("estimated_baseline"),
        col("co2_baseline").alias("recorded_baseline"),
        co2_excess().alias("correction"),
    )
