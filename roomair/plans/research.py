"""Datasets for researchers: clean readings, their locations and the two SQL views."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    count_distinct,
    explode,
    lead,
    lit,
    row_number,
    sequence,
    timestamp_seconds,
    unix_micros,
    when,
)

from roomair.functions.times import (
    MICROS,
    MINUTE,
    seconds_between,
    time_bucket_index,
    time_bucket_start,
)
from roomair.operators import cleaning, views
from roomair.operators.placement import (
    LOCATED_COLUMNS,
    READING_ORDER,
    enrich_with_location,
)
from roomair.operators.series import with_bounded_window
from roomair.operators.statistics import column_profile
from roomair.plans.inputs import load_co2_series, load_readings_with_location
from roomair.settings import MAX_STEP_SECONDS
from roomair.sources import catalog
from roomair.sources.dataset import Dataset


def clean_minutes(
    spark: SparkSession, data_dir: str, collation: str | None = None
) -> DataFrame:
    """Aggregate raw samples into one complete reading per device and minute. ``collation`` orders the labels."""
    return cleaning.aggregate_complete_minutes(
        Dataset(spark, data_dir).timed_samples(), collation=collation
    )


def two_minute_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate samples into complete readings per two-minute bucket, with a count of distinct timestamps.

    Matching the sensors' sampling interval recovers partial samples split across an odd minute boundary.
    """
    samples = Dataset(spark, data_dir).timed_samples()
    buckets = samples.groupBy(
        "device_id", time_bucket_start("instant", 2 * MINUTE).alias("time_")
    )
    readings = buckets.agg(
        *cleaning.max_aggregates(), count_distinct("instant").alias("instants")
    )
    return readings.filter(cleaning.is_complete())


def minute_interpolation(
    spark: SparkSession, data_dir: str, max_step: int = MAX_STEP_SECONDS
) -> DataFrame:
    """Upsample each sensor's CO2 to one minute, linearly interpolating gaps of up to ``max_step`` seconds."""
    reading_pairs = with_bounded_window(
        load_co2_series(Dataset(spark, data_dir)),
        ["device_id"],
        lambda window: {
            "next_time": lead("time_").over(window),
            "next_co2": lead("co2").over(window),
        },
        after=max_step,
    )
    gap_seconds = seconds_between("time_", "next_time")
    first_minute = time_bucket_index("time_", MINUTE) + 1
    last_minute = ceil(unix_micros("next_time") / (MINUTE * MICROS)) - 1
    minutes_to_fill = when(
        (gap_seconds <= max_step) & (first_minute <= last_minute),
        sequence(first_minute, last_minute),
    ).otherwise(array())
    # A null minute marks the original reading.
    upsampled = reading_pairs.withColumn(
        "minute", explode(concat(array(lit(None)), minutes_to_fill))
    )

    minute_start = timestamp_seconds(col("minute") * MINUTE)
    interpolated_co2 = (
        col("co2")
        + (col("next_co2") - col("co2"))
        * seconds_between("time_", minute_start)
        / gap_seconds
    )
    return upsampled.select(
        "device_id",
        coalesce(minute_start, "time_").alias("time_"),
        coalesce(interpolated_co2, "co2").alias("co2"),
        minute_start.isNotNull().alias("interpolated"),
    )


def located_readings(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return clean readings enriched with device, point-in-time location, local time and excess CO2."""
    return load_readings_with_location(Dataset(spark, data_dir), as_of)


def reading_view(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Register and return the ``reading`` view: located readings, daily area and zone statistics and rolling CO2."""
    catalog.register_views(Dataset(spark, data_dir), as_of)
    return spark.table("reading")


def device_deployment_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the ``device_deployment`` view: every registered device with its latest placement."""
    catalog.register_device_deployment(Dataset(spark, data_dir))
    return spark.table("device_deployment")


def dataset_catalog(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Register the dataset's four tables and two views in Spark SQL, and list their columns and row counts."""
    catalog.register_dataset(Dataset(spark, data_dir), as_of)
    return catalog.describe_registered(spark)


def site_extract(
    spark: SparkSession,
    data_dir: str,
    site_pattern: str = "%Theatre%",
    first: datetime = datetime(2021, 7, 9),
    last: datetime = datetime(2021, 7, 10),
    as_of: datetime | None = None,
) -> DataFrame:
    """Return a nine-column extract of readings at sites matching a LIKE pattern, in an inclusive local time range."""
    dataset = Dataset(spark, data_dir)
    # A local time filter cannot be pushed down to the scan, so pre-filter in UTC. A day's padding covers any offset.
    candidate_readings = dataset.clean_between(
        first - timedelta(days=1), last + timedelta(days=1)
    )
    return views.site_extract(
        enrich_with_location(
            candidate_readings, dataset.devices, dataset.deployments, as_of
        ),
        site_pattern,
        first,
        last,
    )


def reading_summary(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Profile the located readings, returning each column's data type and non-null count."""
    return column_profile(
        load_readings_with_location(Dataset(spark, data_dir), as_of).select(
            *LOCATED_COLUMNS
        )
    )


def reading_preview(
    spark: SparkSession, data_dir: str, rows: int = 5, as_of: datetime | None = None
) -> DataFrame:
    """Return the first ``rows`` located readings in time order. A per-partition top-N avoids a global sort."""
    first_rows = (
        load_readings_with_location(Dataset(spark, data_dir), as_of)
        .orderBy(*READING_ORDER)
        .limit(rows)
    )
    position = row_number().over(Window.orderBy(*READING_ORDER)).alias("position")
    return first_rows.select(
        position,
        "device_id",
        "serial_number",
        "time_utc",
        "time_europe_london",
        "site",
        "zone",
        "co2",
    )
