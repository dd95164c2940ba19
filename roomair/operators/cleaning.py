"""Aggregate raw samples into one complete reading per device and minute.

Many sensors send a reading as two partial samples a few seconds apart, so each metric is aggregated
independently before checking completeness.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collate

from roomair.functions.columns import all_of, prevent_inlining
from roomair.functions.times import MINUTE, parse_instant, time_bucket_start, utc_date
from roomair.operators.tasks import PARTITION_KEY, aggregate_by_locality
from roomair.schemas import CLEAN_METRICS

READING_KEY = ("device_id", "time_")


def with_parsed_timestamp(raw_df: DataFrame) -> DataFrame:
    """Parse ``time_`` into an ``instant`` timestamp column, which is null if parsing fails."""
    return raw_df.withColumn("instant", prevent_inlining(parse_instant("time_")))


def timed_samples(raw_df: DataFrame) -> DataFrame:
    """Parse ``time_`` into ``instant`` and drop samples without a valid timestamp."""
    return with_parsed_timestamp(raw_df).filter(col("instant").isNotNull())


def max_aggregates(metrics: Sequence[str] = CLEAN_METRICS) -> list[Column]:
    """Build a max aggregate per metric. Nulls are ignored, NaN sorts highest and strings compare by code point."""
    return [F.max(metric).alias(metric) for metric in metrics]


def aggregate_by_minute(
    samples_df: DataFrame, metrics: Sequence[str] = CLEAN_METRICS
) -> DataFrame:
    """Aggregate timestamped samples by device and minute, with ``time_`` truncated to the minute."""
    bucketed_df = samples_df.select(
        "device_id", time_bucket_start("instant", MINUTE).alias("time_"), *metrics
    )
    return aggregate_by_locality(
        bucketed_df,
        READING_KEY,
        max_aggregates(metrics),
        ["device_id", utc_date("time_")],
    ).drop(PARTITION_KEY)


def is_complete(metrics: Sequence[str] = CLEAN_METRICS) -> Column:
    """Check that all metrics are non-null. NaN and empty strings count as present."""
    return all_of(col(metric).isNotNull() for metric in metrics)


def aggregate_complete_minutes(
    samples_df: DataFrame,
    metrics: Sequence[str] = CLEAN_METRICS,
    collation: str | None = None,
) -> DataFrame:
    """Aggregate timestamped samples by device and minute, dropping rows with any null metric.

    A ``collation`` such as ``"en"`` selects the maximum label in locale order instead of code point order.
    """
    if collation is None:
        return aggregate_by_minute(samples_df, metrics).filter(is_complete(metrics))
    readings_df = aggregate_complete_minutes(
        samples_df.withColumn("air_quality", collate("air_quality", collation)), metrics
    )
    return readings_df.withColumn("air_quality", col("air_quality").cast("string"))
