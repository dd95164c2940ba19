"""Sessionize samples into periods of continuous reporting that can be merged incrementally."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from roomair.functions.times import seconds_between, time_bucket_index


def sample_spans(samples_df: DataFrame, gap_seconds: int) -> DataFrame:
    """Aggregate timestamped samples into one period per device and bucket of ``gap_seconds``.

    A bucket of that length is too short to contain a session break.
    """
    by_bucket = samples_df.groupBy(
        "device_id", time_bucket_index("instant", gap_seconds).alias("slot")
    )
    return by_bucket.agg(
        F.min("instant").alias("session_start"),
        F.max("instant").alias("session_end"),
        count("*").alias("deliveries"),
    ).drop("slot")


def merge_sessions(periods_df: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each device's periods that overlap or are less than ``gap_seconds`` apart.

    There is at most one sample span and one existing session per ``gap_seconds`` of elapsed time, so a
    device's window partition stays small regardless of its sample volume.
    """
    device_window = Window.partitionBy("device_id").orderBy(
        "session_start", "session_end"
    )
    previous_max_end = F.max("session_end").over(
        device_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sessionized_df = periods_df.withColumn(
        "breaks", seconds_between(previous_max_end, "session_start") >= gap_seconds
    ).withColumn("session", count_if("breaks").over(device_window))
    merged_df = sessionized_df.groupBy("device_id", "session").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("deliveries").alias("deliveries"),
    )
    return merged_df.drop("session")
