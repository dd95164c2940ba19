"""Streaming jobs over individual raw samples, which may be incomplete, duplicated or days late.

Spark's state store is used only for state bounded by the device count. Without a watermark, per-minute or
per-sample state would grow unbounded, so those jobs look up earlier rows in their own table's partitions.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lead, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from roomair.functions.columns import finite
from roomair.functions.times import (
    HOUR,
    MINUTE,
    hour_start,
    time_bucket_index,
    utc_date,
)
from roomair.operators.cleaning import (
    READING_KEY,
    is_complete,
    aggregate_by_minute,
    timed_samples,
)
from roomair.operators.keyed import count_row_occurrences
from roomair.operators.sessions import merge_sessions, sample_spans
from roomair.schemas import (
    CLEAN_METRICS,
    CLEAN_READINGS,
    TIMESTAMP,
    LONG,
    DOUBLE,
    RAW_SAMPLES,
    STRING,
    build_schema,
)
from roomair.session import frozen
from roomair.sources.dataset import CLEAN, Dataset
from roomair.sources.store import Store, open_store
from roomair.sources.table import TableSpec
from roomair.streaming.feeds import Feed, replay

INCOMPLETE_MINUTES = TableSpec(
    "incomplete_minutes", CLEAN_READINGS, CLEAN.split_by, spread_by=CLEAN.spread_by
)
DISTINCT_SAMPLES = TableSpec(
    "distinct_samples", CLEAN_READINGS, split_by="time_", order_by=READING_KEY
)
DEVICE_STATUS = TableSpec(
    "device_status",
    build_schema(
        device_id=STRING,
        deliveries=LONG,
        first_seen=TIMESTAMP,
        last_seen=TIMESTAMP,
        last_co2=DOUBLE,
        last_battery=STRING,
    ),
    split_by="device_id",
)
_SESSION_SCHEMA = build_schema(
    device_id=STRING, session_start=TIMESTAMP, session_end=TIMESTAMP, deliveries=LONG
)
# Partitioned by the next session's start, which keeps each device's latest session separate from historical ones.
# On that latest session, ``batch`` is the ID of the last micro-batch merged into the device's sessions.
SESSIONS = TableSpec(
    "reporting_sessions",
    build_schema(_SESSION_SCHEMA, next_start=TIMESTAMP, batch=LONG),
    split_by="next_start",
    order_by=("device_id", "session_start"),
    period_hours=24,
)


def follow_clean_minutes(store: Store, feed: Feed) -> StreamingQuery:
    """Merge samples into the clean table, buffering each minute in ``incomplete_minutes`` until it is complete."""
    incomplete_table = store.table(INCOMPLETE_MINUTES)

    def upsert_minutes(samples: DataFrame, _: int) -> None:
        with frozen(
            samples.selectExpr("device_id", "instant AS time_", *CLEAN_METRICS),
            store.spark,
        ) as incoming:
            partitions = store.clean.partitions_of(incoming, READING_KEY)
            existing = store.clean.read(partitions).union(
                incomplete_table.read(partitions)
            )
            combined = incoming.withColumn("touched", lit(True)).unionByName(
                existing, allowMissingColumns=True
            )
            merged = aggregate_by_minute(
                combined.withColumnRenamed("time_", "instant"),
                [*CLEAN_METRICS, "touched"],
            )
            # Safe to retry: max is idempotent, and a minute leaves the buffer only after it is in the clean table.
            with frozen(merged.filter("touched").drop("touched")) as minutes:
                store.clean.upsert(minutes.filter(is_complete()), READING_KEY)
                incomplete_table.upsert(
                    minutes.filter(~is_complete()), READING_KEY, scope=minutes
                )

    return feed.start(_read_sample_stream(store, feed), upsert_minutes)


def follow_distinct_samples(store: Store, feed: Feed) -> StreamingQuery:
    """Append deduplicated samples to ``distinct_samples``, however often or late they are redelivered.

    The deduplication key is the device, timestamp and four research metrics, so a correction is a new sample.
    """
    table = store.table(DISTINCT_SAMPLES)

    def append_new_samples(samples: DataFrame, _: int) -> None:
        with frozen(
            samples.selectExpr("device_id", "instant AS time_", *CLEAN_METRICS),
            store.spark,
        ) as incoming:
            row_counts = count_row_occurrences(
                table.read_near(incoming), incoming, ["device_id", utc_date("time_")]
            )
            table.append(row_counts.filter("copies_before = 0"))

    return feed.start(_read_sample_stream(store, feed), append_new_samples)


def follow_device_status(store: Store, feed: Feed) -> StreamingQuery:
    """Maintain one row per device in ``device_status``. A late, older sample never overwrites a newer one."""

    def latest_non_null(value: Column) -> Column:
        timestamped_value = struct("instant", "received_at", value.alias("value"))
        return F.max(when(value.isNotNull(), timestamped_value))["value"]

    by_device = _read_sample_stream(store, feed).groupBy("device_id")
    status = by_device.agg(
        count("*").alias("deliveries"),
        F.min("instant").alias("first_seen"),
        F.max("instant").alias("last_seen"),
        latest_non_null(finite("co2")).alias("last_co2"),
        latest_non_null(col("battery")).alias("last_battery"),
    )
    return feed.start_upserts(status, store.table(DEVICE_STATUS), ["device_id"])


def follow_sessions(store: Store, feed: Feed, gap: int = 30 * MINUTE) -> StreamingQuery:
    """Maintain ``reporting_sessions``, grouping a device's samples less than ``gap`` seconds apart into sessions.

    A late sample merges two sessions if it bridges the gap between them. Only the latest-session partition
    and the daily partitions with changed sessions are rewritten.
    """
    table = store.table(SESSIONS)
    feed.claim(table)

    def update_sessions(samples: DataFrame, batch_id: int) -> None:
        with frozen(sample_spans(samples, gap), store.spark) as spans:
            first_hour = spans.agg(
                F.min(time_bucket_index("session_start", HOUR))
            ).first()[0]
            if first_hour is None:
                return
            existing = table.read_undated_or_since(hour_start(first_hour))
            # Skip devices whose sessions already include this micro-batch, so retries are idempotent.
            unapplied = spans.join(
                existing.filter(col("batch") >= batch_id), "device_id", "left_anti"
            )
            earliest = unapplied.groupBy("device_id").agg(
                F.min("session_start").alias("earliest")
            )
            affected = existing.join(earliest, "device_id").filter(
                "next_start IS NULL OR next_start > earliest"
            )
            next_start = lead("session_start").over(
                Window.partitionBy("device_id").orderBy("session_start")
            )
            sessions = merge_sessions(
                affected.select(_SESSION_SCHEMA.names).unionByName(unapplied), gap
            )
            updated = sessions.withColumn("next_start", next_start)
            table.exchange(
                affected,
                updated.withColumn("batch", when(isnull("next_start"), batch_id)),
            )

    return feed.start(_read_sample_stream(store, feed), update_sessions)


def stream_clean_minutes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Stream the raw samples into a clean table, and return it."""
    return _replay_samples(
        Dataset(spark, data_dir), store_dir, follow_clean_minutes, CLEAN
    )


def stream_sample_dedup(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Stream the raw samples, and return them deduplicated."""
    return _replay_samples(
        Dataset(spark, data_dir), store_dir, follow_distinct_samples, DISTINCT_SAMPLES
    )


def stream_device_status(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Stream the raw samples, and return each device's delivery count, latest CO2 and latest battery state."""
    return _replay_samples(
        Dataset(spark, data_dir), store_dir, follow_device_status, DEVICE_STATUS
    )


def stream_reporting_sessions(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Stream the raw samples, and return each device's continuous reporting sessions."""
    return _replay_samples(
        Dataset(spark, data_dir), store_dir, follow_sessions, SESSIONS
    ).select(_SESSION_SCHEMA.names)


def _read_sample_stream(store: Store, feed: Feed) -> DataFrame:
    return timed_samples(feed.read(store.spark, RAW_SAMPLES))


def _replay_samples(
    data: Dataset,
    store_dir: str | None,
    start_query: Callable[[Store, Feed], StreamingQuery],
    output_spec: TableSpec,
) -> DataFrame:
    store = open_store(data, store_dir)
    replay(
        data.raw_samples,
        "received_at",
        partial(start_query, store),
        Feed.inside(store, output_spec.name),
    )
    return store.table(output_spec).read()
