"""Streaming jobs that maintain zone window aggregates and CO2 alerts from clean readings."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    timestamp_seconds,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from roomair.functions.columns import any_of, is_finite
from roomair.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    hour_start,
    timestamp_literal,
    time_bucket_index,
    time_bucket_start,
)
from roomair.operators.alerts import co2_alerts
from roomair.operators.cleaning import READING_KEY
from roomair.operators.keyed import join_on, exclude_keys
from roomair.operators.placement import join_deployments
from roomair.schemas import (
    CLEAN_READINGS,
    TIMESTAMP,
    LONG,
    DOUBLE,
    STRING,
    build_schema,
)
from roomair.session import frozen
from roomair.sources.dataset import Dataset
from roomair.sources.store import Store, open_store
from roomair.sources.table import Table, TableSpec
from roomair.streaming.feeds import Feed, replay

_WINDOW_SLIDE_SECONDS = 10 * MINUTE
_WINDOW_KEY = ("site", "zone", "window_start")

# Incrementally updated aggregates. ``batch`` is the ID of the last micro-batch merged into a window.
ZONE_WINDOWS = TableSpec(
    "zone_windows",
    build_schema(
        site=STRING,
        zone=STRING,
        window_start=TIMESTAMP,
        readings=LONG,
        co2_min=DOUBLE,
        co2_mean=DOUBLE,
        co2_max=DOUBLE,
        co2_sum=DOUBLE,
        batch=LONG,
    ),
    split_by="window_start",
    order_by=_WINDOW_KEY,
    period_hours=24,
)
# Partitioned by the day of ``cleared_at``, which keeps open alerts separate from historical ones.
ALERTS = TableSpec(
    "co2_alerts",
    build_schema(
        device_id=STRING,
        opened_at=TIMESTAMP,
        cleared_at=TIMESTAMP,
        readings=LONG,
        peak_co2=DOUBLE,
        last_reading=TIMESTAMP,
    ),
    split_by="cleared_at",
    order_by=("device_id", "opened_at"),
    period_hours=24,
)
# Readings evaluated so far, retained because a late reading requires re-evaluating those after it.
EVALUATED_READINGS = TableSpec(
    "judged_readings",
    build_schema(device_id=STRING, time_=TIMESTAMP, co2=DOUBLE),
    split_by="time_",
    order_by=READING_KEY,
)


def follow_zone_windows(
    store: Store, feed: Feed, dimensions: Dataset, as_of: datetime | None = None
) -> StreamingQuery:
    """Maintain CO2 statistics per site and zone in ``zone_windows``, over one-hour windows sliding every ten minutes.

    Readings are joined to the devices and deployments in ``dimensions`` at processing time. The table
    is the only state: a reading is included however late it arrives, and only the affected days are rewritten.
    """
    table = store.table(ZONE_WINDOWS)
    feed.claim(table)

    def update_windows(readings: DataFrame, batch: int) -> None:
        with frozen(readings, store.spark) as incoming:
            enriched = join_deployments(
                incoming, dimensions.devices, dimensions.deployments, as_of
            )
            with frozen(_aggregate_windows(enriched, batch)) as batch_totals:
                table.replace(
                    table.partitions_of(batch_totals),
                    partial(_merge_batch_into_windows, batch_totals, batch),
                )

    return feed.start(_read_finite_co2(store, feed), update_windows)


def _merge_window_aggregates(totals: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per site, zone and window."""
    agg_funcs = {
        "readings": F.sum,
        "co2_min": F.min,
        "co2_max": F.max,
        "co2_sum": F.sum,
        "batch": F.max,
    }
    return totals.groupBy(*_WINDOW_KEY).agg(
        *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
    )


def _aggregate_windows(readings: DataFrame, batch: int) -> DataFrame:
    """Pre-aggregate readings into ten-minute buckets, then roll each bucket up into its six sliding windows."""
    initial_cols = {
        "window_start": time_bucket_start("time_", _WINDOW_SLIDE_SECONDS),
        "readings": lit(1),
        "batch": lit(batch),
    }
    buckets = _merge_window_aggregates(
        readings.withColumns(
            initial_cols | dict.fromkeys(("co2_min", "co2_max", "co2_sum"), col("co2"))
        )
    )
    exploded = buckets.withColumn(
        "earlier", explode(lit(list(range(0, HOUR, _WINDOW_SLIDE_SECONDS))))
    )
    window_start = timestamp_seconds(unix_seconds("window_start") - col("earlier"))
    return _merge_window_aggregates(exploded.withColumn("window_start", window_start))


def _merge_batch_into_windows(
    added: DataFrame, batch: int, stored: DataFrame
) -> DataFrame:
    # Skip windows that already include this micro-batch, so retries are idempotent.
    unapplied = exclude_keys(added, stored.filter(col("batch") >= batch), _WINDOW_KEY)
    return _merge_window_aggregates(
        stored.drop("co2_mean").unionByName(unapplied)
    ).withColumn("co2_mean", expr("co2_sum / readings"))


def follow_alerts(store: Store, feed: Feed) -> StreamingQuery:
    """Maintain ``co2_alerts``, opening an alert when a sensor's CO2 is high and clearing it on recovery.

    Readings may arrive in any order. In-order readings extend the stored alert. A late reading triggers
    re-evaluation of its device from that timestamp, or from the start of the alert that contains it.
    Only the open-alert partition and the daily partitions with changed alerts are rewritten.
    """
    evaluated_table = store.table(EVALUATED_READINGS)
    alerts_table = store.table(ALERTS)

    def update_alerts(batch: DataFrame, _: int) -> None:
        with frozen(batch, store.spark) as incoming:
            first_hour = incoming.agg(F.min(time_bucket_index("time_", HOUR))).first()[
                0
            ]
            if first_hour is None:
                return
            evaluated_table.upsert(incoming, READING_KEY)
            existing = alerts_table.read_undated_or_since(hour_start(first_hour))
            with frozen(_find_restart_points(incoming, existing)) as restart_points:
                affected = existing.join(
                    restart_points.select("device_id", "restart"), "device_id"
                )
                alerts_table.exchange(
                    affected.filter("opened_at >= restart"),
                    _recompute_alerts(evaluated_table, restart_points),
                )

    return feed.start(_read_finite_co2(store, feed), update_alerts)


def _read_finite_co2(store: Store, feed: Feed) -> DataFrame:
    return (
        feed.read(store.spark, CLEAN_READINGS)
        .filter(is_finite("co2"))
        .select(*READING_KEY, "co2")
    )


def _find_restart_points(incoming: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return each device's start times for replacing alerts (``restart``) and scanning readings (``read_from``).

    The two differ when all new readings follow an open alert's last reading. Evaluation then resumes
    from that alert's aggregates, which are included in the result.
    """
    earliest = incoming.groupBy("device_id").agg(F.min("time_").alias("earliest"))
    open_at_earliest = expr(
        "device_id = alerted AND earliest BETWEEN opened_at AND coalesce(cleared_at, earliest)"
    )
    return earliest.join(
        alerts.withColumnRenamed("device_id", "alerted"), open_at_earliest, "left"
    ).selectExpr(
        "device_id",
        "coalesce(opened_at, earliest) AS restart",
        "if(last_reading >= earliest, opened_at, earliest) AS read_from",
        "readings",
        "peak_co2",
    )


def _recompute_alerts(evaluated_table: Table, restart_points: DataFrame) -> DataFrame:
    """Recompute each device's alerts from its restart point onward."""
    by_week = restart_points.groupBy(time_bucket_index("read_from", 7 * DAY))
    weekly_bounds = by_week.agg(
        F.min(time_bucket_index("read_from", HOUR)),
        F.min("device_id"),
        F.max("device_id"),
    ).collect()
    # Files are sorted by device, so these bounds let the scan skip most older data when only a few devices are late.
    scan_filter = any_of(
        (col("time_") >= timestamp_literal(hour_start(hour)))
        & col("device_id").between(min_device, max_device)
        for _, hour, min_device, max_device in weekly_bounds
    )
    scan_start = hour_start(min(hour for _, hour, _, _ in weekly_bounds))
    candidates = join_on(
        evaluated_table.read_between(scan_start, None).filter(scan_filter),
        restart_points,
        ["device_id"],
    )
    readings = candidates.filter("time_ >= read_from").selectExpr(
        "device_id", "time_", "co2", "1 AS readings"
    )
    # Represent an open alert's history as a single reading at its peak CO2, weighted by its reading count.
    seed_readings = restart_points.filter("restart < read_from").select(
        "device_id", "restart", "peak_co2", "readings"
    )
    return co2_alerts(readings.union(seed_readings), weight="readings")


def stream_zone_windows(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Stream the clean readings, and return the sliding hourly CO2 statistics of each site and zone."""
    data = Dataset(spark, data_dir)
    store = open_store(data, store_dir)
    start_query = partial(follow_zone_windows, store, dimensions=data, as_of=as_of)
    replay(
        data.clean_readings, "time_", start_query, Feed.inside(store, ZONE_WINDOWS.name)
    )
    return store.table(ZONE_WINDOWS).read().drop("co2_sum", "batch")


def stream_co2_alerts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Stream the clean readings, and return every CO2 alert, open or cleared."""
    data = Dataset(spark, data_dir)
    store = open_store(data, store_dir)
    replay(
        data.clean_readings,
        "time_",
        partial(follow_alerts, store),
        Feed.inside(store, ALERTS.name),
    )
    return store.table(ALERTS).read().drop("last_reading")
