"""Resolve a sensor's location at the time of each reading.

A reading matches every deployment of its device's serial number whose period contains its timestamp,
with inclusive bounds. This is an interval join, not an as-of join: a gap yields no location and an
overlap yields several.

Devices are joined to deployments first, so readings are shuffled at most once. The join key is the
device and time block, so a reading is compared only with the few periods in its own block, and a
high-volume device is spread across its blocks. The periods are the build side of a shuffle hash join,
so readings stream through without being sorted or buffered, and AQE handles any remaining skew.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    lit,
    sequence,
    unix_micros,
)

from roomair.functions.times import (
    DAY,
    MICROS,
    timestamp_literal,
    local_time,
    time_bucket_index,
)
from roomair.operators.series import with_preceding_aggregates

# Placements start on day boundaries, so their series use longer time blocks than readings do.
PLACEMENT_BLOCK_SECONDS = 32 * DAY
# A period is replicated to every block it overlaps. A block can hold ten thousand readings from one sensor.
_JOIN_BLOCK_SECONDS = 16 * DAY
_END_OF_TIME = 2**62

PLACEMENT_KEY = ("serial_number", "start_time")

# Columns of a location-enriched reading exposed to researchers, in the order of the ``reading`` view.
LOCATED_COLUMNS = (
    "device_id",
    "serial_number",
    "verbose_name",
    "time_utc",
    "time_europe_london",
    "city",
    "site",
    "area",
    "room",
    "floor",
    "zone",
    "height",
    "description",
    "comments",
    "person",
    "air_quality",
    "co2",
    "co2_excess",
    "humidity",
    "temperature",
)
# Sort key for location-enriched readings: time first, then two columns that break all ties.
READING_ORDER = ("time_utc", "device_id", "start_time")


def period_end(as_of: datetime | None) -> Column:
    """Return a deployment's inclusive end time, or ``as_of`` if it is open-ended."""
    return coalesce("end_time", timestamp_literal(as_of))


def co2_excess() -> Column:
    """Return CO2 minus the sensor's fresh-air baseline (0 if missing). The result may be negative."""
    return col("co2") - coalesce(col("co2_baseline").cast("double"), lit(0.0))


def join_deployments(
    readings_df: DataFrame,
    devices_df: DataFrame,
    deployments_df: DataFrame,
    as_of: datetime | None,
    how: str = "inner",
) -> DataFrame:
    """Join each reading to its device and to every deployment active at its timestamp.

    Unmatched readings are dropped, unless ``how`` is ``left``, which keeps each once with nulls.
    """
    periods_df = _periods(deployments_df, as_of)
    boundaries = _block_boundaries(deployments_df)
    if how == "left":
        periods_df = periods_df.unionByName(
            _idle_periods(devices_df, periods_df), allowMissingColumns=True
        )
    block_indices = sequence(
        _block_index("_first", boundaries), _block_index("_last", boundaries)
    )
    device_periods_df = (
        devices_df.selectExpr("device_id AS _device", "serial_number", "verbose_name")
        .join(periods_df.filter("_first <= _last"), "serial_number")
        .withColumn("_period_block", explode(block_indices))
    )
    micros_sql = "unix_micros(time_)"
    same_block = _block_index(micros_sql, boundaries) == col("_period_block")
    join_condition = (
        expr(f"device_id = _device AND {micros_sql} BETWEEN _first AND _last")
        & same_block
    )
    return readings_df.join(
        device_periods_df.hint("shuffle_hash"), join_condition, how
    ).drop("_device", "_period_block", "_first", "_last")


def enrich_with_location(
    readings_df: DataFrame,
    devices_df: DataFrame,
    deployments_df: DataFrame,
    as_of: datetime | None,
) -> DataFrame:
    """Return ``LOCATED_COLUMNS`` and ``start_time``, with one row per clean reading and matching deployment.

    A reading from an unknown device, or outside every deployment period, is kept once with nulls.
    """
    joined_df = join_deployments(
        readings_df, devices_df, deployments_df, as_of, "left"
    ).withColumnRenamed("time_", "time_utc")
    derived_cols = {
        "time_europe_london": local_time("time_utc"),
        "co2_excess": co2_excess(),
    }
    return joined_df.withColumns(derived_cols).selectExpr(
        *LOCATED_COLUMNS, "start_time"
    )


def _block_boundaries(deployments_df: DataFrame) -> list[int]:
    """Return the sorted block start times in epoch microseconds.

    Only buckets in which a placement starts get a boundary, so a mistyped year adds just one block.
    Boundaries never affect the join result, so a view stays correct if its placements are edited later.
    """
    buckets = deployments_df.agg(
        collect_set(time_bucket_index("start_time", _JOIN_BLOCK_SECONDS))
    ).first()[0]
    return [bucket * _JOIN_BLOCK_SECONDS * MICROS for bucket in sorted(buckets)]


def _block_index(micros_sql: str, boundaries: Sequence[int]) -> Column:
    """Count the boundaries at or before the SQL expression ``micros_sql``, using binary search."""

    def build_search_sql(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high) // 2
        return f"if({micros_sql} < {boundaries[mid]}, {build_search_sql(low, mid)}, {build_search_sql(mid + 1, high)})"

    return expr(build_search_sql(0, len(boundaries)))


def _periods(deployments_df: DataFrame, as_of: datetime | None) -> DataFrame:
    """Return deployments with inclusive ``_first`` and ``_last`` bounds in epoch microseconds."""
    bounds = {
        "_first": unix_micros("start_time"),
        "_last": unix_micros(period_end(as_of)),
    }
    return deployments_df.drop("verbose_name", "workspace_id").withColumns(bounds)


def _idle_periods(devices_df: DataFrame, periods_df: DataFrame) -> DataFrame:
    """Return the gaps before, between and after a sensor's deployments, so readings in them still match a device."""
    intervals_df = periods_df.filter("_first <= _last").select(
        "serial_number", "start_time", "_first", "_last"
    )
    max_end_agg = {"_reach": (F.max, col("_last"))}
    preceding_df = with_preceding_aggregates(
        intervals_df,
        ["serial_number"],
        ["start_time"],
        max_end_agg,
        block_seconds=PLACEMENT_BLOCK_SECONDS,
    )
    serials_df = intervals_df.unionByName(
        devices_df.select("serial_number"), allowMissingColumns=True
    )
    trailing_df = serials_df.groupBy("serial_number").agg(
        F.max("_last").alias("_reach")
    )
    return preceding_df.unionByName(trailing_df, allowMissingColumns=True).select(
        "serial_number",
        coalesce(col("_reach") + 1, lit(-_END_OF_TIME)).alias("_first"),
        coalesce(col("_first") - 1, lit(_END_OF_TIME)).alias("_last"),
    )
