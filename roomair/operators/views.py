"""Build the two research views. Both are lazy, so placement edits apply to past readings immediately."""

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    desc,
    expr,
    isnull,
    lit,
    struct,
    zeroifnull,
)

from roomair.functions.times import (
    HOUR,
    timestamp_literal,
    local_date,
    time_bucket_index,
    timestamp_ntz_literal,
)
from roomair.operators.keyed import join_on, top_n_per_key
from roomair.operators.placement import READING_ORDER, enrich_with_location
from roomair.operators.rolling import rolling_rows
from roomair.schemas import CLIMATE_METRICS
from roomair.session import materialize
from roomair.settings import LOCAL_TIME_ZONE

# Lookback steps, in days before the range start. At each step, the search stops if every zone has enough rows.
_LOOK_BACK_DAYS = (0, 1, 8, 64, 512)

_DAILY_LEVELS = ("area", "zone")
_PARTIAL_AGGREGATES = ("min", "max", "sum", "count")
_DAILY_STATISTICS = {
    "min": "min({0}_min)",
    "mean": "try_divide(sum({0}_sum), sum({0}_count))",
    "max": "max({0}_max)",
}

# Rolling CO2 statistics per zone: the aggregate function and the number of preceding rows in its frame.
ROLLING_FRAMES = {
    "co2_mean_rolling_5_rows": (avg, 5),
    "co2_min_rolling_30_rows": (F.min, 30),
    "co2_max_rolling_30_rows": (F.max, 30),
}
# Placement columns of the ``device_deployment`` view, in output order.
_PLACEMENT_COLUMNS = (
    "start_time",
    "end_time",
    "city",
    "site",
    "area",
    "zone",
    "person",
    "description",
    "floor",
    "room",
    "height",
    "comments",
)
# The columns of a researcher's extract.
EXTRACT_COLUMNS = (
    "serial_number",
    "verbose_name",
    "time_europe_london",
    "area",
    "room",
    "air_quality",
    "co2",
    "humidity",
    "temperature",
)


def with_daily_stats(
    df: DataFrame,
    enriched_df: DataFrame,
    time_zone: str = LOCAL_TIME_ZONE,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add daily area and zone statistics computed from ``enriched_df``, such as ``co2_area_min``, to ``df``.

    Areas or zones with the same name are grouped together unless their ``within`` columns, such as ``site``,
    differ. Readings without a location are also grouped together. Both levels are derived from the same
    partial aggregates, so the readings are aggregated only once.
    """
    day = local_date("time_utc", time_zone).alias("day")
    partial_aggs_df = enriched_df.groupBy(*within, *_DAILY_LEVELS, day).agg(
        *(
            expr(f"{agg_name}({metric}) AS {metric}_{agg_name}")
            for metric in CLIMATE_METRICS
            for agg_name in _PARTIAL_AGGREGATES
        )
    )
    for level in _DAILY_LEVELS:
        agg_exprs = [
            expr(template.format(metric)).alias(f"{metric}_{level}_{stat_name}")
            for stat_name, template in _DAILY_STATISTICS.items()
            for metric in CLIMATE_METRICS
        ]
        # A struct join key is null-safe under plain equality. That lets Spark infer that the join
        # cannot change the rows, and eliminate it when a query uses none of its columns.
        daily_df = partial_aggs_df.groupBy(
            struct(*within, level, "day").alias("_group")
        ).agg(*agg_exprs)
        # AQE can split a skewed day only if there is a shuffle between the aggregate and the join.
        daily_df = daily_df.hint("rebalance")
        df = (
            df.withColumn("_group", struct(*within, level, day))
            .join(daily_df, "_group", "left")
            .drop("_group")
        )
    return df


def with_rolling_co2(
    enriched_df: DataFrame,
    within: Sequence[str] = (),
    block_seconds: int = HOUR,
    optional: bool = False,
) -> DataFrame:
    """Add the ``ROLLING_FRAMES`` columns per zone name, across devices, days and gaps.

    Each task sorts ``block_seconds`` of one zone's rows at a time; the block size never affects results.
    With ``optional``, the columns cost nothing in a query that does not select them.
    """
    block_expr = time_bucket_index("time_utc", block_seconds)
    return rolling_rows(
        enriched_df,
        [*within, "zone"],
        READING_ORDER,
        block_expr,
        "co2",
        ROLLING_FRAMES,
        optional,
    )


def build_reading_view(
    clean_df: DataFrame,
    devices_df: DataFrame,
    deployments_df: DataFrame,
    as_of: datetime | None,
    time_zone: str = LOCAL_TIME_ZONE,
    within: Sequence[str] = (),
) -> DataFrame:
    """Enrich every reading with its location, daily area and zone statistics, and its zone's rolling CO2.

    Day boundaries follow ``time_zone``. With ``within=["site"]``, same-named areas and zones at different
    sites are aggregated separately. Only the statistics that a query selects are computed.
    """
    enriched_df = enrich_with_location(clean_df, devices_df, deployments_df, as_of)
    rolling_df = with_rolling_co2(enriched_df, within, optional=True)
    return _select_view_columns(
        with_daily_stats(rolling_df, enriched_df, time_zone, within)
    )


def build_reading_view_between(
    load_clean_between: Callable[[datetime | None, datetime | None], DataFrame],
    devices_df: DataFrame,
    deployments_df: DataFrame,
    as_of: datetime | None,
    start: datetime,
    end: datetime,
) -> DataFrame:
    """Build the ``reading`` view for ``[start, end)``, both local midnights, without scanning the full history.

    Rolling frames are row-based, so they can extend arbitrarily far back. Progressively longer intervals before
    ``start`` are scanned, but only for zones in the range that still need rows and had a placement that early.
    """
    in_range_df = enrich_with_location(
        load_clean_between(start, end), devices_df, deployments_df, as_of
    )
    lookback_rows = max(preceding for _, preceding in ROLLING_FRAMES.values())
    # Readings with a null zone need no placement, so their lookback has no lower time bound.
    zone_starts_df = deployments_df.groupBy("zone").agg(
        F.min("start_time").alias("opened")
    )
    zones_df = materialize(
        in_range_df.select("zone").distinct().join(zone_starts_df, "zone", "left"),
        "zones",
    )
    lookback_df = in_range_df.select("zone", *READING_ORDER, "co2").limit(0)
    for scan_end, scan_start in pairwise(
        [*(start - timedelta(days=days) for days in _LOOK_BACK_DAYS), None]
    ):
        zone_counts_df = join_on(
            zones_df, lookback_df.groupBy("zone").count(), ["zone"], "left"
        )
        may_have_history = isnull("opened") | (
            col("opened") < timestamp_literal(scan_end)
        )
        pending_zones_df = zone_counts_df.filter(
            may_have_history & (zeroifnull("count") < lookback_rows)
        )
        num_pending, num_non_null = pending_zones_df.agg(
            count("*"), count("zone")
        ).first()
        if not num_pending:
            break
        clean_df = load_clean_between(scan_start, scan_end)
        if not clean_df.isEmpty():
            if num_non_null == num_pending:
                sensors_df = devices_df.join(
                    deployments_df.join(pending_zones_df, "zone", "left_semi"),
                    "serial_number",
                    "left_semi",
                )
                clean_df = clean_df.join(
                    materialize(sensors_df.select("device_id"), "sensors"),
                    "device_id",
                    "left_semi",
                )
            history_df = lookback_df.union(
                enrich_with_location(
                    clean_df, devices_df, deployments_df, as_of
                ).select(lookback_df.columns)
            )
            latest_df = top_n_per_key(
                history_df,
                ["zone"],
                [desc(name) for name in READING_ORDER],
                lookback_rows,
                "_position",
            )
            lookback_df = materialize(latest_df.drop("_position"), "lead-in")
    rolling_df = with_rolling_co2(
        in_range_df.unionByName(lookback_df, allowMissingColumns=True), optional=True
    )
    return _select_view_columns(
        with_daily_stats(
            rolling_df.filter(col("time_utc") >= timestamp_literal(start)), in_range_df
        )
    )


def _select_view_columns(df: DataFrame) -> DataFrame:
    leading_cols = (
        name
        for name in df.columns
        if name != "start_time" and name not in ROLLING_FRAMES
    )
    return df.selectExpr(*leading_cols, *ROLLING_FRAMES)


def build_device_deployment_view(
    devices_df: DataFrame, deployments_df: DataFrame
) -> DataFrame:
    """Join every device to its latest placement by start time, even if it has ended or starts in the future.

    If two workspaces start a placement for a sensor on the same day, the lower ``workspace_id`` breaks the tie.
    """
    order_by = [desc("start_time"), asc("workspace_id")]
    latest_df = top_n_per_key(
        deployments_df, ["serial_number"], order_by, 1, "_position"
    )
    joined_df = devices_df.join(
        latest_df.select("serial_number", *_PLACEMENT_COLUMNS), "serial_number", "left"
    )
    rank = lit(1).cast("long").alias("latest_")
    return joined_df.select(
        "device_id", "serial_number", "verbose_name", *_PLACEMENT_COLUMNS, rank
    )


def site_extract(
    readings_df: DataFrame, site_pattern: str, start: datetime, end: datetime
) -> DataFrame:
    """Select ``EXTRACT_COLUMNS`` for readings between two wall-clock times at sites matching a LIKE pattern.

    Both bounds are inclusive, and the pattern is case-sensitive.
    """
    in_range = col("time_europe_london").between(
        timestamp_ntz_literal(start), timestamp_ntz_literal(end)
    )
    return readings_df.filter(in_range & col("site").like(site_pattern)).select(
        *EXTRACT_COLUMNS
    )
