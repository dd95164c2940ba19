"""Score each device-day for sensor faults, drift and unrecorded relocation.

Each day is aggregated into a few signals that are near zero for a healthy sensor. Baselines are
estimated with medians, which are robust to faulty days: first per sensor or placement, then across
the fleet. Each signal gets a robust z-score: its distance above the fleet median in units of fleet spread.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    lag,
    least,
    lit,
    percentile_approx,
    timestamp_seconds,
    when,
)

from roomair.functions.columns import (
    all_of,
    finite,
    first_matching_case,
    is_finite,
    alias_columns,
)
from roomair.functions.times import local_date, seconds_between
from roomair.operators.colocation import SLOT_SECONDS, shared_levels
from roomair.operators.placement import join_deployments
from roomair.operators.series import with_bounded_window
from roomair.schemas import CLIMATE_METRICS
from roomair.session import materialize
from roomair.settings import MAX_STEP_SECONDS
from roomair.sources.dataset import Dataset

_DAY_KEY = ["device_id", "day"]

# Plausible ranges for indoor readings, in ppm, % and degrees Celsius.
_PLAUSIBLE_RANGES = {
    "co2": (250.0, 10_000.0),
    "humidity": (1.0, 100.0),
    "temperature": (-10.0, 50.0),
}
# Maximum plausible CO2 change between consecutive readings, in ppm.
_JUMP_THRESHOLD = 300.0
# An outlier sensor also skews the mean its peers are compared against, but by at most half as much.
_FAULT_ATTRIBUTION_RATIO = 0.75
# Use the first days of a sensor or placement as its baseline, since all later days may be anomalous.
_SETTLING_DAYS = 3
# Minimum number of non-null values required to compute a signal.
_MIN_VALUES = 15
_THRESHOLD = 4.0

# Lower bound on each signal's spread, to avoid false positives when fleet variance is low.
_MIN_SPREAD = {
    "frozen_share": 0.02,
    "jump_share": 0.03,
    "implausible_share": 0.02,
    "floor_shift": 15.0,
    "peer_shift": 15.0,
    "peer_disagreement": 20.0,
    "rssi_shift": 2.0,
}


def _mean(value: Column) -> Column:
    return when(count(value) >= _MIN_VALUES, avg(value.cast("double")))


def _quantile(value: Column, rank: float | list[float]) -> Column:
    return when(count(value) >= _MIN_VALUES, percentile_approx(value, rank, 1000))


def _is_plausible() -> Column:
    return all_of(
        col(metric).between(*bounds) for metric, bounds in _PLAUSIBLE_RANGES.items()
    )


def _device_day_stats(clean: DataFrame) -> DataFrame:
    def build_change_flags(window: WindowSpec) -> dict[str, Column]:
        previous = {
            name: lag(name).over(window) for name in ("time_", *CLIMATE_METRICS)
        }
        is_consecutive = seconds_between(previous["time_"], "time_") <= MAX_STEP_SECONDS
        return {
            "frozen": when(
                is_consecutive,
                all_of(col(name) == previous[name] for name in CLIMATE_METRICS),
            ),
            "jumped": when(
                is_consecutive, F.abs(col("co2") - previous["co2"]) > _JUMP_THRESHOLD
            ),
        }

    flagged_df = with_bounded_window(
        clean.drop("air_quality"),
        ["device_id"],
        build_change_flags,
        before=MAX_STEP_SECONDS,
    )
    return flagged_df.groupBy("device_id", local_date("time_").alias("day")).agg(
        count("*").alias("readings"),
        _mean(col("frozen")).alias("frozen_share"),
        _mean(col("jumped")).alias("jump_share"),
        _mean(~_is_plausible()).alias("implausible_share"),
        _quantile(when(_is_plausible(), col("co2")), 0.02).alias("co2_floor"),
    )


def _peer_deviation_stats(placed_df: DataFrame) -> DataFrame:
    """Compute the median and IQR of each device-day's CO2 offset from peers in the same room, in ppm."""
    day = local_date(timestamp_seconds(col("slot") * SLOT_SECONDS))
    room_day_key = ["site", "room", "day"]
    offset = col("level") - col("peer_level")
    grouped = (
        shared_levels(placed_df)
        .withColumn("day", day)
        .groupBy(*room_day_key, "device_id")
    )
    offsets_df = grouped.agg(
        _quantile(offset, [0.25, 0.5, 0.75]).alias("quartiles")
    ).selectExpr(
        *room_day_key,
        "device_id",
        "quartiles[1] AS offset",
        "quartiles[2] - quartiles[0] AS range",
    )
    # After aggregation, each room-day window partition has only one row per sensor.
    stats_df = offsets_df.withColumn(
        "widest", F.max("range").over(Window.partitionBy(*room_day_key))
    )
    attributed_iqr = when(
        col("range") < _FAULT_ATTRIBUTION_RATIO * col("widest"), 0.0
    ).otherwise(col("range"))
    return stats_df.groupBy(_DAY_KEY).agg(
        avg("offset").alias("peer_offset"),
        F.min(attributed_iqr).alias("peer_disagreement"),
    )


def daily_signals(
    clean: DataFrame, placed_df: DataFrame, samples: DataFrame
) -> DataFrame:
    """Compute signals for each device and local day with clean readings; null where data is insufficient.

    Shift signals are absolute deviations from a baseline over the sensor's first days. They cover the
    CO2 floor (per device), and the CO2 offset from peers and the RSSI (per recorded placement).
    """
    placements_df = placed_df.groupBy(
        "device_id", local_date("time_").alias("day")
    ).agg(F.max("start_time").alias("placement"))
    rssi_df = samples.groupBy("device_id", local_date("instant").alias("day")).agg(
        _mean(finite("lorawan_rssi")).alias("rssi")
    )
    daily_df = _device_day_stats(clean)
    for stats_df in (
        _peer_deviation_stats(placed_df.filter(_is_plausible())),
        placements_df,
        rssi_df,
    ):
        daily_df = daily_df.join(stats_df, _DAY_KEY, "left")

    def baseline_shift(name: str, *keys: str) -> Column:
        # After aggregation, each device has only one row per calendar day.
        window = Window.partitionBy("device_id", *keys)
        baseline_values = when(
            count(name).over(window.orderBy("day")) <= _SETTLING_DAYS, col(name)
        )
        return F.abs(col(name) - F.median(baseline_values).over(window))

    shifts = {
        "floor_shift": baseline_shift("co2_floor"),
        "peer_shift": baseline_shift("peer_offset", "placement"),
        "rssi_shift": baseline_shift("rssi", "placement"),
    }
    return daily_df.withColumns(shifts).select(*_DAY_KEY, "readings", *_MIN_SPREAD)


def fit_signal_scores(signals_df: DataFrame) -> dict[str, Column]:
    """Estimate each signal's fleet-wide median and spread, and return its score expression."""
    quantiles = signals_df.agg(
        *(percentile_approx(name, [0.5, 0.75]) for name in _MIN_SPREAD)
    ).first()
    scores = {}
    for (name, min_spread), signal_quantiles in zip(
        _MIN_SPREAD.items(), quantiles, strict=True
    ):
        median, upper_quartile = signal_quantiles or (0.0, 0.0)
        scores[name] = (col(name) - median) / max(
            2 * (upper_quartile - median), min_spread
        )
    return scores


def sensor_fault_scores(
    spark: SparkSession,
    data_dir: str,
    threshold: float = _THRESHOLD,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return the signals, a score per anomaly type and a ``verdict`` for each sensor and local day.

    - ``fault``: values are stuck, jump abruptly or are out of range;
    - ``drift``: the CO2 floor has shifted, as has the offset from peers in the same room, if any;
    - ``moved``: the sensor no longer tracks its peers, or its RSSI has shifted;
    - ``normal``: no score reaches ``threshold``.
    """
    dataset = Dataset(spark, data_dir)
    return score_device_days(
        dataset.clean_readings, dataset.timed_samples(), dataset, as_of, threshold
    )


def score_device_days(
    clean: DataFrame,
    samples: DataFrame,
    data: Dataset,
    as_of: datetime | None,
    threshold: float = _THRESHOLD,
) -> DataFrame:
    """Compute ``sensor_fault_scores`` for given readings and timestamped samples, using deployments from ``data``."""
    placed_df = join_deployments(
        clean.filter(is_finite("co2")), data.devices, data.deployments, as_of
    )
    signals_df = materialize(daily_signals(clean, placed_df, samples), "signals")

    scores = fit_signal_scores(signals_df)
    zero = lit(0.0)
    anomaly_scores = {
        "fault": greatest(
            zero,
            scores["frozen_share"],
            scores["jump_share"],
            scores["implausible_share"],
        ),
        "moved": greatest(zero, scores["peer_disagreement"], scores["rssi_shift"]),
        "drift": greatest(zero, least(scores["floor_shift"], scores["peer_shift"])),
    }
    # Order matters: a faulty sensor also deviates from its peers, and a moved sensor also appears to drift.
    verdict = first_matching_case(
        {name: value >= threshold for name, value in anomaly_scores.items()}, "normal"
    )
    return signals_df.select(
        "*",
        *alias_columns(
            {f"{name}_score": value for name, value in anomaly_scores.items()}
        ),
        greatest(*anomaly_scores.values()).alias("score"),
        verdict.alias("verdict"),
    )
