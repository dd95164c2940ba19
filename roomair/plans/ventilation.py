"""Ventilation reports based on CO2. Location names are matched exactly, and null is treated as its own value."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    lead,
    when,
    zeroifnull,
)

from roomair.functions.columns import first_matching_case, is_finite
from roomair.functions.times import HOUR, MINUTE, local_date, seconds_between
from roomair.operators import views
from roomair.operators.decay import co2_decays
from roomair.operators.keyed import top_n_per_key
from roomair.operators.placement import READING_ORDER, join_deployments
from roomair.operators.series import time_range_window, find_runs, with_bounded_window
from roomair.operators.statistics import exact_medians
from roomair.plans.inputs import (
    load_co2_series,
    load_readings_with_location,
    load_placed_co2,
)
from roomair.settings import FRESH_CO2, HIGH_CO2, MAX_STEP_SECONDS
from roomair.sources.dataset import Dataset

_ZONE_KEY = ("site", "zone")
_SAMPLING_INTERVAL_SECONDS = 2 * MINUTE
_LITRES_PER_M3 = 1000


def zone_rolling_by_rows(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Compute only the ``reading`` view's rolling CO2 columns, over the last 6 and 31 rows per zone name."""
    readings = load_readings_with_location(Dataset(spark, data_dir), as_of).select(
        "zone", *READING_ORDER, "co2"
    )
    return views.with_rolling_co2(readings)


def zone_rolling_by_time(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Compute the rolling ten-minute mean and one-hour minimum and maximum of CO2 per site, zone and timestamp."""
    readings = load_placed_co2(Dataset(spark, data_dir), as_of)
    timestamp_stats = readings.groupBy(*_ZONE_KEY, "time_").agg(
        count("*").alias("count"),
        F.sum("co2").alias("sum"),
        F.min("co2").alias("min"),
        F.max("co2").alias("max"),
    )

    def build_rolling_columns(window: WindowSpec) -> dict[str, Column]:
        ten_minute_window, hour_window = (
            time_range_window(window, -span, 0, open_start=True)
            for span in (10 * MINUTE, HOUR)
        )
        reading_count = F.sum("count").over(ten_minute_window)
        return {
            "readings_10_minutes": reading_count,
            "co2_mean_10_minutes": F.sum("sum").over(ten_minute_window) / reading_count,
            "co2_min_hour": F.min("min").over(hour_window),
            "co2_max_hour": F.max("max").over(hour_window),
        }

    return with_bounded_window(
        timestamp_stats, _ZONE_KEY, build_rolling_columns, before=HOUR
    ).drop("count", "sum", "min", "max")


def co2_exceedance_episodes(
    spark: SparkSession,
    data_dir: str,
    limit: float = HIGH_CO2,
    as_of: datetime | None = None,
) -> DataFrame:
    """Find the periods in which a zone's maximum CO2 stayed above ``limit`` with no gap in the data."""
    readings = load_placed_co2(Dataset(spark, data_dir), as_of)
    max_levels = readings.groupBy(*_ZONE_KEY, "time_").agg(F.max("co2").alias("level"))

    def continues_episode(previous: Column, current: Column) -> Column:
        is_contiguous = (
            seconds_between(previous["time_"], current["time_"]) <= MAX_STEP_SECONDS
        )
        return is_contiguous & (previous["level"] > limit) & (current["level"] > limit)

    peak_aggregate = {"peak_co2": (F.max, col("level"))}
    episodes = find_runs(
        max_levels,
        _ZONE_KEY,
        ["time_"],
        continues_episode,
        totals=peak_aggregate,
        keep=col("peak_co2") > limit,
    )
    return episodes.selectExpr(
        *_ZONE_KEY,
        "first.time_ AS episode_start",
        "last.time_ AS episode_end",
        "length AS instants",
        "peak_co2"
    )


def co2_band_exposure(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Compute the time-weighted share of ``low``, ``raised`` and ``high`` CO2 per site and local day.

    Each reading is weighted by the time until the sensor's next one, or by the two-minute sampling
    interval if it precedes a gap or ends the series.
    """
    dataset = Dataset(spark, data_dir)

    def build_duration_column(window: WindowSpec) -> dict[str, Column]:
        gap_seconds = seconds_between("time_", lead("time_").over(window))
        return {
            "seconds": when(gap_seconds <= MAX_STEP_SECONDS, gap_seconds).otherwise(
                _SAMPLING_INTERVAL_SECONDS
            )
        }

    readings_with_duration = with_bounded_window(
        load_co2_series(dataset),
        ["device_id"],
        build_duration_column,
        after=MAX_STEP_SECONDS,
    )
    band = first_matching_case(
        {"low": col("co2") <= FRESH_CO2, "raised": col("co2") <= HIGH_CO2}, "high"
    )
    band_totals = (
        join_deployments(
            readings_with_duration, dataset.devices, dataset.deployments, as_of
        )
        .groupBy("site", local_date("time_").alias("day"), band.alias("band"))
        .agg((F.sum("seconds") / MINUTE).alias("sensor_minutes"))
    )
    daily_total = F.sum("sensor_minutes").over(Window.partitionBy("site", "day"))
    return band_totals.withColumn("share", col("sensor_minutes") / daily_total)


def worst_zones_per_city(
    spark: SparkSession,
    data_dir: str,
    top: int = 5,
    min_readings: int = 30,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return the ``top`` zones in each city, ranked by their share of high CO2 readings."""
    zone_stats = (
        load_placed_co2(Dataset(spark, data_dir), as_of)
        .groupBy("city", *_ZONE_KEY)
        .agg(
            count("*").alias("readings"),
            count_if(col("co2") > HIGH_CO2).alias("high_readings"),
        )
        .filter(col("readings") >= min_readings)
        .withColumn("high_share", col("high_readings") / col("readings"))
    )
    sort_order = [desc("high_share"), desc("readings"), *map(asc_nulls_last, _ZONE_KEY)]
    ranked = top_n_per_key(zone_stats, ["city"], sort_order, top, "position")
    return ranked.select(
        "city", "position", *_ZONE_KEY, "readings", "high_readings", "high_share"
    )


def air_change_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ventilation in air changes per hour from each of a sensor's CO2 decay periods."""
    return co2_decays(load_co2_series(Dataset(spark, data_dir)), ["device_id"])


def ventilation_per_person(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Estimate each surveyed room's fresh airflow per person, to find rooms underventilated for their occupancy.

    The estimate uses the median air change rate of the room's CO2 decays, the room's volume, and its
    median head count when occupied. If any of the three is missing, the room has a null estimate.
    """
    dataset = Dataset(spark, data_dir)
    rooms = dataset.read("rooms")
    decays = air_change_rates(spark, data_dir).selectExpr(
        "device_id", "decay_start AS time_", "air_changes_per_hour"
    )
    room_decays = (
        join_deployments(decays, dataset.devices, dataset.deployments, as_of)
        .select(*decays.columns, "site", "room")
        .distinct()
    )
    median_rates = exact_medians(
        room_decays, ["site", "room"], "air_changes_per_hour"
    ).toDF("site", "room", "decays", "rate")
    median_occupancy = exact_medians(
        dataset.read("head_counts").filter("people > 0"), ["room_id"], "people"
    )

    volume = when(is_finite("volume_m3") & (col("volume_m3") > 0), col("volume_m3"))
    litres_per_second = col("rate") * volume * _LITRES_PER_M3 / HOUR
    room_stats = rooms.join(median_rates, ["site", "room"], "left").join(
        median_occupancy, "room_id", "left"
    )
    return room_stats.select(
        "room_id",
        "site",
        "room",
        zeroifnull("decays").alias("decays"),
        col("rate").alias("air_changes_per_hour"),
        col("median").alias("typical_people"),
        (litres_per_second / col("median")).alias("litres_per_second_per_person"),
    )
