"""Indoor climate statistics by location and time. Location names match exactly, and nulls form their own group."""

from datetime import UTC, datetime, time
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    count,
    count_distinct,
    grouping_id,
    hour,
    lit,
    percentile_approx,
    try_divide,
    weekday,
)

from roomair.functions.columns import any_of, finite, is_finite
from roomair.functions.times import as_aware, local_date, local_time
from roomair.loads.summaries import ZONE_DAYS, refresh_zone_days, aggregate_zone_days
from roomair.operators.cleaning import aggregate_complete_minutes, timed_samples
from roomair.operators.placement import co2_excess, join_deployments
from roomair.operators.statistics import climate_summary, exact_quantiles
from roomair.plans.inputs import (
    load_readings_with_location,
    load_placed_readings,
    load_placed_co2,
)
from roomair.sources.dataset import Dataset
from roomair.sources.store import open_store

_HIERARCHY = ("city", "site", "area", "zone")
_PARTICULATES = ("pm1", "pm25", "pm10")
# The relative rank error of the approximate quantiles is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000


def area_daily_stats(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the area statistics of the ``reading`` view, with one row per area name and local day."""
    return _aggregate_daily_stats(
        load_readings_with_location(Dataset(spark, data_dir), as_of), "area"
    )


def zone_daily_stats(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the zone statistics of the ``reading`` view, with one row per zone name and local day."""
    return _aggregate_daily_stats(
        load_readings_with_location(Dataset(spark, data_dir), as_of), "zone"
    )


def zone_daily_stats_incremental(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    since: datetime = datetime(2021, 10, 31, 1, tzinfo=UTC),
    as_of: datetime | None = None,
) -> DataFrame:
    """Incrementally refresh the stored statistics per site, zone and UTC day with readings from ``since`` onward.

    Only the affected days are rewritten. If the table does not exist, it is first backfilled
    from the earlier readings.
    """
    dataset = Dataset(spark, data_dir)
    store = open_store(dataset, store_dir)

    def load_placed_between(start: datetime | None, end: datetime | None) -> DataFrame:
        return join_deployments(
            dataset.clean_between(start, end),
            dataset.devices,
            dataset.deployments,
            as_of,
        )

    table = store.table(ZONE_DAYS)
    if not table.location.exists():
        table.create(aggregate_zone_days(load_placed_between(None, since)))
    first_day_start = datetime.combine(as_aware(since).astimezone(UTC), time(), UTC)
    refresh_zone_days(
        store,
        load_placed_between(first_day_start, None),
        changed=dataset.clean_between(since, None),
    )
    return table.read()


def location_rollup(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Roll up CO2 statistics at each ``level``: grand total (0), city (1), site (2), area (3) and zone (4).

    Readings are pre-aggregated by zone and device, so the rollup expands only those rows to five levels.
    """
    readings = load_placed_readings(Dataset(spark, data_dir), as_of).withColumn(
        "co2", finite("co2")
    )
    device_stats = readings.groupBy(*_HIERARCHY, "device_id").agg(
        count("*").alias("readings"),
        count("co2").alias("co2_count"),
        F.sum("co2").alias("co2_sum"),
        F.max("co2").alias("co2_max"),
        F.sum(co2_excess()).alias("excess_sum"),
    )
    # A rollup of empty input returns no rows, so add a zero-count placeholder to guarantee a grand total.
    placeholder_df = spark.range(1).select(lit(0).alias("readings"))
    rollup_df = (
        device_stats.unionByName(placeholder_df, allowMissingColumns=True)
        .rollup(*_HIERARCHY)
        .agg(
            (len(_HIERARCHY) - bit_count(grouping_id())).alias("level"),
            F.sum("readings").alias("readings"),
            count_distinct("device_id").alias("devices"),
            try_divide(F.sum("co2_sum"), F.sum("co2_count")).alias("co2_mean"),
            F.max("co2_max").alias("co2_max"),
            try_divide(F.sum("excess_sum"), F.sum("co2_count")).alias("excess_mean"),
        )
    )
    report = rollup_df.select(
        "level",
        *_HIERARCHY,
        "readings",
        "devices",
        "co2_mean",
        "co2_max",
        "excess_mean",
    )
    return report.filter("readings > 0 OR level = 0")


def weekly_profile(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Compute exact CO2 statistics by area name, local weekday (1 is Monday) and local hour."""
    readings = load_placed_co2(Dataset(spark, data_dir), as_of).withColumns(
        {"weekday": weekday(local_date("time_")) + 1, "hour": hour(local_time("time_"))}
    )
    group_keys = ["area", "weekday", "hour"]
    quantiles = {"co2_median": Fraction(1, 2), "co2_p95": Fraction(95, 100)}
    profile = exact_quantiles(
        readings, group_keys, "co2", quantiles, {"co2_sum": col("co2")}
    )
    return profile.selectExpr(
        *group_keys,
        "row_count AS readings",
        "co2_sum / row_count AS co2_mean",
        *quantiles,
    )


def approx_site_co2_quantiles(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of CO2 per site in one pass using mergeable sketches."""
    quantiles = {"co2_p50": 0.5, "co2_p90": 0.9, "co2_p99": 0.99}
    estimates = percentile_approx("co2", list(quantiles.values()), _QUANTILE_ACCURACY)
    readings_by_site = load_placed_co2(Dataset(spark, data_dir), as_of).groupBy("site")
    return readings_by_site.agg(
        count("*").alias("readings"),
        *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
    )


def particulate_daily(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Aggregate particulate levels per site and local day from raw samples, as the clean table omits these metrics."""
    dataset = Dataset(spark, data_dir)
    # Most sensors do not measure particulates, so filter out their samples before parsing timestamps.
    particulate_samples = dataset.raw_samples.filter(
        any_of(map(is_finite, _PARTICULATES))
    )
    samples = timed_samples(particulate_samples).withColumns(
        {metric: finite(metric) for metric in _PARTICULATES}
    )
    minutes = join_deployments(
        aggregate_complete_minutes(samples, _PARTICULATES),
        dataset.devices,
        dataset.deployments,
        as_of,
    )
    return minutes.groupBy("site", local_date("time_").alias("day")).agg(
        count("*").alias("minutes"),
        count_distinct("device_id").alias("devices"),
        *(avg(metric).alias(f"{metric}_mean") for metric in _PARTICULATES),
        F.max("pm25").alias("pm25_max"),
    )


def _aggregate_daily_stats(readings: DataFrame, location_col: str) -> DataFrame:
    daily_groups = readings.groupBy(location_col, local_date("time_utc").alias("day"))
    return daily_groups.agg(count("*").alias("readings"), *climate_summary())
