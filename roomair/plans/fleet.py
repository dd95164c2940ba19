"""Reports on the sensor fleet: identity, reporting status and data quality."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    lit,
    max_by,
    sort_array,
    try_divide,
    zeroifnull,
)

from roomair.functions.columns import (
    all_of,
    prevent_inlining,
    finite,
    first_matching_case,
    is_finite,
)
from roomair.functions.times import DAY, timestamp_literal, seconds_between, utc_date
from roomair.operators import snapshots
from roomair.operators.graphs import connected_components
from roomair.operators.keyed import join_on
from roomair.operators.placement import period_end
from roomair.operators.series import (
    time_range_window,
    find_runs,
    with_preceding_aggregates,
    with_bounded_window,
)
from roomair.operators.snapshots import SNAPSHOT_VERSION
from roomair.operators.statistics import most_frequent
from roomair.plans.inputs import load_co2_series
from roomair.schemas import CLIMATE_METRICS
from roomair.session import materialize
from roomair.settings import MAX_STEP_SECONDS
from roomair.sources.dataset import Dataset


def fleet_status(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return one row per registered sensor with its attributes, latest reading and ``status`` at ``as_of``.

    The status is ``unplaced`` if the sensor has no active deployment, ``reporting`` if it has a reading
    in the last 24 hours, and ``silent`` otherwise.
    """
    data = Dataset(spark, data_dir)
    as_of_ts = timestamp_literal(as_of)
    attributes = ("product_slug", "software_version", "online")
    devices = snapshots.with_attributes(data.devices, *attributes)
    active_deployments = data.deployments.filter(
        as_of_ts.between(col("start_time"), period_end(as_of))
    )
    deployment_counts = active_deployments.groupBy("serial_number").agg(
        count("*").alias("active_placements")
    )
    by_device = data.clean_readings.filter(col("time_") <= as_of_ts).groupBy(
        "device_id"
    )
    latest_readings = by_device.agg(
        F.max("time_").alias("last_reading"), max_by("co2", "time_").alias("last_co2")
    )

    status = first_matching_case(
        {
            "unplaced": col("active_placements") == 0,
            "reporting": seconds_between("last_reading", as_of_ts) <= DAY,
        },
        otherwise="silent",
    )
    return (
        devices.join(deployment_counts, "serial_number", "left")
        .join(latest_readings, "device_id", "left")
        .fillna({"active_placements": 0})
        .select(
            "device_id",
            "serial_number",
            *attributes,
            "active_placements",
            "last_reading",
            "last_co2",
        )
        .withColumn("status", status)
    )


def device_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each device's serial number, name and software version.

    The device registry overwrites these values. Reverting to earlier values starts a new version;
    being absent from a snapshot does not.
    """
    tracked_columns = ("serial_number", "verbose_name", "software_version")
    entries = snapshots.with_attributes(
        _read_accepted_entries(Dataset(spark, data_dir)), "software_version"
    )
    runs = find_runs(
        entries.select("device_id", *SNAPSHOT_VERSION, *tracked_columns),
        ["device_id"],
        SNAPSHOT_VERSION,
        lambda previous, current: all_of(
            previous[name].eqNullSafe(current[name]) for name in tracked_columns
        ),
    )
    versions = materialize(
        runs.select("device_id", "first.*", col("length").alias("snapshots")),
        "versions",
    )
    aggregates = {
        "valid_to": (F.min, col("fetched_at")),
        "later_versions": (F.sum, lit(1)),
    }
    with_valid_to = with_preceding_aggregates(
        versions, ["device_id"], SNAPSHOT_VERSION, aggregates, descending=True
    )
    return join_on(
        with_valid_to, versions.groupBy("device_id").count(), ["device_id"]
    ).select(
        "device_id",
        (col("count") - zeroifnull("later_versions")).cast("int").alias("version"),
        *tracked_columns,
        col("fetched_at").alias("valid_from"),
        "valid_to",
        "snapshots",
    )


def sensor_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group device ids that are transitively linked by shared serial numbers.

    A group tracks one sensor across re-registrations and hardware swaps. Its id is its minimum device id.
    """
    data = Dataset(spark, data_dir)
    identity_columns = ("device_id", "serial_number")
    identities = data.devices.select(*identity_columns).union(
        _read_accepted_entries(data).select(*identity_columns)
    )
    pairs = materialize(identities.distinct(), "identities")
    # Link each id to the minimum id for its serial number to avoid generating all pairwise edges.
    min_ids = pairs.groupBy("serial_number").agg(F.min("device_id").alias("b"))
    edges = join_on(pairs, min_ids, ["serial_number"]).withColumnRenamed(
        "device_id", "a"
    )
    components = connected_components(edges).withColumnRenamed("node", "device_id")

    members = pairs.join(components, "device_id", "left")
    members = members.withColumn("group_id", coalesce("component", "device_id"))
    group_sizes = members.groupBy("group_id").agg(
        count_distinct("device_id").alias("group_devices"),
        count_distinct("serial_number").alias("group_serials"),
    )
    devices = members.select("device_id", "group_id").distinct()
    return join_on(devices, group_sizes, ["group_id"])


def radio_link_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report radio link quality per sensor and UTC day, to identify sensors at risk of losing samples.

    Duplicate deliveries of a sample count as one uplink.
    """
    samples = Dataset(spark, data_dir).timed_samples()
    uplinks = samples.select(
        "device_id", "instant", "lorawan_datarate", "lorawan_rssi", "lorawan_snr"
    ).distinct()
    signals = {"rssi": finite("lorawan_rssi"), "snr": finite("lorawan_snr")}
    datarate_stats = uplinks.groupBy(
        "device_id", utc_date("instant").alias("day"), "lorawan_datarate"
    ).agg(
        count("*").alias("uplinks"),
        F.min(signals["rssi"]).alias("rssi_min"),
        *(F.sum(value).alias(f"{name}_sum") for name, value in signals.items()),
        *(count(value).alias(f"{name}_count") for name, value in signals.items()),
    )
    return datarate_stats.groupBy("device_id", "day").agg(
        F.sum("uplinks").alias("uplinks"),
        F.min("rssi_min").alias("rssi_min"),
        *(
            try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(
                f"{name}_mean"
            )
            for name in signals
        ),
        most_frequent("lorawan_datarate", "uplinks").alias("usual_datarate"),
    )


def stuck_sensor_runs(
    spark: SparkSession, data_dir: str, min_readings: int = 10
) -> DataFrame:
    """Find runs of consecutive readings in which a sensor reported identical CO2, humidity and temperature."""

    def is_repeat(previous: Column, current: Column) -> Column:
        within_max_step = (
            seconds_between(previous["time_"], current["time_"]) <= MAX_STEP_SECONDS
        )
        return within_max_step & all_of(
            previous[metric] == current[metric] for metric in CLIMATE_METRICS
        )

    readings = (
        Dataset(spark, data_dir)
        .clean_readings.filter(is_finite(*CLIMATE_METRICS))
        .drop("air_quality")
    )
    runs = find_runs(
        readings,
        ["device_id"],
        ["time_"],
        is_repeat,
        keep=col("length") >= min_readings,
    )
    return runs.select(
        "device_id",
        col("first.time_").alias("run_start"),
        col("last.time_").alias("run_end"),
        col("length").alias("readings"),
        *(f"first.{metric}" for metric in CLIMATE_METRICS),
    )


def co2_spikes(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 300.0,
    min_neighbours: int = 5,
) -> DataFrame:
    """Find CO2 readings that deviate from the sensor's rolling median (+/- 10 minutes) by more than ``threshold``."""
    radius_seconds = MAX_STEP_SECONDS
    readings = with_bounded_window(
        load_co2_series(Dataset(spark, data_dir)),
        ["device_id"],
        lambda series: {
            "nearby": collect_list("co2").over(
                time_range_window(series, -radius_seconds, radius_seconds)
            )
        },
        before=radius_seconds,
        after=radius_seconds,
    )
    with_sorted_values = readings.withColumn(
        "nearby", prevent_inlining(sort_array("nearby"))
    )
    with_median = with_sorted_values.selectExpr(
        "device_id",
        "time_",
        "co2",
        "(nearby[int((size(nearby) - 1) / 2)] + nearby[int(size(nearby) / 2)]) / 2 AS local_median",
        "bigint(size(nearby)) AS neighbours",
    )
    is_outlier = F.abs(col("co2") - col("local_median")) > threshold
    return with_median.filter((col("neighbours") >= min_neighbours) & is_outlier)


def _read_accepted_entries(data: Dataset) -> DataFrame:
    return snapshots.accepted_entries(snapshots.check_snapshots(data.device_responses))
