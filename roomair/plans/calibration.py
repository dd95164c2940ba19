"""Cross-calibrate sensors using the periods when they were co-located in a room."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    avg,
    col,
    count,
    covar_pop,
    try_divide,
    var_pop,
    when,
)

from roomair.operators import colocation, graphs
from roomair.operators.snapshots import with_attributes
from roomair.operators.statistics import correlation, varies
from roomair.plans.inputs import load_placed_co2
from roomair.sources.dataset import Dataset

# Tag that identifies a reference instrument in the device registry.
TRUSTED_TAG = "reference"
# One hour of two-minute slots.
MIN_SLOTS = 30


def colocated_sensor_agreement(
    spark: SparkSession,
    data_dir: str,
    min_slots: int = MIN_SLOTS,
    as_of: datetime | None = None,
) -> DataFrame:
    """Measure pairwise CO2 agreement between sensors while they were in the same room."""
    levels_df = colocation.shared_levels(
        load_placed_co2(Dataset(spark, data_dir), as_of)
    )
    return colocation.compare_devices(levels_df, min_slots)


def sensor_offsets(
    spark: SparkSession,
    data_dir: str,
    iterations: int = 10,
    as_of: datetime | None = None,
) -> DataFrame:
    """Estimate each sensor's CO2 bias in ppm (positive if it reads high) from the full pairwise comparison graph."""
    pairs_df = colocated_sensor_agreement(spark, data_dir, as_of=as_of)
    bidirectional_edges_df = pairs_df.selectExpr(
        "slots AS weight",
        "stack(2, device_a, device_b, mean_difference, device_b, device_a, -mean_difference)"
        " AS (node, neighbour, difference)",
    )
    return graphs.relax_offsets(bidirectional_edges_df, iterations).selectExpr(
        "node AS device_id",
        "links AS neighbours",
        "weight AS slots",
        "offset AS co2_offset",
    )


def sensor_calibration_fit(
    spark: SparkSession,
    data_dir: str,
    min_slots: int = MIN_SLOTS,
    as_of: datetime | None = None,
) -> DataFrame:
    """Fit a least-squares line per sensor that maps its CO2 to the mean of the other sensors in its room."""
    levels_df = colocation.shared_levels(
        load_placed_co2(Dataset(spark, data_dir), as_of)
    )
    slope = when(
        varies("level"), try_divide(covar_pop("level", "peer_level"), var_pop("level"))
    )
    fits_df = levels_df.groupBy("device_id").agg(
        count("*").alias("slots"),
        slope.alias("slope"),
        (avg("peer_level") - slope * avg("level")).alias("intercept"),
        (correlation("level", "peer_level") ** 2).alias("r_squared"),
    )
    return fits_df.filter(col("slots") >= min_slots)


def calibration_chains(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Find each sensor's nearest reference instrument, if any, and its hop count in the co-location graph."""
    dataset = Dataset(spark, data_dir)
    devices_df = dataset.devices
    reference_df = with_attributes(devices_df, "tags").filter(
        array_contains("tags", TRUSTED_TAG)
    )
    hubs_df = colocation.room_hubs(devices_df, dataset.deployments, as_of)
    chains_df = graphs.nearest_sources(hubs_df, reference_df.select("device_id"))
    return devices_df.select("device_id").join(
        chains_df.toDF("device_id", "hops", "reference_id"), "device_id", "left"
    )
