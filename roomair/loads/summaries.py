"""Daily summary tables. Each summary is overwritten in full, so refreshes are idempotent."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, hll_sketch_agg, lit, xxhash64
from pyspark.sql.types import BinaryType, DateType

from roomair.functions.columns import finite
from roomair.functions.times import utc_date
from roomair.operators.statistics import CLIMATE_SUMMARY, climate_summary
from roomair.schemas import LONG, STRING, build_schema
from roomair.session import frozen
from roomair.sources.store import Store
from roomair.sources.table import TableSpec

ZONE_DAYS = TableSpec(
    "zone_days",
    build_schema(
        build_schema(site=STRING, zone=STRING, day=DateType(), readings=LONG),
        CLIMATE_SUMMARY,
    ),
    split_by="day",
    order_by=("site", "zone"),
)
ACTIVE_DEVICES = TableSpec(
    "active_devices",
    build_schema(day=DateType(), source=STRING, samples=LONG, sketch=BinaryType()),
    split_by="day",
)

# A sketch of 2**14 registers takes 16 KiB at most and has a standard error below 1%.
_SKETCH_BITS = 14


def aggregate_zone_days(placed_df: DataFrame) -> DataFrame:
    """Aggregate finite metric values by site, zone and UTC day into ``ZONE_DAYS`` rows."""
    grouped = placed_df.groupBy("site", "zone", utc_date("time_").alias("day"))
    return grouped.agg(count("*").alias("readings"), *climate_summary(finite))


def refresh_zone_days(store: Store, placed_df: DataFrame, changed: DataFrame) -> None:
    """Recompute zone statistics from ``placed_df`` for each UTC day present in ``changed``.

    Days are recomputed in full rather than incrementally, so updated and deleted readings are reflected.
    """
    with frozen(changed.select(utc_date("time_").alias("day")).distinct()) as days_df:
        store.table(ZONE_DAYS).upsert(
            aggregate_zone_days(placed_df).join(days_df, "day", "left_semi"),
            ["day"],
            scope=days_df,
        )


def refresh_active_devices(store: Store, samples_df: DataFrame, source: str) -> None:
    """Upsert the sample count and a HyperLogLog sketch of device IDs for each UTC day of timestamped samples.

    Existing rows for the same day and ``source`` are replaced. Rows from other sources are preserved.
    """
    # Hash the IDs first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("device_id"), _SKETCH_BITS)
    grouped = samples_df.groupBy(utc_date("instant").alias("day"))
    with frozen(
        grouped.agg(count("*").alias("samples"), sketch.alias("sketch"))
    ) as summary_df:
        store.table(ACTIVE_DEVICES).upsert(
            summary_df.withColumn("source", lit(source)), ["day", "source"]
        )
