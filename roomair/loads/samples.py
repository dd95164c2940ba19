"""Load individually delivered samples into the raw table, enforcing its constraints."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    first,
    greatest,
    lit,
    lower,
    rank,
    row_number,
    struct,
    substring,
    when,
)

from roomair.operators.cleaning import timed_samples
from roomair.operators.constraints import check_samples
from roomair.operators.tasks import PARTITION_KEY, repartition_by_locality
from roomair.operators.verdicts import ACCEPTED
from roomair.schemas import LONG, METRICS, RAW_SAMPLES, STRING, build_schema
from roomair.session import frozen
from roomair.sources.store import Store
from roomair.sources.table import TableSpec

# Exact duplicates are quarantined as a single row, with their count in ``copies``.
REJECTED_SAMPLES = TableSpec(
    "rejected_samples",
    build_schema(RAW_SAMPLES, reason=STRING, copies=LONG),
    split_by="received_at",
)

_SAMPLE_KEY = ["device_id", "time_"]
# Keep the latest delivery. The other columns only break ties, making the result independent of row order.
_PRECEDENCE = ["received_at", *METRICS.names, "workspace_id"]


def load_samples(store: Store, raw_df: DataFrame) -> None:
    """Upsert one valid row per lowercased device ID and timestamp string, and quarantine the rest.

    Invalid rows use their ``check_samples`` status as the rejection reason. Valid rows dropped by
    deduplication against incoming or existing rows are marked ``superseded``.
    """
    partitions = store.raw.partitions_of(timed_samples(raw_df))
    existing_df = (
        store.raw.read(partitions).drop("instant").withColumn("deliveries", lit(0))
    )
    combined_df = existing_df.unionByName(raw_df.withColumn("deliveries", lit(1)))
    device = lower("device_id")
    day = substring("time_", 1, len("YYYY-MM-DD"))
    validated_df = check_samples(
        repartition_by_locality(
            combined_df, [device, day], [device, "time_"], _collapse_duplicates
        )
    )

    with frozen(_classify_samples(validated_df)) as classified_df:
        store.table(REJECTED_SAMPLES).upsert(
            classified_df.filter("copies > 0"), RAW_SAMPLES.names
        )
        store.raw.replace(partitions, lambda _: classified_df.filter("kept"))


def _collapse_duplicates(rows: DataFrame) -> DataFrame:
    row = struct(*RAW_SAMPLES.names)
    # Take the values from one of the duplicates, because grouping keys normalize -0.0 to 0.0.
    deduped_df = rows.groupBy(row).agg(
        first(row).alias("row"), F.sum("deliveries").alias("deliveries")
    )
    return deduped_df.select("row.*", "deliveries")


def _classify_samples(validated_df: DataFrame) -> DataFrame:
    """Return distinct rows with a ``kept`` flag, the number of ``copies`` to quarantine and the ``reason``."""
    is_valid = col("status") == ACCEPTED
    df = validated_df.withColumn(
        "device_id", when(is_valid, lower("device_id")).otherwise(col("device_id"))
    )
    # The partition and sort keys cover every column, so tied rows are exact duplicates.
    key_window = Window.partitionBy(PARTITION_KEY, *_SAMPLE_KEY, "status").orderBy(
        *map(desc, _PRECEDENCE)
    )
    window_cols = {
        "position": row_number().over(key_window),
        "rank": rank().over(key_window),
        "delivered": F.sum("deliveries").over(
            key_window.rangeBetween(Window.currentRow, Window.currentRow)
        ),
    }
    distinct_df = df.withColumns(window_cols).filter("position = rank")
    is_kept = is_valid & (col("position") == 1)
    # When a row is redelivered, the stored row does not count as an extra duplicate.
    occurrences = greatest("delivered", lit(1))
    return distinct_df.select(
        *RAW_SAMPLES.names,
        "instant",
        is_kept.alias("kept"),
        when(is_valid, "superseded").otherwise(col("status")).alias("reason"),
        (occurrences - is_kept.cast("long")).alias("copies"),
    )
