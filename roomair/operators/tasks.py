"""Repartition DataFrames according to input size. Partitioning never affects results.

Sensor rows compress about tenfold in a shuffle, so partitions that look small to Spark can exceed task
memory once sorted or grouped. And when most groups have only a row or two, map-side aggregation saves
nothing but makes each scan buffer its whole input. Such workloads should repartition with these helpers first.
"""

from collections.abc import Callable, Sequence
from math import ceil
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, xxhash64

from roomair.functions.columns import ColumnLike
from roomair.sources.folders import Location

# This much Parquet holds up to about half a million readings.
BYTES_PER_TASK = 2 * 2**20
# Approximate row count at which a locality key is considered hot and is split across tasks.
CROWD_ROWS = 100_000
# Partitioning column added by ``repartition_by_locality``. A grouping or window that includes it needs no shuffle.
PARTITION_KEY = "_share"

# Above this partition count, Spark buffers and spills map-side shuffle output.
_BYPASS_MERGE_THRESHOLD = 200
_MAX_SAMPLED_FILES = 64
_SAMPLES_PER_HOT_KEY = 20
_MAX_HOT_KEYS = 10_000


def estimate_partition_count(df: DataFrame) -> int | None:
    """Estimate a partition count from the input file sizes, or return None if the default parallelism is enough.

    To allow more than 200 partitions, raise ``spark.sql.shuffle.partitions``.
    """
    spark = df.sparkSession
    files = sorted(df.inputFiles())
    stride = len(files) // _MAX_SAMPLED_FILES + 1
    estimated_bytes = stride * sum(
        Location(spark, unquote(uri)).size() for uri in files[::stride]
    )
    max_partitions = max(
        _BYPASS_MERGE_THRESHOLD, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    num_partitions = min(ceil(estimated_bytes / BYTES_PER_TASK), max_partitions)
    return (
        num_partitions
        if num_partitions > spark.sparkContext.defaultParallelism
        else None
    )


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition by ``keys``, choosing the partition count from the input size."""
    num_partitions = estimate_partition_count(df)
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions
        else df.repartition(*keys)
    )


def range_partition_and_sort(df: DataFrame, *order_by: str) -> DataFrame:
    """Sort globally by range-partitioning on ``order_by`` and sorting within each partition."""
    num_partitions = estimate_partition_count(df)
    return (
        df.repartitionByRange(num_partitions, *order_by).sortWithinPartitions(*order_by)
        if num_partitions
        else df.orderBy(*order_by)
    )


def repartition_by_locality(
    df: DataFrame,
    near: Sequence[ColumnLike],
    keys: Sequence[ColumnLike],
    pre_aggregate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Repartition by an added ``PARTITION_KEY`` column that is equal for rows with equal ``keys``.

    ``near`` is a locality key derived from ``keys``, such as device and day, whose rows are shuffled together
    because they compress well together. Hot locality keys are detected by sampling. Their rows are first
    reduced by ``pre_aggregate``, which must preserve the columns, and then partitioned by ``keys`` instead.
    """
    df = df.withColumn(PARTITION_KEY, xxhash64(*near))
    sample_counts_df = (
        df.sample(_SAMPLES_PER_HOT_KEY / CROWD_ROWS, seed=0)
        .groupBy(PARTITION_KEY)
        .count()
    )
    hot_keys = (
        sample_counts_df.filter(col("count") >= _SAMPLES_PER_HOT_KEY)
        .orderBy(desc("count"))
        .take(_MAX_HOT_KEYS)
    )
    if hot_keys:
        is_hot_key = expr(
            f"{PARTITION_KEY} IN ({', '.join(f'{row[PARTITION_KEY]}L' for row in hot_keys)})"
        )
        pre_aggregated_df = pre_aggregate(
            df.filter(is_hot_key).drop(PARTITION_KEY)
        ).withColumn(PARTITION_KEY, xxhash64(*keys))
        df = df.filter(~is_hot_key).unionByName(pre_aggregated_df)
    return repartition_by_keys(df, PARTITION_KEY)


def aggregate_by_locality(
    df: DataFrame,
    keys: Sequence[str],
    agg_exprs: Sequence[Column],
    near: Sequence[ColumnLike],
    colocate_by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``df.groupBy(keys).agg(agg_exprs)`` via ``repartition_by_locality``, keeping ``PARTITION_KEY``.

    Each aggregate must be a sum, min or max aliased to its input column name. Groups with equal
    ``colocate_by`` keys get the same partition key.
    """
    partitioned_df = repartition_by_locality(
        df,
        near,
        colocate_by or keys,
        lambda hot_df: hot_df.groupBy(*keys).agg(*agg_exprs),
    )
    return partitioned_df.groupBy(PARTITION_KEY, *keys).agg(*agg_exprs)
