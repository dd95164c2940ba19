"""Skew-resistant window operations that avoid processing a whole time series in one task.

A plain window partitioned by device or zone sends that key's entire history to a single task, and AQE
cannot split a window partition. These operators split each series into time blocks that are processed
independently. Only a small overlap of rows, or a summary of at most two rows per block, crosses a block
boundary. The number of summary rows depends on the time span, not on the volume of the series.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_first,
    bool_or,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    floor,
    lag,
    lead,
    lit,
    sequence,
    struct,
    unix_micros,
    unix_seconds,
    when,
)

from roomair.functions.times import HOUR, MICROS, seconds_between, time_bucket_index
from roomair.operators.tasks import repartition_by_keys

BLOCK_SECONDS = 12 * HOUR

# An aggregate function that can merge its own partial results (sum, min or max), and its input expression.
Total = tuple[Callable[[Column | str], Column], Column]


def with_bounded_window(
    df: DataFrame,
    keys: Sequence[str],
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    *,
    before: int = 0,
    after: int = 0,
    time_col: str = "time_",
    block_seconds: int = BLOCK_SECONDS,
) -> DataFrame:
    """Add window columns that look at most ``before`` seconds back and ``after`` seconds ahead.

    ``build_columns`` receives a time-ordered window over the series, for use with ``time_range_window``,
    ``lag`` or ``lead``. Rows outside these bounds may or may not be visible, so callers using ``lag`` or
    ``lead`` must ignore any row beyond them.
    """
    epoch_seconds = unix_seconds(time_col)
    target_blocks = sequence(
        floor((epoch_seconds - after) / block_seconds),
        floor((epoch_seconds + before) / block_seconds),
    )
    exploded_df = df.withColumn("_block", explode(target_blocks)).withColumn(
        "_micros", unix_micros(time_col)
    )
    windowed_df = _repartition_by_block(exploded_df, keys).withColumns(
        build_columns(Window.partitionBy(*keys, "_block").orderBy("_micros"))
    )
    return windowed_df.filter(
        col("_block") == time_bucket_index(time_col, block_seconds)
    ).drop("_block", "_micros")


def time_range_window(
    window: WindowSpec, start: int, end: int, *, open_start: bool = False
) -> WindowSpec:
    """Return a range frame from ``start`` to ``end`` seconds relative to each row, for ``with_bounded_window``."""
    return window.rangeBetween(start * MICROS + int(open_start), end * MICROS)


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    totals: Mapping[str, Total],
    *,
    descending: bool = False,
    block_seconds: int = BLOCK_SECONDS,
) -> DataFrame:
    """Add the ``totals`` aggregates over all preceding rows in the series; they are null for the first row.

    ``order_by`` must start with the time column. Each block is prefixed with one summary row that
    aggregates all preceding blocks.
    """
    direction = desc if descending else asc

    def aggregate_preceding(input_df: DataFrame, window: WindowSpec) -> DataFrame:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return input_df.withColumns(
            {
                name: agg_fn(name).over(preceding_window)
                for name, (agg_fn, _) in totals.items()
            }
        )

    agg_inputs = {name: expr for name, (_, expr) in totals.items()}
    blocked_df = df.withColumns(
        {
            "_block": time_bucket_index(order_by[0], block_seconds),
            "_own": lit(True),
            **agg_inputs,
        }
    )
    block_aggs_df = blocked_df.groupBy(*keys, "_block").agg(
        *_merge_aggregate_exprs(totals)
    )
    prefix_aggs_df = aggregate_preceding(
        block_aggs_df, Window.partitionBy(*keys).orderBy(direction("_block"))
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(
        asc_nulls_first("_own"), *map(direction, order_by)
    )
    combined_df = blocked_df.unionByName(prefix_aggs_df, allowMissingColumns=True)
    return (
        aggregate_preceding(_repartition_by_block(combined_df, keys), block_window)
        .filter("_own")
        .drop("_block", "_own")
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    **options,
) -> DataFrame:
    """Add a 1-based row number per series as ``output_col``, passing ``options`` to ``with_preceding_aggregates``."""
    counted_df = with_preceding_aggregates(
        df, keys, order_by, {output_col: (F.sum, lit(1))}, **options
    )
    return counted_df.withColumn(output_col, coalesce(output_col, lit(0)) + 1)


def find_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    continues_run: Callable[[Column, Column], Column],
    *,
    totals: Mapping[str, Total] | None = None,
    keep: Column | None = None,
    block_seconds: int = BLOCK_SECONDS,
) -> DataFrame:
    """Return one row per maximal run of consecutive rows satisfying ``continues_run(previous, current)``.

    ``order_by`` must start with the time column and have no ties. ``continues_run`` receives rows as structs
    of their non-key columns. The result contains the keys, the run's ``first`` and ``last`` rows as such
    structs, its ``length``, and the ``totals``. Runs may span any number of blocks. ``keep`` is a filter
    on those columns; runs that fail it are dropped as soon as they are known to be complete.
    """
    keep = lit(True) if keep is None else keep
    row_struct = struct(
        *order_by, *(name for name in df.columns if name not in (*keys, *order_by))
    )
    totals = {"length": (F.sum, lit(1)), **(totals or {})}

    def assign_run_id(is_continuation: Column, window: WindowSpec) -> Column:
        is_run_start = ~coalesce(is_continuation, lit(False))
        return count_if(is_run_start).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )

    block_window = Window.partitionBy(*keys, "_block").orderBy(*order_by)
    agg_inputs = {name: expr for name, (_, expr) in totals.items()}
    blocked_df = df.withColumns(
        {
            "_block": time_bucket_index(order_by[0], block_seconds),
            "_point": row_struct,
            **agg_inputs,
        }
    )
    adjacent_row_cols = {
        "_previous": lag("_point").over(block_window),
        "_next": lead(order_by[0]).over(block_window),
    }
    previous = col("_previous")
    continues_in_block = previous.isNotNull() & continues_run(previous, col("_point"))
    partial_runs_df = (
        _repartition_by_block(blocked_df, keys)
        .withColumns(adjacent_row_cols)
        .withColumn("_run", assign_run_id(continues_in_block, block_window))
        .groupBy(*keys, "_block", "_run")
        .agg(
            F.min("_point").alias("first"),
            F.max("_point").alias("last"),
            bool_or(previous.isNull() | col("_next").isNull()).alias("_at_edge"),
            *_merge_aggregate_exprs(totals),
        )
        .filter(col("_at_edge") | keep)
    )

    merge_window = Window.partitionBy(*keys, "_lane").orderBy("first")
    adjacent_row_cols = {
        "_previous": lag("last").over(merge_window),
        "_previous_block": lag("_block").over(merge_window),
    }
    continues_across_blocks = (col("_previous_block") != col("_block")) & continues_run(
        previous, col("first")
    )
    return (
        _with_merge_partition(partial_runs_df)
        .withColumns(adjacent_row_cols)
        .withColumn("_run", assign_run_id(continues_across_blocks, merge_window))
        .groupBy(*keys, "_lane", "_run")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            *_merge_aggregate_exprs(totals),
        )
        .filter(keep)
        .drop("_lane", "_run")
    )


def find_gaps(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    threshold_seconds: int,
    *,
    block_seconds: int = BLOCK_SECONDS,
) -> DataFrame:
    """Return ``gap_start`` and ``gap_end`` for consecutive timestamps more than ``threshold_seconds`` apart.

    Such a gap cannot fit in a bucket of that length, so only each bucket's first and last timestamps are shuffled.
    """
    buckets_df = df.groupBy(
        *keys, time_bucket_index(time_col, threshold_seconds).alias("_slot")
    ).agg(F.min(time_col).alias("gap_end"), F.max(time_col).alias("_last"))
    is_gap = seconds_between("gap_start", "gap_end") > threshold_seconds

    block_window = Window.partitionBy(*keys, "_block").orderBy("gap_end")
    previous_end = lag("_last").over(block_window)
    next_end = lead("_last").over(block_window)
    candidates_df = (
        _repartition_by_block(
            buckets_df.withColumn(
                "_block", time_bucket_index("gap_end", block_seconds)
            ),
            keys,
        )
        .withColumns(
            {
                "gap_start": previous_end,
                "_at_edge": previous_end.isNull() | next_end.isNull(),
            }
        )
        .filter(col("_at_edge") | is_gap)
    )

    previous_block_end = lag("_last").over(
        Window.partitionBy(*keys, "_lane").orderBy("gap_end")
    )
    filled_df = _with_merge_partition(candidates_df).withColumn(
        "gap_start", coalesce("gap_start", previous_block_end)
    )
    return filled_df.filter(is_gap).select(*keys, "gap_start", "gap_end")


def _repartition_by_block(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by series and block, or Spark would reuse an upstream join's per-series partitioning."""
    return repartition_by_keys(df, *keys, "_block")


def _with_merge_partition(df: DataFrame) -> DataFrame:
    """Add a ``_lane`` partition key that co-locates a series' block-boundary rows and keeps the rest split by block."""
    return df.withColumn("_lane", when(~col("_at_edge"), col("_block")))


def _merge_aggregate_exprs(totals: Mapping[str, Total]) -> list[Column]:
    return [agg_fn(name).alias(name) for name, (agg_fn, _) in totals.items()]
