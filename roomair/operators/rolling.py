"""Rolling statistics over a fixed number of rows, for series of any size.

Unlike a time-based window frame, a row-based frame can extend arbitrarily far back in time. Each block
of a series is therefore prefixed with lookback values: those of the immediately preceding rows, taken
from the tails of earlier blocks. Only those tails are ever shuffled into one partition per series.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    desc,
    desc_nulls_last,
    flatten,
    lit,
    posexplode,
    reverse,
    sort_array,
    struct,
)

from roomair.operators.keyed import top_n_per_key
from roomair.operators.tasks import repartition_by_keys

# An aggregate function and the number of preceding rows in its window frame.
Frame = tuple[Callable[[str], Column], int]


def rolling_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block_expr: Column,
    value_col: str,
    frames: Mapping[str, Frame],
    optional: bool = False,
) -> DataFrame:
    """Add one column per frame, equivalent to aggregating ``value_col`` over a ``rowsBetween`` window per series.

    ``block_expr`` splits a series into blocks for parallel processing and must be non-decreasing along ``order_by``.
    With ``optional``, the shuffle is left to Spark, which prunes it if a query selects none of the added columns.
    """
    blocked_df = df.withColumn("_block", block_expr)
    lookback_rows = max(preceding for _, preceding in frames.values())
    lookback_df = _lookback_values(
        blocked_df, keys, order_by, value_col, lookback_rows
    ).withColumn("_own", lit(False))
    combined_df = blocked_df.withColumn("_own", lit(True)).unionByName(
        lookback_df, allowMissingColumns=True
    )
    if not optional:
        combined_df = repartition_by_keys(combined_df, "_block", *keys)
    block_window = Window.partitionBy("_block", *keys).orderBy(
        desc_nulls_last("_rows_back"), *order_by
    )
    rolling_cols = {
        name: agg_fn(value_col).over(block_window.rowsBetween(-preceding, 0))
        for name, (agg_fn, preceding) in frames.items()
    }
    return (
        combined_df.withColumns(rolling_cols)
        .filter("_own")
        .drop("_block", "_own", "_rows_back")
    )


def _lookback_values(
    blocked_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    lookback_rows: int,
) -> DataFrame:
    """Return up to ``lookback_rows`` values preceding each block. ``_rows_back`` is 0 for the most recent."""
    gathered_df = repartition_by_keys(blocked_df, "_block", *keys)
    last_rows_df = top_n_per_key(
        gathered_df,
        ["_block", *keys],
        [desc(name) for name in order_by],
        lookback_rows,
        "_from_end",
    )
    tails_df = last_rows_df.groupBy(*keys, "_block").agg(
        sort_array(collect_list(struct("_from_end", value_col)))[value_col].alias(
            "_tail"
        )
    )
    # Every block has at least one row, so the lookback spans at most ``lookback_rows`` blocks.
    lookback_window = (
        Window.partitionBy(*keys).orderBy("_block").rowsBetween(-lookback_rows, -1)
    )
    values_newest_first = flatten(reverse(collect_list("_tail").over(lookback_window)))
    gathered_df = tails_df.withColumn(
        "_lead_in", F.slice(values_newest_first, 1, lookback_rows)
    )
    return gathered_df.select(
        *keys, "_block", posexplode("_lead_in").alias("_rows_back", value_col)
    )
