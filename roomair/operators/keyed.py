"""Key-based deduplication, joins and DataFrame comparison."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, desc, lit, struct, when

from roomair.functions.columns import ColumnLike, all_of, first_matching_case
from roomair.operators.tasks import PARTITION_KEY, aggregate_by_locality


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in ``rank_col``.

    Spark also applies the limit before the shuffle, so a hot key shuffles only ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def get_latest_records(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``version_cols`` values."""
    return top_n_per_key(
        df, keys, [desc(name) for name in version_cols], 1, "_position"
    ).drop("_position")


def get_earliest_records(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest ``version_cols`` values."""
    return top_n_per_key(df, keys, version_cols, 1, "_position").drop("_position")


def drop_superseded(
    df: DataFrame,
    loaded_df: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
    reload: bool = True,
) -> DataFrame:
    """Drop rows whose key has a newer version in ``loaded_df``. If ``reload`` is false, drop equal versions too."""
    versions_df = loaded_df.select(*keys, struct(*version_cols).alias("_loaded"))
    version = struct(*version_cols)
    loaded_version = col("_loaded")
    is_current = loaded_version.isNull() | (
        version >= loaded_version if reload else version > loaded_version
    )
    return join_on(df, versions_df, keys, "left").filter(is_current).drop("_loaded")


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on identically named keys.

    Also use this to join rows to their own group aggregates. Adaptive query execution (AQE) splits a skewed
    key only if both sides come directly from a shuffle and no later step relies on the join's partitioning.
    A plain join shares its partitioning with an adjacent aggregate, whereas a null-safe join never does.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    join_condition = all_of(
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), join_condition, how).drop(
        *right_keys.values()
    )


def exclude_keys(
    df: DataFrame, excluded_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys are not in ``excluded_df``, using a null-safe anti join."""
    return join_on(df, excluded_df.select(*keys), keys, "left_anti")


def count_row_occurrences(
    before_df: DataFrame, after_df: DataFrame, near: Sequence[ColumnLike] = ()
) -> DataFrame:
    """Count each distinct row's occurrences in both inputs, as ``copies_before`` and ``copies_after``.

    Null equals null and NaN equals NaN. Heavily duplicated rows are pre-aggregated before the shuffle. For
    tables as large as the readings, pass locality keys as ``near``: see ``repartition_by_locality``.
    """
    count_cols = ("copies_before", "copies_after")
    combined_df = union_all(
        df.withColumns({name: lit(int(name == count_col)) for name in count_cols})
        for df, count_col in zip((before_df, after_df), count_cols, strict=True)
    )
    sum_exprs = [F.sum(name).alias(name) for name in count_cols]
    if near:
        return aggregate_by_locality(
            combined_df, before_df.columns, sum_exprs, near
        ).drop(PARTITION_KEY)
    return combined_df.groupBy(before_df.columns).agg(*sum_exprs)


def diff_by_key(
    before_df: DataFrame, after_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys of ``added``, ``removed`` and ``changed`` rows. Keys must be unique in each input.

    For a changed row, ``changed_columns`` is a sorted, comma-separated list of the columns that differ.
    """
    value_cols = sorted(set(before_df.columns) - set(keys))
    old, new = col("_old"), col("_new")
    joined_df = before_df.select(*keys, struct(value_cols).alias("_old")).join(
        after_df.select(*keys, struct(value_cols).alias("_new")), list(keys), "full"
    )
    changed_cols = [when(~old[name].eqNullSafe(new[name]), name) for name in value_cols]
    change_type = first_matching_case(
        {"added": old.isNull(), "removed": new.isNull(), "changed": old != new}
    )
    return joined_df.filter(change_type.isNotNull()).select(
        *keys,
        change_type.alias("change"),
        when(old != new, concat_ws(",", *changed_cols)).alias("changed_columns"),
    )
