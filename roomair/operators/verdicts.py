"""Shared validation helpers for the three payload types, whose validators each add a ``status`` column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, col, size

ACCEPTED = "accepted"


def filter_accepted(validated_df: DataFrame) -> DataFrame:
    """Return the payloads that passed validation and can be loaded."""
    return validated_df.filter(col("status") == ACCEPTED)


def filter_rejected(validated_df: DataFrame) -> DataFrame:
    """Return the payloads that failed validation, with ``status`` renamed to ``reason``."""
    return validated_df.filter(col("status") != ACCEPTED).withColumnRenamed(
        "status", "reason"
    )


def has_duplicates(keys: Column) -> Column:
    """Check whether a string array contains duplicates. Strings are hashed; structs would be compared pairwise."""
    return size(array_distinct(keys)) < size(keys)
