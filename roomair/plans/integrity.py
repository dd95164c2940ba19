"""Checks that the stored tables satisfy their constraints and are consistent with each other."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnull, lit, struct

from roomair.functions.times import utc_date, utc_text
from roomair.operators import constraints
from roomair.operators.cleaning import READING_KEY, aggregate_complete_minutes
from roomair.operators.constraints import CONSTRAINTS
from roomair.operators.keyed import union_all
from roomair.schemas import CLEAN_METRICS, TIMESTAMP
from roomair.sources.dataset import Dataset


def unique_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every duplicate key that violates one of the six unique constraints."""

    def find_violations(rule: str, df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
        first_value, second_value, *_ = [
            _format_if_timestamp(df, key) for key in keys
        ] + [lit("")]
        return constraints.repeated_keys(df, keys).select(
            lit(rule).alias("rule"),
            first_value.alias("first_value"),
            second_value.alias("second_value"),
            "copies",
        )

    return union_all(
        find_violations(rule, df, keys)
        for name, df in Dataset(spark, data_dir).tables().items()
        for rule, keys in CONSTRAINTS[name].unique.items()
    )


def required_value_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and empty strings in each of the ten required columns. Only nulls fail the check."""
    counts = union_all(
        _with_table_name(
            name, constraints.missing_values(df, CONSTRAINTS[name].required)
        )
        for name, df in Dataset(spark, data_dir).tables().items()
    )
    return counts.withColumn("passed", col("null_rows") == 0)


def value_domain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report domain constraint violations: malformed ids, unparseable timestamps, invalid JSON, overlong strings."""
    return union_all(
        _with_table_name(
            name, constraints.domain_violations(df, CONSTRAINTS[name].formats)
        )
        for name, df in Dataset(spark, data_dir).tables().items()
    )


def raw_clean_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored clean table against readings recomputed from the raw samples, per UTC day."""
    data = Dataset(spark, data_dir)
    metrics = struct(*CLEAN_METRICS)
    expected = aggregate_complete_minutes(data.timed_samples()).select(
        *READING_KEY, metrics.alias("expected")
    )
    stored = data.clean_readings.select(*READING_KEY, metrics.alias("stored"))
    return (
        expected.join(stored, list(READING_KEY), "full")
        .groupBy(utc_date("time_").alias("day"))
        .agg(
            count_if(col("expected") == col("stored")).alias("matching"),
            count_if(col("expected") != col("stored")).alias("differing"),
            count_if(isnull("stored")).alias("only_expected"),
            count_if(isnull("expected")).alias("only_stored"),
        )
    )


def _with_table_name(name: str, df: DataFrame) -> DataFrame:
    return df.select(lit(name).alias("table_name"), "*")


def _format_if_timestamp(df: DataFrame, column: str) -> Column:
    return utc_text(column) if df.schema[column].dataType == TIMESTAMP else col(column)
