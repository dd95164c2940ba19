"""Reports that inspect landed payloads without loading them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    isnull,
    struct,
    when,
)

from roomair.operators import history, sheets, snapshots
from roomair.operators.history import HOUR_KEY, RESPONSE_VERSION
from roomair.operators.keyed import join_on, get_latest_records
from roomair.operators.series import with_preceding_aggregates
from roomair.operators.verdicts import filter_accepted
from roomair.schemas import METRICS
from roomair.session import materialize
from roomair.settings import SELECTED_METRICS
from roomair.sources.dataset import Dataset


def history_response_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each history response, so that an invalid one never overwrites an hour of valid data."""
    validated = history.validate_responses(Dataset(spark, data_dir).history_responses)
    return validated.select("response_id", "status", "samples", "outside_hour")


def device_snapshot_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each device snapshot against the device registry's constraints and count its entries."""
    validated = snapshots.check_snapshots(Dataset(spark, data_dir).device_responses)
    return validated.select(
        "snapshot_id", "status", array_size("entries").cast("long").alias("entries")
    )


def sheet_export_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each sheet export can replace its workspace's deployments, and report any rejection reason."""
    validated = sheets.check_sheets(Dataset(spark, data_dir).deployment_sheets)
    return validated.select("export_id", "status", "data_rows")


def history_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every accepted response into one typed raw row per sample.

    Superseded responses and samples outside their batch hour are included.
    """
    responses = filter_accepted(
        history.validate_responses(Dataset(spark, data_dir).history_responses)
    )
    return history.flatten_samples(responses, ["response_id"]).drop("instant")


def history_selected_metrics(
    spark: SparkSession, data_dir: str, metrics: Sequence[str] = SELECTED_METRICS
) -> DataFrame:
    """Unpivot the configured ``metrics`` of each hour's latest accepted response into one row per value."""
    responses = history.get_latest_accepted(
        history.validate_responses(Dataset(spark, data_dir).history_responses)
    )
    samples = history.flatten_samples(responses, ["response_id"])
    return history.unpivot_metrics(
        samples, ["response_id", "device_id", "time_"], metrics
    )


def device_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per entry of every accepted snapshot, with the device's identity and state at that time."""
    entries = snapshots.accepted_entries(
        snapshots.check_snapshots(Dataset(spark, data_dir).device_responses)
    )
    attributes = ("product_slug", "software_version", "online", "last_heard")
    return snapshots.with_attributes(entries, *attributes).drop("object")


def device_field_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each product's measurement fields and units, from each workspace's latest accepted snapshot.

    A device with no measurements is counted once, with a null field and unit.
    """
    validated = snapshots.check_snapshots(Dataset(spark, data_dir).device_responses)
    latest_snapshots = get_latest_records(
        filter_accepted(validated), ["workspace_id"], snapshots.SNAPSHOT_VERSION
    )
    entries = snapshots.with_attributes(
        snapshots.accepted_entries(latest_snapshots),
        "product_slug",
        "online",
        "measurements",
    )
    fields = entries.withColumn("field", explode_outer("measurements.field"))
    return fields.groupBy(
        "product_slug",
        col("field.fieldName").alias("field_name"),
        col("field.unit").alias("unit"),
    ).agg(
        count_distinct("device_id").alias("devices"),
        count_distinct(when(col("online"), col("device_id"))).alias("online_devices"),
        count_distinct("workspace_id").alias("workspaces"),
    )


def sheet_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cell of every sheet export with its normalized header, including invalid sheets."""
    return sheets.named_cells(Dataset(spark, data_dir).deployment_sheets, "export_id")


def refetch_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each accepted response against the previous one for the same workspace and hour.

    Samples are matched on device id and timestamp string, then counted as added, removed, changed or
    unchanged. Hours that were fetched only once are filtered out before parsing.
    """
    data = Dataset(spark, data_dir)
    refetched = (
        data.read("history_responses").groupBy(*HOUR_KEY).count().filter("count > 1")
    )
    validated = history.validate_responses(
        join_on(data.history_responses, refetched, HOUR_KEY, "left_semi")
    )
    responses = materialize(
        filter_accepted(validated).select(*HOUR_KEY, *RESPONSE_VERSION, "devices"),
        "responses",
    )

    aggregates = {"previous": (F.max, struct(*RESPONSE_VERSION))}
    pairs = (
        with_preceding_aggregates(
            responses.drop("devices"), HOUR_KEY, RESPONSE_VERSION, aggregates
        )
        .filter(col("previous").isNotNull())
        .select(
            "response_id", col("previous.response_id").alias("previous_id"), *HOUR_KEY
        )
    )
    exploded_pairs = pairs.select(
        col("response_id").alias("pair"),
        explode(array("response_id", "previous_id")).alias("side"),
    )
    paired_responses = responses.withColumnRenamed("response_id", "side").join(
        exploded_pairs, "side"
    )

    metrics = struct(METRICS.names)
    is_new = col("side") == col("pair")
    matched = (
        history.flatten_samples(paired_responses, ["pair", "side"])
        .groupBy(col("pair").alias("response_id"), "device_id", "time_")
        .agg(
            F.max(when(~is_new, metrics)).alias("old"),
            F.max(when(is_new, metrics)).alias("new"),
        )
    )
    changes = matched.groupBy("response_id").agg(
        count_if(isnull("old")).alias("added"),
        count_if(isnull("new")).alias("removed"),
        count_if(col("old") != col("new")).alias("changed"),
        count_if(col("old") == col("new")).alias("unchanged"),
    )
    return pairs.join(changes, "response_id", "left").fillna(0)
