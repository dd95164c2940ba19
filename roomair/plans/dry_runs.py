"""Dry runs that preview how loading the payloads in ``data_dir`` would change the store at ``store_dir``.

They apply the same validation as the real loads and respect the store's load state, but never write to
the store. Without ``store_dir``, the target tables are read from ``data_dir``.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    expr,
    least,
    lit,
    nullif,
    to_json,
    try_parse_json,
)

from roomair.functions.times import hour_start, local_date, utc_date
from roomair.loads.deployments import pending_sheets
from roomair.loads.devices import pending_entries
from roomair.loads.history import Replacement, pending_batches
from roomair.operators import history, sheets, snapshots
from roomair.operators.cleaning import READING_KEY
from roomair.operators.history import HOUR_KEY
from roomair.operators.keyed import diff_by_key, count_row_occurrences, union_all
from roomair.operators.placement import PLACEMENT_KEY, join_deployments
from roomair.operators.tasks import repartition_by_keys
from roomair.operators.verdicts import filter_accepted, filter_rejected
from roomair.schemas import RAW_COLUMNS
from roomair.session import run_concurrently, materialize
from roomair.sources.dataset import Dataset

_LOCATION = ("site", "area", "zone")


def history_dry_run(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count the raw rows that would be added, removed or unchanged for each pending workspace and hour.

    Rows are compared as multisets: a row stored twice and proposed once counts as one unchanged and one removed.
    """
    data = Dataset(spark, data_dir)
    target = Dataset(spark, store_dir or data_dir)
    replacement, time_range = _plan_history_replacement(data, target)
    selected_responses = replacement.batches.select(*HOUR_KEY, "response_id")
    # Use a shuffle hash join to avoid sorting the samples in either join.
    batches = replacement.batches.hint("shuffle_hash")
    sample_dfs = (
        target.timed_samples(*time_range),
        Replacement(batches, replacement.checked).incoming(),
    )
    stored, proposed = (
        df.select("workspace_id", "instant", *RAW_COLUMNS) for df in sample_dfs
    )
    counts = history.match_batches(
        count_row_occurrences(stored, proposed, ["device_id", utc_date("instant")]),
        batches,
    )

    unchanged_count = least("copies_before", "copies_after")
    changes = counts.groupBy(*HOUR_KEY).agg(
        F.sum(col("copies_after") - unchanged_count).alias("added"),
        F.sum(col("copies_before") - unchanged_count).alias("removed"),
        F.sum(unchanged_count).alias("unchanged"),
    )
    return selected_responses.join(changes, list(HOUR_KEY), "left").fillna(0)


def device_dry_run(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the devices that upserting the snapshots would add or change, and the entries it would reject.

    ``detail`` holds the changed columns or the rejection reason.
    """
    data = Dataset(spark, data_dir)
    target = Dataset(spark, store_dir or data_dir)
    validated_entries = _validate_device_entries(data, target)
    rejected_entries = filter_rejected(validated_entries).select(
        "device_id", lit("refused"), "reason"
    )
    return (
        _diff_devices(validated_entries, target)
        .union(rejected_entries)
        .withColumnRenamed("changed_columns", "detail")
    )


def deployment_dry_run(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the deployments that loading the sheets would add, remove or change, with the changed columns."""
    data = Dataset(spark, data_dir)
    target = Dataset(spark, store_dir or data_dir)
    return diff_by_key(
        target.deployments,
        _build_proposed_deployments(data, target),
        ["workspace_id", *PLACEMENT_KEY],
    )


def store_dry_run(spark: SparkSession, data_dir: str, store_dir: str) -> DataFrame:
    """Count the rows that all three loads together would add, remove or change, per table and sensor.

    ``sensor`` is the serial number for deployments and the device id for all other tables.
    """
    data = Dataset(spark, data_dir)
    target = Dataset(spark, store_dir)
    (replacement, time_range), validated_entries, deployment_changes = run_concurrently(
        spark,
        partial(_plan_history_replacement, data, target),
        partial(_validate_device_entries, data, target),
        partial(deployment_dry_run, spark, data_dir, store_dir),
    )
    old_raw = target.timed_samples(*time_range)
    old_clean = target.clean_between(*time_range)
    new_raw = replacement.raw(old_raw)
    raw_dfs = (df.select("workspace_id", *RAW_COLUMNS) for df in (old_raw, new_raw))
    changes_by_table = {
        "raw": diff_by_key(*raw_dfs, ["workspace_id", "device_id", "time_"]),
        "clean": diff_by_key(
            old_clean, replacement.clean(old_clean, old_raw, new_raw), READING_KEY
        ),
        "device": _diff_devices(validated_entries, target),
        "deployment": deployment_changes.withColumnRenamed(
            "serial_number", "device_id"
        ),
    }
    by_sensor = union_all(
        df.select(
            lit(table_name).alias("table_name"),
            col("device_id").alias("sensor"),
            "change",
        )
        for table_name, df in changes_by_table.items()
    ).groupBy("table_name", "sensor")
    return by_sensor.agg(
        *(
            count_if(col("change") == kind).alias(kind)
            for kind in ("added", "removed", "changed")
        )
    )


def sheet_edit_impact(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Count the historical readings that would gain, lose or change location, per device and local day.

    A reading's location is the set of its sites, areas and zones, with empty strings treated as null.
    Only the readings of sensors whose deployment periods or locations were edited are compared.
    """
    data = Dataset(spark, data_dir)
    target = Dataset(spark, store_dir or data_dir)
    columns = [
        *PLACEMENT_KEY,
        "end_time",
        *(nullif(name, lit("")).alias(name) for name in _LOCATION),
    ]
    periods = count_row_occurrences(
        target.deployments.select(columns),
        _build_proposed_deployments(data, target).select(columns),
    )
    periods = periods.withColumns(
        {"old": col("copies_before") > 0, "new": col("copies_after") > 0}
    )
    affected_periods = periods.join(
        periods.filter("old != new").select("serial_number"),
        "serial_number",
        "left_semi",
    )

    matched = join_deployments(
        target.clean_readings,
        target.devices,
        materialize(affected_periods, "periods"),
        as_of,
    )
    repartitioned = repartition_by_keys(
        matched.withColumn("day", local_date("time_")), "device_id", "day"
    )
    presence_flags = [bool_or(side).alias(side) for side in ("old", "new")]
    locations = repartitioned.groupBy(*READING_KEY, "day", *_LOCATION).agg(
        *presence_flags
    )
    readings = locations.groupBy(*READING_KEY, "day").agg(
        *presence_flags, expr("bool_or(old != new) AS differs")
    )
    return (
        readings.filter("differs")
        .groupBy("device_id", "day")
        .agg(
            count_if(~col("old")).alias("gained"),
            count_if(~col("new")).alias("lost"),
            count_if(col("old") & col("new")).alias("moved"),
        )
    )


def _plan_history_replacement(
    data: Dataset, target: Dataset
) -> tuple[Replacement, tuple[datetime, datetime]]:
    """Return the replacement for the pending batches and a time range that covers all of them."""
    accepted = materialize(
        filter_accepted(history.validate_responses(data.history_responses)).drop(
            "body"
        ),
        "responses",
    )
    replacement = Replacement(
        materialize(pending_batches(target, accepted), "batches"), accepted
    )
    hours = replacement.report().hours
    return replacement, (
        hour_start(min(hours, default=0)),
        hour_start(max(hours, default=-1) + 1),
    )


def _validate_device_entries(data: Dataset, target: Dataset) -> DataFrame:
    entries = materialize(
        pending_entries(target, snapshots.check_snapshots(data.device_responses)),
        "entries",
    )
    return snapshots.check_entries(entries, target.devices)


def _diff_devices(validated_entries: DataFrame, target: Dataset) -> DataFrame:
    def normalize_json(devices: DataFrame) -> DataFrame:
        # A JSON round trip sorts the keys and normalizes whitespace.
        return devices.withColumn(
            "object", coalesce(to_json(try_parse_json("object")), "object")
        )

    merged = snapshots.upsert_devices(
        target.devices, filter_accepted(validated_entries)
    )
    return diff_by_key(
        normalize_json(target.devices), normalize_json(merged), ["device_id"]
    )


def _build_proposed_deployments(data: Dataset, target: Dataset) -> DataFrame:
    incoming = sheets.to_deployments(
        pending_sheets(target, sheets.check_sheets(data.deployment_sheets))
    )
    return sheets.replace_workspaces(
        target.deployments, materialize(incoming, "deployments")
    )
