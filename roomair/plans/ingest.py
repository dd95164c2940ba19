"""Jobs that load landed payloads from ``data_dir`` into the store at ``store_dir``.

If a job modifies a table that is not yet in the store but is expected in ``data_dir``, the store's
table is seeded with a copy of it.
"""

from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, octet_length, sha2

from roomair.functions.columns import finite
from roomair.functions.times import HOUR, hours_between, time_bucket_index
from roomair.loads import history
from roomair.loads.clean import rebuild_clean
from roomair.loads.deployments import sync_deployments
from roomair.loads.devices import sync_devices
from roomair.loads.samples import load_samples
from roomair.operators.history import (
    HOUR_KEY,
    clock_hours,
    in_batch_hour,
    match_batches,
)
from roomair.operators.placement import LOCATED_COLUMNS
from roomair.operators.snapshots import with_attributes
from roomair.operators.verdicts import ACCEPTED
from roomair.schemas import RAW_COLUMNS
from roomair.session import run_concurrently, materialize
from roomair.sources.catalog import register_dataset
from roomair.sources.dataset import ARCHIVE, CLEAN, DEPLOYMENTS, DEVICES, RAW, Dataset
from roomair.sources.store import Store, open_store

# The three loads by name. They write to different tables, so they can run in any order or concurrently.
LOADS = {
    "history": lambda store, data: history.ingest_responses(
        store, data.history_responses
    ),
    "devices": lambda store, data: sync_devices(store, data.device_responses),
    "deployments": lambda store, data: sync_deployments(store, data.deployment_sheets),
}
# Default time ranges, taken from the study period, for demo runs in a scratch store.
_DEMO_REBUILD_RANGE = (
    datetime(2021, 10, 18, tzinfo=UTC),
    datetime(2021, 10, 31, 1, tzinfo=UTC),
)
_DEMO_BACKFILL_RANGE = (
    datetime(2021, 10, 31, tzinfo=UTC),
    datetime(2021, 11, 1, tzinfo=UTC),
)


def hourly_ingest(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Archive landed history responses, load their samples, and return the rebuilt clean table.

    The latest accepted response is loaded for each workspace and hour. The others go to ``rejected_responses``
    or are superseded, and ``loaded_hours`` counts the samples skipped for falling outside their batch hour.
    """
    data = Dataset(spark, data_dir)
    store = open_store(data, store_dir)
    history.ingest_responses(store, data.history_responses)
    return store.clean.read()


def response_archive(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Archive the latest response body per workspace and hour, and list the archive with sizes and checksums."""
    data = Dataset(spark, data_dir)
    store = open_store(data, store_dir)
    history.archive_responses(store, data.history_responses)
    archive = store.table(ARCHIVE).read()
    return archive.select(
        *HOUR_KEY,
        "response_id",
        octet_length("body").cast("long").alias("body_bytes"),
        sha2("body", 256).alias("body_sha256"),
    )


def raw_hour_replace(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Replace hours of the existing raw table with landed responses, and return the whole table."""
    data = Dataset(spark, data_dir)
    store = open_store(data, store_dir, RAW)
    history.load_raw(store, data.history_responses)
    return store.raw.read().select(*RAW_COLUMNS, "workspace_id")


def clean_range_rebuild(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Rebuild the whole hours ``[start, end)`` of the clean table from raw samples, and return the table."""
    start, end = _resolve_replace_range(store_dir, start, end, _DEMO_REBUILD_RANGE)
    data = Dataset(spark, data_dir)
    hours = hours_between(start, end)
    store = open_store(data, store_dir, CLEAN)
    rebuild_clean(store, hours, data.timed_samples(start, end))
    return store.clean.read()


def history_backfill(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Backfill ``[start, end)`` of the raw and clean tables from retained responses, and return the clean table.

    This picks up late-arriving and corrected samples. An hour without an accepted response keeps its
    stored samples. If ``data_dir`` is a store, the responses are read from its archive.
    """
    start, end = _resolve_replace_range(store_dir, start, end, _DEMO_BACKFILL_RANGE)
    data = Dataset(spark, data_dir)
    hours = hours_between(start, end)
    store = open_store(data, store_dir, RAW, CLEAN)
    history.backfill(store, data.history_responses, hours)
    return store.clean.read()


def archive_replay(
    spark: SparkSession, store_dir: str, start: datetime, end: datetime
) -> DataFrame:
    """Backfill ``[start, end)`` of a store from its own archive, and report on each archived response.

    A response whose ``status`` is not ``accepted`` is not loaded; its hour keeps its samples and must be
    refetched. Metrics are per workspace and hour: raw row counts before and after the replay, and the
    clean row count and mean CO2 for the devices present afterwards.
    """
    store = Store(spark, store_dir)
    hours = hours_between(start, end)
    join_keys = list(HOUR_KEY)
    archived = store.table(ARCHIVE).read_hours(hours)
    # Read one extra hour, since a batch that is not hour-aligned overlaps the next one.
    batches = archived.select(*join_keys, "response_id")
    scan_hours = range(hours.start, hours.stop + 1)

    def count_samples_per_device(name: str) -> DataFrame:
        samples = match_batches(store.raw.read_hours(scan_hours), batches)
        return materialize(
            samples.groupBy(*join_keys, "device_id").agg(count("*").alias(name)), name
        )

    counts_before = count_samples_per_device("raw_before")
    history.backfill(store, archived, hours)
    counts_after = count_samples_per_device("raw_after")

    readings = store.clean.read_hours(scan_hours).withColumn(
        "hour", time_bucket_index("time_", HOUR)
    )
    batch_readings = readings.join(
        counts_after.withColumn("hour", explode(clock_hours())), ["device_id", "hour"]
    )
    metric_dfs = [
        counts_before.groupBy(join_keys).agg(F.sum("raw_before").alias("raw_before")),
        counts_after.groupBy(join_keys).agg(F.sum("raw_after").alias("raw_after")),
        batch_readings.filter(in_batch_hour(col("time_")))
        .groupBy(join_keys)
        .agg(count("*").alias("clean_rows"), avg(finite("co2")).alias("co2_mean")),
    ]
    reasons = (
        store.table(history.REJECTED_RESPONSES)
        .read_hours(hours)
        .selectExpr(*batches.columns, "reason AS status")
    )
    report = batches.join(reasons, batches.columns, "left")
    for metric_df in metric_dfs:
        report = report.join(metric_df, join_keys, "left")
    return report.fillna(
        {"status": ACCEPTED, "raw_before": 0, "raw_after": 0, "clean_rows": 0}
    )


def failed_hour_rerun(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load each hour's first response, retry only the failed hours, and report each hour's final state.

    ``state`` is ``loaded``, ``recovered`` or ``failed``, and ``raw_rows`` counts the hour's stored samples.
    """
    data = Dataset(spark, data_dir)
    store = open_store(data, store_dir)
    history.load_first_attempts(store, data.history_responses)
    history.rerun_failed_hours(store, data.history_responses)
    states = store.table(history.HOUR_STATES).read()
    counts = (
        match_batches(store.raw.read(), states)
        .groupBy(*HOUR_KEY)
        .agg(count("*").alias("raw_rows"))
    )
    return states.join(counts, list(HOUR_KEY), "left").fillna({"raw_rows": 0})


def raw_validated_load(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load delivered samples into the raw table, enforcing its constraints, and return the table.

    Invalid and superseded rows go to ``rejected_samples``, each with its rejection reason.
    """
    data = Dataset(spark, data_dir)
    store = open_store(data, store_dir)
    load_samples(store, data.raw_samples)
    return store.raw.read().select(*RAW_COLUMNS)


def device_sync(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert landed device snapshots into the device registry, and return it with a ``last_heard`` column."""
    data = Dataset(spark, data_dir)
    store = open_store(data, store_dir, DEVICES)
    sync_devices(store, data.device_responses)
    return with_attributes(store.devices.read(), "last_heard")


def deployment_sync(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Replace each workspace's deployments with its latest accepted sheet, and return the table."""
    data = Dataset(spark, data_dir)
    store = open_store(data, store_dir, DEPLOYMENTS)
    sync_deployments(store, data.deployment_sheets)
    return store.deployments.read()


def full_dataset_build(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    loads: Sequence[str] = tuple(LOADS),
    as_of: datetime | None = None,
) -> DataFrame:
    """Set up a store, run the named ``loads``, register it for SQL queries, and return its readings with locations."""
    if unknown := set(loads) - set(LOADS):
        raise ValueError(
            f"Choose loads from {', '.join(LOADS)}; got {', '.join(sorted(unknown))}"
        )
    return load_and_locate(
        Dataset(spark, data_dir), store_dir, [LOADS[name] for name in set(loads)], as_of
    )


def load_and_locate(
    data: Dataset,
    store_dir: str | None,
    loads: Iterable[Callable[[Store, Dataset], object]],
    as_of: datetime | None,
) -> DataFrame:
    """Run ``loads`` concurrently on a store, register it for SQL queries, and return its readings with locations.

    The store is created if it does not exist.
    """
    store = open_store(data, store_dir)
    store.create_tables()
    run_concurrently(data.spark, *(partial(load, store, data) for load in loads))
    register_dataset(store.dataset, as_of)
    return data.spark.table("reading").select(*LOCATED_COLUMNS)


def _resolve_replace_range(
    store_dir: str | None,
    start: datetime | None,
    end: datetime | None,
    demo_range: tuple[datetime, datetime],
) -> tuple[datetime, datetime]:
    """Return the time range to replace. A caller-specified store always requires an explicit range."""
    if start and end:
        return start, end
    if start or end or store_dir:
        raise ValueError("Give the start and the end of the range to replace")
    return demo_range
