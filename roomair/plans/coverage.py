"""Reports on data coverage, gaps and late-arriving data."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    floor,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    substring,
    timestamp_seconds,
    trunc,
    when,
)

from roomair.functions.columns import all_of
from roomair.functions.times import (
    HOUR,
    MINUTE,
    local_date,
    seconds_between,
    time_bucket_index,
    time_bucket_start,
    utc_date,
)
from roomair.loads.summaries import ACTIVE_DEVICES, refresh_active_devices
from roomair.operators.history import validate_responses
from roomair.operators.series import find_gaps
from roomair.operators.statistics import exact_quantiles
from roomair.operators.verdicts import ACCEPTED
from roomair.schemas import CLEAN_METRICS
from roomair.settings import MAX_STEP_SECONDS
from roomair.sources.dataset import Dataset
from roomair.sources.folders import Location
from roomair.sources.store import open_store


def raw_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows per day, using the first ten characters of the timestamp string even if it is unparseable."""
    by_day = Dataset(spark, data_dir).raw_samples.groupBy(
        substring("time_", 1, 10).alias("day")
    )
    return by_day.agg(count("*").alias("row_count")).orderBy(asc_nulls_last("day"))


def clean_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the clean table per local day."""
    by_day = Dataset(spark, data_dir).clean_readings.groupBy(
        local_date("time_").alias("day")
    )
    return by_day.agg(count("*").alias("row_count")).orderBy("day")


def minute_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the minutes retained by cleaning and the minutes missing each metric, per device and UTC day."""
    samples = Dataset(spark, data_dir).timed_samples()
    minute_counts = samples.groupBy(
        "device_id", time_bucket_start("instant", MINUTE).alias("minute")
    ).agg(
        count("*").alias("samples"),
        *(count(metric).alias(metric) for metric in CLEAN_METRICS),
    )
    return minute_counts.groupBy("device_id", utc_date("minute").alias("day")).agg(
        F.sum("samples").alias("samples"),
        count("*").alias("minutes"),
        count_if(all_of(col(metric) > 0 for metric in CLEAN_METRICS)).alias("kept"),
        *(count_if(col(metric) == 0).alias(f"no_{metric}") for metric in CLEAN_METRICS),
    )


def missing_batch_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workspace's hour ranges that have no accepted response and must be refetched.

    Every workspace is expected to cover the full time range of the landed responses. ``rejected_hours``
    counts the hours in a gap that have only rejected responses; the remaining hours were never fetched.
    """
    data = Dataset(spark, data_dir)
    hour_index = time_bucket_index("batch_hour", HOUR)
    landed = data.read("history_responses")
    hour_before = landed.agg(F.min(hour_index) - 1).scalar()
    hour_after = landed.agg(F.max(hour_index) + 1).scalar()
    fetched = validate_responses(data.history_responses).select(
        "workspace_id", hour_index, col("status") == ACCEPTED
    )
    # An accepted sentinel hour just after the range closes each workspace's trailing gap.
    sentinels = landed.select("workspace_id", hour_after, lit(True))
    attempts = fetched.union(sentinels).toDF("workspace_id", "hour", "accepted")
    hours = attempts.groupBy("workspace_id", "hour").agg(
        bool_or("accepted").alias("accepted")
    )

    # Each window partition has at most one row per calendar hour, regardless of the number of responses.
    preceding = (
        Window.partitionBy("workspace_id")
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_accepted = coalesce(
        F.max(when(col("accepted"), col("hour"))).over(preceding), hour_before
    )
    gaps = (
        hours.withColumn("first", last_accepted + 1)
        .groupBy("workspace_id", "first")
        .agg(
            (F.max("hour") - 1).alias("last"),
            count_if(~col("accepted")).alias("rejected_hours"),
        )
    )
    return gaps.filter("first <= last").select(
        "workspace_id",
        timestamp_seconds(col("first") * HOUR).alias("first_hour"),
        timestamp_seconds(col("last") * HOUR).alias("last_hour"),
        (col("last") - col("first") + 1).alias("hours"),
        "rejected_hours",
    )


def late_arrival_report(
    spark: SparkSession, data_dir: str, late_after: int = 2 * HOUR
) -> DataFrame:
    """Compute exact statistics of the samples' first-arrival delay in seconds, per UTC day.

    Use this to size the lookback window for reloads.
    """
    deliveries = Dataset(spark, data_dir).timed_samples()
    first_arrivals = deliveries.groupBy("device_id", "instant").agg(
        F.min("received_at").alias("received_at")
    )
    delays = first_arrivals.select(
        utc_date("instant").alias("day"),
        floor(seconds_between("instant", "received_at")).alias("delay"),
    )
    quantiles = {
        "median_delay": Fraction(1, 2),
        "p99_delay": Fraction(99, 100),
        "max_delay": Fraction(1),
    }
    late_flags = {"late_samples": (col("delay") > late_after).cast("long")}
    return exact_quantiles(
        delays, ["day"], "delay", quantiles, late_flags
    ).withColumnRenamed("row_count", "samples")


def reporting_gaps(
    spark: SparkSession, data_dir: str, max_step: int = MAX_STEP_SECONDS
) -> DataFrame:
    """Return every gap longer than ``max_step`` seconds between a sensor's consecutive samples."""
    gaps = find_gaps(
        Dataset(spark, data_dir).timed_samples(), ["device_id"], "instant", max_step
    )
    return gaps.withColumn(
        "gap_seconds", floor(seconds_between("gap_start", "gap_end"))
    )


def approx_active_devices(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct count of reporting sensors per UTC day, per week and overall.

    Samples are scanned once into stored daily HyperLogLog sketches, which are merged for the weekly and
    overall estimates. Deliveries from different folders accumulate, even within a day; rerunning the same
    folder is idempotent.
    """
    data = Dataset(spark, data_dir)
    store = open_store(data, store_dir)
    refresh_active_devices(store, data.timed_samples(), Location(spark, data_dir).uri())

    period_starts = create_map(
        lit("day"), "day", lit("week"), trunc("day", "week"), lit("all"), lit(None)
    )
    sketches = (
        store.table(ACTIVE_DEVICES)
        .read()
        .select("*", explode(period_starts).alias("period", "start"))
    )
    estimates = sketches.groupBy("period", "start").agg(
        coalesce("start", F.min("day")).alias("period_start"),
        F.sum("samples").alias("samples"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("devices"),
    )
    return estimates.drop("start")


def approx_chatty_devices(
    spark: SparkSession, data_dir: str, one_row_in: int = 100
) -> DataFrame:
    """Return the heavy hitters: devices that account for at least ``1 / one_row_in`` of all raw rows.

    Each task shuffles only one partial count per device, which costs no more than merging sketches,
    so exact counts are used instead of estimates.
    """
    samples = Dataset(spark, data_dir).raw_samples
    counts = samples.groupBy("device_id").agg(count("*").alias("estimated_rows"))
    counts = counts.withColumn("total_rows", samples.agg(count("*")).scalar())
    return counts.filter(col("estimated_rows") * one_row_in >= col("total_rows"))
