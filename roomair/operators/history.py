"""Validate history responses and flatten their samples.

A response lists devices, and each device's ``history`` is a string holding a JSON array of samples.
Each response is validated within its own row, so validation needs no shuffle.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    exists,
    explode,
    flatten,
    inline,
    isnull,
    length,
    lit,
    lower,
    sequence,
    size,
    struct,
    transform,
    unix_micros,
    when,
)
from pyspark.sql.types import ArrayType

from roomair.functions.columns import (
    any_of,
    prevent_inlining,
    first_matching_case,
    alias_columns,
)
from roomair.functions.json_text import decode_json, parse_device_list
from roomair.functions.text import is_number, is_uuid
from roomair.functions.times import (
    HOUR,
    MICROS,
    add_seconds,
    parse_instant,
    time_bucket_index,
)
from roomair.operators.keyed import get_latest_records
from roomair.operators.verdicts import ACCEPTED, filter_accepted, has_duplicates
from roomair.schemas import METRICS, DOUBLE, STRING, length_limits, build_schema

HOUR_KEY = ("workspace_id", "batch_hour")
RESPONSE_VERSION = ("fetched_at", "response_id")

_DEVICE = build_schema(
    id=STRING, serialNumber=STRING, verboseName=STRING, history=STRING
)
# Maps each metric's JSON key in a sample to its schema field.
_METRIC_OF_KEY = {field.name.upper(): field for field in METRICS}
_NUMBER_KEYS = [
    key for key, field in _METRIC_OF_KEY.items() if field.dataType == DOUBLE
]
_SAMPLE = build_schema(
    time=STRING, **{key: field.dataType for key, field in _METRIC_OF_KEY.items()}
)
_SAMPLE_AS_TEXT = build_schema(**dict.fromkeys(_SAMPLE.names, STRING))


def _parse_samples(history: Column) -> Column:
    """Parse a history into typed samples, returning null if it is not a JSON array of objects.

    If typed parsing fails, fall back to an all-string schema to handle quoted numbers. A sample that
    still has an unparseable number gets a null time, which marks it as invalid.
    """

    def cast_sample(sample: Column) -> Column:
        has_invalid_number = any_of(~is_number(sample[key]) for key in _NUMBER_KEYS)
        return sample.withField(
            "time", when(has_invalid_number, None).otherwise(sample["time"])
        ).try_cast(_SAMPLE)

    string_samples = decode_json(history, ArrayType(_SAMPLE_AS_TEXT))
    return coalesce(
        decode_json(history, ArrayType(_SAMPLE)), transform(string_samples, cast_sample)
    )


def parse_devices(body: Column | str) -> Column:
    """Parse the devices in a response body, returning null if it has no device list.

    Each device has ``device_id``, ``serial_number``, ``verbose_name`` and ``samples``. ``samples`` is an
    empty array if the device has no history, and null if its history is not a JSON array.
    """

    def parse_device(device: Column) -> Column:
        history = when(device["history"] != "", device["history"]).otherwise("[]")
        return struct(
            lower(device["id"]).alias("device_id"),
            device["serialNumber"].alias("serial_number"),
            device["verboseName"].alias("verbose_name"),
            _parse_samples(history).alias("samples"),
        )

    # The slower per-element fallback only runs for lists that contain a non-object element.
    fallback = transform(
        parse_device_list(body), lambda element: decode_json(element, _DEVICE)
    )
    return transform(coalesce(parse_device_list(body, _DEVICE), fallback), parse_device)


def in_batch_hour(timestamp: Column) -> Column:
    """Check whether a timestamp falls within the hour starting at ``batch_hour``."""
    return (timestamp >= col("batch_hour")) & (
        timestamp < add_seconds("batch_hour", HOUR)
    )


@cache
def _devices_with_timestamps() -> Column:
    """Extend ``parse_devices`` with each sample's ``instant``. Cached because the expression is large."""

    def with_timestamp(sample: Column) -> Column:
        return sample.withField("instant", parse_instant(sample["time"]))

    def with_sample_timestamps(device: Column) -> Column:
        return device.withField("samples", transform(device["samples"], with_timestamp))

    return transform(parse_devices("body"), with_sample_timestamps)


def _has_malformed_history(device: Column) -> Column:
    return device["samples"].isNull() | exists(device["samples"], isnull)


def _is_bad_sample(sample: Column) -> Column:
    length_violations = [
        length(sample[name.upper()]) > limit
        for name, limit in length_limits(METRICS).items()
    ]
    return any_of([sample["instant"].isNull(), *length_violations])


def _has_bad_sample(device: Column) -> Column:
    has_invalid_id = device["device_id"].isNull() | ~is_uuid(device["device_id"])
    return (has_invalid_id & (size(device["samples"]) > 0)) | exists(
        device["samples"], _is_bad_sample
    )


def _sample_keys(device: Column) -> Column:
    # IDs are validated as fixed-length before keys are compared, so concatenation needs no separator.
    return transform(
        device["samples"], lambda sample: concat(device["device_id"], sample["time"])
    )


def validate_responses(responses_df: DataFrame) -> DataFrame:
    """Add a validation ``status``, the parsed ``devices`` and, for accepted responses, sample counts.

    The status is the first that applies:

    - ``bad_body``: the body is not JSON with a device list, e.g. an error page;
    - ``bad_history``: a history is not a JSON array of objects;
    - ``bad_sample``: a sample's device ID, timestamp, number or string length violates raw table constraints;
    - ``repeated_key``: a device has two samples with the same timestamp string;
    - ``accepted``: all checks pass, even if there are no samples.

    ``samples`` counts all samples, and ``outside_hour`` counts those outside the batch hour.
    """
    status = first_matching_case(
        {
            "bad_body": col("devices").isNull(),
            "bad_history": exists("devices", _has_malformed_history),
            "bad_sample": exists("devices", _has_bad_sample),
            "repeated_key": has_duplicates(flatten(transform("devices", _sample_keys))),
        },
        otherwise=ACCEPTED,
    )
    timestamps = flatten(
        transform("devices", lambda device: device["samples"]["instant"])
    )
    count_inputs = {
        "samples": timestamps,
        "outside_hour": F.filter(timestamps, lambda ts: ~in_batch_hour(ts)),
    }
    is_accepted = col("status") == ACCEPTED
    return (
        responses_df.withColumn("devices", prevent_inlining(_devices_with_timestamps()))
        .withColumn("status", prevent_inlining(status))
        .withColumns(
            {
                name: when(is_accepted, size(array).cast("long"))
                for name, array in count_inputs.items()
            }
        )
    )


def get_latest_accepted(validated_df: DataFrame) -> DataFrame:
    """Return the most recently fetched accepted response for each workspace and batch hour."""
    return get_latest_records(filter_accepted(validated_df), HOUR_KEY, RESPONSE_VERSION)


def flatten_samples(
    responses_df: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Explode accepted responses into one typed row per sample.

    Output columns are ``passthrough_cols``, the device's serial number and name, the raw columns and ``instant``.
    """
    devices_df = responses_df.select(*passthrough_cols, inline("devices"))
    samples_df = devices_df.withColumn("sample", explode("samples"))
    metrics = {
        field.name: col(f"sample.{key}") for key, field in _METRIC_OF_KEY.items()
    }
    return samples_df.select(
        *passthrough_cols,
        "serial_number",
        "verbose_name",
        "device_id",
        col("sample.time").alias("time_"),
        *alias_columns(metrics),
        "sample.instant",
    )


def hour_samples(
    responses_df: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Flatten accepted responses for the raw table, keeping only samples within each response's batch hour."""
    return flatten_samples(responses_df, [*HOUR_KEY, *passthrough_cols]).filter(
        in_batch_hour(col("instant"))
    )


def clock_hours() -> Column:
    """Return the hour bucket indices a batch overlaps: one if it starts on the hour, otherwise two."""
    last_bucket = ceil(unix_micros("batch_hour") / (HOUR * MICROS))
    return sequence(time_bucket_index("batch_hour", HOUR), last_bucket)


def match_batches(
    samples_df: DataFrame, batches_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join stored samples to batches in the same workspace whose hour contains the sample timestamp."""
    batch_hours_df = batches_df.select(
        col("workspace_id").alias("_workspace"),
        "batch_hour",
        explode(clock_hours()).alias("_hour"),
    )
    join_conditions = [
        col("workspace_id") == col("_workspace"),
        time_bucket_index("instant", HOUR) == col("_hour"),
        in_batch_hour(col("instant")),
    ]
    return samples_df.join(batch_hours_df, join_conditions, how).drop(
        "_workspace", "_hour"
    )


def unpivot_metrics(
    samples_df: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Unpivot ``metrics`` to one row per sample and non-null metric, in ``number_value`` or ``text_value``."""
    if not metrics or not set(metrics) <= set(_METRIC_OF_KEY):
        raise ValueError(
            f"Choose metrics from {', '.join(_METRIC_OF_KEY)}; got {list(metrics)}"
        )

    def build_metric_struct(metric: str) -> Column:
        value = col(_METRIC_OF_KEY[metric].name)
        is_numeric = _METRIC_OF_KEY[metric].dataType == DOUBLE
        return struct(
            lit(metric).alias("metric"),
            (value if is_numeric else lit(None).cast(DOUBLE)).alias("number_value"),
            (lit(None).cast(STRING) if is_numeric else value).alias("text_value"),
        )

    unpivoted_df = samples_df.select(
        *keys, inline(F.array(*map(build_metric_struct, dict.fromkeys(metrics))))
    )
    return unpivoted_df.filter("number_value IS NOT NULL OR text_value IS NOT NULL")
