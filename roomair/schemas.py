"""Explicit schemas for the landed payloads and the stored tables. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
DOUBLE = DoubleType()
LONG = LongType()
TIMESTAMP = TimestampType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# All metrics that a sensor can report. History responses use the upper-case names as keys.
METRICS = build_schema(
    air_quality=STRING,
    co2=DOUBLE,
    humidity=DOUBLE,
    temperature=DOUBLE,
    lorawan_datarate=STRING,
    lorawan_rssi=DOUBLE,
    lorawan_snr=DOUBLE,
    battery=STRING,
    pm1=DOUBLE,
    pm25=DOUBLE,
    pm10=DOUBLE,
)
CLIMATE_METRICS = ("co2", "humidity", "temperature")
CLEAN_METRICS = ("air_quality", *CLIMATE_METRICS)
RAW_COLUMNS = ("device_id", "time_", *METRICS.names)

HISTORY_RESPONSES = build_schema(
    response_id=LONG,
    workspace_id=LONG,
    batch_hour=TIMESTAMP,
    fetched_at=TIMESTAMP,
    body=STRING,
)
DEVICE_RESPONSES = build_schema(
    snapshot_id=LONG, workspace_id=LONG, fetched_at=TIMESTAMP, body=STRING
)
DEPLOYMENT_SHEETS = build_schema(
    export_id=LONG,
    workspace_id=LONG,
    exported_at=TIMESTAMP,
    grid=ArrayType(ArrayType(STRING)),
)

RAW_SAMPLES = build_schema(
    build_schema(device_id=STRING, time_=STRING),
    METRICS,
    workspace_id=LONG,
    received_at=TIMESTAMP,
)
CLEAN_READINGS = build_schema(
    device_id=STRING,
    time_=TIMESTAMP,
    air_quality=STRING,
    co2=DOUBLE,
    humidity=DOUBLE,
    temperature=DOUBLE,
)
DEVICES = build_schema(
    device_id=STRING, serial_number=STRING, verbose_name=STRING, object=STRING
)
DEPLOYMENTS = build_schema(
    serial_number=STRING,
    start_time=TIMESTAMP,
    end_time=TIMESTAMP,
    verbose_name=STRING,
    city=STRING,
    site=STRING,
    area=STRING,
    floor=STRING,
    room=STRING,
    zone=STRING,
    description=STRING,
    height=DecimalType(4, 2),
    comments=STRING,
    person=STRING,
    co2_baseline=DecimalType(9, 4),
    workspace_id=LONG,
)

# Field survey data collected by the researchers.
ROOMS = build_schema(
    room_id=LONG, workspace_id=LONG, site=STRING, room=STRING, volume_m3=DOUBLE
)
HEAD_COUNTS = build_schema(
    count_id=LONG, room_id=LONG, counted_at=TIMESTAMP, people=IntegerType()
)
SENSOR_VISITS = build_schema(
    visit_id=LONG,
    device_id=STRING,
    visited_at=TIMESTAMP,
    site=STRING,
    room=STRING,
    reference_co2=DOUBLE,
    shown_co2=DOUBLE,
)

# Maximum length of a stored string column, in characters. None means unlimited.
_DEFAULT_LENGTH_LIMIT = 128
_LENGTH_LIMITS = {
    "device_id": None,
    "lorawan_datarate": 16,
    "object": None,
    "description": 256,
    "comments": None,
}


def length_limits(schema: StructType) -> dict[str, int]:
    """Map each length-limited string column in ``schema`` to its maximum length."""
    string_columns = [field.name for field in schema if field.dataType == STRING]
    limits = {
        name: _LENGTH_LIMITS.get(name, _DEFAULT_LENGTH_LIMIT) for name in string_columns
    }
    return {name: limit for name, limit in limits.items() if limit is not None}
