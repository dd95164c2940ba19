"""Builders for test rows and payloads. All ids, names and values are synthetic."""

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roomair.sources.dataset import SCHEMAS

NAN, INF = float("nan"), float("inf")
DEFAULT_DAY = "2021-07-09"
SHEET_HEADER = ["Serial Number", "Name", "Start Date"]


def utc_time(text: str, **offset: float) -> datetime:
    """Parse a UTC timestamp and add ``offset``. Time-only strings use ``DEFAULT_DAY`` as the date."""
    timestamp = datetime.fromisoformat(text if "-" in text else f"{DEFAULT_DAY} {text}")
    return timestamp.replace(tzinfo=UTC) + timedelta(**offset)


def make_uuid(number: int) -> str:
    return f"abcdef00-0000-0000-0000-{number:012d}"


def device(
    number: int, serial: str | None = None, name: str | None = None, **attributes
) -> dict:
    entry = make_device_entry(number, serial, name, **attributes)
    return {
        "device_id": make_uuid(number),
        "serial_number": entry["serialNumber"],
        "verbose_name": entry["verboseName"],
        "object": json.dumps(entry),
    }


def deployment(
    number: int,
    start: str = "2021-06-01",
    end: str | None = None,
    baseline=None,
    **place,
) -> dict:
    return {
        "serial_number": f"SN{number}",
        "start_time": utc_time(start),
        "end_time": end and utc_time(end),
        "co2_baseline": None if baseline is None else Decimal(baseline),
        "workspace_id": 1,
        **place,
    }


def make_reading(
    number: int, time: datetime, co2: float | None = 500, **metrics
) -> dict:
    defaults = {"air_quality": "Good", "humidity": 40.0, "temperature": 20.0}
    return {
        "device_id": make_uuid(number),
        "time_": time,
        "co2": co2,
        **defaults,
        **metrics,
    }


def sample(
    number: int, time: datetime | str | None, co2: float | None = 500, **columns
) -> dict:
    timestamp_str = time.isoformat() if isinstance(time, datetime) else time
    return make_reading(
        number,
        timestamp_str,
        co2,
        **{"workspace_id": 1, "received_at": utc_time("23:00"), **columns},
    )


def make_history_point(
    time: datetime | str | None, co2: object = 500, **metrics
) -> dict:
    """Build a complete sample in the history payload format."""
    timestamp_str = time.isoformat() if isinstance(time, datetime) else time
    return {
        "time": timestamp_str,
        "CO2": co2,
        "AIR_QUALITY": "Good",
        "HUMIDITY": 40,
        "TEMPERATURE": 20,
        **metrics,
    }


def make_device_entry(
    number: int, serial: str | None = None, name: str | None = None, **attributes
) -> dict:
    identifiers = {
        "id": make_uuid(number),
        "serialNumber": serial or f"SN{number}",
        "verboseName": name or f"N{number}",
    }
    return identifiers | attributes


def make_snapshot_body(*entries: object) -> str:
    return json.dumps({"data": {"allDevices": entries}})


def make_history_body(*points: object, number: int = 1) -> str:
    """Build a history response body for a single device."""
    return make_snapshot_body(make_device_entry(number, history=json.dumps(points)))


def make_response(
    response_id: int, hour: str, body: str | None, workspace: int = 1
) -> dict:
    """Build a history response row. ``fetched_at`` increases with ``response_id``."""
    return {
        "response_id": response_id,
        "workspace_id": workspace,
        "batch_hour": utc_time(hour),
        "fetched_at": utc_time("2021-11-01", minutes=response_id),
        "body": body,
    }


def snapshot(snapshot_id: int, body: str | None, workspace: int = 1) -> dict:
    fetched_at = utc_time("2021-11-01", hours=6 * (snapshot_id % 1000))
    return {
        "snapshot_id": snapshot_id,
        "workspace_id": workspace,
        "fetched_at": fetched_at,
        "body": body,
    }


def make_sheet_export(export_id: int, grid: list | None, workspace: int = 1) -> dict:
    exported_at = utc_time("2021-11-01", hours=export_id % 1000)
    return {
        "export_id": export_id,
        "workspace_id": workspace,
        "exported_at": exported_at,
        "grid": grid,
    }


def make_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, schema: StructType, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_dataset(
    output_dir: Path, tables: Mapping[str, Iterable[dict]], base: Path | None = None
) -> str:
    """Write every dataset table as Parquet, appending the given rows to those read from ``base``, if set."""
    for name, schema in SCHEMAS.items():
        base_rows = pq.read_table(base / f"{name}.parquet").to_pylist() if base else []
        pq.write_table(
            make_arrow_table(schema, [*base_rows, *tables.get(name, [])]),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as tuples (scalars for a single column), sorted with nulls first."""
    table = df.select(*columns).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    sorted_rows = sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows
