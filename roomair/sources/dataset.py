"""Read access to a directory of tables stored as ``NAME.parquet`` files or subdirectories."""

from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from roomair import schemas
from roomair.functions.times import in_range
from roomair.operators.cleaning import with_parsed_timestamp
from roomair.sources.folders import Location
from roomair.sources.landed_files import FEEDS, parse_payloads, scan_files
from roomair.sources.table import Layout, Table, TableSpec

PAYLOAD_SCHEMAS = {
    "history_responses": schemas.HISTORY_RESPONSES,
    "device_responses": schemas.DEVICE_RESPONSES,
    "deployment_sheets": schemas.DEPLOYMENT_SHEETS,
}
TABLE_SCHEMAS = {
    "raw_samples": schemas.RAW_SAMPLES,
    "clean_readings": schemas.CLEAN_READINGS,
    "devices": schemas.DEVICES,
    "deployments": schemas.DEPLOYMENTS,
}
FIELD_SCHEMAS = {
    "rooms": schemas.ROOMS,
    "head_counts": schemas.HEAD_COUNTS,
    "trial_readings": schemas.CLEAN_READINGS,
    "sensor_visits": schemas.SENSOR_VISITS,
}
SCHEMAS = PAYLOAD_SCHEMAS | TABLE_SCHEMAS | FIELD_SCHEMAS
FEED_BY_PAYLOAD_TABLE = dict(zip(PAYLOAD_SCHEMAS, FEEDS, strict=True))

# Storage specs for the four research tables. The raw table stores both the original timestamp string
# and its parsed ``instant`` (null if invalid), so that it is parsed only once.
RAW = TableSpec(
    "raw_samples",
    schemas.build_schema(schemas.RAW_SAMPLES, instant=schemas.TIMESTAMP),
    split_by="instant",
    order_by=("device_id", "instant"),
    sql_name="raw",
    spread_by="workspace_id",
)
CLEAN = TableSpec(
    "clean_readings",
    schemas.CLEAN_READINGS,
    split_by="time_",
    order_by=("device_id", "time_"),
    sql_name="clean",
    spread_by="device_id",
)
DEVICES = TableSpec("devices", schemas.DEVICES, split_by="device_id", sql_name="device")
DEPLOYMENTS = TableSpec(
    "deployments", schemas.DEPLOYMENTS, split_by="workspace_id", sql_name="deployment"
)
RESEARCH_TABLES = {spec.name: spec for spec in (RAW, CLEAN, DEVICES, DEPLOYMENTS)}
ARCHIVE = TableSpec(
    "response_archive",
    schemas.HISTORY_RESPONSES,
    split_by="batch_hour",
    order_by=("workspace_id", "batch_hour"),
    spread_by="workspace_id",
)


@dataclass(frozen=True)
class Dataset:
    """Reader for the landed payloads and research tables in a directory of plain files or a store's root."""

    spark: SparkSession
    folder: str

    @cached_property
    def layout(self) -> Layout | None:
        """The partition layout of the tables, or None if the directory is not a store."""
        return Layout.load(Location(self.spark, self.folder))

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"

    def table(self, spec: TableSpec) -> Table:
        """Return the store's table for ``spec``. It reads as empty until the first write."""
        return Table(Location(self.spark, self.path(spec.name)), spec, self.layout)

    def read(self, name: str) -> DataFrame:
        """Read the named table with exactly its declared columns.

        If a payload table does not exist as Parquet, a store falls back to its archive (history
        responses only), and any other directory falls back to its landed JSON and CSV files.
        """
        schema = SCHEMAS[name]
        if name in RESEARCH_TABLES and self.layout:
            return self.table(RESEARCH_TABLES[name]).read().selectExpr(*schema.names)
        if (
            name in PAYLOAD_SCHEMAS
            and not Location(self.spark, self.path(name)).exists()
        ):
            if not self.layout:
                return parse_payloads(
                    scan_files(self.spark.read, str(self.folder)),
                    FEED_BY_PAYLOAD_TABLE[name],
                )
            if schema == ARCHIVE.schema:
                return self.table(ARCHIVE).read()
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(name))
            .selectExpr(*schema.names)
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the four research tables, keyed by name."""
        return {name: self.read(name) for name in RESEARCH_TABLES}

    def timed_samples(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Read the raw samples with a valid parsed timestamp (``instant``) in ``[start, end)``."""
        if self.layout:
            return self.table(RAW).read_between(start, end)
        return with_parsed_timestamp(self.raw_samples).filter(
            in_range("instant", start, end)
        )

    def clean_between(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Read the clean readings in ``[start, end)``. In a store, other partitions are pruned before file listing."""
        if self.layout:
            return self.table(CLEAN).read_between(start, end)
        return self.clean_readings.filter(in_range("time_", start, end))

    @property
    def history_responses(self) -> DataFrame:
        """Sensor service responses, one per request for an hour of a workspace's samples."""
        return self.read("history_responses")

    @property
    def device_responses(self) -> DataFrame:
        """Snapshots of a workspace's device list, one per request."""
        return self.read("device_responses")

    @property
    def deployment_sheets(self) -> DataFrame:
        """Exports of a workspace's placement sheet, each as a grid of cells."""
        return self.read("deployment_sheets")

    @property
    def raw_samples(self) -> DataFrame:
        """One row per sample as received, with its timestamp as a string."""
        return self.read("raw_samples")

    @property
    def clean_readings(self) -> DataFrame:
        """One row per device and minute."""
        return self.read("clean_readings")

    @property
    def devices(self) -> DataFrame:
        """One row per registered sensor."""
        return self.read("devices")

    @property
    def deployments(self) -> DataFrame:
        """One row per period in which a sensor was deployed at one location."""
        return self.read("deployments")
