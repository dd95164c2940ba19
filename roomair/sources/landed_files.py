"""Read and write a landing directory with one file per payload: service responses as JSON, and sheets as CSV.

A file contains only the payload body. The filename is the feed followed by the payload's other columns,
joined by underscores. Timestamps are in UTC, with optional microseconds. Files may be in subdirectories.

* ``history_RESPONSE_WORKSPACE_HOUR_FETCHED.json``, such as ``history_7_12_20211031T090000Z_20211031T100104Z.json``
* ``devices_SNAPSHOT_WORKSPACE_FETCHED.json``
* ``sheet_EXPORT_WORKSPACE_EXPORTED.csv``
"""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    exists,
    format_string,
    get,
    isnotnull,
    lit,
    pmod,
    regexp_replace,
    split,
    transform,
    translate,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructField

from roomair.functions.columns import all_of, first_matching_case
from roomair.functions.times import local_time
from roomair.schemas import (
    DEPLOYMENT_SHEETS,
    DEVICE_RESPONSES,
    HISTORY_RESPONSES,
    TIMESTAMP,
)
from roomair.session import clone_session
from roomair.sources.named_files import write_named_files
from roomair.sources.sheet_files import csv_to_grid, grid_to_csv

# In each schema the payload ID comes first, the workspace ID second and the content last.
FEEDS = {
    "history": HISTORY_RESPONSES,
    "devices": DEVICE_RESPONSES,
    "sheet": DEPLOYMENT_SHEETS,
}
_FILENAME_TIMESTAMP_PATTERN = (
    r"^(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d(?:\.\d{1,6})?)Z\z"
)
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
# A single directory causes write contention, and Spark only lists in parallel with 33 or more directories.
_NUM_SUBFOLDERS = 64


def build_small_file_session(spark: SparkSession) -> SparkSession:
    """Create a session tuned for many small files. By default, each task lists one file or reads only 32."""
    settings = {
        "spark.sql.files.openCostInBytes": "16k",
        "spark.sql.files.maxPartitionBytes": "64m",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            2 * spark.sparkContext.defaultParallelism
        ),
    }
    return clone_session(spark, settings)


def scan_files(
    reader: DataFrameReader | DataStreamReader, landing_dir: str
) -> DataFrame:
    """Return each file's ``name``, ``content`` and ``feed`` (null if the filename does not match the pattern)."""
    # Use binaryFile because the text source copies the whole Hadoop configuration for every file.
    binary_reader = reader.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    files = binary_reader.load(
        landing_dir, pathGlobFilter="*.{json,csv}", recursiveFileLookup=True
    )
    feed_conditions = {
        feed: all_of(
            [_filename_part(0) == feed, *map(isnotnull, _parse_filename_columns(feed))]
        )
        for feed in FEEDS
    }
    decoded_files = files.select(
        col("_metadata.file_name").alias("name"), col("content").cast("string")
    )
    return decoded_files.withColumn("feed", first_matching_case(feed_conditions))


def parse_payloads(files: DataFrame, feed: str) -> DataFrame:
    """Parse one feed's scanned files into its payload schema. Empty sheet cells become null."""
    content = col("content")
    if feed == "sheet":
        content = transform(
            csv_to_grid(content),
            lambda row: transform(row, lambda cell: when(cell != "", cell)),
        )
    return (
        files.filter(col("feed") == feed)
        .select(*_parse_filename_columns(feed), content)
        .toDF(*FEEDS[feed].names)
    )


def parse_file_metadata(files: DataFrame) -> DataFrame:
    """Return the ``name``, ``feed``, ``payload_id`` and ``workspace_id`` of each scanned file."""
    payload_id, workspace_id = (
        _filename_part(index).try_cast("long") for index in (1, 2)
    )
    return files.select(
        "name",
        "feed",
        payload_id.alias("payload_id"),
        workspace_id.alias("workspace_id"),
    )


def land_payloads(payloads: DataFrame, feed: str, landing_dir: str) -> int:
    """Write one file per payload with a non-empty body or sheet header, and return the number of files written."""
    *metadata_fields, content_field = FEEDS[feed]

    def format_filename_part(field: StructField) -> Column:
        if field.dataType == TIMESTAMP:
            return concat(
                translate(local_time(field.name, "UTC").cast("string"), " -:", "T"),
                lit("Z"),
            )
        return col(field.name).cast("string")

    content = col(content_field.name)
    extension = ".json"
    if feed == "sheet":
        content = when(
            exists(get(content, 0), lambda cell: cell != ""), grid_to_csv(content)
        )
        extension = ".csv"
    subfolder = format_string(
        "%02d/", pmod(F.hash(metadata_fields[0].name), lit(_NUM_SUBFOLDERS))
    )
    relative_path = concat(
        subfolder,
        concat_ws("_", lit(feed), *map(format_filename_part, metadata_fields)),
        lit(extension),
    )
    return write_named_files(
        payloads.select(relative_path.alias("name"), content.alias("content")).filter(
            "content != ''"
        ),
        landing_dir,
    )


def _filename_part(index: int) -> Column:
    return get(split("name", r"_|\.(?:json|csv)\z"), index)


def _parse_filename_columns(feed: str) -> list[Column]:
    def parse_field(index: int, field: StructField) -> Column:
        part = _filename_part(index)
        if field.dataType == TIMESTAMP:
            part = when(
                part.rlike(_FILENAME_TIMESTAMP_PATTERN),
                regexp_replace(part, _FILENAME_TIMESTAMP_PATTERN, "$1-$2-$3T$4:$5:$6Z"),
            )
        return part.try_cast(field.dataType)

    return [
        parse_field(index, field)
        for index, field in enumerate(FEEDS[feed].fields[:-1], start=1)
    ]
