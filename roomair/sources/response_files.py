"""Archive sensor service responses as JSON files, and read them in the schemas the load jobs expect.

A file contains only the response body, so its workspace and batch hour are parsed from the file name.
Archived files have names such as ``20211030/workspace-12-hour-2021103023.json``, in UTC.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    floor,
    format_string,
    lit,
    raise_error,
    regexp_extract,
    regexp_replace,
    to_timestamp,
)

from roomair.functions.times import as_aware, hour_label, in_range, parse_instant
from roomair.schemas import DEVICE_RESPONSES, HISTORY_RESPONSES
from roomair.sources.folders import Location
from roomair.sources.named_files import (
    read_named_files,
    workspace_in_name,
    write_named_files,
)

# Hadoop's default local file system cannot open a file with a colon in its name.
_RAW_LOCAL_FS_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def write_response_files(responses: DataFrame, output_dir: str) -> int:
    """Write each history response body to a file. Requires at most one response per workspace and hour."""
    hour = hour_label("batch_hour")
    file_name = format_string(
        "%08d/workspace-%d-hour-%010d.json", floor(hour / 100), "workspace_id", hour
    )
    return write_named_files(
        responses.select(file_name.alias("name"), col("body").alias("content")),
        output_dir,
    )


def read_response_files(
    spark: SparkSession, input_dir: str, start: datetime, end: datetime
) -> DataFrame:
    """Read the history responses archived by ``write_response_files`` for the hours in ``[start, end)``.

    Day directories outside the range are not listed, and files outside it are not opened.
    """
    first_day, last_day = (
        f"{as_aware(bound).astimezone(UTC):%Y%m%d}" for bound in (start, end)
    )
    day_dirs = [
        f"{input_dir}/{day}"
        for day in Location(spark, input_dir).names()
        if first_day <= day <= last_day
    ]
    hour_str = regexp_extract("name", r"-hour-(\d{10})\.json$", 1)
    batch_hour = to_timestamp(concat(hour_str, lit("Z")), "yyyyMMddHHX")
    responses = _files_to_responses(
        read_named_files(spark, day_dirs, "workspace-*-hour-*.json"),
        workspace_in_name(),
        batch_hour,
    )
    return responses.filter(in_range("batch_hour", start, end))


def read_timestamped_files(
    spark: SparkSession, input_dir: str, workspace_id: int
) -> DataFrame:
    """Read one workspace's history responses from files named like ``2021-07-09T10:00:00+00:00.json``."""
    files = read_named_files(spark, [input_dir], "*.json", _RAW_LOCAL_FS_OPTIONS)
    batch_hour = parse_instant(regexp_replace("name", r"\.json$", ""))
    parse_error = raise_error(concat(lit("Not named after an hour: "), "name"))
    return _files_to_responses(
        files, lit(workspace_id).cast("long"), coalesce(batch_hour, parse_error)
    )


def read_snapshot_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read device snapshots from files named like ``workspace-12.json`` or ``workspace-12-anything.json``."""
    files = read_named_files(spark, [input_dir], "workspace-*.json")
    return files.select("file_id", workspace_in_name(), "modified_at", "content").toDF(
        *DEVICE_RESPONSES.names
    )


def _files_to_responses(
    files: DataFrame, workspace_id: Column, batch_hour: Column
) -> DataFrame:
    return files.select(
        "file_id", workspace_id, batch_hour, "modified_at", "content"
    ).toDF(*HISTORY_RESPONSES.names)
