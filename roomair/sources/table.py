"""A partitioned Parquet table that supports upserts and partition overwrites.

Parquet has no DELETE or MERGE, so an update rewrites the affected partitions (copy-on-write). The
update is atomic across those partitions. Concurrent writers are not supported.
"""

import json
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64
from pyspark.sql.types import DateType, StructType, TimestampType

from roomair.functions.times import (
    HOUR,
    as_aware,
    hour_label,
    hour_start,
    in_hours,
    in_range,
    local_midnight,
    time_bucket_index,
    time_bucket_start,
)
from roomair.operators.keyed import (
    count_row_occurrences,
    get_latest_records,
    exclude_keys,
)
from roomair.session import frozen
from roomair.sources.folders import Location
from roomair.sources.partitions import PARTITION_COLUMN, Partitions, list_partition_dirs

# Marker file recording which stream checkpoint produced a table's running aggregates.
OWNER_MARKER = "_feed"
_NULL_TIME_PARTITION = -1
_ONE_MICROSECOND = timedelta(microseconds=1)
_LAYOUT_FILE = "layout.json"


@dataclass(frozen=True)
class Layout:
    """Partition granularity: hours per period for time-partitioned tables, and hash buckets for the rest.

    ``period_buckets`` sub-partitions each period of the samples, readings and archive by workspace or device.
    A late response then rewrites only its own buckets instead of the whole hour, at the cost of more files.
    """

    period_hours: int = 1
    buckets: int = 16
    period_buckets: int = 1

    @classmethod
    def load(cls, root: Location) -> "Layout | None":
        """Load the layout from a store's root, or return None if the directory is not a store."""
        layout_file = root / _LAYOUT_FILE
        return (
            cls(**json.loads(layout_file.read_text())) if layout_file.exists() else None
        )

    def save(self, root: Location) -> None:
        """Save this layout to the root of a new store."""
        (root / _LAYOUT_FILE).write_text(json.dumps(asdict(self)))


@dataclass(frozen=True)
class TableSpec:
    """Defines a table's schema, partitioning and sort order.

    ``split_by`` is the partition key: timestamps and dates are partitioned by period, other types by hash.
    ``order_by`` is the sort order within each file. ``sql_name`` is the catalog name, if exposed to SQL.
    ``period_hours`` overrides the layout's period for ledgers and summaries that need coarser partitions.
    ``spread_by`` is the column hashed to assign a bucket within a period, if the layout buckets periods.
    """

    name: str
    schema: StructType
    split_by: str
    order_by: tuple[str, ...] = ()
    sql_name: str | None = None
    period_hours: int | None = None
    spread_by: str | None = None


def write_partitions(
    df: DataFrame, order_by: Sequence[str], output_dir: Location, mode: str = "error"
) -> None:
    """Write partitioned Parquet, sorted within each file. ``df`` must include the partition column."""
    # Rebalancing splits a skewed partition across many tasks and writes a small one as a single file.
    sorted_df = df.hint("rebalance", PARTITION_COLUMN).sortWithinPartitions(
        PARTITION_COLUMN, *order_by
    )
    sorted_df.write.mode(mode).partitionBy(PARTITION_COLUMN).parquet(output_dir.path)


def write_schema_file_if_empty(schema: StructType, table_dir: Location) -> None:
    """Write an empty file if the table has no partitions, so readers can infer the schema and partition column."""
    if not list_partition_dirs(table_dir):
        table_dir.spark.read.schema(schema).parquet().write.parquet(
            f"{table_dir.path}/{PARTITION_COLUMN}={_NULL_TIME_PARTITION}"
        )


class Table:
    """Reads and writes the table defined by a ``TableSpec``. A period's buckets have consecutive partition IDs."""

    def __init__(self, location: Location, spec: TableSpec, layout: Layout):
        self.spark = location.spark
        self.location = location
        self.spec = spec
        self.layout = layout
        self._stored = Partitions(location)
        self._spread = layout.period_buckets if spec.spread_by else 1

    def partitions(self) -> set[int]:
        """Return the IDs of the partitions that have a directory."""
        return set(self._stored.folders())

    def partitions_of(self, df: DataFrame, keys: Sequence[str] = ()) -> set[int]:
        """Collect the partition IDs that ``df`` maps to. Their count is bounded by the time range and layout.

        All buckets of a period are included, unless the join ``keys`` contain the bucketing column.
        """
        has_bucket_key = self.spec.spread_by in keys
        ids = {
            row[0]
            for row in df.select(self._partition() if has_bucket_key else self._split())
            .distinct()
            .collect()
        }
        return ids if has_bucket_key else self._with_buckets(ids)

    def partitions_of_hours(
        self, hours: Iterable[int], affected_df: DataFrame | None = None
    ) -> set[int]:
        """Return the partition IDs covering the given hour indexes of a time-partitioned table.

        If periods are bucketed and ``affected_df`` is given, return only the buckets that its rows map to.
        """
        if affected_df is not None and self._spread > 1:
            return self.partitions_of(affected_df, affected_df.columns)
        return self._with_buckets(self._period_at(hour_start(hour)) for hour in hours)

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default. Files in other partitions are not listed."""
        if partitions is None and self.location.exists() and self._stored.settled():
            # Scanning the table root lets a refresh discover new partitions.
            return self._scan([self.location.path])
        return self._read(
            lambda partition: partitions is None or partition in partitions
        )

    def read_hours(self, hours: Collection[int]) -> DataFrame:
        """Read the rows for the given hour indexes from a time-partitioned table."""
        return self.read(self.partitions_of_hours(hours)).filter(self._within(hours))

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read the existing rows in the partitions that ``df`` maps to."""
        return (
            self.read(self.partitions_of(df))
            if self.location.exists()
            else self._empty()
        )

    def read_between(self, start: datetime | None, end: datetime | None) -> DataFrame:
        """Read the rows in ``[start, end)`` from a time-partitioned table. None means unbounded."""
        first, last = (
            self._period_at(bound) if bound else None
            for bound in (start, end and end - _ONE_MICROSECOND)
        )

        def overlaps_range(partition: int) -> bool:
            period = partition // self._spread
            return (first or period) <= period <= (last or period)

        return self._read(overlaps_range).filter(
            in_range(self.spec.split_by, start, end)
        )

    def read_undated_or_since(self, start: datetime) -> DataFrame:
        """Read rows with a null partition time, plus all periods from the one containing ``start`` onward."""
        first_partition = self._period_at(start) * self._spread
        return self._read(
            lambda partition: partition <= _NULL_TIME_PARTITION
            or partition >= first_partition
        )

    def create(self, df: DataFrame | None = None) -> None:
        """Create the table if it does not exist, populating it from ``df`` if given."""
        if self.location.exists():
            return
        with self.location.drafted() as staging_dir:
            if df is not None:
                self._write(df, staging_dir)
            write_schema_file_if_empty(self.spec.schema, staging_dir)

    def append(self, df: DataFrame) -> None:
        """Append rows as new files without rewriting existing ones."""
        self._stored.settle()
        self._write(df, self.location, "append")
        self._refresh_sql()

    def replace(
        self,
        partitions: Collection[int],
        transform: Callable[[DataFrame], DataFrame],
        pre_commit_hook: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Overwrite ``partitions`` with ``transform`` applied to their existing rows, even if that empties them.

        All new rows must belong to those partitions. ``pre_commit_hook`` receives the staged rows while
        the table still has its old data, and can abort the overwrite by raising.
        """
        if not partitions:
            return
        with self._stored.replacing(partitions) as staging_dir:
            self._write(transform(self.read(partitions)), staging_dir)
            if self.partitions() <= set(partitions):
                write_schema_file_if_empty(self.spec.schema, staging_dir)
            if pre_commit_hook:
                pre_commit_hook(self._scan([staging_dir.path]))
        self._refresh_sql()

    def replace_hours(self, hours: Collection[int], df: DataFrame) -> None:
        """Overwrite the given hour indexes with ``df``, whose rows must all fall within those hours."""
        hour_filter = self._within(hours)
        self.replace(
            self.partitions_of_hours(hours),
            lambda existing: existing.filter(~hour_filter).unionByName(df),
        )

    def upsert(
        self, df: DataFrame, keys: Sequence[str], scope: DataFrame | None = None
    ) -> None:
        """Delete existing rows whose ``keys`` appear in ``scope`` (``df`` by default), then insert ``df``.

        The keys must include the table's ``split_by`` column.
        """
        scope = df if scope is None else scope
        incoming = df.select(self.spec.schema.names)
        self._merge(
            scope,
            keys,
            lambda existing: exclude_keys(existing, scope, keys).unionByName(incoming),
        )

    def exchange(self, old_df: DataFrame, new_df: DataFrame) -> None:
        """Replace existing rows ``old_df`` with distinct rows ``new_df``, rewriting only partitions that differ."""
        row_counts = count_row_occurrences(self._conform(old_df), self._conform(new_df))
        with frozen(row_counts.filter("copies_before != copies_after")) as changes:
            self.upsert(
                changes.filter("copies_after > 0"),
                self.spec.schema.names,
                scope=changes,
            )

    def keep_newest(
        self, df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
    ) -> None:
        """Merge ``df`` into the table, keeping the latest record per key as ordered by ``version_cols``."""
        incoming = df.select(self.spec.schema.names)
        self._merge(
            df,
            keys,
            lambda existing: get_latest_records(
                existing.unionByName(incoming), keys, version_cols
            ),
        )

    def _merge(
        self,
        scope: DataFrame,
        keys: Sequence[str],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        if self.location.exists():
            self.replace(self.partitions_of(scope, keys), transform)
        else:
            self.create(transform(self._empty()))

    def _period_seconds(self) -> int:
        return (self.spec.period_hours or self.layout.period_hours) * HOUR

    def _partition(self) -> Column:
        if self._spread == 1:
            return self._split()
        return self._split() * self._spread + self._bucket(
            self.spec.spread_by, self._spread
        )

    def _with_buckets(self, base_ids: Iterable[int]) -> set[int]:
        return {
            base_id * self._spread + bucket
            for base_id in base_ids
            for bucket in range(self._spread)
        }

    def _bucket(self, col_name: str, num_buckets: int) -> Column:
        return pmod(
            xxhash64(col(col_name).cast(self.spec.schema[col_name].dataType)),
            lit(num_buckets),
        )

    def _split(self) -> Column:
        column = col(self.spec.split_by)
        data_type = self.spec.schema[self.spec.split_by].dataType
        if not isinstance(data_type, TimestampType | DateType):
            return self._bucket(self.spec.split_by, self.layout.buckets)
        timestamp = (
            local_midnight(column, "UTC") if isinstance(data_type, DateType) else column
        )
        return coalesce(
            hour_label(time_bucket_start(timestamp, self._period_seconds())),
            lit(_NULL_TIME_PARTITION),
        )

    def _period_at(self, dt: datetime) -> int:
        epoch_seconds = as_aware(dt).timestamp()
        period_seconds = self._period_seconds()
        return int(
            f"{datetime.fromtimestamp(epoch_seconds - epoch_seconds % period_seconds, UTC):%Y%m%d%H}"
        )

    def _read(self, partition_filter: Callable[[int], bool]) -> DataFrame:
        return self._scan(
            path
            for partition, path in self._stored.folders().items()
            if partition_filter(partition)
        )

    def _within(self, hours: Collection[int]) -> Column:
        if not hours:
            return lit(False)
        hour_range = range(min(hours), max(hours) + 1)
        range_filter = in_hours(self.spec.split_by, hour_range)
        if len(set(hours)) == len(hour_range):
            return range_filter
        return range_filter & time_bucket_index(self.spec.split_by, HOUR).isin(
            list(hours)
        )

    def _scan(self, paths: Iterable[str]) -> DataFrame:
        df = self.spark.read.schema(self.spec.schema).parquet(*sorted(paths))
        return df.drop(PARTITION_COLUMN)

    def _empty(self) -> DataFrame:
        return self._scan([]).limit(0)

    def _conform(self, df: DataFrame) -> DataFrame:
        # Starting from this table's session keeps adaptive query execution enabled for micro-batch DataFrames.
        return self._empty().union(df.to(self.spec.schema))

    def _write(self, df: DataFrame, output_dir: Location, mode: str = "error") -> None:
        write_partitions(
            self._conform(df).withColumn(PARTITION_COLUMN, self._partition()),
            self.spec.order_by,
            output_dir,
            mode,
        )

    def _refresh_sql(self) -> None:
        if self.spec.sql_name and self.spark.catalog.tableExists(self.spec.sql_name):
            self.spark.catalog.refreshTable(self.spec.sql_name)
