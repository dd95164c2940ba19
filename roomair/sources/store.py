"""The store: a directory containing the four research tables and any other tables that jobs maintain."""

from functools import partial

from pyspark.sql import SparkSession

from roomair.operators.cleaning import with_parsed_timestamp
from roomair.session import run_concurrently, new_scratch_path
from roomair.sources.dataset import (
    CLEAN,
    DEPLOYMENTS,
    DEVICES,
    RAW,
    RESEARCH_TABLES,
    Dataset,
)
from roomair.sources.folders import Location
from roomair.sources.table import Layout, Table, TableSpec


class Store:
    """Provides access to the tables under ``root``. The ``layout`` is saved on creation and never changes."""

    def __init__(self, spark: SparkSession, root: str, layout: Layout | None = None):
        location = Location(spark, root)
        if Layout.load(location) is None:
            if any(
                name.removesuffix(".parquet") in RESEARCH_TABLES
                for name in location.names()
            ):
                raise ValueError(
                    f"{root} holds tables but is not a store; adopt them into a new folder"
                )
            (layout or Layout()).save(location)
        self.spark = spark
        self.dataset = Dataset(spark, location.path)
        self.layout = self.dataset.layout
        self.raw = self.table(RAW)
        self.clean = self.table(CLEAN)
        self.devices = self.table(DEVICES)
        self.deployments = self.table(DEPLOYMENTS)

    def table(self, spec: TableSpec) -> Table:
        """Return the table defined by ``spec``."""
        return self.dataset.table(spec)

    def create_tables(self) -> None:
        """Create any missing research tables as empty tables."""
        run_concurrently(
            self.spark, *(self.table(spec).create for spec in RESEARCH_TABLES.values())
        )

    def adopt(self, source: Dataset, spec: TableSpec) -> None:
        """Seed a research table by copying it from ``source``, unless it already exists in the store."""
        table = self.table(spec)
        if not table.location.exists():
            df = source.read(spec.name)
            table.create(with_parsed_timestamp(df) if spec is RAW else df)


def open_store(source: Dataset, root: str | None, *seed_specs: TableSpec) -> Store:
    """Open the store at ``root``, or create one in the shared scratch directory if ``root`` is None.

    Tables in ``seed_specs`` are copied from ``source`` if they do not already exist in the store.
    """
    spark = source.spark
    store = Store(spark, root or new_scratch_path(spark, "store"))
    run_concurrently(
        spark, *(partial(store.adopt, source, spec) for spec in seed_specs)
    )
    return store
