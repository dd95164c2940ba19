"""Register the dataset in Spark SQL as four tables and two views, scoped to the current session.

Registration is idempotent. Loads in the same session refresh the tables that they change; after
a load in another session, run ``REFRESH TABLE`` on the changed table, which also updates the views.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from roomair.functions.times import date_range_bounds
from roomair.operators import views
from roomair.operators.keyed import union_all
from roomair.schemas import RAW_COLUMNS
from roomair.sources.dataset import Dataset

OBJECT_TYPES = {
    "raw": "table",
    "clean": "table",
    "device": "table",
    "deployment": "table",
    "reading": "view",
    "device_deployment": "view",
}


def register_device_deployment(dataset: Dataset) -> None:
    """Register the ``device`` and ``deployment`` tables and the ``device_deployment`` view."""
    devices = dataset.devices
    deployments = dataset.deployments
    devices.createOrReplaceTempView("device")
    deployments.drop("workspace_id").createOrReplaceTempView("deployment")
    views.build_device_deployment_view(devices, deployments).createOrReplaceTempView(
        "device_deployment"
    )


def register_views(dataset: Dataset, as_of: datetime | None) -> None:
    """Register both views and the three tables they depend on."""
    register_device_deployment(dataset)
    dataset.clean_readings.createOrReplaceTempView("clean")
    clean_readings, devices, deployments = map(
        dataset.spark.table, ("clean", "device", "deployment")
    )
    views.build_reading_view(
        clean_readings, devices, deployments, as_of
    ).createOrReplaceTempView("reading")


def register_dataset(dataset: Dataset, as_of: datetime | None) -> None:
    """Register all four tables and both views, excluding the ingestion metadata columns."""
    dataset.raw_samples.select(*RAW_COLUMNS).createOrReplaceTempView("raw")
    register_views(dataset, as_of)


def register_date_range(
    dataset: Dataset, as_of: datetime | None, first_day: date, last_day: date
) -> None:
    """Register all six objects, filtering ``raw``, ``clean`` and ``reading`` to an inclusive local date range.

    The rows, including their statistics, match those of the unfiltered objects, but a store's other
    partitions are pruned before file listing. The three filtered objects are snapshots of the store,
    so register them again after a load.
    """
    start, end = date_range_bounds(first_day, last_day)
    register_device_deployment(dataset)
    dataset.timed_samples(start, end).select(*RAW_COLUMNS).createOrReplaceTempView(
        "raw"
    )
    dataset.clean_between(start, end).createOrReplaceTempView("clean")
    readings = views.build_reading_view_between(
        dataset.clean_between, dataset.devices, dataset.deployments, as_of, start, end
    )
    readings.createOrReplaceTempView("reading")


def describe_registered(spark: SparkSession) -> DataFrame:
    """Return one row per column of each registered dataset object, with the object's row count."""
    registered_names = [
        view.viewName
        for view in spark.sql("SHOW VIEWS").collect()
        if view.viewName in OBJECT_TYPES
    ]

    def describe_object(name: str) -> DataFrame:
        return spark.sql(f"SELECT count(*) AS row_count FROM {name}").select(
            lit(name).alias("object_name"),
            lit(OBJECT_TYPES[name]).alias("kind"),
            explode(lit(spark.table(name).columns)).alias("column_name"),
            "row_count",
        )

    return union_all(map(describe_object, registered_names))
