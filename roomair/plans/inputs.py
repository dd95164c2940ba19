"""Prepared input DataFrames shared across reports."""

from datetime import datetime

from pyspark.sql import DataFrame

from roomair.functions.columns import is_finite
from roomair.operators.placement import enrich_with_location, join_deployments
from roomair.sources.dataset import Dataset


def load_readings_with_location(data: Dataset, as_of: datetime | None) -> DataFrame:
    """Return all clean readings with their location columns, which are null for unmatched readings."""
    return enrich_with_location(
        data.clean_readings, data.devices, data.deployments, as_of
    )


def load_placed_readings(data: Dataset, as_of: datetime | None) -> DataFrame:
    """Return the clean readings that have a location, with one row per matching deployment."""
    return join_deployments(data.clean_readings, data.devices, data.deployments, as_of)


def load_placed_co2(data: Dataset, as_of: datetime | None) -> DataFrame:
    """Return the readings that match a deployment and have a finite CO2 value."""
    return load_placed_readings(data, as_of).filter(is_finite("co2"))


def load_co2_series(data: Dataset) -> DataFrame:
    """Return ``device_id``, ``time_`` and ``co2`` for the clean readings with a finite CO2 value."""
    return data.clean_readings.filter(is_finite("co2")).select(
        "device_id", "time_", "co2"
    )
