"""Registry of jobs and streams by name, used by the CLI and by schedulers."""

import inspect
from collections.abc import Callable
from types import ModuleType

from roomair.models import clusters, faults, field_checks, forecast, labels, occupancy
from roomair.plans import (
    calibration,
    climate,
    coverage,
    dry_runs,
    exchange,
    fleet,
    ingest,
    integrity,
    payloads,
    placements,
    research,
    upkeep,
    ventilation,
)
from roomair.streaming import ingest as live_ingest
from roomair.streaming import readings, samples

_STORE_MODULES = (ingest, dry_runs, payloads, research, exchange, upkeep, integrity)
_REPORT_MODULES = (coverage, placements, fleet, climate, ventilation, calibration)
_STREAM_MODULES = (live_ingest, samples, readings)
_MODEL_MODULES = (clusters, forecast, labels, faults, occupancy, field_checks)


def _public_functions(
    modules: tuple[ModuleType, ...], first_param_name: str
) -> dict[str, Callable]:
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters), None) == first_param_name
    }


# A job takes a SparkSession and a directory, and returns a DataFrame.
JOBS = _public_functions(
    _STORE_MODULES + _REPORT_MODULES + _STREAM_MODULES + _MODEL_MODULES, "spark"
)
# A stream takes a Store and a Feed, and returns a running StreamingQuery.
STREAMS = _public_functions(_STREAM_MODULES, "store")
