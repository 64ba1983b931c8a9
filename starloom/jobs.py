"""Job entry points grouped by subject area, for the CLI and schedulers."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

AREA_PACKAGES = {
    "ingest": "starloom.ingest",
    "fulfilment": "starloom.marts.fulfilment",
    "retail": "starloom.marts.retail",
    "attrition": "starloom.marts.attrition",
    "supply_chain": "starloom.marts.supply_chain",
    "revenue": "starloom.marts.revenue",
    "traffic": "starloom.marts.traffic",
    "channel": "starloom.marts.channel",
    "hospital": "starloom.marts.hospital",
}


def get_entry_points(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in a module, keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_area_jobs(area: str) -> dict[str, Job]:
    """Return the entry points in a subject area's `queries` module."""
    return get_entry_points(importlib.import_module(f"{AREA_PACKAGES[area]}.queries"))


def get_all_jobs() -> dict[str, Job]:
    """Return the entry points of all subject areas, keyed by name."""
    return {
        name: job for area in AREA_PACKAGES for name, job in get_area_jobs(area).items()
    }
