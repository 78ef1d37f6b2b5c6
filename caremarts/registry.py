"""Job registry. A job takes a session and the raw data directory, and returns a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

# The packages that have a ``jobs`` module, in pipeline order.
AREAS = (
    "plans",
    "staging",
    "marts",
    "feeds",
    "quality",
    "incremental",
    "streaming",
    "clinical",
    "billing",
    "networks",
    "models",
    "privacy",
)


def discover_jobs(area: str) -> dict[str, Job]:
    """Return the public functions defined in an area's ``jobs`` module, keyed by name."""
    module = import_module(f"caremarts.{area}.jobs")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def discover_all_jobs() -> dict[str, Job]:
    """Return the jobs from all areas, keyed by name."""
    return {name: job for area in AREAS for name, job in discover_jobs(area).items()}
