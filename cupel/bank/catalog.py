"""Registry of the bank's jobs, used by the CLI and the tests."""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cupel import bank

Job = Callable[[SparkSession, str], DataFrame]

_JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register ``function`` as a job under its own name."""
    _JOBS[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Job]:
    """Import all bank modules and return the registered jobs, keyed by name."""
    for module in pkgutil.walk_packages(bank.__path__, f"{bank.__name__}."):
        importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))
