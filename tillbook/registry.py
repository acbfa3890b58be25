"""Registry of jobs that the CLI can run by name."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]
"""Takes a SparkSession and the source data directory. Jobs that write output also take a ``warehouse``."""

_JOB_PACKAGES = ("tillbook.plans", "tillbook.models", "tillbook.streaming")
_jobs: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register ``function`` as a CLI job under its own name and return it unchanged."""
    _jobs[function.__name__] = function
    return function


def all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, sorted by name."""
    for package in map(importlib.import_module, _JOB_PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_jobs.items()))
