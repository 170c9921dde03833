"""The jobs: functions of ``(spark, data_dir)`` that run one piece of work over a data folder and return its result.

Each package keeps its own in a module named ``jobs``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import wraps
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from lakemart.session import apply_default_settings

Job = Callable[[SparkSession, str], DataFrame]

PACKAGES = ("ingest", "plans", "quality", "analytics", "ml", "streaming")
# Their jobs read only loaded tables, and so take a warehouse as well as a data folder.
REPORT_PACKAGES = ("analytics", "ml")

_jobs: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Offer a function on the command line, and give it the library's tuning in any session."""

    @wraps(function)
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        apply_default_settings(spark)
        return function(spark, data_dir)

    _jobs[function.__name__] = run
    return run


def get_jobs(packages: Iterable[str] = PACKAGES) -> dict[str, Job]:
    """Every job by name, or those of some packages."""
    modules = {
        import_module(f"lakemart.{package}.jobs").__name__ for package in packages
    }
    return {name: run for name, run in _jobs.items() if run.__module__ in modules}
