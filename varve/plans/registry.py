"""Discover jobs and their reference SQL by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from varve import plans

Job = Callable[[SparkSession, str], DataFrame]


def _iter_plan_modules() -> Iterator[ModuleType]:
    for module in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        yield importlib.import_module(module.name)


def discover_jobs() -> dict[str, Job]:
    """Return this package's public functions with signature ``(spark, data_dir)``, by name."""
    return {
        name: function
        for module in _iter_plan_modules()
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def discover_job_sql() -> dict[str, str]:
    """Return the ``<JOB>_SQL`` reference queries, keyed by job name."""
    return {
        name.removesuffix("_SQL").lower(): sql
        for module in _iter_plan_modules()
        for name, sql in vars(module).items()
        if name.endswith("_SQL")
    }
