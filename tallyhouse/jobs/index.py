"""Discover jobs and index them by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tallyhouse import jobs


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find all public functions in the ``jobs`` package that take ``(spark, data_dir)`` and return a DataFrame."""
    jobs_by_name = {}
    for module_info in pkgutil.iter_modules(jobs.__path__, f"{jobs.__name__}."):
        jobs_by_name |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs_by_name


def get_module_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs defined in ``module``, keyed by name."""
    functions = {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
    }
    return {
        name: job
        for name, job in functions.items()
        if job.__module__ == module.__name__ and _is_job(job)
    }


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        not function.__name__.startswith("_")
        and list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation == "DataFrame"
    )
