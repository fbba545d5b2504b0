"""Discovery of the jobs that can be run on a data directory."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from faultline import plans, streaming


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    parameters = inspect.signature(member).parameters.values()
    return [p.name for p in parameters if p.default is p.empty] == ["spark", "data_dir"]


def get_module_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return a module's public functions whose required parameters are ``(spark, data_dir)``."""
    return dict(inspect.getmembers(module, _is_job))


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all batch and streaming jobs, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            jobs.update(get_module_jobs(importlib.import_module(module.name)))
    return jobs
