"""Discovery of the jobs that can be run by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from quadrangle import plans, streaming

Job = Callable[..., DataFrame]


def _is_job(func: Callable) -> bool:
    params = inspect.signature(func).parameters.values()
    required_params = [param.name for param in params if param.default is param.empty]
    return required_params in (["spark", "data_dir"], ["spark", "location"])


def jobs() -> dict[str, Job]:
    """Return all jobs, keyed by name.

    A job is a public function in ``plans`` or ``streaming`` whose only required arguments are a
    SparkSession and a directory.
    """
    modules = [
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
    ]
    return {
        name: func
        for module in modules
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__
        and not name.startswith("_")
        and _is_job(func)
    }
