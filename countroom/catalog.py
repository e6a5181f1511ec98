"""Discover the package's queries so the CLI can look them up by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from countroom import models, plans, reports, streaming


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions whose first parameters are ``spark`` and ``data_dir``."""
    queries = {}
    for package in (plans, reports, models, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                parameters = list(inspect.signature(function).parameters)
                if not name.startswith("_") and parameters[:2] == ["spark", "data_dir"]:
                    queries[name] = function
    return queries
