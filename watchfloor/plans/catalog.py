"""Discovery of built-in jobs by name."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame

from watchfloor import plans


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the ``jobs`` modules, keyed by name."""
    packages = [
        package.name
        for package in iter_modules(plans.__path__, f"{plans.__name__}.")
        if package.ispkg
    ]
    return {
        name: function
        for module in (import_module(f"{package}.jobs") for package in packages)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
