"""Built-in jobs that run on a directory of input tables.

Each job is a function of ``(spark, data_dir)`` that returns a DataFrame. Jobs that write files
also accept an ``output`` directory, which defaults to scratch space. Each module has a companion
``<module>_sql`` with independent DuckDB reference queries that the tests compare against.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Plan]:
    """Return all built-in jobs, keyed by name."""
    modules = [
        import_module(f"{__name__}.{name}")
        for _, name, _ in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if _required_parameters(function) == ["spark", "data_dir"]
    }


def _required_parameters(function: Callable) -> list[str]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
