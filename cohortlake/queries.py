"""Discover the library's queries: public functions that take `(spark, data_dir)`."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cohortlake import plans, reports, streaming

Query = Callable[[SparkSession, str], DataFrame]


def get_query_registry() -> dict[str, Query]:
    """Return all query functions keyed by name, in module order."""
    modules = (
        importlib.import_module(module_info.name)
        for package in (plans, reports, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_query(function)
    }


def _is_query(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "data_dir"] and not function.__name__.startswith("_")
