"""Registry of named queries, used by the CLI and by tests that run against every query."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

from wardlight import ingest, models, pathways, plans, streaming

Query = Callable[..., DataFrame]

# Allowed names for a query's second parameter: a warehouse directory or a source data directory.
INPUT_PARAMETERS = ("warehouse_dir", "source")


@cache
def named_queries() -> dict[str, Query]:
    """Discover public functions that take a session and an input path and return a DataFrame."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (ingest, plans, pathways, streaming, models)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and _is_query(function)
    }


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function)
    leading_params = tuple(signature.parameters)[:2]
    return (
        not function.__name__.startswith("_")
        and signature.return_annotation == "DataFrame"
        and any(leading_params == ("spark", name) for name in INPUT_PARAMETERS)
    )
