"""Discover the warehouse's query functions and index them by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from types import ModuleType

from pyspark.sql import DataFrame

QUERY_PACKAGES = (
    "analytics",
    "ingest",
    "learning",
    "marts",
    "plans",
    "publish",
    "quality",
    "staging",
    "streaming",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions that take ``(spark, landing)`` and return a DataFrame, keyed by name.

    Queries may also take secrets as keyword-only arguments.
    """
    queries = {}
    for module in _iter_query_modules():
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if (
                function.__module__ == module.__name__
                and not name.startswith("_")
                and _is_query(function)
            ):
                queries[name] = function
    return dict(sorted(queries.items()))


def _iter_query_modules() -> Iterator[ModuleType]:
    for name in QUERY_PACKAGES:
        package = importlib.import_module(f"martwright.{name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            yield importlib.import_module(module_info.name)


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function)
    positional = (
        parameter
        for parameter in signature.parameters.values()
        if parameter.kind != parameter.KEYWORD_ONLY
    )
    required = [
        parameter.name
        for parameter in positional
        if parameter.default is parameter.empty
    ]
    return (
        required == ["spark", "landing"] and signature.return_annotation == "DataFrame"
    )
