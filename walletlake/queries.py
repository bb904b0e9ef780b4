"""Discover the built-in queries: public functions with the signature ``(spark, folder)``."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    "plans.bronze.queries",
    "plans.silver.queries",
    "plans.staging.queries",
    "plans.gold.queries",
    "plans.warehouse",
    "plans.publishing",
    "plans.profiling.queries",
    "plans.profiling.landing",
    "plans.fraud.queries",
    "plans.reporting.queries",
    "plans.models.queries",
    "streaming.queries",
)


def all_queries() -> dict[str, Query]:
    """Return every query keyed by name, in layer order."""
    queries = {}
    for module in (import_module(f"walletlake.{name}") for name in _MODULES):
        for name, function in vars(module).items():
            is_defined_in_module = (
                inspect.isfunction(function) and function.__module__ == module.__name__
            )
            if (
                is_defined_in_module
                and not name.startswith("_")
                and _has_query_signature(function)
            ):
                queries[name] = function
    return queries


def _has_query_signature(function: Callable) -> bool:
    return list(inspect.signature(function).parameters) == ["spark", "folder"]
