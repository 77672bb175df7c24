"""Registry of ad hoc queries: the public functions of every `queries` module, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

# Packages that contain a `queries` module, in pipeline order.
QUERY_MODULES = (
    "plans.ingest",
    "plans.silver",
    "plans.gold",
    "plans.serving",
    "plans.refresh",
    "plans.quality",
    "plans.incremental",
    "streaming",
    "plans.reports",
    "plans.baskets",
    "plans.identity",
    "plans.sketches",
    "plans.models",
)


def get_module_queries(package: str) -> dict[str, Query]:
    module = import_module(f"tillstone.{package}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    return {
        name: query
        for package in QUERY_MODULES
        for name, query in get_module_queries(package).items()
    }
