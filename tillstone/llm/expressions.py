"""Helpers for writing operators as column expressions."""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, from_json, lit, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it on every reference."""
    return transform(array(value), lambda bound: body(bound))[0]


def unique_column_name(df: DataFrame) -> str:
    """Return a temporary column name that cannot collide with any column of `df`."""
    return "_" * (max(map(len, df.columns)) + 1)


def nested_literal(value: Any, schema: str) -> Column:
    """Convert a nested list or dictionary to a single literal column."""
    return from_json(lit(json.dumps(value)), schema)
