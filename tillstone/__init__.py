"""Tillstone: a retail lakehouse on PySpark, from raw source files to serving tables and reports."""

from tillstone.session import build_session
from tillstone.sources.extracts import Extracts
from tillstone.sources.lake import Lake

__all__ = ["Extracts", "Lake", "build_session"]
