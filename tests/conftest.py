from __future__ import annotations

import os
import shutil
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests.made_up import generate_edge_case_extracts, write_extracts
from tests.support import RUN_DATE
from tillstone import Lake, build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[8]", {"spark.sql.shuffle.partitions": "4", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def shuffling_spark(spark):
    """Return a session with auto-broadcast and partition coalescing off, so small tables shuffle like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 5)
    return session


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "the lake"))


@pytest.fixture
def writes(monkeypatch):
    """Record the output path and physical plan of each Spark write during the test."""
    recorded_writes = []

    def spy_on(write_method):
        def wrapper(writer, path, *args, **kwargs):
            recorded_writes.append(
                (path, writer._df._jdf.queryExecution().executedPlan().toString())
            )
            return write_method(writer, path, *args, **kwargs)

        return wrapper

    for name in ("save", "parquet", "text"):
        monkeypatch.setattr(
            DataFrameWriter, name, spy_on(getattr(DataFrameWriter, name))
        )
    return recorded_writes


@pytest.fixture(scope="session")
def made_up(tmp_path_factory):
    """Return directories of synthetic extracts (dirty rows and empty tables) that need no sample data."""
    return {
        "odd": write_extracts(
            tmp_path_factory.mktemp("odd"), **generate_edge_case_extracts(seed=1)
        ),
        "empty": write_extracts(tmp_path_factory.mktemp("empty")),
    }


class _SampleDataPaths(dict):
    def __missing__(self, size: str) -> str:
        return str(Path(os.environ["TEST_DATA_DIR"]) / size)


@pytest.fixture(scope="session")
def folders(made_up):
    """Map synthetic dataset names and sample sizes to directories. Only sample lookups require TEST_DATA_DIR."""
    return _SampleDataPaths(made_up)
