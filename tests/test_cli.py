from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from tests.support import assert_same_rows, collect_sql_rows
from tillstone import Extracts
from tillstone.catalog import get_all_queries
from tillstone.cli import main


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    )
    assert descriptions.keys() == get_all_queries().keys()


def test_query_writes_output_and_fails_if_path_exists(spark, folders, tmp_path):
    argv = [
        "query",
        "silver_regions",
        folders["odd"],
        "--output",
        str(tmp_path / "result"),
    ]
    main(argv)
    assert_same_rows(
        spark.read.parquet(argv[-1]),
        collect_sql_rows(folders["odd"], "SELECT * FROM silver_regions"),
    )
    with pytest.raises(AnalysisException, match="already exists"):
        main(argv)


def test_stream_processes_available_files_and_stops(spark, lake, folders):
    Extracts(spark, folders["odd"]).bronze("customers").write.parquet(
        lake.folder("landing", "customers").uri
    )
    main(["stream", "customers", "--extracts", folders["odd"], "--lake", lake.root])
    assert_same_rows(
        lake.layer("silver")("customers"),
        collect_sql_rows(folders["odd"], "SELECT * FROM silver_customers"),
    )
