from __future__ import annotations

from datetime import date, datetime
from pathlib import Path
from urllib.parse import unquote, urlsplit

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tests.made_up import EDGE_CASE_TEXTS
from tests.support import Stopped, assert_same_rows, create_df, fail_before_commit
from tillstone.operators.joins import build_id_bitmap
from tillstone.sources.lake import folder_name
from tillstone.sources.splits import PartitionSpec
from tillstone.sources.table import SchemaMismatchError

SCHEMA = "id bigint, name string"
ROWS = [(1, "a"), (2, "b/ü %20"), (None, None)]


@pytest.fixture
def table(spark, lake):
    silver_table = lake.table("silver", "things")
    silver_table.overwrite(create_df(spark, SCHEMA, ROWS))
    return silver_table


def test_overwrite_from_same_table_retains_previous_version(table):
    table.overwrite(table.read().where("id = 1"))
    assert_same_rows(table.read(), ROWS[:1])
    assert_same_rows(table.read(version=1), ROWS)


def test_read_raises_for_uncommitted_table(lake):
    with pytest.raises(FileNotFoundError):
        lake.table("silver", "things").read()


def test_aborted_write_is_not_visible_and_its_folder_expires(lake, table):
    with pytest.raises(Stopped):
        fail_before_commit(lake, "silver", "things").table("silver", "things").append(
            table.read(), properties={"mark": 1}
        )
    assert_same_rows(table.read(), ROWS)
    assert table.version().properties == {}
    [orphan_folder] = table.expired_folders()
    assert not any(
        orphan_folder.rpartition("/")[2] in file for file in table.read().inputFiles()
    )


def test_first_commit_wins_on_concurrent_writes(lake, table):
    def commit_concurrent_write() -> dict:
        lake.table("silver", "things").append(table.read())
        return {}

    with pytest.raises(FileExistsError):
        table.overwrite(table.read().limit(0), properties=commit_concurrent_write)
    assert_same_rows(table.read(), ROWS * 2)


def test_schema_evolution_is_opt_in_and_preserves_existing_columns(spark, table):
    evolved_df = create_df(spark, "id bigint, size int", [(3, 30)])
    with pytest.raises(SchemaMismatchError):
        table.overwrite(evolved_df)
    with pytest.raises(SchemaMismatchError):
        table.overwrite(evolved_df.selectExpr("string(id) AS id"), schema="grow")
    assert_same_rows(table.read(), ROWS)
    for _ in range(2):
        table.overwrite(evolved_df, schema="grow")
        assert table.read().columns == ["id", "size", "name"]
        assert_same_rows(table.read(), [(3, 30, None)])


@pytest.mark.parametrize(
    "split",
    [
        None,
        PartitionSpec.by_range("id", 5),
        PartitionSpec("letters", "name", "length(name)"),
    ],
)
def test_merge_rewrites_only_folders_with_matching_keys(spark, table, split):
    table.overwrite(table.read(), split=split)
    table.append(create_df(spark, SCHEMA, [(9, "z")]))
    [untouched_file] = set(table.read().inputFiles()) - set(
        table.read(version=2).inputFiles()
    )
    table.merge(
        create_df(spark, SCHEMA, [(2, "c"), (4, "d")]),
        replacing=create_df(spark, "id bigint", [(2,), (None,)]),
    )
    assert_same_rows(table.read(), [(1, "a"), (2, "c"), (4, "d"), (9, "z")])
    assert untouched_file in table.read().inputFiles()
    assert all(
        Path(table.folder.uri, "data", folder).is_dir()
        for folder in table.version().folders
    )


@pytest.mark.parametrize("split", [None, PartitionSpec.by_range("id", 5)])
def test_drop_ids_rewrites_only_folders_with_matching_ids(spark, table, split):
    table.overwrite(table.read(), split=split)
    table.append(create_df(spark, SCHEMA, [(9, "z")]))
    [untouched_file] = set(table.read().inputFiles()) - set(
        table.read(version=2).inputFiles()
    )
    table.drop_ids(
        {
            "id": build_id_bitmap(
                create_df(spark, "id bigint", [(2,), (None,), (77,)]), "id"
            )
        }
    )
    assert_same_rows(table.read(), [(1, "a"), (None, None), (9, "z")])
    files = set(table.read().inputFiles())
    table.drop_ids({"id": build_id_bitmap(spark.range(0), "id")})
    assert untouched_file in files and set(table.read().inputFiles()) == files


def test_only_replaced_partitions_expire(spark, lake):
    table = lake.table("models", "things")
    table.overwrite(
        create_df(spark, SCHEMA, ROWS), split=PartitionSpec.by_range("id", 2)
    )
    assert_same_rows(table.read(parts=["id_range=1"]), ROWS[1:2])
    table.merge(
        create_df(spark, SCHEMA, []), replacing=create_df(spark, "id bigint", [(1,)])
    )
    assert [
        Path(folder).name for folder in table.expired_folders(1) if "id_range" in folder
    ] == ["id_range=0"]


@pytest.mark.parametrize("split", [None, PartitionSpec.by_range("id", 10**6)])
def test_compaction_merges_small_folders_and_preserves_data_and_metadata(
    spark, table, split
):
    table.overwrite(
        spark.range(50_000, numPartitions=1).selectExpr("id", "'a' AS name"),
        split=split,
    )
    [large_file] = table.read().inputFiles()
    for i in range(3):
        table.append(create_df(spark, SCHEMA, [(None, "b")]), properties={"mark": i})
    previous_version = table.version()
    assert table.compact(small_folder_bytes=10_000) == 3
    assert (
        len(table.read().inputFiles()) == 2 and large_file in table.read().inputFiles()
    )
    assert_same_rows(table.read(), table.read(previous_version.number))
    assert (table.version().base, table.version().properties) == (
        previous_version.base,
        {"mark": 2},
    )
    assert table.compact(small_folder_bytes=10_000) == 0


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_current_folder_matches_table_data_and_schema_after_each_write(
    spark, lake, file_format
):
    table = lake.table("gold", "things", file_format)
    df = create_df(spark, SCHEMA, ROWS)
    for operation in (
        lambda: table.create_if_missing(df.schema),
        lambda: table.overwrite(df, split=PartitionSpec.by_range("id", 2)),
        lambda: table.append(df),
        lambda: table.append(df.withColumn("size", lit(1)), schema="grow"),
        lambda: table.merge(df.limit(1), replacing=df.select("id")),
        lambda: table.overwrite_routed(
            df,
            lake.table("quarantine", "things"),
            "name",
            columns=["id"],
            reject_columns=["name"],
            schema="replace",
        ),
    ):
        operation()
        current_df = spark.read.load(f"{lake.root}/gold/things/current", file_format)
        assert current_df.dtypes == table.read().dtypes
        assert_same_rows(current_df, table.read())


def test_replace_where_keeps_rows_when_predicate_is_null(spark, table):
    table.replace_where(
        col("id") >= 2, create_df(spark, SCHEMA, [(0, "outside"), (5, "inside")])
    )
    assert_same_rows(table.read(), [(1, "a"), (None, None), (5, "inside")])


@pytest.mark.parametrize("rows", [ROWS, ROWS[:2], ROWS[2:], []])
def test_overwrite_routed_writes_target_and_quarantine_even_if_either_is_empty(
    spark, lake, rows
):
    table = lake.table("silver", "routed")
    quarantine = lake.table("quarantine", "routed")
    table.overwrite_routed(
        create_df(spark, SCHEMA, rows),
        quarantine,
        "name",
        columns=["id"],
        reject_columns=["id", "name"],
    )
    assert_same_rows(table.read(), [(key,) for key, name in rows if name is None])
    assert_same_rows(quarantine.read(), [row for row in rows if row[1] is not None])
    assert all(
        pq.read_schema(unquote(urlsplit(file).path)).names == ["id"]
        for file in table.read().inputFiles()
    )
    table.merge(spark.range(7, 8), replacing=create_df(spark, "id bigint", [(None,)]))
    assert_same_rows(table.read(), [(7,)])


@pytest.mark.parametrize("file_format", ["parquet", "orc", "csv"])
def test_edge_case_strings_round_trip(spark, lake, file_format):
    texts = [
        *EDGE_CASE_TEXTS,
        '"',
        '""',
        "\\",
        '\\"',
        "\r",
        "\0",
        "\N{BOM}x",
        "name",
        "x" * 100_000,
    ]
    rows = [(a, b) for a in texts for b in texts]
    table = lake.table("bronze", "texts", file_format)
    table.overwrite(create_df(spark, "name string, other string", rows))
    assert_same_rows(table.read(), rows)
    assert table.read().count() == len(rows)


def test_ancient_sentinel_dates_round_trip(spark, lake):
    rows = [
        (date(1, 1, 1), datetime(1, 1, 1)),
        (date(1582, 10, 10), datetime(1753, 1, 1)),
    ]
    table = lake.table("silver", "old")
    table.overwrite(create_df(spark, "day date, time timestamp", rows))
    assert_same_rows(table.read(), rows)


def test_tables_can_be_queried_in_sql(spark, lake, table):
    lake.create_views("silver", ["things"])
    assert_same_rows(spark.sql("SELECT count(*) FROM silver_things"), [(3,)])


@pytest.mark.parametrize("name", ["", "/", "../gold", "a/../../b"])
def test_folder_name_rejects_empty_names_and_path_traversal(name):
    with pytest.raises(ValueError):
        folder_name(name)


@pytest.mark.parametrize("name", ["/rooted/x", "file:///x", "_a/.b", "*{a,b}=1"])
def test_path_or_glob_table_name_resolves_inside_its_layer(spark, lake, tmp_path, name):
    table = lake.table("bronze", name)
    table.overwrite(create_df(spark, SCHEMA, ROWS))
    table.merge(
        create_df(spark, SCHEMA, []), replacing=create_df(spark, "id bigint", [(1,)])
    )
    assert_same_rows(table.read(), ROWS[1:])
    files = [path for path in tmp_path.rglob("*") if path.is_file()]
    assert files and all(
        file.is_relative_to(Path(lake.root, "bronze")) for file in files
    )


def test_expired_folders_excludes_nested_tables(lake, table):
    lake.table("silver", "things/data").overwrite(table.read())
    assert table.expired_folders() == []


def test_shared_table_and_its_current_folder_use_zstd_compression(spark, lake):
    table = lake.table("gold", "things")
    table.overwrite(spark.range(1000))
    files = list(Path(table.folder.uri).rglob("part-*"))
    assert {file.parent.name == "current" for file in files} == {True, False}
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    } == {"ZSTD"}
