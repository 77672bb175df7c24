"""The delivered files here, with their damaged lines, are made up for the tests."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime

import pytest

from tests.support import (
    RUN_DATE,
    Stopped,
    assert_same_rows,
    create_df,
    collect_rows,
    fail_before_commit,
)
from tillstone import Extracts
from tillstone.plans.ingest.bronze import read_ingested_bronze
from tillstone.plans.ingest.control import IngestSetting, read_settings
from tillstone.plans.ingest.full_load import load_extracts, run_full_load
from tillstone.plans.ingest.incremental_load import run_incremental_load
from tillstone.plans.silver.layer import Silver
from tillstone.schemas import INGEST_CONTROL, SOURCE_FILES
from tillstone.streaming.file_ingest import ingest_arriving_files
from tillstone.streaming.runtime import drain, read_landing


def setting(
    source="a.csv", target="shop/a", source_type="CSV", load_type="Full", is_active=True
) -> IngestSetting:
    return IngestSetting(
        "things", source_type, source, "changed", target, load_type, is_active
    )


def create_delivered_files(spark, *texts: str, source: str = "a.csv"):
    """Create a DataFrame with one source file per text, delivered on consecutive days in January."""
    return create_df(
        spark,
        SOURCE_FILES,
        [(day, source, date(2025, 1, day), text) for day, text in enumerate(texts, 1)],
    )


def test_full_load_preserves_all_columns_and_quarantines_malformed_lines(spark, lake):
    run_full_load(
        lake,
        [setting()],
        create_delivered_files(
            spark, "id,name\n1, a\n2", "Size (cm),NAME,id,colour\n9,b,3,red"
        ),
    )
    bronze_df = lake.table("bronze", "shop/a").read()
    assert_same_rows(
        bronze_df.select("_file_id", "_line_no", "id", "name", "colour", "size (cm)"),
        [(1, 2, "1", " a", None, None), (2, 2, "3", "b", "red", "9")],
    )
    malformed_df = lake.table("malformed", "shop/a").read()
    assert_same_rows(
        malformed_df.select("_file_id", "_line_no", "_raw_line", "_problem"),
        [(1, 3, "2", "too_few_fields")],
    )


def streamed(lake, settings, files) -> None:
    landing_uri = lake.folder("landing", "files").uri
    files.write.parquet(landing_uri)
    drain(
        ingest_arriving_files(
            lake, settings, read_landing(lake.spark, landing_uri, SOURCE_FILES)
        )
    )


@pytest.mark.parametrize("load", [run_full_load, run_incremental_load, streamed])
def test_wide_file_keeps_extra_columns_in_bronze_without_affecting_silver(
    spark, lake, load
):
    extra_columns = [
        *(f"a{i}" for i in range(250)),
        "dotted.name",
        "größe [`cm`]",
        "x" * 200,
        "_file_id",
    ]
    values = {
        "region_id": "1",
        "region_name": "North",
        "country": "Aland",
        "changed": "2025-01-01",
    }
    values |= {name: name for name in extra_columns}
    settings = [replace(setting(), table_name="regions")]
    load(
        lake,
        settings,
        create_delivered_files(
            spark, ",".join(values) + "\n" + ",".join(values.values())
        ),
    )
    [row] = lake.table("bronze", "shop/a").read().collect()
    values["_file_id_"] = values.pop("_file_id")
    assert values.items() <= row.asDict().items()
    assert_same_rows(
        Silver(read_ingested_bronze(lake, settings), RUN_DATE).table("regions"),
        [(1, "North", "Aland")],
    )


def test_large_file_listed_in_control_table_is_split_across_tasks(
    spark, lake, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    (tmp_path / "a.csv").write_text(
        "ID,Name\n" + "".join(f'{n},"name, {n}"\n' for n in range(5000)) + "cut off"
    )
    lake = replace(lake, spark=session)
    counts_df = load_extracts(lake, [setting()], Extracts(session, str(tmp_path)))
    assert_same_rows(counts_df, [("a.csv", "shop/a", 1, 5000, 1)])
    bronze_df = lake.table("bronze", "shop/a").read()
    assert len(bronze_df.inputFiles()) > 3
    assert_same_rows(
        bronze_df.select("id", "name"), [(str(n), f"name, {n}") for n in range(5000)]
    )


def test_control_table_has_no_row_limit(spark):
    control_df = spark.range(10_001).selectExpr(
        "string(id)", "'CSV'", "'a'", "string(NULL)", "'b'", "'Full'", "false"
    )
    assert len(read_settings(control_df.toDF(*INGEST_CONTROL.names))) == 10_001


def test_incremental_load_resumes_from_full_load_and_skips_write_without_new_data(
    spark, lake
):
    first = "id,changed\n1,2025-01-01\n2,2025-01-02"
    second = "id,changed\n3,2025-01-02\n4,2025-01-03"
    bronze_table = lake.table("bronze", "shop/a")
    run_full_load(lake, [setting()], create_delivered_files(spark, first))
    for _ in range(2):
        log_df = run_incremental_load(
            lake, [setting()], create_delivered_files(spark, first, second)
        )
        assert_same_rows(
            log_df.selectExpr("day(delivery_date)", "appended_rows", "skipped_rows"),
            [(1, 0, 2), (2, 1, 1)],
        )
        assert_same_rows(bronze_table.read().select("id"), [("1",), ("2",), ("4",)])
        assert bronze_table.version().number == 2

    late_df = create_df(
        spark,
        SOURCE_FILES,
        [(9, "a.csv", date(2025, 1, 2), "id,changed\n5,2025-01-04")],
    )
    log_df = run_incremental_load(
        lake, [setting()], create_delivered_files(spark, first, second).union(late_df)
    )
    assert_same_rows(log_df.select("appended_rows", "skipped_rows"), [(0, 2), (2, 1)])


def test_full_load_overwrites_previous_load(spark, lake):
    for text in ("id\n1\n2,2", "id\n3"):
        counts_df = run_full_load(
            lake, [setting()], create_delivered_files(spark, text)
        )
    assert_same_rows(counts_df, [("a.csv", "shop/a", 1, 1, 0)])
    assert_same_rows(lake.table("bronze", "shop/a").read().select("id"), [("3",)])


def test_full_load_unions_sources_with_same_target(spark, lake):
    files_df = create_delivered_files(spark, "id\n1").union(
        create_delivered_files(spark, "name\nx\ny", source="b.csv")
    )
    counts_df = run_full_load(lake, [setting(), setting("b.csv", "shop/a/")], files_df)
    assert_same_rows(
        counts_df, [("a.csv", "shop/a", 1, 1, 0), ("b.csv", "shop/a/", 1, 2, 0)]
    )
    bronze_df = lake.table("bronze", "shop/a").read()
    assert_same_rows(
        bronze_df.select("id", "name"), [("1", None), (None, "x"), (None, "y")]
    )


def test_skipped_settings_are_reported_with_their_reason(spark, lake):
    settings = [
        setting(is_active=False),
        setting(source_type="REST"),
        setting(load_type="Delta"),
    ]
    assert run_full_load(
        lake, settings, create_delivered_files(spark, "id\n1")
    ).isEmpty()
    reasons = [
        entry["reason"] for entry in lake.latest_report("ingest_full_load")["skipped"]
    ]
    assert reasons == ["inactive", "unsupported_source_type", "unsupported_load_type"]


def test_target_outside_bronze_raises_before_any_write(spark, lake):
    with pytest.raises(ValueError):
        run_full_load(
            lake,
            [setting(), setting(target="../gold/fact_sales")],
            create_delivered_files(spark, "id\n1"),
        )
    assert not lake.table("bronze", "shop/a").exists()


def test_incremental_load_is_exactly_once_across_failures_and_reruns(spark, lake):
    first = "id,changed\n1,2025-01-01 10:00:00\n2,\n"
    second = (
        "id,changed,note\n3,2025-01-01 10:00:00,\n4,2025-01-01 10:00:00.000001,new\n"
    )
    run_incremental_load(lake, [setting()], create_delivered_files(spark, first))
    with pytest.raises(Stopped):
        run_incremental_load(
            fail_before_commit(lake, "bronze", "shop/a"),
            [setting()],
            create_delivered_files(spark, first, second),
        )
    for _ in range(2):
        log_rows = collect_rows(
            run_incremental_load(
                lake, [setting()], create_delivered_files(spark, first, second)
            )
        )
        assert_same_rows(
            lake.table("bronze", "shop/a").read().select("id", "note"),
            [("1", None), ("4", "new")],
        )
        assert sum(run.appended_rows for run in log_rows) == 2
        assert max(run.high_water_mark for run in log_rows) == datetime(
            2025, 1, 1, 10, 0, 0, 1
        )
