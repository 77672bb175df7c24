from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.made_up import write_extracts
from tests.support import (
    RUN_DATE,
    assert_same_rows,
    create_df,
    collect_sql_rows,
    fail_before_commit,
)
from tillstone import Extracts, Lake, schemas, settings
from tillstone.plans.ingest.control import read_settings
from tillstone.streaming.fault_rate import monitor_fault_rate
from tillstone.streaming.file_ingest import compute_ingest_totals
from tillstone.streaming.jobs import Streams
from tillstone.streaming.replay import replay
from tillstone.streaming.runtime import drain, read_landing

# Job name -> (input tables, table to inject a failure at, reference SQL query name for each output table).
JOBS = {
    "customers": (
        ["customers"],
        ("silver", "customers"),
        {("silver", "customers"): "silver_customers"},
    ),
    "order_lines": (
        ["order_details"],
        ("quarantine", "order_details"),
        {
            (layer, "order_details"): f"{layer}_order_details"
            for layer in ("silver", "quarantine")
        },
    ),
    "daily_sales": (
        ["orders", "order_details"],
        ("gold", "sales_daily"),
        {("gold", "sales_daily"): "gold_sales_daily"},
    ),
    "unmatched_lines": (
        ["orders", "order_details"],
        ("alerts", "unmatched_lines"),
        {("alerts", "unmatched_lines"): "stream_unmatched_lines"},
    ),
    "fault_rate": (
        ["order_details"],
        ("metrics", "order_line_faults"),
        {("metrics", "order_line_faults"): "stream_fault_rate_windows"},
    ),
}


def build_job_after_crash(streams: Streams, job: str, layer: str, table: str):
    """Return a factory that crashes one run of the job during the pending micro-batch, then returns a fresh writer."""

    def restart():
        writer = getattr(streams, job)()
        with pytest.raises(StreamingQueryException, match="Stopped"):
            drain(
                getattr(
                    replace(
                        streams, lake=fail_before_commit(streams.lake, layer, table)
                    ),
                    job,
                )()
            )
        return writer

    return restart


def append_to_landing(lake: Lake, table: str, *rows: tuple) -> None:
    create_df(lake.spark, schemas.BRONZE[table], rows).write.parquet(
        lake.folder("landing", table).uri, mode="append"
    )


@pytest.fixture
def shop(spark, lake, tmp_path):
    """Return streaming jobs backed by extracts with one synthetic region, customer and product."""
    folder = write_extracts(
        tmp_path / "extracts",
        bronze_regions=[(1, "North", "Aland")],
        bronze_customers=[(1, "Ann", "Lee", None, 1, None, None)],
        bronze_products=[(1, "Kite", "Toys", "5", None)],
    )
    return Streams(lake, Extracts(spark, folder), RUN_DATE)


def test_file_ingest_loads_registered_files_exactly_once_after_crash(
    spark, lake, folders
):
    extracts = Extracts(spark, folders["odd"])
    streams = Streams(lake, extracts, RUN_DATE)
    restart = build_job_after_crash(
        streams, "file_ingest", "quarantine", "malformed_records"
    )
    replay(lake, restart, 3, source_files=extracts.source_files())
    totals_df = compute_ingest_totals(lake, read_settings(extracts.ingest_control()))
    assert_same_rows(
        totals_df, collect_sql_rows(folders["odd"], "SELECT * FROM stream_file_ingest")
    )


def test_customer_is_removed_and_restored_based_on_latest_version(lake, shop):
    for month, region_id, should_exist in [
        (2, 1, True),
        (4, 99, False),
        (3, 1, False),
        (5, 1, True),
    ]:
        append_to_landing(
            lake,
            "customers",
            (7, None, None, None, region_id, None, f"2025-0{month}-01"),
        )
        drain(shop.customers())
        assert lake.table("silver", "customers").read().count() == should_exist


def test_daily_sales_handles_late_orders_and_order_date_updates(lake, shop):
    def run_daily_sales():
        drain(shop.daily_sales())
        return (
            lake.table("gold", "sales_daily")
            .read()
            .selectExpr("day(order_date)", "total_sales", "total_orders")
        )

    append_to_landing(lake, "order_details", (1, 1, 1, "2", "5", "2025-01-01"))
    assert_same_rows(run_daily_sales(), [])
    for day in (1, 2):
        append_to_landing(
            lake, "orders", (1, 1, f"2025-01-0{day}", "Open", f"2025-01-0{day}")
        )
        assert_same_rows(run_daily_sales(), [(day, 10, 1)])


def test_earlier_version_retracts_sale_without_rewriting_ledger(lake, shop):
    ledger = lake.table("stream_state", "order_details_ledger")
    files = set()
    append_to_landing(
        lake,
        "orders",
        (1, 1, "2025-01-01", "Open", None),
        (2, 1, "2025-01-02", "Open", None),
    )
    for order_id, quantity, month, expected in [
        (1, "2", 5, [(1, 10, 1)]),
        (2, "3", 4, [(2, 15, 1)]),
        (1, "2", 5, [(2, 15, 1)]),
        (2, "0", 3, []),
    ]:
        append_to_landing(
            lake,
            "order_details",
            (None, order_id, 1, quantity, "5", f"2025-0{month}-01"),
        )
        drain(shop.daily_sales())
        daily_sales_df = lake.table("gold", "sales_daily").read()
        assert_same_rows(
            daily_sales_df.selectExpr("day(order_date)", "total_sales", "total_orders"),
            expected,
        )
        assert files <= (files := set(ledger.read().inputFiles()))


def test_stream_recovers_after_offline_compaction(lake, shop):
    for day in (3, 2):
        append_to_landing(
            lake,
            "order_details",
            (day, 1, 1, "1", "5", "2025-01-03"),
            (9, 1, 1, "1", "5", f"2025-01-0{day}"),
        )
        drain(shop.order_lines())
    append_to_landing(lake, "order_details", (4, 1, 1, "1", "5", None))
    with pytest.raises(StreamingQueryException, match="Stopped"):
        drain(
            replace(
                shop, lake=fail_before_commit(lake, "quarantine", "order_details")
            ).order_lines()
        )
    assert lake.table("silver", "order_details").compact() > 1
    drain(shop.order_lines())
    assert_same_rows(
        lake.layer("silver")("order_details").select("order_detail_id"),
        [(2,), (3,), (4,), (9,)],
    )
    assert_same_rows(
        lake.layer("quarantine")("order_details").select("order_detail_id"), [(9,)]
    )


def test_small_micro_batch_file_count_is_independent_of_shuffle_partitions(
    spark, lake, folders
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 200)
    lake = Lake(session, lake.root)
    extracts = Extracts(session, folders["odd"])
    replay(
        lake,
        Streams(lake, extracts, RUN_DATE).order_lines,
        1,
        order_details=extracts.bronze("order_details"),
    )
    silver_table = lake.table("silver", "order_details")
    assert len(silver_table.read().inputFiles()) == len(
        silver_table.version().split.parts_of(silver_table.read())
    )


@pytest.mark.parametrize(
    "job", ["customers", "order_lines", "daily_sales", "unmatched_lines"]
)
def test_micro_batch_of_recent_ids_prunes_older_partitions(spark, lake, shop, job):
    """Truncate the files in nine of ten range partitions, so the second micro-batch fails if it reads any of them."""
    session = spark.newSession()
    session.conf.set(settings.IDS_PER_RANGE, 10)
    shop = replace(
        shop,
        lake=replace(lake, spark=session),
        extracts=replace(shop.extracts, spark=session),
    )
    input_tables, output_table, _ = JOBS[job]

    def run_micro_batch(ids: range, day: str) -> None:
        rows_by_table = {
            "customers": [(n, "Ann", "Lee", None, 1, None, day) for n in ids],
            "orders": [(n, 1, day, "Open", day) for n in ids],
            "order_details": [
                (n, n, 1, "1", "5", ts) for n in ids for ts in (day, "2025-12-01")
            ],
        }
        for table in input_tables:
            append_to_landing(shop.lake, table, *rows_by_table[table])
        drain(getattr(shop, job)())

    run_micro_batch(range(100), "2025-02-01")
    file_backups = {
        file: file.read_bytes()
        for file in Path(lake.root).rglob("*_range=[0-8]/part-*")
    }
    for file in file_backups:
        file.write_bytes(b"")
    run_micro_batch(range(95, 105), "2025-01-01")
    for file, content in file_backups.items():
        file.write_bytes(content)
    assert len(file_backups) >= 9
    expected_counts = {
        "customers": 105,
        "order_lines": 115,
        "daily_sales": 2,
        "unmatched_lines": 110,
    }
    assert lake.table(*output_table).read().count() == expected_counts[job]


def test_late_order_header_retracts_alerts_within_seven_days_inclusive(lake, shop):
    timestamps = [
        "2025-01-02 23:59:59.999999",
        "2025-01-03",
        "2025-01-17",
        "2025-01-17 00:00:00.000001",
    ]
    alerts = lake.table("alerts", "unmatched_lines")
    append_to_landing(
        lake,
        "order_details",
        *((line_id, 1, None, None, None, ts) for line_id, ts in enumerate(timestamps)),
    )
    drain(shop.unmatched_lines())
    assert alerts.read().count() == 4
    append_to_landing(lake, "orders", (1, None, None, None, "2025-01-10"))
    drain(shop.unmatched_lines())
    assert_same_rows(alerts.read().select("order_detail_id"), [(0,), (3,)])


def test_fault_rates_match_when_products_are_too_large_to_broadcast(
    spark, lake, folders
):
    read_bronze = Extracts(spark, folders["odd"]).bronze

    def build_job():
        lines_df = read_landing(
            spark, lake.folder("landing", "lines").uri, schemas.BRONZE["order_details"]
        )
        return monitor_fault_rate(
            lake, read_bronze("products"), lines_df, max_broadcast_rows=0
        )

    replay(lake, build_job, lines=read_bronze("order_details"))
    expected = collect_sql_rows(
        folders["odd"], "SELECT * FROM stream_fault_rate_windows"
    )
    assert_same_rows(lake.table("metrics", "order_line_faults").read(), expected)
