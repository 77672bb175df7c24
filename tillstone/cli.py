"""Command-line interface. Each command runs one job and exits non-zero on failure, for use in a scheduler."""

from __future__ import annotations

import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillstone import catalog, settings
from tillstone.plans.gold.jobs import compute_control_totals, run_gold_job
from tillstone.plans.incremental.gold_updates import backfill_fact_sales
from tillstone.plans.incremental.history import run_history_job
from tillstone.plans.ingest.bronze import read_ingested_bronze
from tillstone.plans.ingest.control import IngestSetting, read_settings
from tillstone.plans.ingest.full_load import load_extracts
from tillstone.plans.ingest.incremental_load import run_incremental_load
from tillstone.plans.refresh.deletions import delete_records
from tillstone.plans.refresh.jobs import (
    JOB_NAMES,
    inventory,
    refresh,
    run_alone,
    share_tables,
)
from tillstone.plans.refresh.update import update
from tillstone.plans.serving.jobs import export_serving
from tillstone.schemas import KEYS, SOURCE_TABLES, VERSIONED_TABLES
from tillstone.session import build_session
from tillstone.sources.extracts import Extracts
from tillstone.sources.jdbc import Database
from tillstone.sources.lake import Lake
from tillstone.streaming.jobs import STREAM_NAMES, Streams
from tillstone.streaming.runtime import drain

# Maps each JDBC credential property to the environment variable that holds it.
_CREDENTIAL_ENV_VARS = {
    "user": "TILLSTONE_DB_USER",
    "password": "TILLSTONE_DB_PASSWORD",
}

_FOLDER_ARG_HELP = {
    "extracts": "the folder that holds the source extracts",
    "lake": "the root folder of the lake",
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        _list_queries()
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillstone").setLevel(logging.INFO)
    options.run(build_session(), options)


def _ingest(spark: SparkSession, options: Namespace) -> None:
    """Load the source CSV files into Bronze, as configured in the control table."""
    lake = Lake(spark, options.lake)
    configs = _read_control_table(spark, options)
    extracts = _create_extracts(spark, options)
    if options.incremental:
        _show(run_incremental_load(lake, configs, extracts.source_files()))
    else:
        _show(load_extracts(lake, configs, extracts))


def _refresh(spark: SparkSession, options: Namespace) -> None:
    """Rebuild Bronze, Silver, quarantine, Gold and serving from the full extracts."""
    lake = Lake(spark, options.lake)
    read_bronze = _create_extracts(spark, options).bronze
    if options.ingested:
        read_bronze = read_ingested_bronze(
            Lake(spark, options.ingested), _read_control_table(spark, options)
        )
    refresh(
        lake,
        read_bronze,
        options.run_date,
        resume=options.resume,
        strict=options.strict,
    )
    _show(inventory(lake))


def _run_job(spark: SparkSession, options: Namespace) -> None:
    """Run a single refresh job on the stored output of its upstream jobs."""
    read_bronze = _create_extracts(spark, options).bronze
    run_alone(
        options.name,
        Lake(spark, options.lake),
        read_bronze,
        options.run_date,
        strict=options.strict,
    )


def _update(spark: SparkSession, options: Namespace) -> None:
    """Apply unprocessed change batches to every layer of a previously refreshed lake."""
    lake = Lake(spark, options.lake)
    update(
        lake,
        _create_extracts(spark, options),
        options.run_date,
        new_catalogue=options.new_catalogue,
    )
    _show(compute_control_totals(lake.layer("gold")))


def _rebuild_gold(spark: SparkSession, options: Namespace) -> None:
    """Rebuild Gold, reading some or all Silver tables from externally managed folders."""
    paths = {
        table: getattr(options, table)
        for table in SOURCE_TABLES
        if getattr(options, table)
    }
    _show(
        compute_control_totals(
            run_gold_job(Lake(spark, options.lake, options.format), paths)
        )
    )


def _delete(spark: SparkSession, options: Namespace) -> None:
    """Delete records from every layer and list the folders of earlier versions, which retain them until removed."""
    paths = {
        table: getattr(options, table)
        for table in VERSIONED_TABLES
        if getattr(options, table)
    }
    ids_by_table = {table: spark.read.parquet(path) for table, path in paths.items()}
    print(*delete_records(Lake(spark, options.lake), ids_by_table), sep="\n")


def _publish_current(spark: SparkSession, options: Namespace) -> None:
    """Sync the unversioned <layer>/<table>/current folders with the latest streaming output."""
    share_tables(Lake(spark, options.lake))


def _update_history(spark: SparkSession, options: Namespace) -> None:
    """Merge every customer version in the extracts into the lake's customer history."""
    history_df = run_history_job(
        Lake(spark, options.lake), _create_extracts(spark, options)
    )
    _show(
        history_df.selectExpr(
            "count_if(is_current) AS customers", "count(*) AS versions"
        )
    )


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill a range of order months in the sales fact table from the current Silver tables."""
    months_df = backfill_fact_sales(
        Lake(spark, options.lake), options.first_month, options.last_month
    )
    _show(months_df.where("replaced").orderBy("order_month"))


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Compact a table's small folders and list its expired folders. The table must have no active writers."""
    table = Lake(spark, options.lake).table(options.layer, options.table)
    table.compact()
    for folder in table.expired_folders():
        print(folder)


def _export(spark: SparkSession, options: Namespace) -> None:
    """Overwrite the serving tables in a SQL database, authenticating with TILLSTONE_DB_USER and TILLSTONE_DB_PASSWORD."""
    database = Database(spark, options.url, _get_credentials(), options.connections)
    export_serving(Lake(spark, options.lake), database, in_place=options.in_place)


def _run_stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job on the Parquet files that arrive in the lake's landing/<input> folders."""
    streams = Streams(
        Lake(spark, options.lake), _create_extracts(spark, options), options.run_date
    )
    writer = getattr(streams, options.job)()
    if options.every:
        writer.trigger(processingTime=options.every).start().awaitTermination()
    else:
        drain(writer)


def _run_query(spark: SparkSession, options: Namespace) -> None:
    """Run one of the queries shown by `list`. Reports and models also accept a lake root as their input folder."""
    if options.run_date:
        spark.conf.set(settings.RUN_DATE, options.run_date.isoformat())
    result_df = catalog.get_all_queries()[options.name](spark, options.folder)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        _show(result_df)


def _list_queries() -> None:
    for package in catalog.QUERY_MODULES:
        print(package.removeprefix("plans."))
        for name, query in catalog.get_module_queries(package).items():
            print(f"  {name:<31}{query.__doc__.splitlines()[0]}")


def _create_extracts(spark: SparkSession, options: Namespace) -> Extracts:
    return Extracts(spark, options.extracts, Lake(spark, options.lake))


def _read_control_table(spark: SparkSession, options: Namespace) -> list[IngestSetting]:
    if not options.control:
        return read_settings(_create_extracts(spark, options).ingest_control())
    url, table = options.control
    return read_settings(Database(spark, url, _get_credentials()).read(table))


def _get_credentials() -> dict[str, str]:
    return {
        name: os.environ[env_var]
        for name, env_var in _CREDENTIAL_ENV_VARS.items()
        if env_var in os.environ
    }


def _show(df: DataFrame) -> None:
    df.show(50, truncate=False)


def _parse_month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tillstone", description="A retail lakehouse on PySpark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable[[SparkSession, Namespace], None], *folder_args: str
    ) -> ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(run=handler)
        for folder_arg in folder_args:
            command_parser.add_argument(
                f"--{folder_arg}", required=True, help=_FOLDER_ARG_HELP[folder_arg]
            )
        return command_parser

    ingest_parser = add_command("ingest", _ingest, "extracts", "lake")
    ingest_parser.add_argument(
        "--incremental",
        action="store_true",
        help="append only what is past the high-water mark",
    )

    refresh_parser = add_command("refresh", _refresh, "extracts", "lake")
    refresh_parser.add_argument(
        "--resume",
        action="store_true",
        help="skip the jobs that the latest refresh finished",
    )
    refresh_parser.add_argument(
        "--ingested",
        metavar="LAKE",
        help="start from what `ingest` loaded into this other lake",
    )

    job_parser = add_command("job", _run_job, "extracts", "lake")
    job_parser.add_argument("name", choices=JOB_NAMES)

    update_parser = add_command("update", _update, "extracts", "lake")
    update_parser.add_argument(
        "--new-catalogue",
        action="store_true",
        help="also reload the products, as now delivered",
    )

    gold_parser = add_command("gold", _rebuild_gold, "lake")
    gold_parser.add_argument(
        "--format", default=Lake.file_format, help="of those folders and of Gold"
    )
    for table in SOURCE_TABLES:
        gold_parser.add_argument(
            f"--{table.replace('_', '-')}",
            metavar="FOLDER",
            help="in place of the lake's own table",
        )

    delete_parser = add_command("delete", _delete, "lake")
    for table in VERSIONED_TABLES:
        delete_parser.add_argument(
            f"--{table.replace('_', '-')}",
            metavar="PARQUET",
            help=f"has the column {KEYS[table]}",
        )

    add_command("share", _publish_current, "lake")
    add_command("history", _update_history, "extracts", "lake")

    backfill_parser = add_command("backfill", _backfill, "lake")
    for month_arg in ("first_month", "last_month"):
        backfill_parser.add_argument(month_arg, type=_parse_month, help="as yyyy-MM")

    compact_parser = add_command("compact", _compact, "lake")
    compact_parser.add_argument("layer")
    compact_parser.add_argument("table")

    export_parser = add_command("export", _export, "lake")
    export_parser.add_argument(
        "--url", required=True, help="the JDBC URL of the database"
    )
    export_parser.add_argument(
        "--connections",
        type=int,
        default=Database.max_connections,
        help="writers per table",
    )
    export_parser.add_argument(
        "--in-place",
        action="store_true",
        help="keep the existing tables, and replace their rows",
    )

    stream_parser = add_command("stream", _run_stream, "extracts", "lake")
    stream_parser.add_argument("job", choices=STREAM_NAMES)
    stream_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, at an interval such as '5 minutes'",
    )

    for subparser in (ingest_parser, refresh_parser):
        subparser.add_argument(
            "--control",
            nargs=2,
            metavar=("URL", "TABLE"),
            help="read the control table over JDBC",
        )
    for subparser in (refresh_parser, job_parser):
        subparser.add_argument(
            "--strict",
            action="store_true",
            help="quarantine every row that Silver does not take",
        )
    for subparser in (refresh_parser, job_parser, update_parser, stream_parser):
        subparser.add_argument(
            "--run-date",
            type=date.fromisoformat,
            default=datetime.now(UTC).date(),
            help="orders dated after this day are rejected (default: today, in UTC)",
        )

    query_parser = add_command("query", _run_query)
    query_parser.add_argument("name", choices=catalog.get_all_queries(), metavar="name")
    query_parser.add_argument("folder", help=_FOLDER_ARG_HELP["extracts"])
    query_parser.add_argument(
        "--run-date", type=date.fromisoformat, help=f"overrides {settings.RUN_DATE}"
    )
    query_parser.add_argument(
        "--output", help="write the whole result as Parquet to this new folder"
    )

    subparsers.add_parser("list", help="Show the name and purpose of every query.")
    return parser
