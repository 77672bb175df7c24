"""The streaming jobs, connected to the lake's landing folders and to the extracts that hold their static inputs."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tillstone import schemas
from tillstone.plans.ingest.control import read_settings
from tillstone.plans.silver.jobs import write_silver_layer
from tillstone.plans.silver.layer import Silver
from tillstone.sources.extracts import Extracts
from tillstone.sources.lake import Lake
from tillstone.streaming.customers import build_silver_customers_stream
from tillstone.streaming.daily_sales import build_daily_sales_stream
from tillstone.streaming.fault_rate import monitor_fault_rate
from tillstone.streaming.file_ingest import ingest_arriving_files
from tillstone.streaming.order_lines import route_order_lines
from tillstone.streaming.runtime import read_landing
from tillstone.streaming.unmatched_lines import alert_on_unmatched_lines

STREAM_NAMES = (
    "file_ingest",
    "customers",
    "order_lines",
    "daily_sales",
    "unmatched_lines",
    "fault_rate",
)

_INPUT_SCHEMAS = {**schemas.BRONZE, "source_files": schemas.SOURCE_FILES}


@dataclass(frozen=True)
class Streams:
    """Builds each streaming job. Producers write Parquet files with the extract's schema to `landing/<input>`."""

    lake: Lake
    extracts: Extracts
    run_date: date

    def file_ingest(self) -> DataStreamWriter:
        settings = read_settings(self.extracts.ingest_control())
        return ingest_arriving_files(self.lake, settings, self._landing("source_files"))

    def customers(self) -> DataStreamWriter:
        return build_silver_customers_stream(
            self.lake, self.extracts.bronze("regions"), self._landing("customers")
        )

    def order_lines(self) -> DataStreamWriter:
        return route_order_lines(
            self.lake, self.extracts.bronze("products"), self._landing("order_details")
        )

    def daily_sales(self) -> DataStreamWriter:
        """Build the daily sales job. Master data is snapshotted on first start, so retractions match the original sales."""
        silver = Silver(self.extracts.bronze, self.run_date)
        missing_tables = [
            table
            for table in schemas.MASTER_DATA
            if not self.lake.table("silver", table).exists()
        ]
        master_data = replace(
            silver, stored=write_silver_layer(self.lake, silver, missing_tables)
        )
        return build_daily_sales_stream(
            self.lake,
            master_data,
            self._landing("orders"),
            self._landing("order_details"),
        )

    def unmatched_lines(self) -> DataStreamWriter:
        return alert_on_unmatched_lines(
            self.lake, self._landing("orders"), self._landing("order_details")
        )

    def fault_rate(self) -> DataStreamWriter:
        return monitor_fault_rate(
            self.lake, self.extracts.bronze("products"), self._landing("order_details")
        )

    def _landing(self, name: str) -> DataFrame:
        folder = self.lake.folder("landing", name)
        folder.create_folder()
        return read_landing(self.lake.spark, folder.uri, _INPUT_SCHEMAS[name])
