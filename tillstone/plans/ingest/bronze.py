"""Read ingested Bronze tables with the schema that the Silver jobs expect."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tillstone.functions.parsing import parse
from tillstone.functions.text import normalize_identifier, quote_name
from tillstone.operators.frames import union_all
from tillstone.plans.ingest.control import IngestSetting, chosen
from tillstone.schemas import BRONZE
from tillstone.sources.lake import Lake, TableSource


def read_ingested_bronze(lake: Lake, settings: Sequence[IngestSetting]) -> TableSource:
    """Return a reader that unions all full-load sources whose normalized `table_name` matches the requested table.

    A source that feeds several targets is read once. Ids are cast to their declared types, missing columns are filled
    with nulls, and a table without a source is empty.
    """

    def read_table(table: str) -> DataFrame:
        schema = BRONZE[table]
        table_settings = [
            setting
            for setting in chosen(settings, "full")
            if normalize_identifier(setting.table_name) == normalize_identifier(table)
        ]
        target_by_source = {
            setting.source_object: setting.target_path for setting in table_settings
        }
        source_dfs = [
            lake.table("bronze", target).read().where(col("_source_object") == source)
            for source, target in target_by_source.items()
        ]
        raw = union_all(
            df.select(*(_delivered(df, name) for name in schema.names))
            for df in source_dfs or [lake.spark.range(0)]
        )
        return raw.select(
            *(parse(field.name, field.dataType).alias(field.name) for field in schema)
        )

    return read_table


def _delivered(records: DataFrame, name: str) -> Column:
    matching_columns = [
        quote_name(column)
        for column in records.columns
        if normalize_identifier(column) == normalize_identifier(name)
    ]
    return coalesce(*matching_columns, lit(None).cast("string")).alias(name)
