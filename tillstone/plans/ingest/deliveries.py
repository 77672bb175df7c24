"""Convert records from delivered files into Bronze rows, preserving every source column."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, unix_micros

from tillstone.functions.parsing import parse_timestamp
from tillstone.sources import delivered_files
from tillstone.sources.delivered_files import get_field
from tillstone.sources.large_csv import LargeCsv

# Metadata columns, stored with a leading underscore: lineage for every Bronze row, plus error details for malformed
# records. Rows from small files have a line number, and rows from large files have a path.
LINEAGE_COLUMNS = ("source_object", "delivery_date", "file_id", "line_no", "file")
MALFORMED_RECORD_COLUMNS = ("raw_line", "problem")


@dataclass(frozen=True)
class Deliveries:
    """The header `layouts` and records of the files delivered for a set of sources."""

    layouts: DataFrame
    _records: DataFrame
    _names: dict[str, list[str]]

    @classmethod
    def of(
        cls,
        sources: Sequence[str],
        small_files: DataFrame,
        large_files: LargeCsv | None = None,
    ) -> Deliveries:
        """Build from `small_files`, which holds one file per row, and `large_files`, which are read from storage."""
        small_files = small_files.where(col("source_object").isin(*sources))
        layouts = delivered_files.layouts(small_files)
        records = delivered_files.records(small_files).withColumn(
            "file", lit(None).cast("string")
        )
        if large_files:
            layouts = layouts.unionByName(large_files.layouts())
            records = records.unionByName(large_files.records())
        return cls(layouts, records, _get_column_names(layouts))

    def records(self, sources: Sequence[str]) -> DataFrame:
        """Return the records of the given sources, including malformed ones."""
        return self._records.where(col("source_object").isin(*sources))

    def bronze_columns(self, sources: Sequence[str]) -> list[Column]:
        """Return the column expressions that project these sources' records onto their Bronze table.

        Source column names that collide case-insensitively with another column get trailing underscores until unique.
        """
        used_names = {
            f"_{column}".upper()
            for column in (*LINEAGE_COLUMNS, *MALFORMED_RECORD_COLUMNS)
        }
        columns = []
        for name in dict.fromkeys(
            name for source in sources for name in self._names.get(source, [])
        ):
            alias = name
            while alias.upper() in used_names:
                alias += "_"
            used_names.add(alias.upper())
            columns.append(get_field(name).alias(alias))
        return [
            *columns,
            *(expr(f"{column} AS _{column}") for column in LINEAGE_COLUMNS),
        ]


def with_change_time(
    records: DataFrame, watermark_column: str, output_column: str
) -> DataFrame:
    """Add the watermark timestamp as `output_column`, in epoch microseconds; null if it is missing or unparseable."""
    raw = records.withColumn(
        output_column,
        get_field(lit(watermark_column.strip(" ").lower() or None).cast("string")),
    )
    return raw.withColumn(output_column, unix_micros(parse_timestamp(output_column)))


def _get_column_names(layouts: DataFrame) -> dict[str, list[str]]:
    """Return each source's merged schema: every column name found in any of its headers, by average position."""
    header_columns = layouts.selectExpr(
        "source_object", "posexplode(layout) AS (place, name)"
    )
    avg_positions = header_columns.groupBy("source_object", "name").agg(
        expr("avg(place) AS place")
    )
    names_by_source: dict[str, list[str]] = {}
    for row in sorted(avg_positions.collect(), key=lambda row: (row.place, row.name)):
        names_by_source.setdefault(row.source_object, []).append(row.name)
    return names_by_source
