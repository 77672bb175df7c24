"""Read CSV extracts with headers line by line, so a file of any size can be split across tasks.

The format and malformed-record detection match `delivered_files`. Because no task sees a whole file, there are two
differences: records have no line number, and any line identical to its file's header is skipped.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillstone.functions.parsing import parse
from tillstone.functions.text import normalize_identifier
from tillstone.functions.times import to_utc_date
from tillstone.operators.frames import union_all
from tillstone.operators.joins import join_on_id
from tillstone.sources.delivered_files import (
    deduplicate_header_names,
    get_field,
    parse_header_names,
    parse_records,
)
from tillstone.sources.scratch import materialize


@dataclass(frozen=True)
class LargeCsv:
    """The non-empty `lines` and the `headers` of a set of CSV files."""

    lines: DataFrame
    headers: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, paths: Mapping[str, str]) -> LargeCsv:
        """Find the header of every file. Each source's path may be a file or a directory."""
        lines = union_all(
            _read_lines(spark, source, path) for source, path in paths.items()
        )
        indexed_lines = lines.withColumn(
            "place", struct("block_start", monotonically_increasing_id())
        )
        first_blocks = indexed_lines.where("block_start = 0").groupBy(
            "file_id", "source_object", "file"
        )
        headers = first_blocks.agg(min_by("raw_line", "place").alias("header"))
        return cls(
            lines,
            materialize(headers.withColumn("names", parse_header_names(col("header")))),
        )

    def layouts(self) -> DataFrame:
        """Return column layouts as in `delivered_files.layouts`, for files that have a header."""
        column_names = deduplicate_header_names(coalesce("names", array()))
        return self.headers.select(
            "file_id", "source_object", column_names.alias("layout")
        )

    def records(self) -> DataFrame:
        """Return records as in `delivered_files.records`, with the `file` path instead of a line number."""
        return self._records(col("names"))

    def damaged(self) -> DataFrame:
        """Return `file`, `raw_line` and `problem` for every malformed record."""
        return (
            self.records()
            .where("problem IS NOT NULL")
            .select("file", "raw_line", "problem")
        )

    def typed(self, schema: StructType) -> DataFrame:
        """Return well-formed records strictly parsed to `schema`, resolving columns from each file's own header.

        Header matching ignores case, spaces and underscores, so 'CustomerID' matches `customer_id`. Extra columns are
        ignored, and a missing column raises ValueError.
        """
        normalized_names = transform(
            "names", lambda name: regexp_replace(name, r"[^\p{L}\p{N}]", "")
        )
        expected = {normalize_identifier(name): name for name in schema.names}
        missing = array_except(
            lit(list(expected)), coalesce(normalized_names, array())
        ).alias("lacking")
        if (
            mismatch := self.headers.select("file", missing)
            .where("size(lacking) > 0")
            .first()
        ):
            raise ValueError(
                f"{mismatch.file} lacks the columns {[expected[name] for name in mismatch.lacking]}"
            )
        valid_records = self._records(normalized_names).where("problem IS NULL")
        raw_df = valid_records.select(
            *(
                get_field(normalized).alias(name)
                for normalized, name in expected.items()
            )
        )
        return raw_df.select(
            *(
                parse(column.name, column.dataType).alias(column.name)
                for column in schema
            )
        )

    def _records(self, names: Column) -> DataFrame:
        with_headers = join_on_id(
            self.lines,
            self.headers.select("file_id", "header", names.alias("names")),
            "file_id",
        )
        return parse_records(
            with_headers.where("raw_line != header").drop("header", "block_start")
        )


def _read_lines(spark: SparkSession, source: str, path: str) -> DataFrame:
    """Read non-empty lines, splitting only on LF and stripping one trailing CR. Spark drops any byte-order mark."""
    line = when(
        col("value").endswith("\r"), expr("left(value, length(value) - 1)")
    ).otherwise(col("value"))
    lines = spark.read.text(path, lineSep="\n").select(
        xxhash64(lit(source), "_metadata.file_path").alias("file_id"),
        lit(source).alias("source_object"),
        to_utc_date("_metadata.file_modification_time").alias("delivery_date"),
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block_start"),
        lit(None).cast("int").alias("line_no"),
        line.alias("raw_line"),
    )
    return lines.where("raw_line != ''")
