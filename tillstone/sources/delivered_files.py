"""Parse small CSV files from shops, stored one per row as `file_id`, `source_object`, `delivery_date`, `csv_text`.

The first non-empty line of a file is its header and every later non-empty line is a record; multiline records are not
supported. Column names are the header fields, trimmed and lowercased. Each file has its own header, so columns and
column order may vary between files from the same source. Nothing in this module triggers a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_remove,
    coalesce,
    col,
    explode,
    expr,
    get,
    lit,
    lower,
    nullif,
    replace,
    transform,
    trim,
    url_decode,
    xxhash64,
)

from tillstone.functions.csv_text import csv_fields, csv_header, csv_lines
from tillstone.functions.times import to_utc_date


def read_drop_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read each UTF-8 file under `path` as a row, with its name as source and modification date as delivery date."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    # Taking the name from `_metadata` lets Spark prune files from other sources without opening them.
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    return files.select(
        xxhash64("path", "modificationTime").alias("file_id"),
        file_name.alias("source_object"),
        to_utc_date("modificationTime").alias("delivery_date"),
        col("content").cast("string").alias("csv_text"),
    )


def layouts(files: DataFrame) -> DataFrame:
    """Return `file_id`, `source_object` and `layout`, the file's distinct column names in order (possibly empty)."""
    names = parse_header_names(csv_header("csv_text"))
    return files.select(
        "file_id",
        "source_object",
        deduplicate_header_names(coalesce(names, array())).alias("layout"),
    )


def records(files: DataFrame) -> DataFrame:
    """Return one row per record: file columns except `csv_text`, `line_no`, `raw_line`, `names`, `fields`, `problem`.

    `problem` is null for a well-formed record. It is 'bad_quoting' if the record or its header has invalid quoting,
    and otherwise 'too_few_fields' or 'too_many_fields' if the field count differs from the header's.
    """
    metadata_columns = [column for column in files.columns if column != "csv_text"]
    split_files = files.select(
        *metadata_columns,
        csv_lines("csv_text").alias("lines"),
        csv_header("csv_text").alias("header"),
    )
    with_headers = split_files.withColumns(
        {
            "names": parse_header_names(col("header")),
            "header_no": expr("array_position(lines, header)"),
        }
    )
    lines = with_headers.selectExpr(
        *metadata_columns,
        "names",
        "header_no",
        "posexplode_outer(lines) AS (line_index, raw_line)",
    )
    data_lines = lines.where("line_index >= header_no AND raw_line != ''")
    return parse_records(
        data_lines.selectExpr(
            *metadata_columns, "line_index + 1 AS line_no", "raw_line", "names"
        )
    )


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse each `raw_line` into `fields` and validate it against the header `names`, recording errors in `problem`."""
    # Using a generator makes Spark split each line once, instead of once per filter that references `fields`.
    parsed_lines = lines.withColumn(
        "fields", explode(array(csv_fields(col("raw_line"))))
    )
    return parsed_lines.selectExpr(
        "*",
        """CASE WHEN names IS NULL OR fields IS NULL THEN 'bad_quoting'
                WHEN size(fields) < size(names) THEN 'too_few_fields'
                WHEN size(fields) > size(names) THEN 'too_many_fields' END AS problem""",
    )


def get_field(name: Column | str) -> Column:
    """Return a record's value in the first column called `name`, or null if it is empty or the column is missing."""
    return nullif(get("fields", array_position("names", name).cast("int") - 1), lit(""))


def deduplicate_header_names(names: Column | str = "names") -> Column:
    """Remove empty and duplicate header names."""
    return array_distinct(array_remove(names, ""))


def parse_header_names(header: Column) -> Column:
    return transform(csv_fields(header), lambda name: lower(trim(name)))
