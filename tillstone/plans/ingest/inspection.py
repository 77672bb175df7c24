"""Column type inference and header drift detection for delivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, expr

from tillstone.functions.parsing import (
    is_date_only,
    is_number,
    parse_timestamp,
    parse_integer,
)
from tillstone.operators.joins import join_null_safe
from tillstone.schemas import ID
from tillstone.sources.delivered_files import layouts, records

# Candidate types, narrowest first, each mapped to the column that counts its parseable values.
_TYPE_COUNTS = {
    "bigint": "whole_count",
    "double": "number_count",
    "date": "date_count",
    "timestamp": "timestamp_count",
}


def infer_column_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each source column, and count the values matching each type.

    Unlike Spark's schema inference, this matches columns by name across files, and the counts show how close a
    'string' column came to a narrower type.
    """
    fields = (
        records(files)
        .where("problem IS NULL")
        .selectExpr("*", "posexplode(fields) AS (place, value)")
    )
    values = fields.where(
        "value != '' AND names[place] != '' AND array_position(names, names[place]) = place + 1"
    )
    header_columns = layouts(files).selectExpr(
        "source_object", "explode(layout) AS column_name"
    )
    column_values = values.selectExpr(
        "source_object", "names[place] AS column_name", "value"
    ).unionByName(header_columns, allowMissingColumns=True)
    is_timestamp = parse_timestamp("value").isNotNull()
    counts = column_values.groupBy("source_object", "column_name").agg(
        count("value").alias("value_count"),
        count(parse_integer("value", ID)).alias("whole_count"),
        count_if(is_number("value")).alias("number_count"),
        count_if(is_date_only("value") & is_timestamp).alias("date_count"),
        count_if(is_timestamp).alias("timestamp_count"),
    )
    when_clauses = " ".join(
        f"WHEN {count_column} THEN '{type_name}'"
        for type_name, count_column in _TYPE_COUNTS.items()
    )
    return counts.selectExpr(
        "*",
        f"CASE value_count WHEN 0 THEN 'string' {when_clauses} ELSE 'string' END AS inferred_type",
    )


def detect_header_drift(files: DataFrame) -> DataFrame:
    """Report added, missing or reordered columns in each file relative to its source's most common layout.

    A file is reported as reordered only if nothing is added or missing. Ties between equally common layouts are broken
    by the smallest file id.
    """
    headers = layouts(files).where("size(layout) > 0")
    layout_ranks = headers.groupBy("source_object", "layout").agg(
        expr("struct(-count(*), min(file_id)) AS rarity")
    )
    baseline_layouts = layout_ranks.groupBy("source_object").agg(
        expr("min_by(layout, rarity) AS usual")
    )
    drifted_files = join_null_safe(headers, baseline_layouts, ["source_object"]).where(
        "layout != usual"
    )
    differences = drifted_files.selectExpr(
        "*",
        "explode_outer(concat(array_except(layout, usual), array_except(usual, layout))) AS column_name",
    )
    return differences.selectExpr(
        "file_id",
        "source_object",
        """CASE WHEN column_name IS NULL THEN 'reordered'
                WHEN array_contains(layout, column_name) THEN 'added' ELSE 'missing' END AS drift""",
        "column_name",
    )
