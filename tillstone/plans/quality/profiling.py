"""Data profiling for the raw extracts, before any cleaning."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, inline, struct, when

from tillstone import schemas
from tillstone.functions.parsing import parse
from tillstone.functions.text import is_blank
from tillstone.operators.frames import literal_table, union_with_label, union_all
from tillstone.operators.joins import join_null_safe, join_on_id
from tillstone.operators.survivors import find_duplicate_keys
from tillstone.sources.lake import TableSource

# (child table, foreign key column, parent table)
FOREIGN_KEYS = (
    ("customers", "region_id", "regions"),
    ("orders", "customer_id", "customers"),
    ("order_details", "order_id", "orders"),
    ("order_details", "product_id", "products"),
)

_ALL_COLUMNS = [
    (table, column)
    for table, schema in schemas.BRONZE.items()
    for column in schema.names
]
_TYPED_COLUMNS = [
    (t, c) for t, c in _ALL_COLUMNS if schemas.BRONZE[t][c] != schemas.SILVER[t][c]
]


def profile_columns(bronze: TableSource) -> DataFrame:
    """Compute row, null, blank and exact distinct counts and min/max string length for every Bronze column.

    Each table is scanned once. Values are pre-aggregated before the shuffle, and the shuffle key includes the value
    so that each column is spread across partitions.
    """
    cells = _unpivot_columns(
        bronze,
        _ALL_COLUMNS,
        lambda table, column: [expr(f"CAST({column} AS string) AS value")],
    )
    value_counts = cells.groupBy("column_no", "value").count()
    profile = value_counts.groupBy("column_no").agg(
        expr("sum(count) AS row_count"),
        expr("sum(if(value IS NULL, count, 0)) AS null_count"),
        expr("sum(if(trim(value) = '', count, 0)) AS blank_count"),
        expr("count(value) AS distinct_count"),
        expr("min(length(value)) AS min_length"),
        expr("max(length(value)) AS max_length"),
    )
    return _restore_column_names(profile, _ALL_COLUMNS)


def count_cast_failures(bronze: TableSource) -> DataFrame:
    """Count the missing, parseable and unparseable values in each string column that Silver casts."""

    def classify_cast(table: str, column: str) -> list[Column]:
        parsed = parse(column, schemas.SILVER[table][column].dataType)
        unparseable = when(~is_blank(column) & parsed.isNull(), col(column))
        return [is_blank(column).alias("is_missing"), unparseable.alias("unreadable")]

    outcomes = (
        _unpivot_columns(bronze, _TYPED_COLUMNS, classify_cast)
        .groupBy("column_no", "is_missing", "unreadable")
        .count()
    )
    most_common_sql = (
        "min_by(unreadable, (-count, unreadable)) FILTER (WHERE unreadable IS NOT NULL)"
    )
    failures = outcomes.groupBy("column_no").agg(
        expr("sum(if(is_missing, count, 0)) AS missing_count"),
        expr(
            "sum(if(NOT is_missing AND unreadable IS NULL, count, 0)) AS readable_count"
        ),
        expr("sum(if(unreadable IS NOT NULL, count, 0)) AS unreadable_count"),
        expr(f"{most_common_sql} AS commonest_unreadable"),
    )
    return _restore_column_names(failures, _TYPED_COLUMNS)


def profile_duplicate_keys(bronze: TableSource) -> DataFrame:
    """Count total and distinct rows per duplicate business key. One distinct row means exact duplicates."""
    reports = {}
    for table, key in schemas.KEYS.items():
        df = bronze(table)
        duplicates = join_null_safe(df, find_duplicate_keys(df, key), [key]).distinct()
        reports[table] = duplicates.groupBy(col(key).alias("key_id"), "row_count").agg(
            expr("count(*) AS distinct_rows")
        )
    return union_with_label(reports)


def find_orphan_keys(bronze: TableSource) -> DataFrame:
    """Return foreign key values, including null, that have no match in the parent table, with their row counts."""
    reports = []
    for table, column, parent in FOREIGN_KEYS:
        key_counts = bronze(table).groupBy(column).count()
        orphans = join_on_id(
            key_counts, bronze(parent).select(column).distinct(), column, "anti"
        )
        reports.append(
            orphans.selectExpr(
                f"'{table}' AS table_name",
                f"'{column}' AS column_name",
                f"{column} AS missing_id",
                "count AS row_count",
            )
        )
    return union_all(reports)


def _unpivot_columns(
    bronze: TableSource,
    columns: Sequence[tuple[str, str]],
    build_fields: Callable[[str, str], list[Column]],
) -> DataFrame:
    """Unpivot the given columns to one row per value. Columns are identified by index to reduce shuffle size."""
    unpivoted = []
    for table, indexed in groupby(enumerate(columns), key=lambda entry: entry[1][0]):
        structs = [
            struct(expr(f"{index} AS column_no"), *build_fields(*column))
            for index, column in indexed
        ]
        unpivoted.append(bronze(table).select(inline(array(*structs))))
    return union_all(unpivoted)


def _restore_column_names(
    metrics: DataFrame, columns: Sequence[tuple[str, str]]
) -> DataFrame:
    """Map column indexes back to table and column names, filling in zero counts for empty tables."""
    names = literal_table(
        metrics.sparkSession,
        [(index, *column) for index, column in enumerate(columns)],
        "column_no int, table_name string, column_name string",
    )
    count_columns = [column for column in metrics.columns if column.endswith("_count")]
    return (
        names.join(metrics, "column_no", "left")
        .drop("column_no")
        .fillna(0, count_columns)
    )
