"""Type casting and cleaning of raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillstone import schemas
from tillstone.functions.parsing import parse
from tillstone.functions.text import trim_to_null

# String columns that are trimmed and set to null when blank. Customer names, product names and statuses are unchanged.
TRIMMED_COLUMNS = frozenset({"region_name", "country", "email", "category"})


def standardize(table: str, raw_df: DataFrame) -> DataFrame:
    """Cast string columns to the Silver types of `table`, nulling unparseable values. Other columns are unchanged."""
    string_columns = {
        name for name, data_type in raw_df.dtypes if data_type == "string"
    }
    cleaned_columns = {}
    for column in schemas.SILVER[table]:
        if column.name in TRIMMED_COLUMNS:
            cleaned_columns[column.name] = trim_to_null(column.name)
        elif column.name in string_columns and column.dataType != schemas.TEXT:
            cleaned_columns[column.name] = parse(column.name, column.dataType)
    return raw_df.withColumns(cleaned_columns)
