"""Parse delivered files into typed rows and identify malformed records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillstone import schemas
from tillstone.plans.silver.standardize import standardize
from tillstone.sources.delivered_files import get_field, records
from tillstone.sources.lake import Lake


def malformed_records(files: DataFrame) -> DataFrame:
    """Return every line that cannot be parsed, with its file id, line number and parse error."""
    malformed_df = records(files).where("problem IS NOT NULL")
    return malformed_df.selectExpr(
        "file_id", "line_no", "source_object", "problem", "raw_line"
    )


def write_typed_records(lake: Lake, table_name: str, files: DataFrame) -> DataFrame:
    """Parse the files using the declared schema of `table_name`, then write and return the typed rows.

    Fields are resolved using each file's own header. Missing columns become null and extra columns are ignored.
    Malformed records are written to the `malformed` layer in the same pass.
    """
    schema_columns = schemas.SILVER[table_name].names
    raw_df = records(files).select(
        "file_id",
        "line_no",
        *(get_field(name).alias(name) for name in schema_columns),
        expr("if(problem IS NULL, NULL, raw_line) AS raw_line"),
        "problem",
    )
    target = lake.table("typed", table_name)
    target.overwrite_routed(
        standardize(table_name, raw_df),
        lake.table("malformed", f"typed/{table_name}"),
        "problem",
        columns=["file_id", "line_no", *schema_columns],
        reject_columns=["file_id", "line_no", "raw_line", "problem"],
    )
    return target.read()
