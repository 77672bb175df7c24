"""Jobs that write the Silver and quarantine tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, expr

from tillstone.concurrency import map_concurrently, run_concurrently
from tillstone.operators.rules import (
    ACCEPTED,
    REASON,
    REASONS,
    RuleSet,
    filter_accepted,
    routed,
)
from tillstone.operators.survivors import IS_SURVIVOR, find_duplicate_keys
from tillstone.plans.silver.layer import Silver
from tillstone.schemas import MASTER_DATA, SOURCE_TABLES
from tillstone.settings import get_min_valid_share, is_partitioned_by_month
from tillstone.sources.lake import Lake, TableSource
from tillstone.sources.scratch import create_caching_materializer, create_scratch_folder
from tillstone.sources.splits import PartitionSpec

BY_ORDER_MONTH = PartitionSpec.by_month("order_month", "order_date")
QUARANTINED_TABLES = ("customers", "products", "orders", "order_details")


class InvalidExtractError(RuntimeError):
    """Raised when too few rows of an extract are valid. Silver is unchanged; see the new quarantine for the reasons."""


def run_silver_job(
    lake: Lake, silver: Silver, table: str, hot_keys: Sequence[Any] | None = None
) -> DataFrame:
    """Overwrite a Silver table and its quarantine, run a post-write audit, and return the stored Silver table.

    A single write produces both tables and the extract metrics. The metrics and audit results are saved to the lake's
    `silver_<table>` report. Raises `InvalidExtractError` if the share of valid rows is below the minimum configured
    for the session.
    """
    rules = silver.rules(table)
    typed_df = silver.typed(table)
    with create_scratch_folder(lake.spark, "silver") as scratch_dir:
        materializer = create_caching_materializer(scratch_dir)
        metrics = _write(
            lake,
            table,
            typed_df.columns,
            rules,
            rules.assess(typed_df, hot_keys, materializer),
        )
        stored_df = lake.table("silver", table).read()
        violations, duplicate_metrics = run_concurrently(
            lake.spark,
            rules.audit(stored_df, materializer, total="rows").collect,
            lambda: (
                {"repeated_ids": _count_duplicate_ids(lake, table, typed_df, rules)}
                if table in MASTER_DATA
                else {}
            ),
        )
    lake.note_counts("silver", {table: dict(violations)["rows"]})
    lake.report(
        f"silver_{table}", {**metrics, **duplicate_metrics, "stored": dict(violations)}
    )
    return stored_df


def write_quarantine(lake: Lake, silver: Silver, table: str) -> DataFrame:
    """Overwrite a table's quarantine without modifying Silver, and return the stored quarantine table."""
    target = lake.table("quarantine", table)
    target.overwrite(silver.quarantine(table))
    return target.read()


def write_silver_layer(
    lake: Lake, silver: Silver, tables: Iterable[str] = SOURCE_TABLES
) -> TableSource:
    """Write the valid rows of the given tables, skipping quarantine and audit, and return the stored layer."""
    valid_dfs = {table: filter_accepted(silver.assessed(table)) for table in tables}

    def write_table(table: str) -> None:
        lake.table("silver", table).overwrite(
            valid_dfs[table], split=_split(lake, table), schema="replace"
        )

    map_concurrently(lake.spark, valid_dfs, write_table)
    return lake.layer("silver")


def silver_versions(lake: Lake) -> dict[str, int]:
    """Return the current version number of each stored Silver table."""
    return {
        table: lake.table("silver", table).version().number for table in SOURCE_TABLES
    }


def read_silver_at_versions(lake: Lake, versions: Mapping[str, int]) -> TableSource:
    """Return a snapshot of the Silver layer at the given table versions."""
    return lambda table: lake.table("silver", table).read(versions[table])


def _split(lake: Lake, table: str) -> PartitionSpec | None:
    """Return the partition spec, if any. Orders change in their first weeks, so they benefit from monthly partitions."""
    return (
        BY_ORDER_MONTH
        if table == "orders" and is_partitioned_by_month(lake.spark)
        else None
    )


def _count_duplicate_ids(
    lake: Lake, table: str, typed_df: DataFrame, rules: RuleSet
) -> int:
    """Count duplicate keys. If duplicates are quarantined, read them from there to avoid rescanning the extract."""
    if not rules.duplicate_reason:
        return find_duplicate_keys(typed_df, rules.key).count()
    duplicates = (
        lake.table("quarantine", table)
        .read()
        .where(col(REASON) == rules.duplicate_reason)
    )
    return duplicates.select(rules.key).distinct().count()


def _write(
    lake: Lake, table: str, columns: list[str], rules: RuleSet, assessed_df: DataFrame
) -> dict[str, int]:
    metric_exprs = [
        "count(*) AS bronze_rows",
        f"count_if({ACCEPTED}) AS valid_rows",
        f"coalesce(sum(size({REASONS})), 0) AS quarantined_rows",
        *([f"count_if({IS_SURVIVOR}) AS distinct_ids"] if rules.survivor else []),
    ]
    observation = Observation()
    assessed_df = assessed_df.observe(observation, *map(expr, metric_exprs))
    target = lake.table("silver", table)

    def check_valid_share() -> dict[str, float]:
        valid_share = observation.get["valid_rows"] / max(
            observation.get["bronze_rows"], 1
        )
        if valid_share < get_min_valid_share(lake.spark):
            raise InvalidExtractError(
                f"only {valid_share:.1%} of the {table} extract is valid: {observation.get}"
            )
        return {"valid_share": valid_share}

    if rules.has_quarantine:
        target.overwrite_routed(
            routed(assessed_df),
            lake.table("quarantine", table),
            REASON,
            columns=columns,
            reject_columns=[*columns, REASON],
            split=_split(lake, table),
            schema="replace",
            properties=check_valid_share,
        )
    else:
        target.overwrite(filter_accepted(assessed_df), properties=check_valid_share)
    return observation.get
