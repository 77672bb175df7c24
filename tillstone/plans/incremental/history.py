"""Customer history as a type 2 slowly changing dimension (SCD2), with a validity period per version."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from tillstone.concurrency import run_concurrently
from tillstone.operators.joins import join_on_id, anti_join_null_safe
from tillstone.operators.ordered import SortedSlices
from tillstone.operators.survivors import smallest, top_n_per_group
from tillstone.plans.silver.standardize import standardize
from tillstone.sources.extracts import Extracts
from tillstone.sources.lake import Lake

# A change to any of these columns starts a new version.
TRACKED_COLUMNS = ("first_name", "last_name", "email", "region_id")


def read_customer_versions(extracts: Extracts) -> DataFrame:
    """Read and standardize all customer rows from the full extract and the incremental batches."""
    raw = extracts.bronze("customers").unionByName(
        extracts.incoming("customers"), allowMissingColumns=True
    )
    return standardize("customers", raw)


def customer_states(customers: DataFrame) -> DataFrame:
    """Deduplicate standardized rows to one state per customer and change timestamp (`valid_from`).

    Rows with a null id or timestamp are dropped. Among duplicates, the row with the smallest tracked values is kept.
    """
    changes = customers.selectExpr(
        "customer_id", "modified_date AS valid_from", *TRACKED_COLUMNS
    )
    states = top_n_per_group(
        changes,
        ["customer_id", "valid_from"],
        smallest(*TRACKED_COLUMNS),
        1,
        "_position",
    )
    return states.drop("_position").dropna(subset=["customer_id", "valid_from"])


def build_scd2_versions(states: DataFrame) -> DataFrame:
    """Collapse consecutive identical states into SCD2 versions.

    Each version is valid until the next begins, and a customer's latest version is current. A catch-all account can
    heavily skew the data, so lag and lead values are computed over sorted slices.
    """
    tracked = states.select(
        "customer_id", "valid_from", struct(*TRACKED_COLUMNS).alias("state")
    )
    slices = SortedSlices.of(tracked, ["customer_id"], ["valid_from"])
    version_starts = slices.with_previous("state", "previous").where(
        "NOT state <=> previous"
    )
    return version_starts.with_next("valid_from", "valid_to").rows.selectExpr(
        "customer_id",
        "valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
        "state.*",
    )


def write_history(lake: Lake, customers: DataFrame) -> None:
    """Overwrite the history table with versions built from the given standardized rows.

    The states are persisted too: an unchanged state has no version now, but gets one if a late-arriving change
    precedes it.
    """
    states_table = lake.table("history", "customer_states")
    states_table.overwrite(customer_states(customers))
    lake.table("history", "customers").overwrite(
        build_scd2_versions(states_table.read())
    )


def merge_history(lake: Lake, customers: DataFrame) -> DataFrame:
    """Merge standardized rows into the history by change timestamp, however late they arrive, and return it.

    Only the customers in the input are recomputed. The merge is idempotent.
    """
    states_table = lake.table("history", "customer_states")
    history_table = lake.table("history", "customers")
    incoming = customer_states(customers)
    affected_ids = customers.select("customer_id").dropna().distinct()
    existing = join_on_id(states_table.read(), affected_ids, "customer_id", "semi")
    merged = customer_states(
        existing.unionByName(incoming).withColumnRenamed("valid_from", "modified_date")
    )
    new_states = anti_join_null_safe(incoming, existing)
    versions, _ = run_concurrently(
        lake.spark,
        lambda: build_scd2_versions(merged),
        lambda: states_table.append(new_states),
    )
    history_table.merge(versions, replacing=affected_ids)
    return history_table.read()


def run_history_job(lake: Lake, extracts: Extracts) -> DataFrame:
    """Merge the extracted customer rows into the lake's history table, and return it.

    The first run initializes the history from the full extract. After that, versions are retained permanently, even
    if the source stops sending them.
    """
    if lake.table("history", "customers").exists():
        return merge_history(lake, read_customer_versions(extracts))
    write_history(lake, standardize("customers", extracts.bronze("customers")))
    return merge_history(lake, standardize("customers", extracts.incoming("customers")))
