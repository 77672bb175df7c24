"""Declarative data quality rules, all evaluated in a single pass over a table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit

from tillstone.functions.text import matching_labels
from tillstone.operators.frames import aggregate_and_unpivot
from tillstone.operators.joins import Materializer, flag_parent_exists
from tillstone.operators.survivors import (
    IS_SURVIVOR,
    SurvivorRule,
    deduplicate,
    mark_survivors,
    find_duplicate_keys,
)

REASON = "rejection_reason"

# Validation result columns: whether a row is accepted, and its quarantine reasons.
ACCEPTED = "_accepted"
REASONS = "_reasons"


@dataclass(frozen=True)
class ForeignKeyLookup:
    """A lookup of `column` against the same-named column in `parent`. The `flag` column is non-null on a match."""

    column: str
    parent: DataFrame

    @property
    def flag(self) -> str:
        return f"_known_{self.column}"


@dataclass(frozen=True)
class Check:
    """A row-level data quality check.

    `broken` is a SQL predicate: true rejects the row with `reason`, and false passes it. If it evaluates to null,
    the row is neither accepted nor quarantined. The predicate may reference the flag column of `lookup`.
    `audit_name` labels the check in audits; checks without one are excluded from them.
    """

    broken: str
    reason: str
    audit_name: str | None = None
    lookup: ForeignKeyLookup | None = None


def check_not_null(column: str, reason: str, audit_name: str | None = None) -> Check:
    """Require a non-null value."""
    return Check(f"{column} IS NULL", reason, audit_name)


def check_not_blank(column: str, reason: str, audit_name: str | None = None) -> Check:
    """Require a string that is not null, empty or all spaces."""
    return Check(f"{column} IS NULL OR trim({column}) = ''", reason, audit_name)


def check_positive(column: str, reason: str, audit_name: str | None = None) -> Check:
    """Require a value greater than zero. A null neither passes nor fails."""
    return Check(f"{column} <= 0", reason, audit_name)


def check_not_after(
    column: str, max_date: date, reason: str, audit_name: str | None = None
) -> Check:
    """Require a date on or before `max_date`. Nulls pass."""
    return Check(
        f"{column} IS NOT NULL AND {column} > DATE '{max_date.isoformat()}'",
        reason,
        audit_name,
    )


def check_foreign_key(
    column: str, parent: DataFrame, reason: str, audit_name: str | None = None
) -> Check:
    """Require the key to exist in the same-named column of `parent`. Nulls fail."""
    lookup = ForeignKeyLookup(column, parent)
    return Check(f"{lookup.flag} IS NULL", reason, audit_name, lookup)


@dataclass(frozen=True)
class RuleSet:
    """The data quality rules for one table. Deduplication runs first, and checks apply only to the survivors.

    key: the business key.
    checks: the row-level checks, in priority order.
    survivor: selects the row to keep for a duplicate key. If unset, rows are not deduplicated.
    duplicate_reason: the quarantine reason for non-surviving duplicates. If unset, they are silently dropped.
    has_quarantine: whether rejected rows are quarantined.
    first_reason_only: quarantine a row once, rather than once per failed check.
    keeps_null_key: accept the survivor with a null key even if it is also quarantined.
    """

    key: str
    checks: tuple[Check, ...]
    survivor: SurvivorRule | None = None
    duplicate_reason: str | None = None
    has_quarantine: bool = True
    first_reason_only: bool = False
    keeps_null_key: bool = False

    def strict(self, duplicate_reason: str) -> RuleSet:
        """Return a copy under which every row is either accepted or quarantined, and never both."""
        return replace(
            self,
            checks=tuple(
                replace(check, broken=f"({check.broken}) IS NOT FALSE")
                for check in self.checks
            ),
            duplicate_reason=duplicate_reason if self.survivor else None,
            has_quarantine=True,
            keeps_null_key=False,
        )

    def without_lookups(self) -> RuleSet:
        """Return a copy without foreign key checks, for callers whose joins already enforce them."""
        return replace(
            self, checks=tuple(check for check in self.checks if not check.lookup)
        )

    def reasons(self) -> list[str]:
        """Return all possible quarantine reasons."""
        if not self.has_quarantine:
            return []
        return [
            reason
            for reason in (
                self.duplicate_reason,
                *(check.reason for check in self.checks),
            )
            if reason
        ]

    def valid(self, df: DataFrame) -> DataFrame:
        """Return the accepted rows. Cheaper than `assess` when rejected rows are not needed."""
        return self.passing(deduplicate(df, self.survivor) if self.survivor else df)

    def passing(self, deduplicated_df: DataFrame) -> DataFrame:
        """Return the rows that pass the checks. The input must already be deduplicated."""
        return (
            self._looked_up(deduplicated_df)
            .where(self._passes())
            .selectExpr(*deduplicated_df.columns)
        )

    def assess(
        self,
        df: DataFrame,
        hot_keys: Sequence[Any] | None = None,
        store: Materializer | None = None,
    ) -> DataFrame:
        """Add the validation result columns `IS_SURVIVOR`, `ACCEPTED` and `REASONS` to every row.

        Passing known `hot_keys` saves a scan. With `store`, duplicate keys and lookup keys are computed eagerly,
        which can let most rows bypass all shuffles.
        """
        if self.survivor:
            return self.assess_marked(
                mark_survivors(df, self.survivor, hot_keys, store=store), store
            )
        return self.assess_marked(df.withColumn(IS_SURVIVOR, lit(True)), store)

    def assess_marked(
        self, marked_df: DataFrame, store: Materializer | None = None
    ) -> DataFrame:
        """Validate rows that already have the `IS_SURVIVOR` column. See `assess`."""
        result_columns = {
            ACCEPTED: col(IS_SURVIVOR) & self._passes(),
            REASONS: self._reasons(),
        }
        return (
            self._looked_up(marked_df, store)
            .withColumns(result_columns)
            .selectExpr(*marked_df.columns, *result_columns)
        )

    def audit(
        self, df: DataFrame, store: Materializer | None = None, total: str | None = None
    ) -> DataFrame:
        """Count duplicate keys and the rows failing each named check, returning `check_name` and `violations`.

        Rows are pre-aggregated by foreign key to avoid one lookup per row. If set, `total` is the label of an extra
        output row with the total row count, which needs no additional scan. See `assess` for `store`.
        """
        named_checks = {
            check.audit_name: check for check in self.checks if check.audit_name
        }
        key_counts_df = df.groupBy(*(lookup.column for lookup in self._lookups)).agg(
            expr("count(*) AS _rows"),
            *(
                expr(f"count_if({check.broken}) AS {name}")
                for name, check in named_checks.items()
                if not check.lookup
            ),
        )
        count_exprs = {
            name: f"if({check.broken}, _rows, 0)" if check.lookup else name
            for name, check in named_checks.items()
        }
        if total:
            count_exprs[total] = "_rows"
        totals = {
            name: expr(f"coalesce(sum({count_expr}), 0)")
            for name, count_expr in count_exprs.items()
        }
        duplicate_count_df = find_duplicate_keys(df, self.key).selectExpr(
            "'duplicate_key' AS check_name", "count(*) AS violations"
        )
        violations_df = aggregate_and_unpivot(
            self._looked_up(key_counts_df, store), totals, "check_name", "violations"
        )
        return duplicate_count_df.unionByName(violations_df)

    @property
    def _lookups(self) -> list[ForeignKeyLookup]:
        return [check.lookup for check in self.checks if check.lookup]

    def _looked_up(self, df: DataFrame, store: Materializer | None = None) -> DataFrame:
        row_key = self.key if self.key in df.columns else None
        for lookup in self._lookups:
            df = flag_parent_exists(
                df, lookup.parent, lookup.column, lookup.flag, row_key, store
            )
        return df

    def _passes(self) -> Column:
        """Build the predicate for rows that pass the checks. It requires the lookup flags and is never null."""
        condition = (
            " AND ".join(f"({check.broken}) IS FALSE" for check in self.checks)
            or "true"
        )
        return expr(
            f"({condition}) OR {self.key} IS NULL" if self.keeps_null_key else condition
        )

    def _reasons(self) -> Column:
        cases = [
            (f"{IS_SURVIVOR} AND ({check.broken})", check.reason)
            for check in self.checks
        ]
        if self.duplicate_reason:
            cases.append((f"NOT {IS_SURVIVOR}", self.duplicate_reason))
        reasons = matching_labels(cases if self.has_quarantine else [])
        return F.slice(reasons, 1, 1) if self.first_reason_only else reasons


def filter_accepted(assessed_df: DataFrame) -> DataFrame:
    """Return the accepted rows without the validation result columns."""
    return assessed_df.where(ACCEPTED).drop(IS_SURVIVOR, ACCEPTED, REASONS)


def quarantined(assessed_df: DataFrame) -> DataFrame:
    """Return one row per quarantined row and reason, with the reason in the `REASON` column."""
    return assessed_df.withColumn(REASON, explode(REASONS)).drop(
        IS_SURVIVOR, ACCEPTED, REASONS
    )


def routed(assessed_df: DataFrame) -> DataFrame:
    """Return accepted and quarantined rows in one DataFrame. Accepted rows have a null `REASON`."""
    reason_expr = expr(
        f"explode(if({ACCEPTED}, array_append({REASONS}, CAST(NULL AS string)), {REASONS}))"
    )
    return assessed_df.withColumn(REASON, reason_expr).drop(
        IS_SURVIVOR, ACCEPTED, REASONS
    )
