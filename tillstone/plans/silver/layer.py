"""The Silver layer as lazy DataFrames over Bronze."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillstone import settings
from tillstone.operators.rules import RuleSet, quarantined
from tillstone.plans.silver import rules
from tillstone.plans.silver.standardize import standardize
from tillstone.sources.extracts import Extracts
from tillstone.sources.lake import TableSource


@dataclass
class Silver:
    """Binds each source table to its data quality rules and their lookup tables.

    run_date: orders after this date are rejected. Fixed up front so a run spanning midnight stays consistent.
    strict: quarantine every rejected row instead of silently dropping some.
    stored: source of persisted Silver tables for lookups. If unset, they are recomputed from Bronze.
    """

    bronze: TableSource
    run_date: date
    strict: bool = False
    stored: TableSource | None = None
    _typed: dict[str, DataFrame] = field(default_factory=dict, init=False, repr=False)
    _valid: dict[str, DataFrame] = field(default_factory=dict, init=False, repr=False)

    @classmethod
    def from_extracts(
        cls, spark: SparkSession, source_dir: str, strict: bool = False
    ) -> Silver:
        """Build the Silver layer from an extract directory, using the session's run date."""
        return cls(Extracts(spark, source_dir).bronze, settings.run_date(spark), strict)

    @property
    def spark(self) -> SparkSession:
        return self.typed("regions").sparkSession

    def typed(self, table: str) -> DataFrame:
        """Return all Bronze rows cast to the Silver types."""
        if table not in self._typed:
            self._typed[table] = standardize(table, self.bronze(table))
        return self._typed[table]

    def rules(self, table: str) -> RuleSet:
        rule_set = {
            "regions": rules.region_rules,
            "customers": lambda: rules.build_customer_rules(self.bronze("regions")),
            "products": rules.product_rules,
            "orders": lambda: rules.build_order_rules(
                self.current("customers"), self.run_date
            ),
            "order_details": lambda: rules.build_order_detail_rules(
                self.bronze("products")
            ),
        }[table]()
        return (
            rule_set.strict(rules.duplicate_reason(table)) if self.strict else rule_set
        )

    def table(self, table: str) -> DataFrame:
        """Return the valid rows."""
        if table not in self._valid:
            self._valid[table] = self.rules(table).valid(self.typed(table))
        return self._valid[table]

    def without_lookups(self, table: str) -> DataFrame:
        """Return rows validated without foreign key checks, for callers whose inner joins drop orphan rows."""
        return self.rules(table).without_lookups().valid(self.typed(table))

    def current(self, table: str) -> DataFrame:
        """Return the valid rows for lookups, reading from the persisted layer if available."""
        return (self.stored or self.table)(table)

    def assessed(self, table: str) -> DataFrame:
        """Return every Bronze row with its validation result."""
        return self.rules(table).assess(self.typed(table))

    def quarantine(self, table: str) -> DataFrame:
        """Return the rejected rows with their `rejection_reason`."""
        return quarantined(self.assessed(table))
