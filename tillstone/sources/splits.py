"""Partitioning schemes for lake tables."""

from __future__ import annotations

from typing import Any, NamedTuple

from pyspark.sql import DataFrame

# The placeholder Spark uses for null in a partition folder name.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class PartitionSpec(NamedTuple):
    """Partitions a table into `<name>=<value>` folders. `value` is a date or numeric SQL expression over `column`."""

    name: str
    column: str
    value: str

    @classmethod
    def by_month(cls, name: str, column: str) -> PartitionSpec:
        return cls(name, column, f"trunc({column}, 'month')")

    @classmethod
    def by_range(cls, column: str, width: int) -> PartitionSpec:
        """Assign ranges of `width` ids round-robin to 1,024 partitions, capping the folder count for sparse ids."""
        return cls(f"{column}_range", column, f"pmod({column} div {width}, 1024)")

    def part(self, value: Any) -> str:
        return f"{self.name}={NULL_PARTITION if value is None else value}"

    def parts_of(self, df: DataFrame) -> set[str]:
        return {
            self.part(value)
            for (value,) in df.selectExpr(self.value).distinct().collect()
        }
