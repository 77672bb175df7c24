"""Running sums and lag/lead over groups that are too large for one task.

A Spark window sends a whole group, or the whole table if there are no groups, to a single task. Here the rows are
first range-partitioned into evenly sized slices. Window functions then run within each slice, and a summary with one
or two rows per slice carries their state across slice boundaries.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from tillstone.operators.joins import join_null_safe
from tillstone.sources.scratch import materialize

_SLICE = "_slice"


@dataclass(frozen=True)
class SortedSlices:
    """A DataFrame range-partitioned by `groups` and then `order`, ascending. `order` must be unique within a group."""

    _rows: DataFrame
    groups: list[str]
    order: list[str]

    @classmethod
    def of(cls, df: DataFrame, groups: list[str], order: list[str]) -> SortedSlices:
        """Range-partition `df` into slices, materializing the result to keep Spark's sampled boundaries stable."""
        sliced = df.repartitionByRange(*groups, *order).withColumn(
            _SLICE, spark_partition_id()
        )
        return cls(materialize(sliced), groups, order)

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop(_SLICE)

    def where(self, condition: Column | str) -> SortedSlices:
        return replace(self, _rows=self._rows.where(condition))

    def with_sums(self, *columns: str) -> SortedSlices:
        """Add `running_<column>`, the group's inclusive cumulative sum, and `overall_<column>`, the group total."""
        slice_window = Window.partitionBy(*self.groups, _SLICE)
        running_window = slice_window.orderBy(*self.order).rowsBetween(
            Window.unboundedPreceding, 0
        )
        group_window = Window.partitionBy(*self.groups)
        prior_window = group_window.orderBy(_SLICE).rowsBetween(
            Window.unboundedPreceding, -1
        )

        carry, sums = {}, {}
        for column in columns:
            total = F.sum(column)
            carry |= {
                f"_earlier_{column}": total.over(prior_window),
                f"_overall_{column}": total.over(group_window),
            }
            sums[f"running_{column}"] = total.over(running_window) + coalesce(
                f"_earlier_{column}", lit(0)
            )
            sums[f"overall_{column}"] = coalesce(
                f"_overall_{column}", total.over(slice_window)
            )

        # Only a slice's first and last groups can span multiple slices, so at most two rows per slice remain.
        spanning_groups = (
            self._rows.groupBy(_SLICE, *self.groups)
            .agg(*(F.sum(column).alias(column) for column in columns))
            .withColumns({**carry, "_slices": count("*").over(group_window)})
            .where("_slices > 1")
            .select(_SLICE, *self.groups, *carry)
        )
        joined = join_null_safe(
            self._rows, broadcast(spanning_groups), [_SLICE, *self.groups], "left"
        )
        return replace(self, _rows=joined.withColumns(sums).drop(*carry))

    def with_previous(self, column: str, alias: str) -> SortedSlices:
        """Add the previous row's value (lag) of a non-null column, or null for the first row in a group."""
        return self._with_neighbour(column, alias, 1)

    def with_next(self, column: str, alias: str) -> SortedSlices:
        """Add the next row's value (lead) of a non-null column, or null for the last row in a group."""
        return self._with_neighbour(column, alias, -1)

    def _with_neighbour(self, column: str, alias: str, offset: int) -> SortedSlices:
        group_key = struct(*self.groups)
        boundary_agg = max_by if offset > 0 else min_by
        grouped_value = struct(group_key.alias("group"), col(column).alias("value"))
        boundary = boundary_agg(grouped_value, struct(*self.groups, *self.order))
        slice_boundaries = self._rows.groupBy(_SLICE).agg(boundary.alias("_edge"))
        adjacent_boundaries = slice_boundaries.withColumn(
            "_edge", lag("_edge", offset).over(Window.orderBy(_SLICE))
        )
        neighbour_value = coalesce(
            lag(column, offset).over(
                Window.partitionBy(*self.groups, _SLICE).orderBy(*self.order)
            ),
            when(col("_edge.group") == group_key, col("_edge.value")),
        )
        joined = join_null_safe(
            self._rows, broadcast(adjacent_boundaries), [_SLICE], "left"
        )
        return replace(
            self, _rows=joined.withColumn(alias, neighbour_value).drop("_edge")
        )
