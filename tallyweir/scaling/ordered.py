"""Running aggregates over ordered groups of any size.

A window function processes each group in a single task. Groups that are too large for that are
range-partitioned by group and sort key instead, which splits them into evenly sized slices. The
window then runs within each slice, and the aggregate of the preceding slices is merged in.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    reverse,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from tallyweir.scaling.frames import split_by_group_size
from tallyweir.scaling.workspace import materialise

_UNBOUNDED_PRECEDING = Window.unboundedPreceding


class _RunningAggregate(NamedTuple):
    """Expressions that compute a running aggregate over a whole group or slice by slice."""

    within: Callable[[WindowSpec], Column]
    # Partial aggregate of one slice, stored in the `_carry` column.
    summary: Column
    # Combines the partial aggregates of all preceding slices, given a window over a group's slices.
    combine: Callable[[WindowSpec], Column]
    # Computes a row's final value from the carry-over and the row's value within its slice.
    merge: Callable[[Column, Column], Column]


@dataclass(frozen=True)
class OrderedGroups:
    """Skew-tolerant window functions. Each method adds one column; `rows` returns the result."""

    _group: Sequence[str]
    _order: Sequence[Column | str]
    _whole: DataFrame
    _sliced: DataFrame | None

    @classmethod
    def of(
        cls, df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
    ) -> "OrderedGroups":
        """Compute group sizes and range-partition the groups that are too large for one task."""
        small_df, large_df = split_by_group_size(df, group_by)
        return cls(
            group_by,
            order_by,
            small_df,
            None if large_df is None else _slice(large_df, [*group_by, *order_by]),
        )

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all columns added so far."""
        if self._sliced is None:
            return self._whole
        return self._whole.unionByName(self._sliced.drop("_slice", "_row"))

    def numbered(self, output_col: str) -> "OrderedGroups":
        """Add the 1-based row number within each group."""
        return self.running_total(output_col, lit(1))

    def running_total(self, output_col: str, value: Column) -> "OrderedGroups":
        """Add the cumulative sum of a non-null `value`, including the current row."""
        aggregate = _RunningAggregate(
            within=lambda window: F.sum(value).over(
                window.rowsBetween(_UNBOUNDED_PRECEDING, 0)
            ),
            summary=F.sum(value),
            combine=lambda window: F.sum("_carry").over(
                window.rowsBetween(_UNBOUNDED_PRECEDING, -1)
            ),
            merge=lambda carry, local: carry + local,
        )
        return self._add(output_col, aggregate)

    def previous(self, output_col: str, value: Column) -> "OrderedGroups":
        """Add the last non-null `value` before the current row."""
        aggregate = _RunningAggregate(
            within=lambda window: last(value, ignorenulls=True).over(
                window.rowsBetween(_UNBOUNDED_PRECEDING, -1)
            ),
            summary=max_by(value, when(value.isNotNull(), col("_row"))),
            combine=lambda window: last("_carry", True).over(
                window.rowsBetween(_UNBOUNDED_PRECEDING, -1)
            ),
            merge=lambda carry, local: coalesce(local, carry),
        )
        return self._add(output_col, aggregate)

    def trailing(self, output_col: str, value: Column, count: int) -> "OrderedGroups":
        """Add an array of a non-null `value` from up to `count` preceding rows, oldest first."""

        def collect_preceding(column: Column | str, window: WindowSpec) -> Column:
            return collect_list(column).over(window.rowsBetween(-count, -1))

        aggregate = _RunningAggregate(
            within=lambda window: collect_preceding(value, window),
            summary=max_by(array_append(output_col, value), "_row"),
            combine=lambda window: flatten(collect_preceding("_carry", window)),
            merge=lambda carry, local: reverse(
                F.slice(reverse(concat(carry, local)), 1, count)
            ),
        )
        return self._add(output_col, aggregate)

    def _add(self, output_col: str, aggregate: _RunningAggregate) -> "OrderedGroups":
        group_window = Window.partitionBy(*self._group).orderBy(*self._order)
        return replace(
            self,
            _whole=self._whole.withColumn(output_col, aggregate.within(group_window)),
            _sliced=(
                None
                if self._sliced is None
                else self._add_to_slices(output_col, aggregate)
            ),
        )

    def _add_to_slices(
        self, output_col: str, aggregate: _RunningAggregate
    ) -> DataFrame:
        slice_window = Window.partitionBy("_slice", *self._group).orderBy("_row")
        carry_window = Window.partitionBy(*self._group).orderBy("_slice")
        join_key = struct("_slice", *self._group).alias("_place")
        partial_df = self._sliced.withColumn(output_col, aggregate.within(slice_window))
        carry_df = (
            partial_df.groupBy("_slice", *self._group)
            .agg(aggregate.summary.alias("_carry"))
            .withColumns(
                {
                    "_carry": aggregate.combine(carry_window),
                    "_nth": row_number().over(carry_window),
                }
            )
            .where("_nth > 1")
            .select(join_key, "_carry")
        )
        # Only a slice's first group can start in an earlier slice, so the broadcast side has at
        # most one row per partition.
        joined_df = partial_df.select("*", join_key).join(
            broadcast(carry_df), "_place", "left"
        )
        carry, local = col("_carry"), col(output_col)
        value = when(carry.isNull(), local).otherwise(aggregate.merge(carry, local))
        return joined_df.withColumn(output_col, value).drop("_place", "_carry")


def _slice(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort `df`, adding the partition ID `_slice` and increasing ID `_row`.

    Range boundaries are sampled, so the result is materialised to keep them stable across reads.
    """
    id_columns = {"_slice": spark_partition_id(), "_row": monotonically_increasing_id()}
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    sliced_df = materialise(sorted_df.withColumns(id_columns))
    return sliced_df.repartitionById(sliced_df.rdd.getNumPartitions(), "_slice")
