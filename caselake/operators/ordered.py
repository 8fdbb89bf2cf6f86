"""Exact window functions over skewed data, where a group may be too large for one task.

A standard window sends each group to a single task. This module splits large groups into slices
of consecutive rows and evaluates the window within each slice. State (the last value or running
total) is propagated between slices through a table with one row per slice.

As in a range partitioner, sampling only determines the slice boundaries; every row is processed
and the result matches a standard window. If there are no large groups, a standard window is used.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from caselake.operators.lookup import join_null_safe
from caselake.session import create_local_df, session_settings, shuffle_settings
from caselake.storage import materialize

# Default target number of rows per slice.
SLICE_ROWS = 5_000
# Limits the size of the boundary and carry-over tables, which are both broadcast.
MAX_CUTS = 32_768
# Groups with fewer sampled boundaries than this are small enough to leave unsplit.
MIN_CUTS_PER_GROUP = 4
# Spark sizes tasks by shuffle bytes, which underestimates the memory used by narrow rows.
ROWS_PER_TASK = 250_000

_SLICE = "_slice"
_WHOLE_GROUP = 0
_UNMERGED_TASKS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and sorted ascending by `order`, which must be unique per group."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    sliced: bool
    tasks: int | None = None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        distinct: bool = False,
        slice_rows: int | None = None,
        max_boundaries: int = MAX_CUTS,
    ) -> "OrderedGroups":
        """Detect large groups and split them into slices. Deduplicate rows if `distinct` is set.

        Each slice holds about `slice_rows` rows, or the input row count divided by
        `max_boundaries`, whichever is larger.
        """
        spark = rows.sparkSession
        slice_rows = slice_rows or SLICE_ROWS
        sampled_keys = rows.select(*keys, *order).sample(1 / slice_rows, seed=1)
        sample = materialize(sampled_keys.hint("rebalance"))
        num_tasks = _estimate_task_count(spark, sample.count() * slice_rows)
        large_groups = _compute_group_boundaries(sample, keys, order, max_boundaries)
        if boundaries := large_groups.collect():
            input_df = rows.distinct() if distinct else rows
            # Use session settings instead of repartition so tasks can deduplicate before the shuffle.
            shuffle_conf = (
                shuffle_settings(spark, num_tasks) | _UNMERGED_TASKS
                if distinct and num_tasks
                else {}
            )
            with session_settings(spark, shuffle_conf):
                sliced = materialize(
                    _with_slice_id(
                        input_df, keys, order, boundaries, large_groups.schema
                    )
                )
            partitioned = (
                sliced.repartition(num_tasks, *keys, _SLICE) if num_tasks else sliced
            )
            return cls(partitioned, keys, order, sliced=True, tasks=num_tasks)
        # Repartition by key first so the distinct and the windows share one exchange.
        if num_tasks:
            rows = rows.repartition(num_tasks, *keys)
        elif distinct:
            rows = rows.repartition(*keys)
        return cls(
            rows.distinct() if distinct else rows,
            keys,
            order,
            sliced=False,
            tasks=num_tasks,
        )

    def with_previous(self, name: str, value: Column) -> "OrderedGroups":
        """Add `value` from the previous row in the group, or null for the first row."""
        value_struct = F.struct(value.alias("value"))
        rows = self.rows.withColumn(
            name, F.lag(value_struct).over(self._within_slice())
        )
        previous = F.col(name)
        if self.sliced:
            last_value = F.max_by(value_struct, F.struct(*self.order))
            rows = self._carry(
                rows, last_value, F.lag("_summary").over(self._across_slices())
            )
            previous = F.coalesce(previous, "_carried")
        return replace(
            self, rows=rows.withColumn(name, previous["value"]).drop("_carried")
        )

    def with_running_total(self, name: str, amount: Column) -> "OrderedGroups":
        """Add the per-group cumulative sum of a non-null `amount`, including the current row."""
        running_window = self._within_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        rows = self.rows.withColumn(name, F.sum(amount).over(running_window))
        if self.sliced:
            preceding_slices = self._across_slices().rowsBetween(
                Window.unboundedPreceding, -1
            )
            rows = self._carry(
                rows, F.sum(amount), F.sum("_summary").over(preceding_slices)
            )
            rows = rows.withColumn(name, F.col(name) + F.coalesce("_carried", F.lit(0)))
        return replace(self, rows=rows.drop("_carried"))

    def with_position(self, name: str) -> "OrderedGroups":
        """Add a 1-based row number within each group, as a 64-bit integer."""
        return self.with_running_total(name, F.lit(1))

    def result(self) -> DataFrame:
        return self.rows.drop(_SLICE)

    def subtotals(self, group_by: Sequence[Column], *aggregations: Column) -> DataFrame:
        """Aggregate each slice by `group_by` and colocate each group's subtotals in one task."""
        totals = (
            self.rows.groupBy(*self._slice_keys(), *group_by)
            .agg(*aggregations)
            .drop(_SLICE)
        )
        return (
            totals.repartition(self.tasks, *self.keys)
            if self.sliced and self.tasks
            else totals
        )

    def _slice_keys(self) -> Sequence[str]:
        return [*self.keys, _SLICE] if self.sliced else self.keys

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self._slice_keys()).orderBy(*self.order)

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(_SLICE)

    def _carry(
        self, rows: DataFrame, slice_agg: Column, carry_expr: Column
    ) -> DataFrame:
        """Aggregate each slice, compute its carry-over from earlier slices, and join it to `rows`."""
        carry_over = (
            self.rows.filter(F.col(_SLICE) != _WHOLE_GROUP)
            .groupBy(*self.keys, _SLICE)
            .agg(slice_agg.alias("_summary"))
            .select(_SLICE, carry_expr.alias("_carried"))
        )
        return rows.join(F.broadcast(carry_over), _SLICE, "left")


def _estimate_task_count(spark: SparkSession, rows: int) -> int | None:
    """Return a task count that respects ROWS_PER_TASK, or None if one task per core is enough."""
    num_tasks = math.ceil(rows / ROWS_PER_TASK)
    if num_tasks <= spark.sparkContext.defaultParallelism:
        return None
    return max(num_tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))


def _compute_group_boundaries(
    sample: DataFrame, keys: Sequence[str], order: Sequence[str], max_boundaries: int
) -> DataFrame:
    """Return each large group's sorted boundaries in `_cuts`, at most `max_boundaries` overall."""
    return (
        sample.orderBy(F.rand(seed=2))
        .limit(max_boundaries)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(F.struct(*order))).alias("_cuts"))
        .filter(F.size("_cuts") >= MIN_CUTS_PER_GROUP)
    )


def _with_slice_id(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    boundaries: list[Row],
    schema: StructType,
) -> DataFrame:
    """Add a slice ID to each row, numbering slices sequentially across all large groups."""
    slice_counts = [len(group["_cuts"]) + 1 for group in boundaries]
    first_slice_ids = accumulate(slice_counts[:-1], initial=_WHOLE_GROUP + 1)
    boundary_rows = [
        {**group.asDict(recursive=True), "_first_slice": first_id}
        for group, first_id in zip(boundaries, first_slice_ids, strict=True)
    ]
    boundary_schema = StructType([*schema, StructField("_first_slice", IntegerType())])
    boundary_df = F.broadcast(
        create_local_df(rows.sparkSession, boundary_rows, boundary_schema)
    )

    # Binary search for the number of boundaries at or before each row. Each step is a projection:
    # a lambda would break whole-stage codegen and copy the boundary array for every row.
    search_df = join_null_safe(rows, boundary_df, keys).withColumn("_passed", F.lit(0))
    slice_offset = F.col("_passed")
    for bit in reversed(range(max(slice_counts).bit_length())):
        probe_index = slice_offset + (1 << bit)
        at_or_after = F.try_element_at("_cuts", probe_index) <= F.struct(*order)
        search_df = search_df.withColumn(
            "_passed", F.when(at_or_after, probe_index).otherwise(slice_offset)
        )
    slice_id = F.coalesce(F.col("_first_slice") + slice_offset, F.lit(_WHOLE_GROUP))
    return search_df.select(*rows.columns, slice_id.alias(_SLICE))
