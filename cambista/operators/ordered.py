"""Running aggregates, lag/lead and ranks over groups that may be too large for one task.

A window function sends a whole group to a single task. `SlicedWindow` samples the input to detect
oversized groups and splits them into slices of consecutive rows. It evaluates the window within
each slice, then merges in the contribution of the group's other slices from a table with one
partial aggregate row per slice. If no group is oversized, it uses a regular window.
"""

import math
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, TimestampType

from cambista import settings
from cambista.functions.columns import ColumnOrName, as_column
from cambista.operators.lookup import null_safe_join

SLICE = "_slice"

# These limits bound the sample, the boundary list and the summary table regardless of input size.
# If the session has more shuffle partitions than MAX_SLICES, it gets one slice per partition.
MAX_SLICES = 8192
_SAMPLES_PER_SLICE = 50

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed into four steps so that it can be computed per slice."""

    inside: Callable[[WindowSpec], Column]
    """Compute a row's partial result from its own slice."""
    summary: Callable[[Column], Column]
    """Aggregate a whole slice, given the rows' sort key."""
    outside: Callable[[Column, WindowSpec], Column]
    """Compute the cross-slice result from the summaries of the group's slices."""
    combine: Callable[[Column, Column], Column]
    """Merge the `inside` and `outside` results, either of which may be null."""
    backwards: bool = False
    """Whether both windows are sorted in descending order."""


def _null_safe_add(inside: Column, outside: Column) -> Column:
    return F.coalesce(inside, F.lit(0)) + F.coalesce(outside, F.lit(0))


def running_aggregate(
    agg_func: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
    col: ColumnOrName,
    include_row: bool = True,
    backwards: bool = False,
) -> SlicedWindowFunction:
    """Build a running aggregate. `agg_func` must be able to merge its own partial results."""
    agg_expr = agg_func(as_column(col))
    frame = _CUMULATIVE_FRAME if include_row else _PRECEDING_FRAME
    return SlicedWindowFunction(
        inside=lambda window: agg_expr.over(window.rowsBetween(*frame)),
        summary=lambda _: agg_expr,
        outside=lambda summary, window: agg_func(summary).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        combine=combine,
        backwards=backwards,
    )


def running_sum(col: ColumnOrName) -> SlicedWindowFunction:
    """Compute the cumulative sum, including the current row."""
    return running_aggregate(F.sum, _null_safe_add, col)


def remaining_sum(col: ColumnOrName) -> SlicedWindowFunction:
    """Compute the sum of all following rows, or 0 if there are none."""
    return running_aggregate(
        F.sum, _null_safe_add, col, include_row=False, backwards=True
    )


def running_min(col: ColumnOrName) -> SlicedWindowFunction:
    """Compute the cumulative minimum, including the current row."""
    return running_aggregate(F.min, F.least, col)


def running_max(col: ColumnOrName, include_row: bool = True) -> SlicedWindowFunction:
    """Compute the cumulative maximum, including the current row if `include_row` is true."""
    return running_aggregate(F.max, F.greatest, col, include_row)


def row_number() -> SlicedWindowFunction:
    """Compute the 1-based row number within each group."""
    return running_sum(F.lit(1))


def group_sum(col: ColumnOrName) -> SlicedWindowFunction:
    """Compute the sum over the current row's entire group."""
    return SlicedWindowFunction(
        inside=lambda window: F.sum(col).over(window.rowsBetween(*_UNBOUNDED_FRAME)),
        summary=lambda _: F.sum(col),
        outside=lambda summary, window: F.sum(summary).over(
            window.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        combine=lambda inside, outside: F.coalesce(outside, inside),
    )


def last_seen(col: ColumnOrName) -> SlicedWindowFunction:
    """Forward-fill with the last non-null value up to and including the current row."""
    col = as_column(col)
    return SlicedWindowFunction(
        inside=lambda window: F.last(col, True).over(
            window.rowsBetween(*_CUMULATIVE_FRAME)
        ),
        summary=lambda sort_key: F.max_by(col, F.when(col.isNotNull(), sort_key)),
        outside=lambda summary, window: F.last(summary, True).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        combine=F.coalesce,
    )


def previous(col: ColumnOrName) -> SlicedWindowFunction:
    """Get the previous row's value (lag), or null for the first row of a group."""
    return _offset_function(col, F.lag, F.max_by)


def following(col: ColumnOrName) -> SlicedWindowFunction:
    """Get the next row's value (lead), or null for the last row of a group."""
    return _offset_function(col, F.lead, F.min_by)


def _offset_function(
    col: ColumnOrName, offset_func: Callable, agg_func: Callable
) -> SlicedWindowFunction:
    # Wrap the value in a struct to distinguish a null value from a missing adjacent row.
    wrapped = F.struct(as_column(col).alias("value"))
    return SlicedWindowFunction(
        inside=lambda window: offset_func(wrapped).over(window),
        summary=lambda sort_key: agg_func(wrapped, sort_key),
        outside=lambda summary, window: offset_func(summary).over(window),
        combine=lambda inside, outside: F.coalesce(inside, outside)["value"],
    )


class SlicedWindow:
    """A window partitioned by `keys` and sorted ascending by `order` that slices oversized groups.

    The constructor eagerly counts and samples `df`. Slice boundaries don't affect the results, so
    `df` may be cheaper than the DataFrame passed to `scan`, such as the same rows before
    deduplication. Rows that tie on `order` stay in one slice, so end it with a unique column if
    ties are common. Slices are hash-partitioned, so several `slices_per_task` balance the load.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        slices_per_task: int = 8,
    ):
        self.keys = list(keys)
        self.order = list(order)
        self.n_rows = df.count()
        self._group = F.xxhash64(*keys) if keys else F.lit(0)
        self._position = F.struct(
            self._group.alias("group"), *(_sort_key(df, name) for name in order)
        )
        sort_keys_df = df.select(self._position.alias("position")).select("position.*")
        self._cut_type = sort_keys_df.schema.toNullable()
        self._cuts = self._choose_cuts(sort_keys_df, slices_per_task)

    @property
    def is_sliced(self) -> bool:
        """Whether any oversized group was detected."""
        return bool(self._cuts)

    @property
    def n_slices(self) -> int:
        """The number of slices. `SLICE` ranges from 0 to `n_slices - 1`."""
        return len(self._cuts) + 1

    def scan(self, df: DataFrame, **window_funcs: SlicedWindowFunction) -> DataFrame:
        """Add one column per window function. Scanning the result again reuses its shuffle."""
        if not self.is_sliced:
            return df.withColumns(
                {
                    name: func.combine(self._inside(func, self.keys), F.lit(None))
                    for name, func in window_funcs.items()
                }
            )
        slice_keys = [*self.keys, SLICE]
        sliced_df = df if SLICE in df.columns else self.with_slices(df)
        within_slice_df = sliced_df.withColumns(
            {
                name: self._inside(func, slice_keys)
                for name, func in window_funcs.items()
            }
        )
        cross_slice_df = self._outside(sliced_df, window_funcs)
        return (
            null_safe_join(
                within_slice_df, F.broadcast(cross_slice_df), slice_keys, "left"
            )
            .withColumns(
                {
                    name: func.combine(F.col(name), F.col("_outside")[name])
                    for name, func in window_funcs.items()
                }
            )
            .drop("_outside")
        )

    def with_slices(self, df: DataFrame) -> DataFrame:
        """Add the `SLICE` column, which is non-decreasing in each group's sort order."""
        df = df.withColumn(SLICE, F.lit(0))
        if not self.is_sliced:
            return df
        # A single constant-folded JSON literal keeps the plan small with thousands of boundaries.
        boundaries_json = F.lit(
            f"[{','.join(boundary.json for boundary in self._cuts)}]"
        )
        boundaries = F.sort_array(
            F.from_json(boundaries_json, ArrayType(self._cut_type))
        )
        df = df.withColumn("_position", self._position.cast(self._cut_type))
        # Binary search for the number of boundaries at or before the row, one bit at a time.
        for bit in reversed(range(len(self._cuts).bit_length())):
            candidate = F.col(SLICE) + (1 << bit)
            reached_boundary = F.get(boundaries, candidate - 1) <= F.col("_position")
            df = df.withColumn(
                SLICE, F.when(reached_boundary, candidate).otherwise(F.col(SLICE))
            )
        return df.drop("_position")

    def in_sliced_group(self) -> Column:
        """Return a predicate matching rows that belong to an oversized group."""
        return self._group.isin(sorted({boundary.group for boundary in self._cuts}))

    def _inside(self, func: SlicedWindowFunction, keys: Sequence[str]) -> Column:
        return func.inside(_window(keys, self.order, func.backwards))

    def _outside(
        self, sliced_df: DataFrame, window_funcs: dict[str, SlicedWindowFunction]
    ) -> DataFrame:
        summaries = (
            sliced_df.where(self.in_sliced_group())
            .groupBy(*self.keys, SLICE)
            .agg(
                *(
                    func.summary(self._position).alias(name)
                    for name, func in window_funcs.items()
                )
            )
        )
        cross_slice_cols = (
            func.outside(
                F.col(name), _window(self.keys, [SLICE], func.backwards)
            ).alias(name)
            for name, func in window_funcs.items()
        )
        return summaries.select(
            *self.keys, SLICE, F.struct(*cross_slice_cols).alias("_outside")
        )

    def _choose_cuts(self, sort_keys_df: DataFrame, slices_per_task: int) -> list[Row]:
        """Return sorted slice boundaries for the groups large enough to fill a task on their own."""
        spark = sort_keys_df.sparkSession
        n_partitions = settings.get_shuffle_partitions(spark)
        n_slices = min(slices_per_task * n_partitions, max(MAX_SLICES, n_partitions))
        rows_per_slice = max(
            settings.get_min_slice_rows(spark), math.ceil(self.n_rows / n_slices)
        )
        skew_threshold = max(2 * rows_per_slice, self.n_rows / n_partitions)
        if self.n_rows < skew_threshold:
            return []
        step = min(_SAMPLES_PER_SLICE, rows_per_slice)
        fraction = step / rows_per_slice
        sample = (
            sort_keys_df.sample(fraction, seed=0)
            .orderBy(*sort_keys_df.columns)
            .limit(2 * _SAMPLES_PER_SLICE * n_slices)
            .select("group", F.to_json(F.struct("*")).alias("json"))
            .collect()
        )
        sample_counts = Counter(row.group for row in sample)
        return [
            row
            for row in sample[step::step]
            if sample_counts[row.group] >= skew_threshold * fraction
        ]


def _sort_key(df: DataFrame, name: str) -> Column:
    """Return the sort column in a form that Python represents exactly, regardless of time zone."""
    is_timestamp = isinstance(df.schema[name].dataType, TimestampType)
    return (F.unix_micros(name) if is_timestamp else F.col(name)).alias(f"by_{name}")


def _window(keys: Sequence[str], order: Sequence[str], backwards: bool) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(
        *map(F.desc if backwards else F.asc, order)
    )
