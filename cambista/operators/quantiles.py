"""Exact quantiles per group, computed by rank so that no task holds a group's values in memory.

Call `add_group_rank`, group the result by the same keys, and aggregate with the functions below.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cambista.functions.times import floor_div
from cambista.operators.lookup import row_hash
from cambista.operators.ordered import SlicedWindow, group_sum, row_number

RANK = "rank"
GROUP_SIZE = "group_size"


def add_group_rank(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add `GROUP_SIZE` and a 1-based `RANK` by ascending `value_col`. Ties get distinct ranks.

    `sample_from` is a cheaper DataFrame with roughly the same rows, used to detect large groups.
    """
    tie_breaker = row_hash(df)
    sample_source = df if sample_from is None else sample_from
    sliced_window = SlicedWindow(
        sample_source.withColumn("_scatter", tie_breaker), keys, [value_col, "_scatter"]
    )
    window_funcs = {RANK: row_number(), GROUP_SIZE: group_sum(F.lit(1))}
    ranked_df = sliced_window.scan(
        df.withColumn("_scatter", tie_breaker), **window_funcs
    )
    return ranked_df.select(*df.columns, RANK, GROUP_SIZE)


def discrete_percentile(value_col: str, percent: int) -> Column:
    """Return the smallest value with at least `percent` percent of the group at or below it."""
    return F.min(
        F.when(F.col(RANK) * 100 >= F.col(GROUP_SIZE) * percent, F.col(value_col))
    )


def interpolated_percentile(value_col: str, percent: int) -> Column:
    """Return the continuous percentile, interpolating linearly between the two nearest ranks."""
    lower, upper = _percentile_bounds(value_col, percent)
    fraction = (F.max(GROUP_SIZE) - 1) * percent % 100 / 100
    return lower + (upper - lower) * fraction


def median(value_col: str) -> Column:
    """Return the middle value, or the mean of the two middle values for an even-sized group."""
    lower, upper = _percentile_bounds(value_col, 50)
    return lower / 2 + upper / 2


def compute_group_medians(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Return one row per group with its exact `median` and its `GROUP_SIZE`."""
    return (
        add_group_rank(df, keys, value_col, sample_from)
        .groupBy(*keys)
        .agg(median(value_col).alias("median"), F.max(GROUP_SIZE).alias(GROUP_SIZE))
    )


def _percentile_bounds(value_col: str, percent: int) -> tuple[Column, Column]:
    scaled_index = (F.col(GROUP_SIZE) - 1) * percent
    lower_rank = floor_div(scaled_index, 100) + 1
    upper_rank = floor_div(scaled_index + 99, 100) + 1
    return (
        F.max(F.when(F.col(RANK) == lower_rank, F.col(value_col))),
        F.max(F.when(F.col(RANK) == upper_rank, F.col(value_col))),
    )
