"""Exact rolling median over a trailing time window.

Spark would re-sort the entire window for every row. Pandas keeps the window sorted as it slides,
so the rows are split into independent chunks of bounded size and passed to pandas through Arrow.

A chunk holds one key's rows from one window-sized time bucket, plus those from the previous bucket.
As the window advances, the current bucket's rows enter it and the previous bucket's rows leave.
An oversized chunk is sliced by offset within the bucket. A slice's "core" is the set of rows that
stay in the window for the whole slice. Trimming equally many of the lowest and highest core values
leaves the medians unchanged, so each slice receives only the middle of its core. Row counts per
slice and value bin (`_band`) narrow those median candidates down to a few bins, so the work doesn't
grow with the number of slices.
"""

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from cambista import settings
from cambista.functions.times import Duration, micros
from cambista.operators.lookup import null_safe_join, lookup_join
from cambista.operators.ordered import SLICE, SlicedWindow
from cambista.operators.quantiles import RANK, add_group_rank
from cambista.operators.temporal import BUCKET, ENTERS, OFFSET, explode_window_events
from cambista.sources.workspace import materialize

# Batch chunks into groups of about this many rows to amortize the fixed cost of each Python call.
_ROWS_PER_UDF_GROUP = 100_000


def add_trailing_median(
    df: DataFrame,
    key_col: str,
    time_col: str,
    value_col: str,
    width: Duration,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add `n_before` and `median_before` over each key's earlier values at most `width` old.

    The key, time and value columns must be non-null, with at most one row per key and timestamp.
    `sample_from` is a cheaper DataFrame with roughly the same rows, used to detect large chunks.
    """
    chunk_keys = [key_col, BUCKET]
    sample_source = df if sample_from is None else sample_from
    # Keep the number of slices low, because counts are computed for every (slice, bin) pair.
    sliced_window = SlicedWindow(
        explode_window_events(sample_source, time_col, width),
        chunk_keys,
        [OFFSET],
        slices_per_task=2,
    )
    events = sliced_window.with_slices(explode_window_events(df, time_col, width))
    udf_input = events.withColumn("_n_omitted", F.lit(0).cast("long"))
    if sliced_window.is_sliced:
        candidates = _get_median_candidates(
            events.where(sliced_window.in_sliced_group()), chunk_keys, value_col, width
        )
        udf_input = udf_input.unionByName(candidates, allowMissingColumns=True)
    n_partitions = settings.get_shuffle_partitions(df.sparkSession)
    n_udf_groups = max(
        math.ceil(sliced_window.n_rows / _ROWS_PER_UDF_GROUP), 8 * n_partitions
    )
    schema = (
        df.schema.toNullable().add("n_before", "long").add("median_before", "double")
    )
    median_udf = _make_sliding_median_udf(
        [*chunk_keys, SLICE], value_col, micros(width), to_arrow_schema(schema)
    )
    return udf_input.groupBy(
        F.pmod(F.xxhash64(*chunk_keys, SLICE), n_udf_groups)
    ).applyInArrow(median_udf, schema)


def _get_median_candidates(
    events: DataFrame, chunk_keys: list[str], value_col: str, width: Duration
) -> DataFrame:
    """Return the core values that could be a median in each slice of an oversized chunk."""
    df = materialize(
        events.select(
            *chunk_keys, F.col(SLICE).alias("_own"), ENTERS, OFFSET, value_col
        )
    )
    value_bins = SlicedWindow(
        df, chunk_keys, [value_col, ENTERS, OFFSET], slices_per_task=2
    )
    df = value_bins.with_slices(df).withColumnRenamed(SLICE, "_band")
    source_slice = F.col("_own")
    target_slice = F.col("_target")
    in_core = F.when(F.col(ENTERS), source_slice < target_slice).otherwise(
        source_slice > target_slice
    )
    median_bins = materialize(_find_median_bins(df, chunk_keys))
    candidates = lookup_join(df, median_bins, [*chunk_keys, "_band"], condition=in_core)
    rank = F.col(RANK) + F.col("_n_below")
    n_trimmed = F.col("_n_trimmed")
    return (
        add_group_rank(candidates, [*chunk_keys, "_target", "_band"], value_col)
        .where(rank.between(n_trimmed + 1, F.col("_n_core") - n_trimmed))
        .select(
            *chunk_keys,
            target_slice.alias(SLICE),
            value_col,
            F.lit(False).alias(ENTERS),
            F.lit(micros(width) - 1).alias(OFFSET),
            (2 * n_trimmed).alias("_n_omitted"),
        )
    )


def _find_median_bins(df: DataFrame, chunk_keys: list[str]) -> DataFrame:
    """Find the bins holding each slice's median candidates, and count the core rows below each."""
    counts = df.groupBy(*chunk_keys, F.col("_own").alias("_target"), "_band").agg(
        F.count_if(ENTERS).alias("n_entering"),
        F.count_if(~F.col(ENTERS)).alias("n_leaving"),
    )
    counts = materialize(counts)
    # SlicedWindow bounds the number of slices, and therefore also the number of bins.
    n_events = F.sum(F.col("n_entering") + F.col("n_leaving")).alias("n_moving")
    slice_counts = counts.groupBy(*chunk_keys, "_target").agg(n_events)
    grid = null_safe_join(
        slice_counts,
        F.broadcast(counts.select(*chunk_keys, "_band").distinct()),
        chunk_keys,
    )
    grid = null_safe_join(grid, counts, [*chunk_keys, "_target", "_band"], "left")

    def sum_preceding_slices(count_col: str, order: Column) -> Column:
        window = Window.partitionBy(*chunk_keys, "_band").orderBy(order)
        return F.zeroifnull(
            F.sum(count_col).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    n_entered = sum_preceding_slices("n_entering", F.asc("_target"))
    core_counts = grid.withColumn(
        "n", n_entered + sum_preceding_slices("n_leaving", F.desc("_target"))
    )
    core_window = Window.partitionBy(*chunk_keys, "_target")
    n_in_bin = F.col("n")
    n_core, n_below, n_trimmed = map(F.col, ("_n_core", "_n_below", "_n_trimmed"))
    n_trimmable = F.floor((n_core - F.col("n_moving")) / 2) - 1
    return (
        core_counts.where(n_in_bin > 0)
        .withColumn("_n_core", F.sum(n_in_bin).over(core_window))
        .withColumn(
            "_n_below", F.sum(n_in_bin).over(core_window.orderBy("_band")) - n_in_bin
        )
        .withColumn("_n_trimmed", F.greatest(n_trimmable, F.lit(0)))
        .where((n_below + n_in_bin > n_trimmed) & (n_below < n_core - n_trimmed))
        .select(*chunk_keys, "_target", "_band", n_core, n_below, n_trimmed)
    )


def _make_sliding_median_udf(
    chunk_keys: list[str], value_col: str, width: int, schema: pa.Schema
) -> Callable[[pa.Table], pa.Table]:
    """Build the grouped Arrow UDF. It is self-contained, so executors don't need this package."""

    def compute_sliding_median(table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [(name, "ascending") for name in (*chunk_keys, ENTERS, OFFSET)]
        )
        is_chunk_start = np.arange(len(table)) == 0
        for name in chunk_keys:
            is_chunk_start[1:] |= pc.not_equal(
                table[name][1:], table[name][:-1]
            ).to_numpy()
        chunk_index = is_chunk_start.cumsum() - 1
        is_entering = table[ENTERS].to_numpy()
        # Space the chunks along one synthetic time index so that no window spans two chunks.
        time_index = (chunk_index * 4 + is_entering) * width + table[OFFSET].to_numpy()
        series = pd.Series(
            table[value_col].to_numpy(), pd.to_timedelta(time_index, "ns")
        )
        window = series.rolling(pd.Timedelta(width, "ns"), min_periods=0, closed="left")
        n_omitted = np.maximum.reduceat(
            table["_n_omitted"].to_numpy(), is_chunk_start.nonzero()[0]
        )
        n_before = window.count().to_numpy().astype("int64") + n_omitted[chunk_index]
        return (
            table.select(schema.names[:-2])
            .append_column("n_before", pa.array(n_before))
            .append_column("median_before", pa.array(window.median(), from_pandas=True))
            .filter(is_entering)
            .cast(schema)
        )

    return compute_sliding_median
