"""Range joins that look up the period containing a timestamp.

A periods DataFrame has `START` (inclusive) and `END` (exclusive) columns in epoch microseconds,
plus any number of value columns. Its periods must not overlap.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cambista import settings
from cambista.functions.times import floor_div, micros
from cambista.operators.lookup import estimate_row_bytes, row_hash
from cambista.operators.ordered import SLICE, SlicedWindow
from cambista.sources.workspace import materialize

START = "period_start"
END = "period_end"

_CELL_WIDTHS = (
    "5 minutes",
    "30 seconds",
    "1 second",
    "10 milliseconds",
    "256 microseconds",
)
# Above this limit, comparing a fact with every period in its cell costs more than sorting.
_MAX_PERIODS_PER_CELL = 256


def period_join(
    facts: DataFrame, periods: DataFrame, time_col: str, how: str = "inner"
) -> DataFrame:
    """Join each fact to the values of the period containing its `time_col`; `how` is inner or left.

    A small, sparse periods table is broadcast to avoid shuffling the facts. Otherwise both tables
    are sort-merged. Either strategy compares each fact with a bounded number of rows.
    """
    if cell_width := choose_broadcast_cell_width(periods):
        return broadcast_period_join(facts, periods, time_col, how, cell_width)
    return merge_period_join(facts, materialize(periods), time_col, how)


def choose_broadcast_cell_width(periods: DataFrame) -> int | None:
    """Return the largest cell width, in microseconds, whose cells are sparse enough to scan linearly.

    Return None if the periods would be too large to broadcast after truncating overlaps and
    replicating each period to every cell it spans, or if they are too dense at every width.
    """
    for cell_width in map(micros, _CELL_WIDTHS):
        first_cell, last_cell = _cell_range(cell_width)
        cell_stats = periods.groupBy(first_cell.alias("cell")).agg(
            F.count("*").alias("n"),
            F.max(last_cell).alias("reach"),
            F.max(estimate_row_bytes(periods)).alias("width"),
        )
        n_copies = F.least(
            F.sum(F.col("reach") - F.col("cell")), F.max("reach") - F.min("cell")
        )
        estimated_size = (F.sum("n") + n_copies).cast("double") * F.max("width")
        n_bytes, max_per_cell = cell_stats.agg(estimated_size, F.max("n")).collect()[0]
        if (n_bytes or 0) > settings.get_broadcast_bytes(periods.sparkSession):
            break
        if (max_per_cell or 0) <= _MAX_PERIODS_PER_CELL:
            return cell_width
    return None


def broadcast_period_join(
    facts: DataFrame, periods: DataFrame, time_col: str, how: str, cell_width: int
) -> DataFrame:
    """Broadcast hash join facts to periods, keyed on time cells of `cell_width` microseconds."""
    periods_by_cell = periods.withColumn(
        "_cell", F.explode(F.sequence(*_cell_range(cell_width)))
    )
    fact_time = F.unix_micros(time_col)
    condition = (floor_div(fact_time, cell_width) == F.col("_cell")) & (
        fact_time >= F.col(START)
    )
    joined = facts.join(
        F.broadcast(periods_by_cell), condition & (fact_time < F.col(END)), how
    )
    return joined.drop("_cell", START, END)


def merge_period_join(
    facts: DataFrame,
    periods: DataFrame,
    time_col: str,
    how: str,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Union facts and periods, sort them by time and forward-fill each period onto the facts.

    Periods may overlap here: each is superseded by the next one to start. Among periods with the
    same start, the greatest by `tie_break` is used.
    """
    value_cols = [name for name in periods.columns if name not in (START, END)]
    tie_break_cols = {f"_tie_{name}": F.col(name) for name in tie_break}
    period_events = periods.select(
        F.col(START).alias("_at"),
        F.lit(False).alias("_is_fact"),
        F.struct(END, *value_cols).alias("_period"),
        *(col.alias(name) for name, col in tie_break_cols.items()),
        row_hash(periods).alias("_scatter"),
    )
    fact_events = facts.withColumns(
        {
            "_at": F.unix_micros(time_col),
            "_is_fact": F.lit(True),
            "_scatter": row_hash(facts),
        }
    )
    order_cols = ["_at", "_is_fact", *tie_break_cols, "_scatter"]
    events = fact_events.unionByName(period_events, allowMissingColumns=True)
    sliced_window = SlicedWindow(events, [], order_cols)
    events = sliced_window.with_slices(events)
    if sliced_window.is_sliced:
        events = events.unionByName(
            _carry_forward_periods(period_events, sliced_window),
            allowMissingColumns=True,
        )
    fill_window = (
        Window.partitionBy(SLICE)
        .orderBy(order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled = events.withColumn(
        "_latest", F.last("_period", True).over(fill_window)
    ).where("_is_fact")
    in_period = F.col("_at") < F.col("_latest")[END]
    if how == "inner":
        filled = filled.where(in_period)
    return filled.select(
        *facts.columns,
        *(F.when(in_period, F.col("_latest")[name]).alias(name) for name in value_cols),
    )


def _carry_forward_periods(
    period_events: DataFrame, sliced_window: SlicedWindow
) -> DataFrame:
    """Return, for each slice, a copy of the last period that starts before it."""
    last_period = F.max_by(
        F.struct(period_events.columns), F.struct(sliced_window.order)
    )
    # This stays small: it has one row per slice, and SlicedWindow bounds the number of slices.
    last_per_slice = (
        sliced_window.with_slices(period_events)
        .groupBy(SLICE)
        .agg(last_period.alias("last"))
    )
    superseded_in = F.lead(SLICE, default=sliced_window.n_slices).over(
        Window.orderBy(SLICE)
    )
    later_slices = F.explode(F.sequence(F.col(SLICE) + 1, "superseded_in")).alias(SLICE)
    return last_per_slice.withColumn("superseded_in", superseded_in).select(
        "last.*", later_slices
    )


def _cell_range(cell_width: int) -> tuple[Column, Column]:
    return floor_div(START, cell_width), floor_div(F.col(END) - 1, cell_width)
