"""Event-time joins of facts and quotes: same-bucket, interval and as-of.

The event time is `timestamp` for facts and `quote_time` for quotes; the two DataFrames must not
share column names. A quote never matches an earlier fact, all bounds are inclusive, and null
timestamps never match.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cambista.functions.times import Duration, bucket_index, micros, within_age
from cambista.operators.lookup import lookup_join
from cambista.operators.periods import (
    END,
    START,
    choose_broadcast_cell_width,
    broadcast_period_join,
    merge_period_join,
)

# Maximum age of a quote used to value a donation.
MAX_QUOTE_AGE = "1 hour"

BUCKET = "_bucket"
OFFSET = "_offset"
ENTERS = "_enters"


def own_and_next_bucket(time: str, width: Duration) -> Column:
    """Explode into the current and next bucket, which together cover `time` to `time + width`."""
    current_bucket = bucket_index(time, width)
    return F.explode(F.array(current_bucket, current_bucket + 1))


def explode_window_events(df: DataFrame, time: str, width: Duration) -> DataFrame:
    """Explode each row into an entry and an exit event for a sliding window of the given width.

    A row enters the window (`ENTERS` is true) at its `OFFSET` in its own `BUCKET`, and exits at
    the same offset in the next bucket.
    """
    return df.withColumn(BUCKET, own_and_next_bucket(time, width)).withColumns(
        {
            ENTERS: F.col(BUCKET) == bucket_index(time, width),
            OFFSET: F.pmod(F.unix_micros(time), F.lit(micros(width))),
        }
    )


def add_bucket_keys(
    facts: DataFrame, quotes: DataFrame, width: Duration, reach_next: bool
) -> tuple[DataFrame, DataFrame]:
    """Add the `BUCKET` join key to both sides, turning a range join into an equi-join."""
    quote_bucket_func = own_and_next_bucket if reach_next else bucket_index
    return (
        facts.withColumn(BUCKET, bucket_index("timestamp", width)),
        quotes.withColumn(BUCKET, quote_bucket_func("quote_time", width)),
    )


def same_bucket_join(
    facts: DataFrame,
    quotes: DataFrame,
    width: Duration = "1 minute",
    max_age: Duration = MAX_QUOTE_AGE,
) -> DataFrame:
    """Join each fact to every quote at or before it in the same bucket (one minute by default)."""
    return _pairs(*add_bucket_keys(facts, quotes, width, reach_next=False), max_age)


def interval_join(
    facts: DataFrame, quotes: DataFrame, max_age: Duration = MAX_QUOTE_AGE
) -> DataFrame:
    """Join each fact to every quote that is at most `max_age` older."""
    return _pairs(*add_bucket_keys(facts, quotes, max_age, reach_next=True), max_age)


def _pairs(facts: DataFrame, quotes: DataFrame, max_age: Duration) -> DataFrame:
    in_range = within_age("timestamp", "quote_time", max_age)
    return lookup_join(facts, quotes, [BUCKET], condition=in_range).drop(BUCKET)


def asof_join(
    facts: DataFrame,
    quotes: DataFrame,
    max_age: Duration = MAX_QUOTE_AGE,
    tie_break: Sequence[str] | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join each fact to the latest quote that is at most `max_age` older; `how` is inner or left.

    Among quotes with the same timestamp, the greatest by `tie_break` is used (by default, all other
    columns in order). Candidate pairs are never generated, so the cost doesn't grow with the number
    of quotes within `max_age`.
    """
    if tie_break is None:
        tie_break = [name for name in quotes.columns if name != "quote_time"]
    quoted_at = F.unix_micros("quote_time")
    validity_intervals = quotes.where(F.col("quote_time").isNotNull()).withColumns(
        {START: quoted_at, END: quoted_at + micros(max_age) + 1}
    )
    top_quote = F.max_by(
        F.struct(validity_intervals.columns), F.struct(START, *tie_break)
    ).alias("winner")
    deduplicated = validity_intervals.groupBy(START).agg(top_quote).select("winner.*")
    if cell_width := choose_broadcast_cell_width(deduplicated):
        periods = _truncate_validity_intervals(deduplicated, max_age)
        return broadcast_period_join(facts, periods, "timestamp", how, cell_width)
    return merge_period_join(facts, validity_intervals, "timestamp", how, tie_break)


def _truncate_validity_intervals(intervals: DataFrame, max_age: Duration) -> DataFrame:
    """Truncate each interval where the next starts. Assumes a small input with unique start times."""
    width = micros(max_age)
    bucket_start = F.col(BUCKET) * width
    next_start = F.lead(START).over(Window.partitionBy(BUCKET).orderBy(START))
    return (
        intervals.withColumn(BUCKET, own_and_next_bucket("quote_time", max_age))
        .withColumns(
            {
                START: F.greatest(START, bucket_start),
                END: F.least(END, next_start, bucket_start + width),
            }
        )
        .where(F.col(START) < F.col(END))
        .drop(BUCKET)
    )
