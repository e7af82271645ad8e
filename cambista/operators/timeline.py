"""Build time intervals from a quote series for joining to donations with `period_join`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cambista.functions.times import Duration, bucket_index, micros
from cambista.operators.conversion import valid_quotes
from cambista.operators.ordered import (
    SlicedWindow,
    following,
    remaining_sum,
    running_sum,
)
from cambista.operators.periods import END, START
from cambista.sources.workspace import materialize


def deduplicate_rates(quotes: DataFrame) -> DataFrame:
    """Return one valid `blue` rate per `quote_time`, chosen by max `provider`, then max `blue`."""
    preferred_quote = F.max(F.struct("provider", "blue"))
    return (
        valid_quotes(quotes)
        .groupBy("quote_time")
        .agg(preferred_quote["blue"].alias("blue"))
    )


def pair_consecutive_quotes(quotes: DataFrame) -> DataFrame:
    """Build an interval from each deduplicated quote to the next, with no limit on the gap.

    The endpoints are given by `before_time`, `before_blue`, `after_time` and `after_blue`. The last
    quote gets a one-microsecond interval with that quote as both endpoints.
    """
    with_next_quote = SlicedWindow(valid_quotes(quotes), [], ["quote_time"]).scan(
        deduplicate_rates(quotes),
        next_time=following("quote_time"),
        next_blue=following("blue"),
    )
    start = F.unix_micros("quote_time")
    return materialize(
        with_next_quote.select(
            start.alias(START),
            F.coalesce(F.unix_micros("next_time"), start + 1).alias(END),
            F.col("quote_time").alias("before_time"),
            F.col("blue").alias("before_blue"),
            F.coalesce("next_time", "quote_time").alias("after_time"),
            F.coalesce("next_blue", "blue").alias("after_blue"),
        )
    )


def compute_bucket_totals(
    df: DataFrame, time_col: str, value_col: str, width: Duration
) -> DataFrame:
    """Return intervals with the running count `n` and sum `total` within each time bucket."""
    df = df.withColumns(
        {"bucket": bucket_index(time_col, width), "at": F.unix_micros(time_col)}
    )
    totals_by_time = df.groupBy("bucket", "at").agg(
        F.count("*").alias("n_new"), F.sum(value_col).alias("new")
    )
    running_totals = SlicedWindow(df, ["bucket"], ["at"]).scan(
        totals_by_time,
        n=running_sum("n_new"),
        total=running_sum("new"),
        next_at=following("at"),
    )
    return _to_intervals(running_totals, width)


def compute_trailing_totals(
    df: DataFrame, time_col: str, value_col: str, width: Duration
) -> DataFrame:
    """Return intervals with the count `n` and sum `total` of rows at most `width` old.

    The trailing window is the current bucket's rows so far plus the previous bucket's unexpired
    rows. Adding the two parts avoids subtracting expired values, which would propagate the
    floating-point error from one very large value to all later totals.
    """
    bucket = bucket_index(time_col, width)
    time_micros = F.unix_micros(time_col)
    event_specs = [
        (bucket, time_micros, "arrives"),
        (bucket + 1, (bucket + 1) * micros(width), "opens_bucket"),
        (bucket + 1, time_micros + micros(width) + 1, "expires"),
    ]
    event_structs = (
        F.struct(
            bucket.alias("bucket"),
            time_micros.alias("at"),
            F.lit(event_type).alias("change"),
        )
        for bucket, time_micros, event_type in event_specs
    )
    events = df.select(value_col, F.inline(F.array(*event_structs)))
    is_arrival = F.col("change") == "arrives"
    is_expiry = F.col("change") == "expires"
    totals_by_time = events.groupBy("bucket", "at").agg(
        F.count_if(is_arrival).alias("n_new"),
        F.sum(F.when(is_arrival, F.col(value_col))).alias("new"),
        F.count_if(is_expiry).alias("n_old"),
        F.sum(F.when(is_expiry, F.col(value_col))).alias("old"),
    )
    partial_totals = SlicedWindow(events, ["bucket"], ["at"]).scan(
        totals_by_time,
        n_arrived=running_sum("n_new"),
        arrived=running_sum("new"),
        n_left=remaining_sum("n_old"),
        left=remaining_sum("old"),
        next_at=following("at"),
    )
    trailing_totals = partial_totals.withColumns(
        {
            "n": F.col("n_arrived") + F.col("n_left"),
            "total": F.col("arrived") + F.col("left"),
        }
    )
    return _to_intervals(trailing_totals.where(F.col("n") > 0), width)


def _to_intervals(totals: DataFrame, width: Duration) -> DataFrame:
    bucket_end = (F.col("bucket") + 1) * micros(width)
    intervals = totals.select(
        F.col("at").alias(START),
        F.least("next_at", bucket_end).alias(END),
        "n",
        "total",
    )
    return intervals.where(F.col(START) < F.col(END))
