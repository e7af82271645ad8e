"""Stream-stream joins of facts and quotes, using Spark's built-in join state."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cambista import settings
from cambista.functions.times import Duration, bucket_index, interval
from cambista.operators.lookup import row_hash, salted_join
from cambista.operators.messages import decode_donations
from cambista.operators.temporal import BUCKET, MAX_QUOTE_AGE, add_bucket_keys

# Watermark delay per topic: how far a message may lag behind the latest event time.
DONATION_DELAY = "5 minutes"
QUOTE_DELAY = "10 minutes"

FACT_WATERMARK_COL = "_fact_clock"
QUOTE_WATERMARK_COL = "_quote_clock"

# Fallback for an empty topic, which has no traffic to estimate from.
_DEFAULT_SALTS = 8
_SAMPLES_PER_SALT = 200


def watermark_inputs(
    facts: DataFrame,
    quotes: DataFrame,
    fact_delay: str = DONATION_DELAY,
    quote_delay: str = QUOTE_DELAY,
) -> tuple[DataFrame, DataFrame]:
    """Add the watermark columns `FACT_WATERMARK_COL` and `QUOTE_WATERMARK_COL` to the streams.

    The query's watermark is the minimum of the two, so an idle topic stalls it: nothing is
    dropped in the meantime, and state grows until that topic receives new messages.
    """
    return (
        _with_watermark(facts, "timestamp", FACT_WATERMARK_COL, fact_delay),
        _with_watermark(quotes, "quote_time", QUOTE_WATERMARK_COL, quote_delay),
    )


def _with_watermark(
    stream: DataFrame, time_col: str, watermark_col: str, delay: str
) -> DataFrame:
    # Spark's initial watermark is the epoch, and a row at the watermark counts as late. Shift the
    # column by one microsecond so that rows with a zero timestamp aren't dropped from the start.
    return (
        stream.where(F.col(time_col).isNotNull())
        .withColumn(watermark_col, F.col(time_col) + interval("1 microsecond"))
        .withWatermark(watermark_col, delay)
    )


def _bucket_width(policy: str, max_age: Duration) -> Duration:
    if policy not in ("same_minute", "interval"):
        raise ValueError(
            f"streams are paired by 'same_minute' or 'interval', not by {policy!r}"
        )
    return "1 minute" if policy == "same_minute" else max_age


def estimate_salt_count(
    messages: DataFrame, policy: str = "same_minute", max_age: Duration = MAX_QUOTE_AGE
) -> int:
    """Return the configured salt count for `stateful_match`, or estimate it from donation messages.

    Each salt replicates every quote, so the estimate is just enough for the largest time bucket
    in a sample, capped at the number of shuffle partitions.
    """
    spark = messages.sparkSession
    width = _bucket_width(policy, max_age)
    if configured_salts := settings.get_stream_salts(spark):
        return configured_salts
    n_partitions = settings.get_shuffle_partitions(spark)
    rows_per_salt = settings.get_min_slice_rows(spark)
    fraction = min(1.0, _SAMPLES_PER_SALT / rows_per_salt)
    sample = decode_donations(messages.sample(fraction, seed=0)).dropna(
        subset="timestamp"
    )
    bucket_counts = sample.groupBy(bucket_index("timestamp", width)).count()
    max_bucket_size = bucket_counts.agg(F.max("count")).collect()[0][0]
    if max_bucket_size is None and messages.isEmpty():
        return min(_DEFAULT_SALTS, n_partitions)
    return min(
        math.ceil((max_bucket_size or 1) / fraction / rows_per_salt), n_partitions
    )


def stateful_match(
    facts: DataFrame,
    quotes: DataFrame,
    policy: str = "same_minute",
    max_age: Duration = MAX_QUOTE_AGE,
    salts: int = 8,
) -> DataFrame:
    """Join two streams like `same_bucket_join` or `interval_join`, regardless of arrival order.

    Rows are buffered in state until the watermark rules out further matches, and late rows are
    dropped. Live traffic is skewed to the current bucket, so each bucket is salted across `salts`
    join keys. The salt count must not change for the lifetime of a checkpoint.
    """
    facts, quotes = watermark_inputs(facts, quotes)
    facts, quotes = add_bucket_keys(
        facts, quotes, _bucket_width(policy, max_age), reach_next=policy == "interval"
    )
    if salts > 1:
        # Quotes arrive in few input partitions, so repartition to parallelize their replication.
        quotes = quotes.repartition(salts, row_hash(quotes))
    # A range condition on the watermark columns lets Spark evict expired rows from state.
    in_range = F.col(FACT_WATERMARK_COL).between(
        F.col(QUOTE_WATERMARK_COL), F.col(QUOTE_WATERMARK_COL) + interval(max_age)
    )
    joined = salted_join(facts, quotes, [BUCKET], F.lit(salts), condition=in_range)
    return joined.drop(BUCKET, FACT_WATERMARK_COL, QUOTE_WATERMARK_COL)
