"""Hourly, daily and cross-provider aggregates of market quotes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cambista.functions.money import is_finite_positive
from cambista.functions.times import (
    bucket_start,
    floor_div,
    micros,
    time_bucket,
    utc_date,
)
from cambista.operators.market import MarketSeries
from cambista.operators.ordered import SlicedWindow, previous, running_min
from cambista.operators.periods import END, START
from cambista.operators.quantiles import median, add_group_rank
from cambista.operators.temporal import MAX_QUOTE_AGE
from cambista.plans.inputs import market_series
from cambista.sources.workspace import materialize


def build_hourly_candles(market: MarketSeries) -> DataFrame:
    """Compute the open, high, low and close (OHLC) of `blue` per provider and clock hour."""
    hour_start = time_bucket("event_time", "1 hour").alias("hour_start")
    return market.quotes.groupBy("provider", hour_start).agg(
        F.min_by("blue", "event_time").alias("open_blue"),
        F.max("blue").alias("high_blue"),
        F.min("blue").alias("low_blue"),
        F.max_by("blue", "event_time").alias("close_blue"),
        F.count("*").alias("n_quotes"),
    )


def rate_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each provider's hourly open, high, low and close rates."""
    return build_hourly_candles(market_series(spark, data_dir))


def compute_time_weighted_rates(market: MarketSeries) -> DataFrame:
    """Average `blue` per provider and UTC date, weighted by how long each quote was in effect."""
    day_micros = micros("1 day")
    epoch_days = F.sequence(
        floor_div(START, day_micros), floor_div(F.col(END) - 1, day_micros)
    )
    duration = F.least(END, (F.col("day") + 1) * day_micros) - F.greatest(
        START, F.col("day") * day_micros
    )
    return (
        market.in_force(micros(MAX_QUOTE_AGE))
        .withColumn("day", F.explode(epoch_days))
        .groupBy(
            "provider",
            F.date_from_unix_date(F.col("day").cast("int")).alias("rate_date"),
        )
        .agg(
            (F.sum(duration) / 1e6).alias("covered_seconds"),
            (F.sum(F.col("blue") * duration) / F.sum(duration)).alias("average_blue"),
        )
    )


def rate_time_weighted_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each provider's daily accounting rate, the time-weighted average of its quotes."""
    return compute_time_weighted_rates(market_series(spark, data_dir))


def compute_daily_volatility(market: MarketSeries) -> DataFrame:
    """Compute rate volatility and the peso's maximum intraday drawdown per provider and UTC date.

    The drawdown is expressed as the share of value retained.
    """
    group_keys = ["provider", "rate_date"]
    deliveries, quotes = (
        df.withColumn("rate_date", utc_date("event_time"))
        for df in (market.deliveries, market.quotes)
    )
    lagged = SlicedWindow(deliveries, group_keys, ["event_time"]).scan(
        quotes, previous_blue=previous("blue"), least_blue=running_min("blue")
    )
    # The ratio is more precise for small changes, but can underflow or overflow on extreme spikes.
    ratio = F.col("blue") / F.col("previous_blue")
    log_difference = F.ln("blue") - F.ln("previous_blue")
    log_return = F.when(is_finite_positive(ratio), F.ln(ratio)).otherwise(
        log_difference
    )
    return (
        lagged.groupBy(*group_keys)
        .agg(
            F.count("previous_blue").alias("n_returns"),
            F.sqrt(F.sum(log_return * log_return)).alias("volatility"),
            (F.max_by("blue", "event_time") / F.min_by("blue", "event_time")).alias(
                "day_ratio"
            ),
            F.min(F.col("least_blue") / F.col("blue")).alias("worst_kept_share"),
        )
        .where(F.col("n_returns") > 0)
    )


def rate_daily_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each provider's daily volatility and the maximum intraday loss from holding pesos."""
    return compute_daily_volatility(market_series(spark, data_dir))


def compute_consensus_rates(market: MarketSeries, step: str = "5 minutes") -> DataFrame:
    """Compute the median of the providers' latest quotes at every multiple of `step`.

    Quotes more than an hour old are excluded.
    """
    first_tick = floor_div(F.col(START) - 1, micros(step)) + 1
    last_tick = floor_div(F.col(END) - 1, micros(step))
    resampled_quotes = materialize(
        market.in_force(micros(MAX_QUOTE_AGE) + 1)
        .where(first_tick <= last_tick)
        .select(
            F.explode(F.sequence(first_tick, last_tick)).alias("tick"),
            "quote_id",
            "blue",
        )
    )
    return (
        add_group_rank(resampled_quotes, ["tick"], "blue")
        .groupBy("tick")
        .agg(
            bucket_start("tick", step).alias("grid_time"),
            F.count("*").alias("n_providers"),
            median("blue").alias("median_blue"),
            F.min("blue").alias("low_blue"),
            F.max("blue").alias("high_blue"),
        )
        .drop("tick")
    )


def consensus_rate_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cross-provider median every five minutes, a rate robust to a single bad feed."""
    return compute_consensus_rates(market_series(spark, data_dir))
