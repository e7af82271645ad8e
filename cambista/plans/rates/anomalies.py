"""Detect rate spikes, stale rates and periods of wide spread between `blue` and `mep`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cambista.functions.money import is_finite_positive
from cambista.functions.times import micros, micros_between
from cambista.operators.market import MarketSeries
from cambista.operators.ordered import following, previous, running_max
from cambista.operators.sliding import add_trailing_median
from cambista.operators.temporal import MAX_QUOTE_AGE
from cambista.plans.inputs import market_series
from cambista.sources.tables import write_table
from cambista.sources.workspace import new_work_folder

WIDE_SPREAD_RATIO = 1.05
SPIKE_WINDOW = "1 hour"
PLAUSIBLE_RATIOS = (0.95, 1.05)
MIN_WINDOW_QUOTES = 3


def add_run_starts(
    market: MarketSeries, quotes: DataFrame, continues_run: Column
) -> DataFrame:
    """Add `run_start`: the provider's latest quote time where `continues_run` was false or null."""
    new_run_start = F.when(continues_run, None).otherwise(F.col("event_time"))
    return market.scan(quotes, run_start=running_max(new_run_start))


def rate_versions(market: MarketSeries) -> DataFrame:
    """Collapse each provider's consecutive quotes with equal `blue` into SCD Type 2 versions.

    Each version is valid until the next one starts.
    """
    with_neighbours = market.scan(
        market.quotes, previous_blue=previous("blue"), next_time=following("event_time")
    )
    return (
        add_run_starts(market, with_neighbours, F.col("blue") == F.col("previous_blue"))
        .groupBy("provider", F.col("run_start").alias("valid_from"))
        .agg(
            F.max_by("next_time", "event_time").alias("valid_to"),
            F.max("blue").alias("blue"),
            F.max("event_time").alias("last_seen"),
            F.count("*").alias("n_quotes"),
        )
    )


def run_rate_versions(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Write each provider's rate history as versions with validity periods."""
    return write_table(rate_versions(market_series(spark, data_dir)), output)


def rate_validity_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's rate versions. Long validity periods indicate a stale feed."""
    return run_rate_versions(spark, data_dir, new_work_folder(spark, "rate-versions"))


def find_wide_spread_episodes(market: MarketSeries) -> DataFrame:
    """Find runs of a provider's quotes, at most an hour apart, with `blue` well above `mep`."""
    is_wide = F.col("ratio") >= WIDE_SPREAD_RATIO
    ratios = market.quotes.where(is_finite_positive("mep")).withColumn(
        "ratio", F.try_divide("blue", "mep")
    )
    lagged = market.scan(
        ratios, wide_before=previous(F.when(is_wide, F.col("event_time")))
    )
    continues_run = micros_between("wide_before", "event_time") <= micros(MAX_QUOTE_AGE)
    return (
        add_run_starts(market, lagged.where(is_wide), continues_run)
        .groupBy("provider", F.col("run_start").alias("started_at"))
        .agg(
            F.max("event_time").alias("ended_at"),
            F.count("*").alias("n_quotes"),
            F.max("ratio").alias("peak_ratio"),
        )
    )


def rate_gap_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report periods when a provider's informal rate was at least 5% above its bond rate."""
    return find_wide_spread_episodes(market_series(spark, data_dir))


def is_spike() -> Column:
    """Check whether `blue` is an outlier against the median from `add_trailing_median`.

    Only windows with at least `MIN_WINDOW_QUOTES` quotes can flag a spike.
    """
    ratio = F.col("blue") / F.col("median_before")
    return (F.col("n_before") >= MIN_WINDOW_QUOTES) & ~ratio.between(*PLAUSIBLE_RATIOS)


def detect_spikes(market: MarketSeries) -> DataFrame:
    """Return quotes that are outliers against their provider's trailing one-hour median."""
    with_median = add_trailing_median(
        market.quotes.drop("mep"),
        "provider",
        "event_time",
        "blue",
        SPIKE_WINDOW,
        market.deliveries,
    )
    return with_median.where(is_spike()).select(
        "quote_id",
        "provider",
        "event_time",
        "blue",
        F.col("n_before").alias("n_neighbours"),
        F.col("median_before").alias("median_blue"),
        (F.col("blue") / F.col("median_before")).alias("ratio"),
    )


def rate_spike_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report positive but implausible quotes, such as those with a misplaced decimal point."""
    return detect_spikes(market_series(spark, data_dir))
