"""Markup and trend models for each provider's exchange rate."""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cambista.functions.times import bucket_index, utc_date
from cambista.operators.lookup import fits_broadcast, lookup_join
from cambista.operators.market import MarketSeries
from cambista.operators.quantiles import compute_group_medians
from cambista.plans.inputs import market_series
from cambista.sources.workspace import materialize

ALPHAS = (0.2, 0.5, 0.8)
BETAS = (0.1, 0.3)
MIN_DATES = 3


def compute_median_rates(
    market: MarketSeries, period_name: str, period: Column
) -> DataFrame:
    """Compute the exact `median` of `blue` per provider and `period`, aliased as `period_name`."""
    quotes, deliveries = (
        df.withColumn(period_name, period) for df in (market.quotes, market.deliveries)
    )
    return compute_group_medians(
        quotes, ["provider", period_name], "blue", sample_from=deliveries
    )


def estimate_provider_markups(market: MarketSeries, iterations: int = 10) -> DataFrame:
    """Decompose log rates into hour and provider fixed effects by alternating least squares.

    A simple average would overstate the markup of a provider that only quoted when rates were high.
    """
    hourly_medians = compute_median_rates(
        market, "hour", bucket_index("event_time", "1 hour")
    )
    log_rates = materialize(
        hourly_medians.select("provider", "hour", F.ln("median").alias("x"))
    )
    can_broadcast = {
        key: fits_broadcast(log_rates.groupBy(key).avg("x"))
        for key in ("provider", "hour")
    }

    def estimate_effects(key: str, rates_with_effects: DataFrame) -> DataFrame:
        return rates_with_effects.groupBy(key).agg(
            F.avg(F.col("x") - F.col("effect")).alias("effect"),
            F.count("*").alias("n_cells"),
        )

    def join_effects(key: str, effects: DataFrame) -> DataFrame:
        return lookup_join(
            log_rates, effects.drop("n_cells"), [key], "left", fits=can_broadcast[key]
        )

    rates_with_effects = log_rates.withColumn("effect", F.lit(0.0))
    for _ in range(iterations):
        provider_effects = estimate_effects(
            "provider",
            join_effects("hour", estimate_effects("hour", rates_with_effects)),
        )
        provider_effects = materialize(provider_effects)
        rates_with_effects = join_effects("provider", provider_effects)
    return provider_effects.select(
        "provider", F.col("n_cells").alias("n_hours"), F.exp("effect").alias("markup")
    )


def provider_bias_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each provider's markup, controlling for market movement in the hours it quotes."""
    return estimate_provider_markups(market_series(spark, data_dir))


def forecast_rate_trends(market: MarketSeries, horizon_days: int = 7) -> DataFrame:
    """Forecast each provider's daily median rate with the best-fitting Holt linear trend model.

    The recursion runs over an array with one element per date, regardless of the number of quotes.
    """
    series = (
        compute_median_rates(market, "rate_date", utc_date("event_time"))
        .groupBy("provider")
        .agg(
            F.sort_array(F.collect_list(F.struct("rate_date", "median")))[
                "median"
            ].alias("rates"),
            F.max("rate_date").alias("last_date"),
        )
        .where(F.size("rates") >= MIN_DATES)
    )
    candidate_fits = (
        _fit_holt(F.col("rates"), alpha, beta) for alpha, beta in product(ALPHAS, BETAS)
    )
    return (
        series.select(
            "provider", "last_date", F.array_min(F.array(*candidate_fits)).alias("fit")
        )
        .withColumn("days_ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon_days))))
        .select(
            "provider",
            "days_ahead",
            F.date_add("last_date", "days_ahead").alias("forecast_date"),
            "fit.alpha",
            "fit.beta",
            (F.col("fit.level") + F.col("days_ahead") * F.col("fit.trend")).alias(
                "forecast_blue"
            ),
        )
    )


def _fit_holt(rates: Column, alpha: float, beta: float) -> Column:
    def build_state(squared_errors: Column, level: Column, trend: Column) -> Column:
        return F.struct(
            squared_errors.alias("squared_errors"),
            F.lit(alpha).alias("alpha"),
            F.lit(beta).alias("beta"),
            level.alias("level"),
            trend.alias("trend"),
        )

    def update_state(state: Column, rate: Column) -> Column:
        predicted = state["level"] + state["trend"]
        error = rate - predicted
        return build_state(
            state["squared_errors"] + error * error,
            predicted + alpha * error,
            state["trend"] + alpha * beta * error,
        )

    # The level is initialised to the first rate, so the first update has zero error and is a no-op.
    return F.aggregate(
        rates, build_state(F.lit(0.0), rates[0], F.lit(0.0)), update_state
    )


def rate_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each provider's rate for the next seven days, to plan when to exchange currency."""
    return forecast_rate_trends(market_series(spark, data_dir))
