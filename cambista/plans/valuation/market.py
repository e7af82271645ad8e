"""Convert donations at the best rate across all providers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cambista.functions.money import convert_amount
from cambista.functions.times import micros
from cambista.operators.conversion import valid_donations
from cambista.operators.envelope import lower_envelope
from cambista.operators.market import MarketSeries
from cambista.operators.periods import START, period_join
from cambista.operators.temporal import MAX_QUOTE_AGE
from cambista.plans.inputs import read_archived_donations, market_series


def convert_at_best_offer(donations: DataFrame, market: MarketSeries) -> DataFrame:
    """Convert donations at the lowest `blue` among providers' latest quotes in the preceding hour.

    Ties are broken by latest quote time, then highest ID. The best offer is precomputed per time
    period, so cost scales with donations plus quotes rather than donations times providers.
    """
    offer = F.struct(
        F.col("blue").alias("price"),
        (-F.col(START)).alias("earliness"),
        F.bitwise_not("quote_id").alias("inverted_id"),
        "provider",
    )
    offers = market.in_force(micros(MAX_QUOTE_AGE) + 1).withColumn("offer", offer)
    return period_join(
        valid_donations(donations), lower_envelope(offers), "timestamp"
    ).select(
        "record_id",
        "n_offers",
        F.bitwise_not("offer.inverted_id").alias("quote_id"),
        "offer.provider",
        F.col("offer.price").alias("best_blue"),
        convert_amount("amount_ars", "offer.price").alias("best_usd"),
    )


def best_market_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each archived donation at the lowest rate in effect across all providers."""
    return convert_at_best_offer(
        read_archived_donations(spark, data_dir), market_series(spark, data_dir)
    )
