"""Find USD values that pass the quality filter but are distorted by rate spikes or duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cambista.functions.columns import has_text, sum_or_zero
from cambista.functions.money import convert_amount
from cambista.operators.conversion import valid_donations
from cambista.operators.sliding import add_trailing_median
from cambista.operators.temporal import asof_join
from cambista.operators.timeline import deduplicate_rates
from cambista.plans.inputs import read_archives, load_converted_donations
from cambista.plans.rates.anomalies import SPIKE_WINDOW, is_spike
from cambista.sources.workspace import materialize


def find_spike_affected_donations(donations: DataFrame, quotes: DataFrame) -> DataFrame:
    """Value donations whose latest quote is a spike at both that rate and the trailing median."""
    rates = deduplicate_rates(quotes).withColumn("feed", F.lit(0))
    with_median = materialize(
        add_trailing_median(rates, "feed", "quote_time", "blue", SPIKE_WINDOW)
    )
    return (
        asof_join(valid_donations(donations), with_median, tie_break=[])
        .where(is_spike())
        .select(
            "record_id",
            "campaign_id",
            "quote_time",
            "blue",
            F.col("median_before").alias("median_blue"),
            convert_amount("amount_ars", "blue").alias("amount_usd"),
            convert_amount("amount_ars", "median_before").alias("plausible_usd"),
        )
    )


def spike_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report archived donations converted at an outlier rate, with an estimated true value."""
    return find_spike_affected_donations(*read_archives(spark, data_dir))


def find_overcounted_totals(converted: DataFrame) -> DataFrame:
    """Return campaigns inflated by duplicates, with totals before and after deduplication.

    Deduplication keeps the first converted delivery of each ID and all rows without an ID.
    """
    columns = ["campaign_id", "amount_usd"]
    deduplicated = (
        converted.where(has_text("donation_id"))
        .groupBy("donation_id")
        .agg(
            F.min_by(F.struct(columns), F.struct("received_at", "record_id")).alias(
                "first"
            )
        )
        .select("first.*")
        .unionByName(converted.where(~has_text("donation_id")).select(columns))
        .withColumnRenamed("amount_usd", "once_usd")
    )
    return (
        converted.select(columns)
        .unionByName(deduplicated, allowMissingColumns=True)
        .groupBy("campaign_id")
        .agg(
            F.count("amount_usd").alias("n_deliveries"),
            F.count("once_usd").alias("n_donations"),
            F.sum("amount_usd").alias("delivered_usd"),
            sum_or_zero("once_usd").alias("donated_usd"),
        )
        .where(F.col("n_deliveries") > F.col("n_donations"))
    )


def redelivery_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much redelivered donations inflate each campaign's count and USD total."""
    return find_overcounted_totals(load_converted_donations(spark, data_dir))
