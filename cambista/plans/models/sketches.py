"""Approximate aggregates using sketches, built per partition and shuffled instead of raw rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cambista.functions.columns import has_text
from cambista.functions.times import utc_date
from cambista.operators.ordered import SlicedWindow, running_aggregate
from cambista.plans.inputs import read_archived_donations, load_converted_donations
from cambista.sources.workspace import materialize

# 2**15 registers give a standard error of about 0.6%.
_HLL_LG_CONFIG_K = 15
# A quantile's relative rank error is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 5000

PERCENTILES = (10, 50, 90, 99)


def estimate_distinct_ids(donations: DataFrame) -> DataFrame:
    """Estimate daily, trailing seven-day and cumulative distinct id counts per received date."""
    daily_sketches = materialize(
        donations.where(has_text("donation_id"))
        .groupBy(utc_date("received_at").alias("received_date"))
        .agg(
            F.count("*").alias("n_deliveries"),
            F.hll_sketch_agg("donation_id", _HLL_LG_CONFIG_K).alias("day"),
        )
    )
    window_end_dates = F.explode(
        F.sequence("received_date", F.date_add("received_date", 6))
    )
    weekly_sketches = (
        daily_sketches.select(window_end_dates.alias("received_date"), "day")
        .groupBy("received_date")
        .agg(F.hll_union_agg("day").alias("week"))
    )
    cumulative_sketches = SlicedWindow(daily_sketches, [], ["received_date"]).scan(
        daily_sketches, total=running_aggregate(F.hll_union_agg, _union_sketches, "day")
    )
    periods = "day", "week", "total"
    estimates = (
        F.hll_sketch_estimate(period).alias(f"{period}_distinct") for period in periods
    )
    return cumulative_sketches.join(weekly_sketches, "received_date").select(
        "received_date", "n_deliveries", *estimates
    )


def _union_sketches(sketch: Column, other: Column) -> Column:
    # A union over no rows gives an empty sketch with Spark's default lgConfigK, which can't be
    # merged with ours.
    other = other.cast("binary")
    return F.when(
        F.hll_sketch_estimate(other) > 0, F.hll_union(sketch, other)
    ).otherwise(sketch)


def approx_distinct_donations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, trailing-week and cumulative distinct donations, to monitor redelivery."""
    return estimate_distinct_ids(read_archived_donations(spark, data_dir))


def estimate_donation_quantiles(
    converted_donations: DataFrame, percentiles: tuple[int, ...] = PERCENTILES
) -> DataFrame:
    """Compute approximate USD amount percentiles per donor type. Each is an observed amount."""
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        converted_donations.groupBy("donor_type")
        .agg(
            F.count("*").alias("n_donations"),
            F.percentile_approx("amount_usd", fractions, _PERCENTILE_ACCURACY).alias(
                "amount_usd"
            ),
            F.lit(list(percentiles)).alias("percentile"),
        )
        .select(
            "donor_type",
            "n_donations",
            F.inline(F.arrays_zip("percentile", "amount_usd")),
        )
        .select("donor_type", "percentile", "n_donations", "amount_usd")
    )


def approx_gift_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of USD donation amounts per donor type over the whole archive."""
    return estimate_donation_quantiles(load_converted_donations(spark, data_dir))
