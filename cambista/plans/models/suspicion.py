"""Anomaly scores for hourly donation activity that resembles card testing or money laundering.

Card testing shows up as a burst of small donations. Laundering shows up as donations far larger
than usual for the campaign, often anonymous or outside its active dates. Each hour is compared with
its campaign's baseline on these signals. A high score calls for review but doesn't prove fraud: a
radio appeal can produce a similar pattern.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cambista.functions.times import bucket_index, bucket_start, interval
from cambista.operators.conversion import valid_donations
from cambista.plans.inputs import read_archived_donations, read_campaigns
from cambista.sources.workspace import materialize

# Weight, in hours, of the global mean in each campaign's baseline. The shrinkage keeps a small
# campaign's few hours from dominating its baseline.
_PRIOR_HOURS = 10
_MIN_SIZE_VARIANCE = 0.01


def aggregate_campaign_hours(donations: DataFrame) -> DataFrame:
    """Aggregate donation count, size and anonymous share per campaign and non-empty clock hour."""
    log_amount = F.ln("amount_ars")
    return (
        valid_donations(donations)
        .where(F.col("campaign_id").isNotNull())
        .groupBy("campaign_id", bucket_index("timestamp", "1 hour").alias("hour"))
        .agg(
            F.count("*").alias("n_donations"),
            F.sum("amount_ars").alias("total_ars"),
            F.avg(log_amount).alias("size"),
            F.avg(log_amount * log_amount).alias("squared_size"),
            (F.count_if(F.col("donor_type") == "anonymous") / F.count("*")).alias(
                "anonymity"
            ),
        )
        .withColumn("volume", F.ln("n_donations"))
    )


def score_hours(donations: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Score each campaign's hours and rank them within the campaign, most suspicious first.

    Each `_z` column is the number of standard errors above the campaign's baseline. Hours are
    weighted equally in the baseline, so a burst of donations can't dominate it.
    """
    hourly_stats = materialize(aggregate_campaign_hours(donations))
    metrics = ["volume", "size", "squared_size", "anonymity"]
    global_means = (
        hourly_stats.agg(*(F.avg(metric).alias(metric) for metric in metrics))
        .fillna(0)
        .collect()[0]
    )
    campaign_window = Window.partitionBy("campaign_id")

    def baseline(metric: str) -> Column:
        other_hours_sum = F.sum(metric).over(campaign_window) - F.col(metric)
        n_other_hours = F.count("*").over(campaign_window) - 1
        return (other_hours_sum + _PRIOR_HOURS * global_means[metric]) / (
            n_other_hours + _PRIOR_HOURS
        )

    n = F.col("n_donations")
    expected_count = F.exp(baseline("volume"))
    variance = F.greatest(
        baseline("squared_size") - baseline("size") ** 2, F.lit(_MIN_SIZE_VARIANCE)
    )
    anonymity_delta = F.asin(F.sqrt("anonymity")) - F.asin(
        F.sqrt(_clip_to_unit_interval(baseline("anonymity")))
    )
    z_scores = hourly_stats.select(
        "campaign_id",
        bucket_start("hour", "1 hour").alias("hour_start"),
        "n_donations",
        "total_ars",
        # Variance-stabilising transforms: square root for counts, arcsine square root for shares.
        (2 * (F.sqrt(n) - F.sqrt(expected_count))).alias("volume_z"),
        ((F.col("size") - baseline("size")) * F.sqrt(n / variance)).alias("size_z"),
        (2 * F.sqrt(n) * anonymity_delta).alias("anonymity_z"),
    )
    campaign_dates = campaigns.select(
        "campaign_id", "opens_at", "closes_at", F.lit(True).alias("known")
    )
    is_outside_dates = (
        F.col("known").isNull()
        | (F.col("hour_start") + interval("1 hour") <= F.col("opens_at"))
        | (F.col("hour_start") >= F.col("closes_at"))
    )
    card_testing_score = F.sqrt(
        _positive_part(F.col("volume_z")) * _positive_part(-F.col("size_z"))
    )
    risk_multiplier = (
        1 + _positive_part(F.col("anonymity_z")) + F.col("outside_dates").cast("int")
    )
    rank_window = campaign_window.orderBy(F.desc("score"), "hour_start")
    return (
        z_scores.join(campaign_dates, "campaign_id", "left")
        .select(
            *z_scores.columns,
            F.coalesce(is_outside_dates, F.lit(False)).alias("outside_dates")
        )
        .withColumn("card_testing_score", card_testing_score)
        .withColumn(
            "laundering_score",
            F.sqrt(_positive_part(F.col("size_z")) * risk_multiplier),
        )
        .withColumn("score", F.greatest("card_testing_score", "laundering_score"))
        .withColumn("place", F.row_number().over(rank_window))
    )


def _positive_part(score: Column) -> Column:
    return F.greatest(score, F.lit(0.0))


def _clip_to_unit_interval(share: Column) -> Column:
    return F.least(_positive_part(share), F.lit(1.0))


def suspicious_giving_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each campaign's hours by how much they resemble card testing or money laundering."""
    return score_hours(
        read_archived_donations(spark, data_dir), read_campaigns(spark, data_dir)
    )
