"""Campaign leaderboards, donation size statistics and peak donation windows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cambista.functions.times import micros
from cambista.operators.lookup import null_safe_join, lookup_join
from cambista.operators.ordered import SlicedWindow, remaining_sum, running_sum
from cambista.operators.quantiles import (
    GROUP_SIZE,
    RANK,
    interpolated_percentile,
    add_group_rank,
)
from cambista.operators.temporal import BUCKET, ENTERS, OFFSET, explode_window_events
from cambista.plans.campaigns.progress import daily_totals
from cambista.plans.inputs import load_converted_donations
from cambista.sources.workspace import materialize


def build_leaderboard(converted: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's top campaigns by USD, with their share and previous-day rank.

    This avoids a full sort of each day. Spark limits a filtered ``row_number`` to the top rows
    before the shuffle, and the previous rank is computed by counting the campaigns ranked ahead.
    """
    sort_key = F.struct((-F.round("day_usd", 6)).alias("shortfall"), "campaign_id")
    totals = materialize(
        daily_totals(converted.where(F.col("campaign_id").isNotNull())).select(
            "event_date", "campaign_id", "day_usd", sort_key.alias("standing")
        )
    )
    rank = F.row_number().over(Window.partitionBy("event_date").orderBy("standing"))
    leaders = materialize(
        totals.withColumn("place", rank).where(F.col("place") <= top_n)
    )
    prev_totals = totals.withColumn("event_date", F.date_add("event_date", 1))
    prev_sort_keys = prev_totals.join(
        leaders, ["event_date", "campaign_id"], "left_semi"
    ).select("event_date", F.col("standing").alias("leader"))
    ranks_at_or_above = F.col("standing") <= F.col("leader")
    prev_ranks = (
        lookup_join(
            prev_totals,
            materialize(prev_sort_keys),
            ["event_date"],
            condition=ranks_at_or_above,
        )
        .groupBy("event_date", F.col("leader.campaign_id").alias("campaign_id"))
        .agg(F.count("*").cast("int").alias("previous_place"))
    )
    overall_totals = totals.groupBy("event_date").agg(F.sum("day_usd").alias("all_usd"))
    return (
        leaders.join(overall_totals, "event_date")
        .join(prev_ranks, ["event_date", "campaign_id"], "left")
        .select(
            "event_date",
            "place",
            "campaign_id",
            "day_usd",
            F.try_divide("day_usd", "all_usd").alias("day_share"),
            "previous_place",
        )
    )


def daily_campaign_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's top ten campaigns by USD, with their share and previous-day rank."""
    return build_leaderboard(load_converted_donations(spark, data_dir))


def get_largest_donations(converted: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each campaign's `top_n` largest donations and their share of its total.

    Spark limits a filtered ``row_number`` to the top rows before the shuffle, so each task
    shuffles at most `top_n` rows per campaign.
    """
    window = Window.partitionBy("campaign_id").orderBy(
        F.desc("amount_usd"), "record_id"
    )
    largest = converted.withColumn("place", F.row_number().over(window)).where(
        F.col("place") <= top_n
    )
    totals = converted.groupBy("campaign_id").agg(
        F.sum("amount_usd").alias("total_usd")
    )
    return null_safe_join(largest, totals, ["campaign_id"]).select(
        "campaign_id",
        "place",
        "record_id",
        "donor_type",
        "amount_usd",
        F.try_divide("amount_usd", "total_usd").alias("campaign_share"),
    )


def largest_gifts_per_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each campaign's three largest donations in USD and their share of its total."""
    return get_largest_donations(load_converted_donations(spark, data_dir))


def compute_donation_size_stats(converted: DataFrame) -> DataFrame:
    """Compute exact donation size percentiles and the top decile's USD share per campaign."""
    is_top_decile = (F.col(GROUP_SIZE) - F.col(RANK)) * 10 < F.col(GROUP_SIZE)
    top_decile_usd = F.sum(F.when(is_top_decile, F.col("amount_usd")))
    return (
        add_group_rank(converted, ["campaign_id"], "amount_usd")
        .groupBy("campaign_id")
        .agg(
            F.count("*").alias("n_donations"),
            *(
                interpolated_percentile("amount_usd", p).alias(f"p{p}_usd")
                for p in (25, 50, 90)
            ),
            F.try_divide(top_decile_usd, F.sum("amount_usd")).alias("top_tenth_share"),
        )
    )


def gift_size_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each campaign's exact donation size percentiles and top-decile share."""
    return compute_donation_size_stats(load_converted_donations(spark, data_dir))


def find_peak_window(converted: DataFrame, duration: str = "24 hours") -> DataFrame:
    """Find each campaign's sliding window with the most donations, taking the earliest on ties.

    Each window ends at a donation. With time split into buckets of size `duration`, a window
    contains the current bucket's donations so far and the previous bucket's unexpired donations.
    Both are running totals, so the cost is independent of the window size.
    """
    donations = converted.select("campaign_id", "record_id", "timestamp", "amount_usd")
    events = explode_window_events(donations, "timestamp", duration)
    is_entry, usd = F.col(ENTERS), F.col("amount_usd")
    totals = SlicedWindow(
        events, ["campaign_id", BUCKET], [OFFSET, ENTERS, "record_id"]
    ).scan(
        events,
        n_own=running_sum(is_entry.cast("int")),
        own_usd=running_sum(F.when(is_entry, usd)),
        n_earlier=remaining_sum((~is_entry).cast("int")),
        earlier_usd=remaining_sum(F.when(~is_entry, usd)),
    )
    window_stats = F.struct(
        (-F.col("n_own") - F.col("n_earlier")).alias("fewness"),
        F.timestamp_micros(F.col(BUCKET) * micros(duration) + F.col(OFFSET)).alias(
            "end"
        ),
        (F.col("own_usd") + F.col("earlier_usd")).alias("usd"),
    )
    return (
        totals.where(is_entry)
        .groupBy("campaign_id")
        .agg(F.min(window_stats).alias("peak"), F.sum(usd).alias("total_usd"))
        .select(
            "campaign_id",
            F.col("peak.end").alias("window_end"),
            (-F.col("peak.fewness")).alias("n_donations"),
            F.col("peak.usd").alias("window_usd"),
            F.try_divide("peak.usd", "total_usd").alias("campaign_share"),
        )
    )


def campaign_peak_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each campaign's 24-hour window with the most donations, and its USD total."""
    return find_peak_window(load_converted_donations(spark, data_dir))
