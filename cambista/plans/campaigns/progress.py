"""Campaign fundraising progress over time, in USD."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cambista.functions.columns import sum_or_zero
from cambista.functions.money import is_finite_positive
from cambista.functions.times import (
    floor_div,
    micros,
    micros_between,
    utc_date,
    utc_week,
)
from cambista.operators.conversion import value_donations
from cambista.operators.lookup import fits_broadcast, lookup_join
from cambista.operators.ordered import SlicedWindow, running_max, running_sum
from cambista.plans.inputs import (
    read_archives,
    read_campaigns,
    load_converted_donations,
)
from cambista.sources.workspace import materialize


def compute_goal_progress(
    donations: DataFrame, quotes: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Compute each registered campaign's totals, share of goal raised and time the goal was met.

    Campaign rows are unioned with donations to avoid a join. Their null timestamps sort them
    before the campaign's donations.
    """
    valid_goal = F.when(is_finite_positive("goal_usd"), F.col("goal_usd"))
    goals = campaigns.select(
        "campaign_id", "goal_usd", F.lit(True).alias("is_registered")
    )
    running_totals = SlicedWindow(
        donations, ["campaign_id"], ["timestamp", "record_id"]
    ).scan(
        value_donations(donations, quotes).unionByName(goals, allowMissingColumns=True),
        raised_usd=running_sum("amount_usd"),
        target_usd=running_max(valid_goal),
    )
    is_goal_reached = F.col("raised_usd") >= F.col("target_usd")
    totals = running_totals.groupBy("campaign_id").agg(
        F.max("goal_usd").alias("goal_usd"),
        F.count("amount_usd").alias("n_donations"),
        sum_or_zero("amount_ars").alias("total_ars"),
        sum_or_zero("amount_usd").alias("total_usd"),
        (sum_or_zero("amount_usd") / F.max("target_usd")).alias("goal_share"),
        F.min(F.when(is_goal_reached, F.col("timestamp"))).alias("reached_at"),
        F.bool_or("is_registered").alias("is_registered"),
    )
    return totals.where("is_registered").drop("is_registered")


def campaign_goal_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each campaign's archived USD total against its goal, and when the goal was met."""
    return compute_goal_progress(
        *read_archives(spark, data_dir), read_campaigns(spark, data_dir)
    )


def daily_totals(converted: DataFrame) -> DataFrame:
    """Aggregate donation counts and ARS and USD totals by campaign and UTC date."""
    return converted.groupBy(
        "campaign_id", utc_date("timestamp").alias("event_date")
    ).agg(
        F.count("*").alias("n_donations"),
        F.sum("amount_ars").alias("day_ars"),
        F.sum("amount_usd").alias("day_usd"),
    )


def compute_running_totals(converted: DataFrame) -> DataFrame:
    """Return `daily_totals` with rolling seven-calendar-day and cumulative USD totals."""
    campaign_window = Window.partitionBy("campaign_id").orderBy(
        F.unix_date("event_date")
    )
    return daily_totals(converted).withColumns(
        {
            "week_usd": F.sum("day_usd").over(campaign_window.rangeBetween(-6, 0)),
            "running_usd": F.sum("day_usd").over(campaign_window),
        }
    )


def campaign_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each campaign's daily, rolling seven-day and cumulative USD totals."""
    return compute_running_totals(load_converted_donations(spark, data_dir))


def compute_cohort_curves(converted: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Compute daily USD and cumulative USD per campaign, by launch week and days since launch."""
    launches = campaigns.select("campaign_id", "opens_at").dropna(subset="opens_at")
    cohort_week = utc_week("opens_at").alias("cohort_week")
    age_micros = micros_between("opens_at", "timestamp")
    daily_cohort_totals = (
        lookup_join(converted, launches, ["campaign_id"], condition=age_micros >= 0)
        .groupBy(
            cohort_week,
            floor_div(age_micros, micros("1 day")).cast("int").alias("age_days"),
        )
        .agg(
            F.count_distinct("campaign_id").alias("n_active"),
            F.sum("amount_usd").alias("day_usd"),
        )
    )
    cohort_sizes = launches.groupBy(cohort_week).agg(F.count("*").alias("n_campaigns"))
    cumulative_usd = F.sum("day_usd").over(
        Window.partitionBy("cohort_week").orderBy("age_days")
    )
    return daily_cohort_totals.join(cohort_sizes, "cohort_week").select(
        "cohort_week",
        "age_days",
        "n_campaigns",
        "n_active",
        "day_usd",
        (cumulative_usd / F.col("n_campaigns")).alias("usd_per_campaign"),
    )


def launch_cohort_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the USD raised by each weekly launch cohort, by days since launch."""
    return compute_cohort_curves(
        load_converted_donations(spark, data_dir), read_campaigns(spark, data_dir)
    )


def build_donation_cube(converted: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Aggregate USD by cause, donor type and week, with all subtotals.

    `rolled_up` is the grouping ID: bit values 4, 2 and 1 mark cause, donor type and week as rolled
    up. The input is pre-aggregated to the finest grain, so the cube's eightfold expansion applies
    to groups rather than individual donations.
    """
    dimensions = ["cause", "donor_type", "week_start"]
    agg_exprs = F.sum("n").alias("n"), F.sum("usd").alias("usd")
    facts = converted.withColumns(
        {"week_start": utc_week("timestamp"), "n": F.lit(1), "usd": F.col("amount_usd")}
    )
    causes = campaigns.select("campaign_id", "cause")
    can_broadcast = fits_broadcast(causes)
    if not can_broadcast:
        # Pre-aggregate to reduce the data shuffled by the join.
        facts = facts.groupBy("campaign_id", "donor_type", "week_start").agg(*agg_exprs)
        facts = materialize(facts)
    with_causes = lookup_join(
        facts, causes, ["campaign_id"], "left", fits=can_broadcast
    )
    base_totals = with_causes.groupBy(*dimensions).agg(*agg_exprs)
    return base_totals.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("n").alias("n_donations"),
        F.sum("usd").alias("total_usd"),
        (F.sum("usd") / F.sum("n")).alias("mean_usd"),
    )


def cause_donor_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report archived donations in USD by cause, donor type and week, with all subtotals."""
    return build_donation_cube(
        load_converted_donations(spark, data_dir), read_campaigns(spark, data_dir)
    )
