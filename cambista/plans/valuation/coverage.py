"""Rate coverage reports: which donations match no rate or multiple rates, and why."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cambista.functions.columns import sum_or_zero
from cambista.functions.times import micros, micros_between, time_bucket, utc_date
from cambista.operators.conversion import (
    POLICIES,
    select_rate_quotes,
    valid_donations,
    valid_quotes,
    value_donations,
    with_latest_rate,
)
from cambista.operators.periods import END, START, period_join
from cambista.operators.temporal import MAX_QUOTE_AGE, asof_join
from cambista.operators.timeline import (
    compute_bucket_totals,
    pair_consecutive_quotes,
    compute_trailing_totals,
)
from cambista.plans.inputs import read_archives

LOOKBACK_MINUTES = (1, 5, 15, 60, 240, 1440)
# Two polling intervals.
OUTAGE_THRESHOLD = "10 minutes"


def find_unconverted_donations(donations: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return donations dropped by the same-minute policy, with the first reason that applies."""
    positive_quotes = select_rate_quotes(quotes).where(F.col("blue") > 0)
    matched = asof_join(donations, positive_quotes, how="left")
    reason = (
        F.when(F.col("timestamp").isNull(), "no_time")
        .when(F.col("amount_ars").isNull() | (F.col("amount_ars") <= 0), "bad_amount")
        .when(F.col("quote_time").isNull(), "no_quote")
        .when(F.col("quote_time") < time_bucket("timestamp"), "other_minute")
    )
    with_reason = matched.select(
        "record_id", "campaign_id", "amount_ars", reason.alias("reason")
    )
    return with_reason.where(F.col("reason").isNotNull())


def lost_donations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report archived donations silently dropped by the same-minute conversion, with the reason."""
    return find_unconverted_donations(*read_archives(spark, data_dir))


def compare_policies(donations: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute donation match counts and USD totals per day and matching policy.

    To avoid join fan-out, each donation looks up the number of quotes a policy would match and the
    sum of their USD-per-ARS rates.
    """
    inverse_rates = valid_quotes(quotes).select(
        "quote_time", (1 / F.col("blue")).alias("usd_per_ars")
    )
    totals_by_policy = {
        "same_minute": compute_bucket_totals(
            inverse_rates, "quote_time", "usd_per_ars", "1 minute"
        ),
        "interval": compute_trailing_totals(
            inverse_rates, "quote_time", "usd_per_ars", MAX_QUOTE_AGE
        ),
    }
    matched = value_donations(donations, quotes, how="left").withColumns(
        {
            "asof_pairs": F.col("blue").isNotNull().cast("long"),
            "asof_usd": F.col("amount_usd"),
        }
    )
    for policy, periods in totals_by_policy.items():
        matched = period_join(matched, periods, "timestamp", "left").select(
            *matched.columns,
            F.coalesce("n", F.lit(0)).alias(f"{policy}_pairs"),
            (F.col("amount_ars") * F.col("total")).alias(f"{policy}_usd"),
        )
    metrics = (
        F.struct(
            F.lit(policy).alias("policy"),
            F.count("*").alias("n_donations"),
            F.count_if(F.col(f"{policy}_pairs") > 0).alias("n_matched"),
            F.count_if(F.col(f"{policy}_pairs") > 1).alias("n_multiple"),
            F.sum(f"{policy}_pairs").alias("n_pairs"),
            sum_or_zero(f"{policy}_usd").alias("total_usd"),
        )
        for policy in POLICIES
    )
    return (
        matched.groupBy(utc_date("timestamp").alias("event_date"))
        .agg(F.array(*metrics).alias("reports"))
        .select("event_date", F.inline("reports"))
    )


def join_policy_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many archived donations each matching policy drops or duplicates per day."""
    return compare_policies(*read_archives(spark, data_dir))


def compute_lookback_coverage(
    donations: DataFrame,
    quotes: DataFrame,
    lookback_minutes: tuple[int, ...] = LOOKBACK_MINUTES,
) -> DataFrame:
    """Return one row per lookback window with the donation count and ARS total it covers."""
    max_lookback = f"{max(lookback_minutes)} minutes"
    matched = with_latest_rate(
        valid_donations(donations), quotes, max_age=max_lookback, how="left"
    )
    quote_age = micros_between("quote_time", "timestamp")

    def build_metrics(minutes: int) -> Column:
        is_covered = F.coalesce(quote_age <= micros(f"{minutes} minutes"), F.lit(False))
        return F.struct(
            F.lit(minutes).alias("max_age_minutes"),
            F.count("*").alias("n_donations"),
            F.count_if(is_covered).alias("n_covered"),
            sum_or_zero("amount_ars", is_covered).alias("covered_ars"),
            sum_or_zero("amount_ars", ~is_covered).alias("uncovered_ars"),
        )

    metrics = F.array(*map(build_metrics, lookback_minutes))
    return matched.agg(metrics.alias("reports")).select(F.inline("reports"))


def lookback_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how rate coverage of archived donations changes with the maximum quote age."""
    return compute_lookback_coverage(*read_archives(spark, data_dir))


def aggregate_donations_by_outage(donations: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return each long gap between valid quotes, with totals for donations strictly inside it."""
    outages = (
        pair_consecutive_quotes(quotes)
        .where(micros_between("before_time", "after_time") > micros(OUTAGE_THRESHOLD))
        .select(
            F.col("before_time").alias("gap_start"),
            F.col("after_time").alias("gap_end"),
        )
    )
    outage_periods = outages.select(
        (F.unix_micros("gap_start") + 1).alias(START),
        F.unix_micros("gap_end").alias(END),
        "gap_start",
    )
    is_quote_expired = micros_between("gap_start", "timestamp") > micros(MAX_QUOTE_AGE)
    outage_totals = (
        period_join(valid_donations(donations), outage_periods, "timestamp")
        .groupBy("gap_start")
        .agg(
            F.count("*").alias("n_donations"),
            F.sum("amount_ars").alias("total_ars"),
            F.count_if(is_quote_expired).alias("n_unquoted"),
            sum_or_zero("amount_ars", is_quote_expired).alias("unquoted_ars"),
        )
    )
    return outages.join(outage_totals, "gap_start", "left").fillna(0)


def outage_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quote feed outages with totals for the archived donations made during each."""
    return aggregate_donations_by_outage(*read_archives(spark, data_dir))
