"""Data quality reports on incomplete, duplicate, conflicting and late archived deliveries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cambista import schemas
from cambista.functions.columns import has_text
from cambista.functions.money import is_finite_positive
from cambista.functions.times import micros, micros_between, utc_date
from cambista.operators.conversion import valid_donations
from cambista.operators.matching import DONATION_DELAY, QUOTE_DELAY
from cambista.operators.ordered import SlicedWindow, previous
from cambista.operators.quantiles import discrete_percentile, add_group_rank
from cambista.plans.inputs import read_archived_donations, read_archives
from cambista.sources.tables import read_table

RESUBMISSION_WINDOW = "1 minute"


def count_daily_rule_violations(donations: DataFrame) -> DataFrame:
    """Count violations of each quality rule by arrival date. A row may violate several rules."""
    dated = donations.withColumn("received_date", utc_date("received_at"))
    is_valid_donor_type = F.col("donor_type").isin(*schemas.DONOR_TYPES)
    daily_counts = dated.groupBy("received_date").agg(
        F.count("*").alias("n_rows"),
        F.count_if(~has_text("donation_id")).alias("n_no_id"),
        F.count_if(~has_text("campaign_id")).alias("n_no_campaign"),
        F.count_if(F.col("timestamp").isNull()).alias("n_no_time"),
        F.count_if(~is_finite_positive("amount_ars")).alias("n_bad_amount"),
        (F.count("*") - F.count_if(is_valid_donor_type)).alias("n_bad_donor_type"),
    )
    new_id_counts = (
        dated.where(has_text("donation_id"))
        .groupBy("donation_id")
        .agg(F.min("received_date").alias("received_date"))
        .groupBy("received_date")
        .agg(F.count("*").alias("n_new_ids"))
    )
    n_repeats = F.col("n_rows") - F.col("n_no_id") - F.coalesce("n_new_ids", F.lit(0))
    return daily_counts.join(new_id_counts, "received_date", "left").select(
        *daily_counts.columns, n_repeats.alias("n_repeats")
    )


def daily_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many archived donations violate each quality rule, by arrival date."""
    return count_daily_rule_violations(read_archived_donations(spark, data_dir))


def find_conflicting_ids(deliveries: DataFrame) -> DataFrame:
    """Return donation IDs delivered with conflicting values, and the columns that differ."""
    value_cols = ["amount_ars", "campaign_id", "donor_type", "event_time"]

    def differs(name: str) -> Column:
        return (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)

    versions = (
        deliveries.where(has_text("donation_id"))
        .groupBy("donation_id", *value_cols)
        .agg(
            F.count("*").alias("n_deliveries"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )
    return (
        versions.groupBy("donation_id")
        .agg(
            F.sum("n_deliveries").alias("n_deliveries"),
            F.count("*").alias("n_versions"),
            F.concat_ws(
                ",", *(F.when(differs(name), name) for name in value_cols)
            ).alias("differing"),
            F.min("first_received").alias("first_received"),
            F.max("last_received").alias("last_received"),
        )
        .where(F.col("n_versions") > 1)
    )


def conflicting_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report donation IDs redelivered with conflicting values, which deduplication hides."""
    return find_conflicting_ids(read_table(spark, data_dir, "donation_history"))


def find_resubmitted_donations(donations: DataFrame) -> DataFrame:
    """Return donations that duplicate an earlier one under a different ID within a minute.

    Redeliveries are not resubmissions, so only the first delivery of each ID is compared.
    """
    match_keys = ["campaign_id", "donor_type", "amount_ars"]

    def filter_candidates(df: DataFrame) -> DataFrame:
        return valid_donations(df).where(F.col("campaign_id").isNotNull())

    first_deliveries = (
        donations.where(has_text("donation_id"))
        .groupBy("donation_id")
        .agg(
            F.min(F.struct("received_at", "record_id", "timestamp", *match_keys)).alias(
                "first"
            )
        )
        .select("first.*")
    )
    paired = SlicedWindow(
        filter_candidates(donations), match_keys, ["timestamp", "record_id"]
    ).scan(
        filter_candidates(first_deliveries),
        earlier=previous(F.struct("record_id", "timestamp")),
    )
    gap = micros_between("earlier.timestamp", "timestamp")
    return paired.where(gap <= micros(RESUBMISSION_WINDOW)).select(
        "record_id",
        F.col("earlier.record_id").alias("previous_record_id"),
        "campaign_id",
        "amount_ars",
        gap.alias("gap_micros"),
    )


def double_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report likely double submissions: donations repeated under a new ID within a minute."""
    return find_resubmitted_donations(read_archived_donations(spark, data_dir))


def compute_daily_delay_percentiles(
    deliveries: DataFrame, allowed_lateness: str
) -> DataFrame:
    """Compute exact percentiles of the delay from event time to arrival, by arrival date."""
    delays = deliveries.where(F.col("timestamp").isNotNull()).withColumns(
        {
            "received_date": utc_date("received_at"),
            "delay": micros_between("timestamp", "received_at"),
        }
    )
    return (
        add_group_rank(delays, ["received_date"], "delay")
        .groupBy("received_date")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("delay") < 0).alias("n_ahead"),
            F.count_if(F.col("delay") > micros(allowed_lateness)).alias("n_late"),
            *(
                discrete_percentile("delay", p).alias(f"p{p}_micros")
                for p in (50, 95, 99)
            ),
            F.max("delay").alias("max_micros"),
        )
    )


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily arrival delays of donations and quotes with their watermark delays."""
    donations, quotes = read_archives(spark, data_dir)

    def profile(name: str, deliveries: DataFrame, allowed_lateness: str) -> DataFrame:
        return compute_daily_delay_percentiles(deliveries, allowed_lateness).select(
            F.lit(name).alias("source_table"), "*"
        )

    return profile("donation_history", donations, DONATION_DELAY).unionByName(
        profile("quote_history", quotes, QUOTE_DELAY)
    )
