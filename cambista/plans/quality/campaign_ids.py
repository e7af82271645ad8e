"""Referential integrity checks and suggested corrections for donation campaign ids."""

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cambista.functions.columns import has_text, sum_or_zero
from cambista.functions.money import is_finite_positive
from cambista.operators.lookup import lookup_join
from cambista.operators.spelling import find_nearest_words
from cambista.plans.inputs import read_archived_donations, read_campaigns
from cambista.sources.workspace import materialize


def find_campaign_reference_errors(
    donations: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Aggregate donations whose campaign is missing, unknown or not open, by id and problem."""
    campaign_dates = campaigns.select(
        "campaign_id", "opens_at", "closes_at", F.lit(True).alias("known")
    )
    problem = (
        F.when(~has_text("campaign_id"), "missing")
        .when(F.col("known").isNull(), "unknown")
        .when(F.col("timestamp") < F.col("opens_at"), "before_open")
        .when(F.col("timestamp") >= F.col("closes_at"), "after_close")
    )
    return (
        lookup_join(donations, campaign_dates, ["campaign_id"], "left")
        .where(problem.isNotNull())
        .groupBy("campaign_id", problem.alias("problem"))
        .agg(
            F.count("*").alias("n_rows"),
            sum_or_zero("amount_ars", is_finite_positive("amount_ars")).alias(
                "total_ars"
            ),
        )
    )


def campaign_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise archived donations that match no registered campaign or fall outside its dates."""
    donations = read_archived_donations(spark, data_dir)
    return find_campaign_reference_errors(donations, read_campaigns(spark, data_dir))


def suggest_campaign_ids(donations: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Fuzzy-match each unregistered id, trimmed and lower-cased, to the nearest registered id."""
    normalized_id = F.translate(
        F.trim("campaign_id"), string.ascii_uppercase, string.ascii_lowercase
    )
    unmatched_ids = materialize(
        donations.where(F.col("campaign_id").isNotNull())
        .groupBy("campaign_id")
        .agg(F.count("*").alias("n_rows"))
        .join(campaigns, "campaign_id", "left_anti")
        .withColumn("text", normalized_id)
    )
    registered_ids = campaigns.select(F.col("campaign_id").alias("word"))
    matches = materialize(
        find_nearest_words(unmatched_ids.select("text").distinct(), registered_ids)
    )
    return lookup_join(unmatched_ids, matches, ["text"], "left").select(
        "campaign_id",
        "n_rows",
        F.col("word").alias("matched_id"),
        "distance",
        F.coalesce("n_words", F.lit(0)).alias("n_candidates"),
    )


def repair_campaign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match misspelt ids in the archive to registered campaigns so donations can be attributed."""
    donations = read_archived_donations(spark, data_dir)
    return suggest_campaign_ids(donations, read_campaigns(spark, data_dir))
