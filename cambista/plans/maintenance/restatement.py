"""Restate booked USD values after late or corrected quotes arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cambista.functions.money import convert_amount, is_finite_positive
from cambista.functions.times import utc_week
from cambista.operators.bitemporal import known_asof_join
from cambista.operators.conversion import valid_donations, value_donations
from cambista.plans.inputs import read_archives
from cambista.sources.sinks import append_batch
from cambista.sources.versioned import VersionedTable
from cambista.sources.workspace import new_work_folder


def convert_as_of_arrival(donations: DataFrame, quotes: DataFrame) -> DataFrame:
    """Convert each donation to USD using the latest valid quote received by its arrival time."""
    rates = quotes.where(is_finite_positive("blue")).select(
        F.col("timestamp").alias("quote_time"), "provider", "blue", "received_at"
    )
    validated_donations = valid_donations(donations).drop("donation_id", "donor_type")
    return known_asof_join(validated_donations, rates).select(
        "record_id",
        "campaign_id",
        "blue",
        convert_amount("amount_ars", "blue").alias("amount_usd"),
        utc_week("timestamp").alias("event_week"),
    )


def find_rate_corrections(
    booked: DataFrame, donations: DataFrame, quotes: DataFrame
) -> DataFrame:
    """Return donations whose booked rate is missing or differs from the rate using all quotes."""
    final_values = value_donations(donations, quotes)
    booked_values = booked.select(
        "record_id",
        F.col("blue").alias("booked_blue"),
        F.col("amount_usd").alias("booked_usd"),
    )
    return (
        final_values.join(booked_values, "record_id", "left")
        .where(~F.col("blue").eqNullSafe(F.col("booked_blue")))
        .select(
            "record_id",
            "campaign_id",
            "booked_blue",
            F.col("blue").alias("final_blue"),
            "booked_usd",
            F.col("amount_usd").alias("final_usd"),
            utc_week("timestamp").alias("event_week"),
        )
    )


def run_restatement(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Update the versioned table ``values`` in `output` using all available quotes.

    The first run books the values as of arrival. Each run logs its corrections under
    ``corrections``, upserts them into the table and returns them; a repeated run finds none.
    """
    donations, quotes = read_archives(spark, data_dir)
    table = VersionedTable(spark, f"{output}/values", partition_by="event_week")
    if table.version is None:
        table.replace(convert_as_of_arrival(donations, quotes), version=0)
    version = table.version + 1
    corrections = find_rate_corrections(table.read(), donations, quotes)
    logged_corrections = append_batch(corrections, f"{output}/corrections", version)
    restated = logged_corrections.drop("booked_blue", "booked_usd").withColumnsRenamed(
        {"final_blue": "blue", "final_usd": "amount_usd"}
    )
    table.upsert(restated, ["record_id"], version)
    return logged_corrections.drop("event_week")


def restate_after_late_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived donations whose USD value changes due to late or corrected quotes."""
    return run_restatement(spark, data_dir, new_work_folder(spark, "restatement"))
