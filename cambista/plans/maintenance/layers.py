"""Full refresh of the decoded, converted and aggregated tables from the raw input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cambista import schemas
from cambista.functions.columns import sum_or_zero
from cambista.operators.conversion import value_donations
from cambista.operators.messages import (
    decode_donations,
    decode_quotes,
    encode_messages,
    normalize_responses,
)
from cambista.sources.tables import parquet_scan, table_path, write_table
from cambista.sources.topics import Topic, get_stored_topics
from cambista.sources.workspace import new_work_folder


def campaign_totals(converted: DataFrame) -> DataFrame:
    """Count and sum all donations (in ARS) and those with a rate (in USD) per campaign."""
    return converted.groupBy("campaign_id").agg(
        F.count("*").alias("n_donations"),
        F.sum("amount_ars").alias("total_ars"),
        F.count("amount_usd").alias("n_valued"),
        sum_or_zero("amount_usd").alias("total_usd"),
    )


def run_layers(
    spark: SparkSession, responses: str, donations: Topic, output: str
) -> DataFrame:
    """Write ``quotes``, ``donations``, ``valued_donations`` and ``campaign_totals`` to `output`.

    Each table is built from the persisted upstream tables and fully overwritten, so the job is
    idempotent and safe to rerun after a failure. Returns ``campaign_totals``.
    """
    raw_responses = parquet_scan(spark, responses, schemas.RATE_RESPONSES_SCHEMA)
    quotes = decode_quotes(encode_messages(normalize_responses(raw_responses)))
    decoded = decode_donations(donations.read(spark), keep=["message_id"])
    converted = value_donations(
        write_table(decoded, f"{output}/donations"),
        write_table(quotes, f"{output}/quotes"),
        "left",
    )
    totals = campaign_totals(write_table(converted, f"{output}/valued_donations"))
    return write_table(totals, f"{output}/campaign_totals")


def responses_to_campaign_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild USD totals per campaign from raw provider responses and donation messages."""
    donations, _ = get_stored_topics(data_dir)
    responses = table_path(data_dir, "rate_responses")
    return run_layers(spark, responses, donations, new_work_folder(spark, "layers"))
