"""Readers for the data directory's tables, prepared as common report inputs."""

from pyspark.sql import DataFrame, SparkSession

from cambista import schemas
from cambista.operators.conversion import archive_to_decoded, value_donations
from cambista.operators.market import MarketSeries
from cambista.sources.tables import read_table


def read_raw_messages(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the recorded messages from the donation and quote topics."""
    return (
        read_table(spark, data_dir, schemas.DONATION_TOPIC),
        read_table(spark, data_dir, schemas.QUOTE_TOPIC),
    )


def read_archived_donations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all archived donation deliveries, with event time in `timestamp`."""
    return archive_to_decoded(read_table(spark, data_dir, "donation_history"))


def read_archived_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all archived quotes from the conversion rate feed, with event time in `timestamp`."""
    return archive_to_decoded(read_table(spark, data_dir, "quote_history"))


def read_archives(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the archived donations and quotes."""
    return read_archived_donations(spark, data_dir), read_archived_quotes(
        spark, data_dir
    )


def load_converted_donations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived donations that have a valid amount and quote, adding `amount_usd`."""
    return value_donations(*read_archives(spark, data_dir))


def read_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the registered campaigns, with their goals and dates."""
    return read_table(spark, data_dir, "campaigns")


def market_series(spark: SparkSession, data_dir: str) -> MarketSeries:
    """Read the other market providers' quotes as a `MarketSeries`."""
    return MarketSeries(read_table(spark, data_dir, "market_quotes"))
