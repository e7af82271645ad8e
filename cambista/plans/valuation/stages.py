"""Intermediate stages of the conversion pipeline, for debugging lost or incorrect records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cambista import schemas
from cambista.functions.money import convert_amount
from cambista.functions.times import event_time, time_bucket, within_age
from cambista.operators.conversion import (
    convert_donations,
    project_output,
    quality_filter,
    select_rate_quotes,
)
from cambista.operators.messages import (
    union_topics,
    decode_donations,
    decode_quotes,
    donation_payloads,
    encode_messages,
    flatten_nested,
    flatten_struct,
    message_text,
    normalize_responses,
    parse_messages,
)
from cambista.operators.temporal import asof_join, interval_join, same_bucket_join
from cambista.plans.inputs import (
    read_archived_donations,
    read_archives,
    read_raw_messages,
)
from cambista.sources.tables import read_table


def response_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a quote from each successful rate provider response."""
    responses = read_table(spark, data_dir, "rate_responses")
    return flatten_struct(normalize_responses(responses), "rates")


def encoded_donations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each archived donation to its JSON message value."""
    messages = encode_messages(
        donation_payloads(read_table(spark, data_dir, "donation_history"))
    )
    return messages.select(F.col("message_value").cast("string"))


def message_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message keys and values from both topics as strings."""
    return union_topics(*map(message_text, read_raw_messages(spark, data_dir)))


def parsed_donations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each donation payload into a struct and flag whether parsing succeeded."""
    donations, _ = read_raw_messages(spark, data_dir)
    parsed = parse_messages(donations, schemas.DONATION_PAYLOAD_SCHEMA)
    return parsed.select("message_id", "readable", "payload")


def parsed_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each quote payload into a nested struct and flag whether parsing succeeded."""
    _, quotes = read_raw_messages(spark, data_dir)
    return parse_messages(quotes, schemas.QUOTE_PAYLOAD_SCHEMA).select(
        "message_id", "readable", "payload"
    )


def donation_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten donation payloads into columns, leaving timestamps in epoch seconds."""
    return flatten_struct(parsed_donations(spark, data_dir), "payload")


def quote_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten quote payloads and nested rates into columns, leaving timestamps in epoch seconds."""
    return flatten_nested(parsed_quotes(spark, data_dir), "payload")


def donation_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw epoch seconds and parsed event time of each donation message."""
    return donation_fields(spark, data_dir).select(
        "message_id",
        F.col("timestamp").alias("epoch_seconds"),
        event_time("timestamp").alias("event_time"),
    )


def decoded_donations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode recorded donation messages into typed rows, keeping message ID and arrival time."""
    donations, _ = read_raw_messages(spark, data_dir)
    return decode_donations(donations, keep=["message_id", "received_at", "readable"])


def decoded_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode recorded quote messages into typed rows, keeping message ID and arrival time."""
    _, quotes = read_raw_messages(spark, data_dir)
    return decode_quotes(quotes, keep=["message_id", "received_at", "readable"])


def donations_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archived donations per one-minute bucket, the key of the same-minute join."""
    minute = time_bucket("timestamp", "1 minute").alias("minute_start")
    donations = read_archived_donations(spark, data_dir)
    return donations.groupBy(minute).agg(F.count("*").alias("n_donations"))


def _load_join_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    donations, quotes = read_archives(spark, data_dir)
    return donations, select_rate_quotes(quotes)


def same_minute_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join archived donations to earlier quotes in the same minute, including invalid pairs."""
    return same_bucket_join(*_load_join_inputs(spark, data_dir)).drop("received_at")


def interval_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair archived donation IDs with quote IDs from the prior hour, including invalid pairs."""
    return interval_join(*_load_join_inputs(spark, data_dir)).select(
        "record_id", "quote_id"
    )


def latest_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join archived donations to quotes with a one-hour lookback, including invalid pairs."""
    return asof_join(*_load_join_inputs(spark, data_dir)).drop("received_at")


def quote_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join archived donations to quotes with a one-day lookback and flag fresh quotes."""
    return asof_join(*_load_join_inputs(spark, data_dir), max_age="1 day").select(
        "record_id",
        "timestamp",
        "quote_time",
        within_age("timestamp", "quote_time").alias("fresh"),
    )


def pair_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs and USD amount of each same-minute pair. A zero rate gives a null amount."""
    amount_usd = convert_amount("amount_ars", "blue").alias("amount_usd")
    return same_minute_pairs(spark, data_dir).select(
        "record_id", "quote_id", amount_usd
    )


def unfiltered_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project same-minute pairs to the converted table's schema, before quality filtering."""
    return project_output(same_minute_pairs(spark, data_dir))


def identified_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid converted rows that also have non-null donation and campaign IDs."""
    required_cols = ["amount_usd", "donation_id", "campaign_id"]
    return quality_filter(unfiltered_output(spark, data_dir), not_null=required_cols)


def converted_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the main job's conversion to the recorded topics as a batch, without writing output."""
    return convert_donations(
        decoded_donations(spark, data_dir), decoded_quotes(spark, data_dir)
    )
