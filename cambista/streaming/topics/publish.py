"""Publish quotes from landed provider responses and donations from the archive to their topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cambista import schemas
from cambista.operators.messages import (
    donation_payloads,
    encode_messages,
    flatten_nested,
    normalize_responses,
)
from cambista.sources.sinks import start_topic_sink
from cambista.sources.tables import landed_rows, parquet_scan, table_path
from cambista.sources.topics import FolderTopic, Topic
from cambista.sources.workspace import new_work_folder

_PAYLOAD_BUILDERS = {
    "rate_responses": normalize_responses,
    "donation_history": donation_payloads,
}


def run_quote_publisher(
    spark: SparkSession,
    source: str,
    topic: Topic,
    checkpoint: str | None = None,
    trigger: str | None = None,
) -> StreamingQuery | None:
    """Publish a quote for each provider response in `source`, skipping failed polls.

    If `checkpoint` is set, run as a streaming query that publishes new responses as they land.
    """
    return _publish(spark, "rate_responses", source, topic, checkpoint, trigger)


def run_donation_publisher(
    spark: SparkSession,
    source: str,
    topic: Topic,
    checkpoint: str | None = None,
    trigger: str | None = None,
) -> StreamingQuery | None:
    """Publish every archived donation in `source` as is, without validation.

    If `checkpoint` is set, run as a streaming query that publishes new archive files as they land.
    """
    return _publish(spark, "donation_history", source, topic, checkpoint, trigger)


def _publish(
    spark: SparkSession,
    table: str,
    source: str,
    topic: Topic,
    checkpoint: str | None,
    trigger: str | None,
) -> StreamingQuery | None:
    read_source = landed_rows if checkpoint else parquet_scan
    messages = encode_messages(
        _PAYLOAD_BUILDERS[table](
            read_source(spark, source, schemas.TABLE_SCHEMAS[table])
        )
    )
    if checkpoint:
        return start_topic_sink(messages, topic, checkpoint, trigger)
    topic.publish(messages)
    return None


def _read_published_payloads(
    spark: SparkSession, topic: Topic, schema: str
) -> DataFrame:
    raw_json = topic.read(spark).select(F.col("message_value").cast("string"))
    parsed = raw_json.withColumn("payload", F.from_json("message_value", schema))
    return flatten_nested(parsed, "payload")


def publish_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish quotes from the landed responses and return the messages with parsed payloads."""
    topic = FolderTopic(new_work_folder(spark, "quote-topic"))
    run_quote_publisher(spark, table_path(data_dir, "rate_responses"), topic)
    return _read_published_payloads(spark, topic, schemas.QUOTE_PAYLOAD_SCHEMA)


def publish_donations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archived donations and return the messages with parsed payloads."""
    topic = FolderTopic(new_work_folder(spark, "donation-topic"))
    run_donation_publisher(spark, table_path(data_dir, "donation_history"), topic)
    return _read_published_payloads(spark, topic, schemas.DONATION_PAYLOAD_SCHEMA)
