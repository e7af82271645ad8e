"""Individual stages of the streaming job, for testing a source, sink or setting in isolation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cambista.functions.times import time_bucket
from cambista.operators.conversion import select_rate_quotes
from cambista.operators.matching import (
    FACT_WATERMARK_COL,
    QUOTE_WATERMARK_COL,
    estimate_salt_count,
    stateful_match,
    watermark_inputs,
)
from cambista.operators.messages import union_topics, decode_donations, decode_quotes
from cambista.plans.valuation.policies import run_backfill
from cambista.plans.valuation.stages import converted_messages
from cambista.sources.sinks import AVAILABLE_NOW, start_parquet_sink
from cambista.sources.state import use_rocksdb_state_store
from cambista.sources.tables import parquet_scan, table_path
from cambista.sources.topics import FolderTopic, get_stored_topics
from cambista.sources.workspace import new_work_folder
from cambista.streaming.conversion.inspection import inspect_output, preview, count_rows
from cambista.streaming.conversion.job import (
    MESSAGE_ID_COLUMNS,
    convert_stored_topics,
    read_converted,
)
from cambista.streaming.conversion.replays import (
    replay_conversion,
    split_at_lagging_feed,
)
from cambista.streaming.topics.follow import consume_from_midpoint, consume_from_start
from cambista.streaming.topics.publish import run_quote_publisher


def _materialize_stream(stream: DataFrame) -> DataFrame:
    spark = stream.sparkSession
    work_dir = new_work_folder(spark, "stage")
    with use_rocksdb_state_store(spark):
        query = start_parquet_sink(
            stream, f"{work_dir}/table", f"{work_dir}/checkpoint", AVAILABLE_NOW
        )
    query.awaitTermination()
    return parquet_scan(spark, f"{work_dir}/table", stream.schema)


def _read_typed_streams(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    donations, quotes = (topic.replay(spark) for topic in get_stored_topics(data_dir))
    passthrough_cols = ["message_id"]
    return decode_donations(donations, passthrough_cols), select_rate_quotes(
        decode_quotes(quotes, passthrough_cols)
    )


def replayed_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both topics from the start and return each message's partition and offset metadata."""
    messages = union_topics(
        *(topic.replay(spark) for topic in get_stored_topics(data_dir))
    )
    return _materialize_stream(messages.drop("message_key", "message_value"))


def later_donations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decoded donations read by a consumer that subscribes halfway through the topic."""
    donations, _ = get_stored_topics(data_dir)
    return consume_from_midpoint(spark, donations, "donations")


def printed_donation_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the donation topic to the console sink and return the text of every message."""
    donations, _ = get_stored_topics(data_dir)
    return consume_from_start(spark, donations, "text")


def streamed_response_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming publisher on the landed responses and return the published quotes."""
    work_dir = new_work_folder(spark, "publisher")
    topic = FolderTopic(f"{work_dir}/topic").create(spark)
    source = table_path(data_dir, "rate_responses")
    publisher = run_quote_publisher(
        spark, source, topic, f"{work_dir}/checkpoint", AVAILABLE_NOW
    )
    publisher.awaitTermination()
    return decode_quotes(topic.read(spark))


def appended_donations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the decoded donation stream to a Parquet sink and read it back."""
    donations, _ = _read_typed_streams(spark, data_dir)
    return _materialize_stream(donations)


def registered_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the conversion job's output as the ``donations_usd`` table and read it by name."""
    convert_stored_topics(spark, data_dir, table="donations_usd")
    return spark.table("donations_usd")


def watermarked_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per topic in each one-minute window closed by the global watermark."""
    donations, quotes = watermark_inputs(*_read_typed_streams(spark, data_dir))
    timestamps = union_topics(
        donations.select(FACT_WATERMARK_COL),
        quotes.select(QUOTE_WATERMARK_COL).toDF(FACT_WATERMARK_COL),
    )
    # The watermark columns are one microsecond ahead of event time, so offset the windows to match.
    windowed = timestamps.groupBy(
        "topic", F.window(FACT_WATERMARK_COL, "1 minute", startTime="1 microsecond")
    )
    counts = windowed.agg(F.count("*").alias("n_messages"))
    minute_start = time_bucket("window.start").alias("minute_start")
    return _materialize_stream(counts.select("topic", minute_start, "n_messages"))


def matched_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message pairs from the streaming same-minute join, including invalid messages."""
    donations, _ = get_stored_topics(data_dir)
    pairs = stateful_match(
        *_read_typed_streams(spark, data_dir),
        salts=estimate_salt_count(donations.read(spark)),
    )
    return _materialize_stream(
        pairs.select("message_id", "timestamp", "quote_message_id", "quote_time")
    )


def output_at_bond_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the conversion job at the `mep` rate and read its output by path."""
    return parquet_scan(
        spark, convert_stored_topics(spark, data_dir, rate="mep", table=None)
    )


def pairs_across_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message IDs matched when the job restarts with quotes lagging by one hour."""
    messages = (topic.read(spark) for topic in get_stored_topics(data_dir))
    batches = split_at_lagging_feed(*messages, lag="1 hour")
    output = replay_conversion(
        *batches, new_work_folder(spark, "resume"), keep_ids=True
    )
    return read_converted(spark, output, MESSAGE_ID_COLUMNS).select(*MESSAGE_ID_COLUMNS)


def output_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the conversion output for the stored topics."""
    return count_rows(converted_messages(spark, data_dir))


def earliest_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 earliest rows of the conversion output for the stored topics."""
    converted = converted_messages(spark, data_dir)
    return preview(converted, order_by=converted.columns)


def inspected_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a backfill and return 20 rows of its output along with the total row count."""
    output = new_work_folder(spark, "backfill")
    run_backfill(spark, data_dir, output)
    return inspect_output(spark, output)
