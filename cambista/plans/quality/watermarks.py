"""Simulate the main job's watermark on recorded topics to find late messages.

Each clock hour of arrival is treated as one micro-batch. Its watermark is derived from the event
times of all earlier batches, and is null until both topics have produced a message.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cambista import schemas
from cambista.functions.times import interval, micros_between, time_bucket
from cambista.operators.lookup import lookup_join
from cambista.operators.matching import DONATION_DELAY, QUOTE_DELAY
from cambista.operators.messages import union_topics, decode_donations, decode_quotes
from cambista.operators.ordered import SlicedWindow, running_max
from cambista.plans.inputs import read_raw_messages
from cambista.sources.workspace import materialize


def extract_message_times(donations: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return messages from both topics with a non-null `event_time`, adding `batch_start`."""
    metadata_cols = ["message_id", "received_at"]
    columns = [
        "message_id",
        F.col("timestamp").alias("event_time"),
        time_bucket("received_at", "1 hour").alias("batch_start"),
    ]
    message_times = union_topics(
        decode_donations(donations, metadata_cols).select(columns),
        decode_quotes(quotes, metadata_cols).select(columns),
    )
    return materialize(message_times.dropna(subset="event_time"))


def compute_batch_watermarks(message_times: DataFrame) -> DataFrame:
    """Compute a nullable `watermark_time` for each batch from `extract_message_times`."""

    def topic_watermark(topic: str, delay: str) -> Column:
        return F.max(F.when(F.col("topic") == topic, F.col("event_time"))) - interval(
            delay
        )

    topic_watermarks = materialize(
        message_times.groupBy("batch_start").agg(
            topic_watermark(schemas.DONATION_TOPIC, DONATION_DELAY).alias(
                "donation_clock"
            ),
            topic_watermark(schemas.QUOTE_TOPIC, QUOTE_DELAY).alias("quote_clock"),
        )
    )
    running_watermarks = SlicedWindow(topic_watermarks, [], ["batch_start"]).scan(
        topic_watermarks,
        by_donations=running_max("donation_clock", include_row=False),
        by_quotes=running_max("quote_clock", include_row=False),
    )
    has_both_watermarks = (
        F.col("by_donations").isNotNull() & F.col("by_quotes").isNotNull()
    )
    watermark = F.when(has_both_watermarks, F.least("by_donations", "by_quotes"))
    return materialize(
        running_watermarks.select("batch_start", watermark.alias("watermark_time"))
    )


def find_late_messages(message_times: DataFrame) -> DataFrame:
    """Return `extract_message_times` rows older than their batch's watermark, with the lateness."""
    lateness = micros_between("event_time", "watermark_time")
    late = lookup_join(
        message_times,
        compute_batch_watermarks(message_times),
        ["batch_start"],
        condition=lateness > 0,
    )
    return late.drop("batch_start").withColumn("micros_behind", lateness)


def late_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report messages that arrived behind the main job's watermark so they can be replayed."""
    return find_late_messages(
        extract_message_times(*read_raw_messages(spark, data_dir))
    )
