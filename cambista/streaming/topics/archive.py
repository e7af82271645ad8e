"""Archive raw messages beyond the broker's retention period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cambista import schemas
from cambista.functions.times import utc_date
from cambista.operators.messages import union_topics
from cambista.sources.sinks import start_parquet_sink
from cambista.sources.tables import parquet_scan
from cambista.sources.topics import Topic, get_stored_topics
from cambista.streaming.backlog import run_backlog

ARCHIVE_SCHEMA = f"{schemas.MESSAGE_SCHEMA}, topic STRING, received_date DATE"


def start_archive(
    spark: SparkSession,
    donations: Topic,
    quotes: Topic,
    output: str,
    checkpoint: str,
    trigger: str | None = None,
) -> StreamingQuery:
    """Write both topics' raw messages exactly once, partitioned by topic and arrival date."""
    messages = union_topics(donations.replay(spark), quotes.replay(spark))
    dated_messages = messages.withColumn("received_date", utc_date("received_at"))
    return start_parquet_sink(
        dated_messages, output, checkpoint, trigger, ["topic", "received_date"]
    )


def build_archive_manifest(archive: DataFrame) -> DataFrame:
    """Summarize the archive by topic, date and partition for reconciliation with the broker."""
    value = F.col("message_value")
    return archive.groupBy("topic", "received_date", "topic_partition").agg(
        F.count("*").alias("n_messages"),
        F.min("topic_offset").alias("first_offset"),
        F.max("topic_offset").alias("last_offset"),
        F.count_if(value.isNull()).alias("n_null"),
        F.sum(F.coalesce(F.octet_length(value), F.lit(0))).alias("value_bytes"),
    )


def archive_topics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both raw topics into a date-partitioned archive and return its manifest."""
    output = run_backlog(spark, start_archive, *get_stored_topics(data_dir))
    return build_archive_manifest(parquet_scan(spark, output, ARCHIVE_SCHEMA))
