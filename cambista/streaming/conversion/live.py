"""Long-running publishing and conversion queries connected by a message broker."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cambista.sources.sinks import start_topic_sink
from cambista.sources.topics import FolderTopic, Topic, get_stored_topics
from cambista.sources.workspace import new_work_folder
from cambista.streaming.conversion.job import read_converted, start_conversion
from cambista.streaming.supervision import stop_all


def start_live(
    spark: SparkSession,
    donation_inbox: Topic,
    quote_inbox: Topic,
    donations: Topic,
    quotes: Topic,
    output: str,
    checkpoint: str,
    trigger: str | None = None,
    skip_backlog: bool = False,
) -> list[StreamingQuery]:
    """Publish both inboxes to broker topics with at-least-once delivery and start the conversion.

    All three queries run until stopped. The conversion subscribes after the publishers have caught
    up, from the earliest offsets or, with `skip_backlog`, the latest. If it consumed the backlog
    during publishing, the watermark could advance past messages that have not been published yet.
    """
    queries = []
    try:
        for name, inbox, topic in (
            ("donations", donation_inbox, donations),
            ("quotes", quote_inbox, quotes),
        ):
            queries.append(
                start_topic_sink(
                    inbox.replay(spark), topic, f"{checkpoint}/{name}", trigger
                )
            )
        for publisher in queries:
            publisher.processAllAvailable()
        paths = output, f"{checkpoint}/conversion"
        queries.append(
            start_conversion(
                spark, donations, quotes, *paths, trigger, skip_backlog=skip_backlog
            )
        )
    except BaseException:
        stop_all(queries)
        raise
    return queries


def convert_donations_live_broker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live queries on file-based topics until caught up and return the converted table."""
    work_dir = new_work_folder(spark, "live")
    topics = (
        FolderTopic(f"{work_dir}/{name}").create(spark)
        for name in ("donations", "quotes")
    )
    paths = f"{work_dir}/table", f"{work_dir}/checkpoint"
    queries = start_live(spark, *get_stored_topics(data_dir), *topics, *paths)
    try:
        queries[-1].processAllAvailable()
    finally:
        stop_all(queries)
    return read_converted(spark, f"{work_dir}/table")
