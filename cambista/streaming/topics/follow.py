"""Console consumer that prints a topic as text or typed rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cambista.operators.messages import decode_donations, decode_quotes, message_text
from cambista.sources.instalments import Instalments, middle_arrival
from cambista.sources.sinks import AVAILABLE_NOW, start_console_sink, read_batches
from cambista.sources.topics import Topic, get_stored_topics
from cambista.sources.workspace import new_work_folder
from cambista.streaming.backlog import run_backlog

VIEWS = {"text": message_text, "donations": decode_donations, "quotes": decode_quotes}


def start_following(
    spark: SparkSession,
    topic: Topic,
    view: str,
    checkpoint: str | None = None,
    output: str | None = None,
    trigger: str | None = None,
    skip_backlog: bool = False,
) -> StreamingQuery:
    """Print each micro-batch of a topic's messages as ``text``, ``donations`` or ``quotes``.

    Malformed messages appear as nulls and never fail the job. `skip_backlog` starts from the latest
    offset, `output` also persists every row, and `checkpoint` lets a later run resume.
    """
    if view not in VIEWS:
        raise ValueError(f"unknown view {view!r}; choose from {', '.join(VIEWS)}")
    checkpoint = checkpoint or new_work_folder(spark, "follow")
    messages = topic.tail(spark, checkpoint) if skip_backlog else topic.replay(spark)
    return start_console_sink(
        VIEWS[view](messages), checkpoint, trigger, copy_to=output
    )


def consume_from_start(spark: SparkSession, topic: Topic, view: str) -> DataFrame:
    """Consume a stored topic from the earliest offset and return all rows."""
    output = run_backlog(spark, start_following, topic, view)
    return read_batches(spark, output, VIEWS[view](topic.read(spark)).schema.toDDL())


def consume_from_midpoint(spark: SparkSession, topic: Topic, view: str) -> DataFrame:
    """Return the rows read by a consumer that subscribes halfway through a stored topic."""
    messages = topic.read(spark)
    work_dir = new_work_folder(spark, "tail")
    is_after_midpoint = F.unix_micros("received_at") > middle_arrival(messages)
    feed = Instalments(
        messages.withColumn("instalment", is_after_midpoint.cast("int")), work_dir
    )
    paths = f"{work_dir}/checkpoint", f"{work_dir}/table"
    for batch_index in (0, 1):
        feed.deliver(batch_index)
        query = start_following(
            spark, feed.topic, view, *paths, AVAILABLE_NOW, skip_backlog=True
        )
        query.awaitTermination()
    return read_batches(
        spark, f"{work_dir}/table", VIEWS[view](messages).schema.toDDL()
    )


def decode_donations_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every donation message as a typed row, as printed by the console consumer."""
    donations, _ = get_stored_topics(data_dir)
    return consume_from_start(spark, donations, "donations")


def decode_quotes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every quote message as a flat, typed row, as printed by the console consumer."""
    _, quotes = get_stored_topics(data_dir)
    return consume_from_start(spark, quotes, "quotes")


def tail_donation_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribe halfway through the donation topic and return the text of subsequent messages."""
    donations, _ = get_stored_topics(data_dir)
    return consume_from_midpoint(spark, donations, "text")
