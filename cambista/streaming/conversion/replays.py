"""Replay recorded topics through the conversion job in batches.

This shows how restarts and the actual arrival order affect the job's output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cambista import settings
from cambista.functions.times import bucket_index, micros
from cambista.operators.messages import decode_donations, decode_quotes
from cambista.sources.instalments import Instalments, middle_arrival
from cambista.sources.sinks import AVAILABLE_NOW
from cambista.sources.topics import Topic, get_stored_topics
from cambista.sources.workspace import new_work_folder
from cambista.streaming.conversion.job import (
    MESSAGE_ID_COLUMNS,
    read_converted,
    start_conversion,
)

# An inner join emits nothing in a no-data micro-batch, and the next input batch evicts its state.
_DISABLE_NO_DATA_BATCHES = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}


def replay_conversion(
    donations: DataFrame,
    quotes: DataFrame,
    work_dir: str,
    idle_run: bool = False,
    **options,
) -> str:
    """Replay messages through the conversion job by `instalment` and return the output path.

    The job stops after each batch and restarts from its checkpoint. With `idle_run`, it restarts
    once more at the end with no new input. `options` are passed to `start_conversion`.
    """
    spark = donations.sparkSession
    feeds = Instalments(donations, f"{work_dir}/donations"), Instalments(
        quotes, f"{work_dir}/quotes"
    )
    job_args = (
        *(feed.topic for feed in feeds),
        f"{work_dir}/table",
        f"{work_dir}/checkpoint",
    )

    def run_job() -> None:
        with settings.session_defaults(spark, _DISABLE_NO_DATA_BATCHES):
            query = start_conversion(
                spark, *job_args, AVAILABLE_NOW, table=None, **options
            )
        query.awaitTermination()

    for batch_number in sorted(
        {number for feed in feeds for number in feed.numbers} or {0}
    ):
        for feed in feeds:
            feed.deliver(batch_number)
        run_job()
    if idle_run:
        run_job()
    return f"{work_dir}/table"


def split_at_lagging_feed(
    donations: DataFrame, quotes: DataFrame, lag: str = "24 hours"
) -> tuple[DataFrame, DataFrame]:
    """Split messages into two batches to simulate a lagging quote feed.

    Batch 0 holds the first half of the quotes, and the donations up to `lag` past that cutoff.
    """
    quote_cutoff = middle_arrival(quotes)

    def assign_batch(decoded: DataFrame, cutoff_micros: int) -> DataFrame:
        is_before_cutoff = F.unix_micros("timestamp") < cutoff_micros
        return decoded.withColumn(
            "instalment", F.when(is_before_cutoff, 0).otherwise(1)
        )

    return (
        assign_batch(
            decode_donations(donations, keep=donations.columns),
            quote_cutoff + micros(lag),
        ),
        assign_batch(decode_quotes(quotes, keep=quotes.columns), quote_cutoff),
    )


def convert_donations_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conversion output after a restart with quotes lagging by a day.

    The result matches that of an uninterrupted run.
    """
    messages = (topic.read(spark) for topic in get_stored_topics(data_dir))
    batched = split_at_lagging_feed(*messages)
    output = replay_conversion(
        *batched, new_work_folder(spark, "restart"), idle_run=True
    )
    return read_converted(spark, output)


def replay_by_day(
    spark: SparkSession, donations: Topic, quotes: Topic, work_dir: str
) -> str:
    """Replay the topics with one batch per UTC arrival date, keeping message IDs."""
    day = bucket_index("received_at", "1 day")
    batched = (
        topic.read(spark).withColumn("instalment", day) for topic in (donations, quotes)
    )
    return replay_conversion(*batched, work_dir, keep_ids=True)


def convert_with_late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return donation-quote pairs using one batch per arrival date, which drops late messages."""
    output = replay_by_day(
        spark, *get_stored_topics(data_dir), new_work_folder(spark, "late-messages")
    )
    return read_converted(spark, output, MESSAGE_ID_COLUMNS)
