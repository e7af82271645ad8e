"""Backfill rows that the conversion job dropped because of late-arriving messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cambista.operators.conversion import convert_donations
from cambista.operators.lookup import lookup_join
from cambista.operators.messages import decode_donations, decode_quotes
from cambista.operators.ordered import SlicedWindow, row_number
from cambista.sources.tables import parquet_scan, write_table
from cambista.sources.topics import Topic, get_stored_topics
from cambista.sources.workspace import materialize, new_work_folder
from cambista.streaming.conversion.job import MESSAGE_ID_COLUMNS
from cambista.streaming.conversion.replays import replay_by_day


def run_recovery(
    spark: SparkSession,
    donations: Topic,
    quotes: Topic,
    converted: str,
    output: str,
    policy: str = "same_minute",
    rate: str = "blue",
) -> DataFrame:
    """Reprocess both topics in batch and write the rows missing from `converted` to `output`.

    Together, the two tables hold the complete result. Run this only after the conversion job has
    caught up and stopped, or rows pending for its next batch are also treated as missing. Rows are
    matched by message ID if the job kept the IDs, and otherwise by value and occurrence count.
    """
    if policy == "asof":
        raise ValueError(
            "under asof a late quote changes a value, so restate it instead"
        )
    sources = (decode_donations, donations), (decode_quotes, quotes)
    decoded = (
        decode(topic.read(spark), keep=["message_id"]) for decode, topic in sources
    )
    expected = convert_donations(*decoded, policy, rate, keep=MESSAGE_ID_COLUMNS)
    stored = parquet_scan(spark, converted, expected.schema)
    if stored.where(F.col("message_id").isNull()).isEmpty():
        missing = expected.join(stored, list(MESSAGE_ID_COLUMNS), "anti").drop(
            *MESSAGE_ID_COLUMNS
        )
    else:
        missing = _subtract_stored_rows(expected, stored)
    return write_table(missing, output)


def _subtract_stored_rows(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Return `expected` EXCEPT ALL `stored`, ignoring message IDs.

    Duplicates of a single row may be distributed across tasks.
    """
    value_columns = expected.drop(*MESSAGE_ID_COLUMNS).columns
    expected = materialize(expected)
    numbered = SlicedWindow(expected, value_columns, MESSAGE_ID_COLUMNS).scan(
        expected, copy=row_number()
    )
    with_counts = lookup_join(
        numbered,
        materialize(stored.groupBy(value_columns).count()),
        value_columns,
        "left",
    )
    return with_counts.where(F.col("copy") > F.zeroifnull("count")).select(
        value_columns
    )


def recovered_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the converted rows dropped by the watermark with one batch per arrival date."""
    topics = get_stored_topics(data_dir)
    work_dir = new_work_folder(spark, "recovery")
    return run_recovery(
        spark, *topics, replay_by_day(spark, *topics, work_dir), f"{work_dir}/recovered"
    )
