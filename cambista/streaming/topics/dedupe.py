"""Deduplicate donations from producers with at-least-once delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cambista import schemas
from cambista.functions.columns import has_text
from cambista.sources.sinks import append_batch, start_batch_sink, read_batches
from cambista.sources.state import use_rocksdb_state_store
from cambista.sources.tables import landed_rows, table_path
from cambista.streaming.arrival import OUT_OF_ORDER_ERROR
from cambista.streaming.backlog import run_backlog


def start_dedupe(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    trigger: str | None = None,
) -> StreamingQuery:
    """Append the first record received for each `donation_id`, plus all records without an ID.

    IDs are never evicted from the state store, because a donation can be redelivered at any time.
    ``dropDuplicates`` would keep whichever duplicate in a batch came through the shuffle first, so
    this uses an aggregation, which keeps the earliest arrival and combines duplicates map-side.
    The job fails if a batch contains a duplicate that arrived before the record already emitted.
    """
    payload_cols = ["campaign_id", "amount_ars", "donor_type", "event_time"]
    donation_stream = landed_rows(
        spark, source, schemas.DONATION_HISTORY_SCHEMA
    ).select("record_id", "donation_id", *payload_cols, "received_at")
    # In a stream, current_timestamp() is the micro-batch timestamp, which is stable across retries.
    is_out_of_order = F.col("first.batch_time") != F.col("passed_at")
    is_new = F.col("passed_at") == F.col("seen_at")
    first_arrivals = (
        donation_stream.where(has_text("donation_id"))
        .withColumn("batch_time", F.current_timestamp())
        .groupBy("donation_id")
        .agg(
            F.min(
                F.struct("received_at", "record_id", *payload_cols, "batch_time")
            ).alias("first"),
            F.min("batch_time").alias("passed_at"),
            F.max("batch_time").alias("seen_at"),
        )
        .where(
            F.when(is_out_of_order, F.raise_error(OUT_OF_ORDER_ERROR)).otherwise(is_new)
        )
        .select("donation_id", "first.*")
        .drop("batch_time")
    )
    deduplicated = donation_stream.where(~has_text("donation_id")).unionByName(
        first_arrivals
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, output, batch_id)

    with use_rocksdb_state_store(spark):
        return start_batch_sink(
            deduplicated,
            write_batch,
            checkpoint,
            trigger,
            [output],
            output_mode="update",
        )


def dedupe_donations_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream and deduplicate the donation archive, keeping the first row per donation ID."""
    output = run_backlog(spark, start_dedupe, table_path(data_dir, "donation_history"))
    return read_batches(spark, output, schemas.DONATION_HISTORY_SCHEMA)
