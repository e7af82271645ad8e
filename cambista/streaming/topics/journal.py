"""Append-only journal whose totals stay accurate when donations are resent, corrected or moved."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cambista import schemas
from cambista.functions.columns import has_text
from cambista.operators.conversion import archive_to_decoded, value_donations
from cambista.operators.lookup import lookup_join
from cambista.operators.ordered import SlicedWindow, previous
from cambista.sources.sinks import append_batch, start_batch_sink, read_batches
from cambista.sources.tables import landed_rows, parquet_scan, table_path
from cambista.sources.workspace import materialize
from cambista.streaming.arrival import enforce_arrival_order
from cambista.streaming.backlog import run_backlog

JOURNAL_SCHEMA = (
    "record_id BIGINT, entry_type STRING, donation_id STRING, campaign_id STRING, "
    "event_time TIMESTAMP, amount_ars DOUBLE, amount_usd DOUBLE"
)
_ARRIVAL_ORDER_COLUMNS = ["received_at", "record_id"]
_POSTING_COLUMNS = ["campaign_id", "event_time", "amount_ars", "amount_usd"]


def build_journal_entries(valued_donations: DataFrame, journal: DataFrame) -> DataFrame:
    """Build the new journal entries for valued donations, including their arrival times.

    A donation's first record creates a posting. A record that differs from the latest posting
    creates a reversal of that posting, at its original value, and a replacement posting.
    """
    incoming = valued_donations.select(
        "donation_id",
        *_ARRIVAL_ORDER_COLUMNS,
        *_POSTING_COLUMNS,
        F.lit(True).alias("is_new"),
    )
    postings = journal.where(F.col("entry_type") == "posting")
    latest_postings = (
        lookup_join(
            postings, incoming.select("donation_id").distinct(), ["donation_id"]
        )
        .groupBy("donation_id")
        .agg(
            F.max(F.struct(*_ARRIVAL_ORDER_COLUMNS, *_POSTING_COLUMNS)).alias("latest")
        )
        .select("donation_id", "latest.*", F.lit(False).alias("is_new"))
    )
    combined = incoming.unionByName(materialize(latest_postings))
    window = SlicedWindow(combined, ["donation_id"], _ARRIVAL_ORDER_COLUMNS)
    tracked_fields = F.struct(_POSTING_COLUMNS[:-1])
    changes = window.scan(combined, last_content=previous(tracked_fields))
    changes = changes.where(~tracked_fields.eqNullSafe(F.col("last_content")))
    changes = window.scan(
        changes, cancelled=previous(F.struct(_POSTING_COLUMNS))
    ).where("is_new")

    reversal = F.col("cancelled")
    for amount_col in ("amount_ars", "amount_usd"):
        reversal = reversal.withField(amount_col, -F.col("cancelled")[amount_col])
    entries_by_type = F.create_map(
        F.lit("reversal"), reversal, F.lit("posting"), F.struct(_POSTING_COLUMNS)
    )
    return (
        changes.select(
            "donation_id",
            *_ARRIVAL_ORDER_COLUMNS,
            F.explode(entries_by_type).alias("entry_type", "entry"),
        )
        .where(F.col("entry").isNotNull())
        .select("record_id", "entry_type", "donation_id", "entry.*", "received_at")
    )


def start_journal(
    spark: SparkSession,
    source: str,
    quote_table: str,
    output: str,
    checkpoint: str,
    trigger: str | None = None,
) -> StreamingQuery:
    """Append postings and reversals for donations landing in `source`, valued with stored quotes.

    Files must land in arrival order, or the job fails. Each donation's latest posting is looked up
    in the journal itself, so nothing is ever rewritten.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        quotes = archive_to_decoded(
            parquet_scan(spark, quote_table, schemas.QUOTE_HISTORY_SCHEMA)
        )
        valued_donations = value_donations(
            archive_to_decoded(batch.where(has_text("donation_id"))), quotes, "left"
        )
        journal = parquet_scan(
            spark, output, f"{JOURNAL_SCHEMA}, received_at TIMESTAMP, batch BIGINT"
        )
        entries = build_journal_entries(
            valued_donations.withColumnRenamed("timestamp", "event_time"),
            journal.where(F.col("batch") < batch_id),
        )
        append_batch(entries, output, batch_id)

    donation_stream = landed_rows(spark, source, schemas.DONATION_HISTORY_SCHEMA)
    batch_handler = enforce_arrival_order(process_batch, checkpoint, "record_id")
    return start_batch_sink(
        donation_stream, batch_handler, checkpoint, trigger, [output]
    )


def donation_journal_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive into a journal where each correction reverses the posting it replaces."""
    table_paths = table_path(data_dir, "donation_history"), table_path(
        data_dir, "quote_history"
    )
    return read_batches(
        spark, run_backlog(spark, start_journal, *table_paths), JOURNAL_SCHEMA
    )
