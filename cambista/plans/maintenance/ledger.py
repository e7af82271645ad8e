"""A ledger with one current row per donation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cambista import schemas
from cambista.functions.columns import has_text
from cambista.functions.times import utc_week
from cambista.operators.conversion import archive_to_decoded, valid_donations
from cambista.operators.messages import decode_donations
from cambista.sources.tables import parquet_scan, table_path
from cambista.sources.topics import Topic, get_stored_topics
from cambista.sources.versioned import VersionedTable
from cambista.sources.workspace import cached, new_work_folder

CONTENT_COLUMNS = ["campaign_id", "amount_ars", "donor_type", "event_time"]


def get_latest_deliveries(donations: DataFrame, delivery_id_col: str) -> DataFrame:
    """Return the latest valid delivery per `donation_id`, with its `arrival` and `event_week`."""
    arrival = F.struct(
        "received_at", F.col(delivery_id_col).alias("delivery_id")
    ).alias("arrival")
    return (
        valid_donations(donations)
        .where(has_text("donation_id"))
        .withColumnRenamed("timestamp", "event_time")
        .groupBy("donation_id")
        .agg(F.max(F.struct(arrival, *CONTENT_COLUMNS)).alias("last"))
        .select(
            "donation_id", "last.*", utc_week("last.event_time").alias("event_week")
        )
    )


def merge_into_ledger(ledger: VersionedTable, messages: DataFrame) -> None:
    """Upsert donation messages into the ledger by `donation_id`.

    A message that is no newer than the one already merged is ignored. `outcome` records a row's
    status relative to the archive: ``kept``, ``inserted``, ``confirmed`` or ``updated``. The ledger
    is joined once, and only week partitions with added, removed or changed rows are rewritten.
    """
    decoded = decode_donations(messages, keep=["message_id", "received_at"])
    fields = ["arrival", F.struct(CONTENT_COLUMNS).alias("content"), "event_week"]
    incoming = get_latest_deliveries(decoded, "message_id")
    incoming = incoming.select("donation_id", F.struct(*fields).alias("new"))
    existing = ledger.read().select(
        "donation_id", F.struct(*fields, "outcome").alias("old")
    )
    old_outcome = F.col("old.outcome")
    outcome = (
        F.when(old_outcome.isNull() | (old_outcome == "inserted"), "inserted")
        .when(
            (old_outcome != "updated") & (F.col("new.content") == F.col("old.content")),
            "confirmed",
        )
        .otherwise("updated")
    )
    is_newer = (
        old_outcome.isNull()
        | (old_outcome == "kept")
        | (F.col("new.arrival") > F.col("old.arrival"))
    )
    should_upsert = F.col("new").isNotNull() & is_newer
    row = F.when(should_upsert, F.col("new").withField("outcome", outcome)).otherwise(
        F.col("old")
    )
    weeks = F.when(
        should_upsert, F.array_compact(F.array("old.event_week", "new.event_week"))
    )
    merged = existing.join(incoming, "donation_id", "full").select(
        "donation_id", row.alias("row"), weeks.alias("weeks")
    )
    columns = "row.arrival", "row.content.*", "row.event_week", "row.outcome"
    with cached(merged.select("donation_id", *columns, "weeks")) as rows:
        affected_weeks = rows.select(F.explode("weeks").alias("event_week")).distinct()
        is_affected = F.col("event_week").isin(
            [week for (week,) in affected_weeks.collect()]
        )
        ledger.replace(
            rows.where(is_affected).drop("weeks"),
            ledger.version + 1,
            within=affected_weeks,
        )


def run_ledger(
    spark: SparkSession, archive: str, donations: Topic, output: str
) -> DataFrame:
    """Merge the donation topic into the ledger at `output`, initializing from `archive` if new."""
    ledger = VersionedTable(spark, output, partition_by="event_week")
    if ledger.version is None:
        archived = archive_to_decoded(
            parquet_scan(spark, archive, schemas.DONATION_HISTORY_SCHEMA)
        )
        snapshot = get_latest_deliveries(archived, "record_id").withColumn(
            "outcome", F.lit("kept")
        )
        ledger.replace(snapshot, version=0)
    merge_into_ledger(ledger, donations.read(spark))
    return ledger.read().select("donation_id", *CONTENT_COLUMNS, "outcome")


def upsert_donation_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ledger from the archive and upsert the topic's new and corrected donations."""
    donations, _ = get_stored_topics(data_dir)
    archive = table_path(data_dir, "donation_history")
    return run_ledger(spark, archive, donations, new_work_folder(spark, "ledger"))
