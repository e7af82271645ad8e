"""Donation burst detection: sessionize each campaign's donations by inactivity gap."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cambista import schemas
from cambista.functions.times import (
    bucket_index,
    interval,
    micros,
    micros_between,
    utc_date,
)
from cambista.operators.conversion import archive_to_decoded, valid_donations
from cambista.sources.sinks import start_batch_sink
from cambista.sources.tables import landed_rows, table_path
from cambista.sources.versioned import VersionedTable
from cambista.sources.workspace import cached
from cambista.streaming.backlog import run_backlog

SESSION_GAP = "10 minutes"
MIN_DONATIONS = 5

SESSIONS_SCHEMA = (
    "campaign_id STRING, started_at TIMESTAMP, ended_at TIMESTAMP, n_donations BIGINT, "
    "total_ars DOUBLE, ended_on DATE"
)


def start_bursts(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    trigger: str | None = None,
) -> StreamingQuery:
    """Maintain a table of sessions per campaign from the donations landing in `source`.

    Sessions with too few donations to be bursts are also stored, because an arbitrarily late
    donation may extend a session or merge two. `read_bursts` filters them out.
    """
    table = VersionedTable(spark, output, partition_by="ended_on")

    def upsert_sessions(batch: DataFrame, batch_id: int) -> None:
        stored = table.read(SESSIONS_SCHEMA)
        if table.version is not None:
            stored = _filter_candidate_sessions(stored, batch)
        with cached(
            _assign_merged_sessions(_build_partial_sessions(batch), stored)
        ) as partials:
            sessions = partials.groupBy("campaign_id", "run").agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                F.sum("n_donations").alias("n_donations"),
                F.sum("total_ars").alias("total_ars"),
                utc_date(F.max("ended_at")).alias("ended_on"),
            )
            superseded = partials.where(F.col("ended_on").isNotNull())
            table.upsert(
                sessions.drop("run"),
                ["campaign_id", "started_at"],
                batch_id,
                superseded,
            )

    decoded = archive_to_decoded(
        landed_rows(spark, source, schemas.DONATION_HISTORY_SCHEMA)
    )
    donations = valid_donations(decoded).where(F.col("campaign_id").isNotNull())
    return start_batch_sink(donations, upsert_sessions, checkpoint, trigger, [output])


def _filter_candidate_sessions(sessions: DataFrame, donations: DataFrame) -> DataFrame:
    """Return the sessions within `SESSION_GAP` of any event date in `donations`."""
    day_rows = donations.select(bucket_index("timestamp", "1 day")).distinct().collect()
    days = [day for (day,) in day_rows]
    gap = interval(SESSION_GAP)
    first_day = bucket_index(F.col("started_at") - gap, "1 day")
    last_day = bucket_index(F.col("ended_at") + gap, "1 day")
    return sessions.where(F.unix_date("ended_on") >= min(days, default=0) - 1).where(
        F.exists(
            F.lit(days).cast("array<bigint>"),
            lambda day: day.between(first_day, last_day),
        )
    )


def _build_partial_sessions(donations: DataFrame) -> DataFrame:
    """Pre-aggregate each campaign's donations into time buckets of width `SESSION_GAP`.

    Donations in the same bucket always belong to the same session. This yields at most 144 rows
    per campaign per day, regardless of volume.
    """
    return (
        donations.groupBy(
            "campaign_id", bucket_index("timestamp", SESSION_GAP).alias("bucket")
        )
        .agg(
            F.min("timestamp").alias("started_at"),
            F.max("timestamp").alias("ended_at"),
            F.count("*").alias("n_donations"),
            F.sum("amount_ars").alias("total_ars"),
        )
        .drop("bucket")
    )


def _assign_merged_sessions(
    new_sessions: DataFrame, stored_sessions: DataFrame
) -> DataFrame:
    """Return new sessions and the stored ones they merge with, with a shared ID in `run`."""
    window = Window.partitionBy("campaign_id").orderBy("started_at")
    previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_gap = micros_between(previous_end, "started_at") > micros(SESSION_GAP)
    is_new = F.col("ended_on").isNull()
    return (
        new_sessions.unionByName(stored_sessions, allowMissingColumns=True)
        .withColumn("after_pause", exceeds_gap)
        .withColumn("run", F.count_if("after_pause").over(window))
        .withColumn(
            "changed", F.max(is_new).over(Window.partitionBy("campaign_id", "run"))
        )
        .where("changed")
    )


def read_bursts(spark: SparkSession, output: str) -> DataFrame:
    """Read the stored sessions with at least `MIN_DONATIONS` donations."""
    sessions = VersionedTable(spark, output).read(SESSIONS_SCHEMA)
    return sessions.where(F.col("n_donations") >= MIN_DONATIONS).drop("ended_on")


def giving_bursts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive and return bursts of five or more donations at most ten minutes apart."""
    output = run_backlog(spark, start_bursts, table_path(data_dir, "donation_history"))
    return read_bursts(spark, output)
