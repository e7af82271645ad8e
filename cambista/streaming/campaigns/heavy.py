"""Heavy-hitter campaign detection using a fixed-size Misra-Gries summary.

Each micro-batch is merged as in Agarwal et al., "Mergeable Summaries" (2012): sum the counts, keep
the top k, and subtract the smallest retained count from each. Estimates never overcount, and they
undercount by at most the number of rows divided by the number of counters.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cambista import schemas
from cambista.sources.sinks import start_batch_sink
from cambista.sources.tables import landed_rows, table_path
from cambista.sources.versioned import VersionedTable
from cambista.sources.workspace import cached
from cambista.streaming.backlog import run_backlog

NUM_COUNTERS = 2000

SUMMARY_SCHEMA = "campaign_id STRING, estimated_rows BIGINT, n_rows BIGINT"


def start_heavy_campaigns(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    trigger: str | None = None,
) -> StreamingQuery:
    """Maintain a fixed number of campaign counters over the donations landing in `source`."""
    table = VersionedTable(spark, output)

    def update_summary(batch: DataFrame, batch_id: int) -> None:
        stored = table.read(SUMMARY_SCHEMA)
        n_rows = batch.count() + (stored.agg(F.max("n_rows")).collect()[0][0] or 0)
        top_counts = (
            batch.withColumn("estimated_rows", F.lit(1))
            .unionByName(stored.drop("n_rows"))
            .groupBy("campaign_id")
            .agg(F.sum("estimated_rows").alias("n"))
            .orderBy(F.desc("n"), "campaign_id")
            .limit(NUM_COUNTERS)
        )
        with cached(top_counts):
            n_counters, min_count = top_counts.agg(F.count("*"), F.min("n")).collect()[
                0
            ]
            adjusted_count = F.col("n") - (
                min_count if n_counters == NUM_COUNTERS else 0
            )
            summary = top_counts.select(
                "campaign_id",
                adjusted_count.alias("estimated_rows"),
                F.lit(n_rows).cast("long").alias("n_rows"),
            )
            table.replace(summary, batch_id)

    campaign_ids = (
        landed_rows(spark, source, schemas.DONATION_HISTORY_SCHEMA)
        .select("campaign_id")
        .dropna()
    )
    return start_batch_sink(campaign_ids, update_summary, checkpoint, trigger, [output])


def read_heavy_campaigns(
    spark: SparkSession, output: str, share: float = 0.01
) -> DataFrame:
    """Return all campaigns with at least `share` of the rows, and possibly some just below it."""
    summary = VersionedTable(spark, output).read(SUMMARY_SCHEMA)
    return summary.where(
        F.col("estimated_rows") >= F.col("n_rows") * (share - 1 / NUM_COUNTERS)
    )


def approx_heavy_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive and return estimated counts for campaigns with at least 1% of its rows."""
    output = run_backlog(
        spark, start_heavy_campaigns, table_path(data_dir, "donation_history")
    )
    return read_heavy_campaigns(spark, output)
