"""Streaming totals per campaign: overall, hourly and over sliding windows.

These jobs never drop late rows, so their state would be as large as their output. To avoid storing
it twice, each micro-batch is reduced to partial aggregates and merged into the output table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cambista import schemas
from cambista.functions.columns import sum_or_zero
from cambista.functions.money import convert_amount, is_finite_positive
from cambista.functions.times import time_bucket, utc_date
from cambista.operators.conversion import (
    archive_to_decoded,
    valid_donations,
    value_donations,
)
from cambista.operators.messages import decode_donations
from cambista.sources.files import Location
from cambista.sources.sinks import start_batch_sink
from cambista.sources.tables import landed_rows, parquet_scan, table_path
from cambista.sources.topics import Topic, get_stored_topics
from cambista.sources.versioned import VersionedTable
from cambista.streaming.backlog import run_backlog
from cambista.streaming.conversion.asof import start_asof_matching

CAMPAIGN_TOTALS_SCHEMA = (
    "campaign_id STRING, n_donations BIGINT, total_ars DOUBLE, total_usd DOUBLE, "
    "last_donation_at TIMESTAMP"
)
HOURLY_TOTALS_SCHEMA = (
    "campaign_id STRING, hour_start TIMESTAMP, n_donations BIGINT, total_usd DOUBLE, "
    "individual_usd DOUBLE, corporate_usd DOUBLE, anonymous_usd DOUBLE, other_usd DOUBLE"
)
VELOCITY_SCHEMA = (
    "campaign_id STRING, window_start TIMESTAMP, n_donations BIGINT, total_ars DOUBLE, "
    "max_ars DOUBLE"
)

_VELOCITY_AGGREGATIONS = {"n_donations": F.sum, "total_ars": F.sum, "max_ars": F.max}


def start_campaign_totals(
    spark: SparkSession,
    donations: Topic,
    quotes: Topic,
    output: str,
    checkpoint: str,
    trigger: str | None = None,
    final: bool = False,
    n_buckets: int = 16,
) -> StreamingQuery:
    """Maintain each campaign's ARS and USD totals from the donation and quote topics.

    A donation is counted once its rate is final. See `start_asof_matching` for `final`. Campaigns
    are hash-partitioned into `n_buckets` buckets, a number fixed by the first run. Each batch
    rewrites only the buckets it changes.
    """
    table = VersionedTable(spark, output, partition_by="bucket")
    stored_n_buckets = (Location(spark, output) / "_buckets.json").remember(
        lambda: n_buckets
    )
    bucket = F.pmod(F.xxhash64("campaign_id"), F.lit(stored_n_buckets))
    aggregations = dict.fromkeys(["n_donations", "total_ars", "total_usd"], F.sum)

    def update_totals(matched: DataFrame, batch_id: int) -> None:
        convertible = matched.where(
            is_finite_positive("amount_ars") & F.col("blue").isNotNull()
        )
        partials = convertible.groupBy("campaign_id").agg(
            F.count("*").alias("n_donations"),
            F.sum("amount_ars").alias("total_ars"),
            F.sum(convert_amount("amount_ars", "blue")).alias("total_usd"),
            F.max("timestamp").alias("last_donation_at"),
        )
        updates = partials.withColumn("bucket", bucket)
        table.accumulate(updates, aggregations | {"last_donation_at": F.max}, batch_id)

    return start_asof_matching(
        spark, donations, quotes, update_totals, [output], checkpoint, trigger, final
    )


def campaign_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both topics to the end and return each campaign's ARS and USD totals."""
    output = run_backlog(
        spark, start_campaign_totals, *get_stored_topics(data_dir), final=True
    )
    return VersionedTable(spark, output).read(CAMPAIGN_TOTALS_SCHEMA).drop("bucket")


def hourly_totals(converted: DataFrame) -> DataFrame:
    """Aggregate USD amounts per campaign and clock hour, overall and by donor type."""
    donor_type = F.col("donor_type")
    is_other = donor_type.isNull() | ~donor_type.isin(*schemas.DONOR_TYPES)
    hour_start = time_bucket("timestamp", "1 hour").alias("hour_start")
    return converted.groupBy("campaign_id", hour_start).agg(
        F.count("*").alias("n_donations"),
        F.sum("amount_usd").alias("total_usd"),
        *(
            sum_or_zero("amount_usd", donor_type == name).alias(f"{name}_usd")
            for name in schemas.DONOR_TYPES
        ),
        sum_or_zero("amount_usd", is_other).alias("other_usd"),
    )


def start_hourly_totals(
    spark: SparkSession,
    source: str,
    quote_table: str,
    output: str,
    checkpoint: str,
    trigger: str | None = None,
) -> StreamingQuery:
    """Maintain `hourly_totals` for donations landing in `source`, converted using stored quotes."""
    table = VersionedTable(spark, output, partition_by="event_date")

    def update_totals(batch: DataFrame, batch_id: int) -> None:
        quotes = archive_to_decoded(
            parquet_scan(spark, quote_table, schemas.QUOTE_HISTORY_SCHEMA)
        )
        partials = hourly_totals(value_donations(archive_to_decoded(batch), quotes))
        aggregations = dict.fromkeys(
            partials.drop("campaign_id", "hour_start").columns, F.sum
        )
        table.accumulate(
            partials.withColumn("event_date", utc_date("hour_start")),
            aggregations,
            batch_id,
        )

    donations = landed_rows(spark, source, schemas.DONATION_HISTORY_SCHEMA)
    return start_batch_sink(donations, update_totals, checkpoint, trigger, [output])


def campaign_hourly_usd_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive and return USD totals per campaign and hour, split by donor type."""
    table_paths = table_path(data_dir, "donation_history"), table_path(
        data_dir, "quote_history"
    )
    output = run_backlog(spark, start_hourly_totals, *table_paths)
    return VersionedTable(spark, output).read(HOURLY_TOTALS_SCHEMA).drop("event_date")


def compute_sliding_totals(
    donations: DataFrame,
    window_duration: str = "15 minutes",
    slide_duration: str = "5 minutes",
) -> DataFrame:
    """Aggregate ARS amounts per campaign and sliding window.

    `window_duration` must be a multiple of `slide_duration`. Donations are pre-aggregated per slide
    interval, so only the partial aggregates are replicated across overlapping windows.
    """
    partials = (
        valid_donations(donations)
        .groupBy("campaign_id", time_bucket("timestamp", slide_duration).alias("step"))
        .agg(
            F.count("*").alias("n_donations"),
            F.sum("amount_ars").alias("total_ars"),
            F.max("amount_ars").alias("max_ars"),
        )
    )
    return (
        partials.withColumn(
            "window_start", F.window("step", window_duration, slide_duration)["start"]
        )
        .groupBy("campaign_id", "window_start")
        .agg(
            *(
                agg_func(name).alias(name)
                for name, agg_func in _VELOCITY_AGGREGATIONS.items()
            )
        )
    )


def start_velocity(
    spark: SparkSession,
    donations: Topic,
    output: str,
    checkpoint: str,
    trigger: str | None = None,
) -> StreamingQuery:
    """Maintain each campaign's donation velocity in 15-minute windows sliding every 5 minutes."""
    table = VersionedTable(spark, output, partition_by="event_date")

    def update_totals(batch: DataFrame, batch_id: int) -> None:
        partials = compute_sliding_totals(batch).withColumn(
            "event_date", utc_date("window_start")
        )
        table.accumulate(partials, _VELOCITY_AGGREGATIONS, batch_id)

    return start_batch_sink(
        decode_donations(donations.replay(spark)),
        update_totals,
        checkpoint,
        trigger,
        [output],
    )


def campaign_velocity_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream donations and return campaign totals in 15-minute windows sliding every 5 minutes."""
    donations, _ = get_stored_topics(data_dir)
    output = run_backlog(spark, start_velocity, donations)
    return VersionedTable(spark, output).read(VELOCITY_SCHEMA).drop("event_date")
