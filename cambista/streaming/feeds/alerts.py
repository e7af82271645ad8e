"""Per-provider alerts for rate jumps and feed inactivity.

Both jobs fail unless files land in arrival order, and store one state row per provider in the
checkpoint directory. They prepend that row to each micro-batch and scan the batch in slices, so a
high-volume provider doesn't cause a straggler task, as it would with keyed state.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cambista import schemas
from cambista.functions.money import is_finite_positive
from cambista.functions.times import micros, utc_week
from cambista.operators.market import valid_deliveries
from cambista.operators.ordered import SlicedWindow, following, running_max
from cambista.sources.sinks import append_batch, start_batch_sink, read_batches
from cambista.sources.tables import landed_rows, table_path
from cambista.sources.versioned import VersionedTable
from cambista.sources.workspace import cached
from cambista.streaming.arrival import enforce_arrival_order
from cambista.streaming.backlog import run_backlog

JUMP_UP, JUMP_DOWN = 1.02, 0.98
SILENCE_THRESHOLD = "10 minutes"

JUMPS_SCHEMA = (
    "quote_id BIGINT, provider STRING, event_time TIMESTAMP, blue DOUBLE, previous_blue DOUBLE, "
    "ratio DOUBLE"
)
SILENCES_SCHEMA = "provider STRING, last_heard TIMESTAMP, resumed_at TIMESTAMP"


def start_jump_alerts(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    trigger: str | None = None,
) -> StreamingQuery:
    """Append an alert for each quote that differs by 2% or more from its provider's previous one.

    A quote is considered only if its event time is later than all those already received from that
    provider, so duplicates, corrections and out-of-order quotes neither trigger an alert nor
    become the next baseline.
    """
    baseline_table = VersionedTable(spark, f"{checkpoint}/leading-quotes")
    # The baseline is the quote with the latest event time, with ties broken by earliest arrival.
    sort_key = F.struct(
        "event_time", -F.unix_micros("received_at"), F.bitwise_not("quote_id"), "blue"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if baseline_table.has_reached(batch_id):
            return
        quotes = batch.withColumn("is_new", F.lit(True)).unionByName(
            baseline_table.read(batch.schema).withColumn("is_new", F.lit(False))
        )
        window = SlicedWindow(
            quotes, ["provider"], ["is_new", "received_at", "quote_id"]
        )
        ratio = F.col("blue") / F.col("previous_blue")
        jumps = (
            window.scan(quotes, leader=running_max(sort_key, include_row=False))
            .where(F.col("event_time") > F.col("leader.event_time"))
            .withColumn("previous_blue", F.col("leader.blue"))
            .where((ratio >= JUMP_UP) | (ratio <= JUMP_DOWN))
            .select("quote_id", "provider", "event_time", "blue", "previous_blue")
        )
        append_batch(jumps.withColumn("ratio", ratio), output, batch_id)
        baseline = F.max_by(F.struct(batch.columns), sort_key).alias("leading")
        baseline_table.replace(
            quotes.groupBy("provider").agg(baseline).select("leading.*"), batch_id
        )

    quote_stream = valid_deliveries(
        landed_rows(spark, source, schemas.MARKET_QUOTES_SCHEMA)
    )
    batch_handler = enforce_arrival_order(process_batch, checkpoint, "quote_id")
    return start_batch_sink(
        quote_stream.drop("mep"), batch_handler, checkpoint, trigger, [output]
    )


def rate_jump_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streamed quotes that moved 2% or more from their provider's previous quote."""
    output = run_backlog(
        spark, start_jump_alerts, table_path(data_dir, "market_quotes")
    )
    return read_batches(spark, output, JUMPS_SCHEMA)


def start_silence_alerts(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    trigger: str | None = None,
) -> StreamingQuery:
    """Maintain a table of gaps longer than ten minutes in which a provider sent no valid quote.

    The current time is the latest arrival time across all providers. An alert opens with a null
    `resumed_at` as soon as a gap exceeds the threshold, and closes if the provider resumes.
    """
    alerts_table = VersionedTable(spark, output, partition_by="week")
    last_seen_table = VersionedTable(spark, f"{checkpoint}/last-heard")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        now_micros = batch.agg(F.max(F.unix_micros("received_at"))).collect()[0][0]
        if now_micros is None or last_seen_table.has_reached(batch_id):
            return
        arrivals = batch.where(
            F.col("provider").isNotNull() & is_finite_positive("rates.blue")
        ).select("provider", F.col("received_at").alias("last_heard"))
        arrivals = arrivals.unionByName(last_seen_table.read(arrivals.schema))
        gaps = SlicedWindow(arrivals, ["provider"], ["last_heard"]).scan(
            arrivals.distinct(), resumed_at=following("last_heard")
        )
        gap_micros = F.coalesce(
            F.unix_micros("resumed_at"), F.lit(now_micros)
        ) - F.unix_micros("last_heard")
        silences = gaps.where(gap_micros > micros(SILENCE_THRESHOLD)).select(
            *arrivals.columns, "resumed_at", utc_week("last_heard").alias("week")
        )
        with cached(silences):
            alerts_table.upsert(silences, arrivals.columns, batch_id)
        latest_arrivals = arrivals.groupBy("provider").agg(
            F.max("last_heard").alias("last_heard")
        )
        last_seen_table.replace(latest_arrivals, batch_id)

    quote_stream = landed_rows(spark, source, schemas.MARKET_QUOTES_SCHEMA)
    batch_handler = enforce_arrival_order(process_batch, checkpoint)
    return start_batch_sink(quote_stream, batch_handler, checkpoint, trigger, [output])


def feed_silence_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's gaps of over ten minutes with no valid quote, including open gaps."""
    output = run_backlog(
        spark, start_silence_alerts, table_path(data_dir, "market_quotes")
    )
    return VersionedTable(spark, output).read(SILENCES_SCHEMA).drop("week")
