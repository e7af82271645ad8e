"""Streaming as-of join: convert each donation once, using the latest preceding quote.

A donation's rate is final once the watermark passes its event time, because earlier quotes are no
longer accepted. Each micro-batch first stores its quotes, which are low volume, and computes the
watermark. Donations older than the watermark go straight through the batch as-of join, regardless
of age. Only the remaining donations are buffered, in a table under the checkpoint directory, so a
backlog is neither shuffled nor held in state.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cambista import schemas
from cambista.functions.money import is_finite_positive
from cambista.functions.times import END_OF_TIME_MICROS, micros, utc_week
from cambista.operators.conversion import project_asof_output, valid_quotes
from cambista.operators.matching import DONATION_DELAY, QUOTE_DELAY, watermark_inputs
from cambista.operators.temporal import asof_join
from cambista.sources.files import Location
from cambista.sources.sinks import (
    AVAILABLE_NOW,
    BatchHandler,
    append_batch,
    start_batch_sink,
    read_batches,
)
from cambista.sources.tables import read_parquet_stream
from cambista.sources.topics import Topic, require_no_batch_limit, get_stored_topics
from cambista.sources.versioned import VersionedTable
from cambista.sources.workspace import cached, new_work_folder
from cambista.streaming.conversion.job import read_decoded_streams

_DONATION_COLUMNS = [
    "message_id",
    "timestamp",
    "donation_id",
    "campaign_id",
    "amount_ars",
]
_RATES_SCHEMA = (
    "quote_time TIMESTAMP, best STRUCT<provider: STRING, blue: DOUBLE>, week DATE"
)

ASOF_OUTPUT_SCHEMA = (
    f"message_id BIGINT, {schemas.CONVERTED_SCHEMA}, quote_time TIMESTAMP"
)
UNMATCHED_SCHEMA = (
    "message_id BIGINT, timestamp TIMESTAMP, donation_id STRING, campaign_id STRING, "
    "amount_ars DOUBLE"
)


def start_asof_matching(
    spark: SparkSession,
    donations: Topic,
    quotes: Topic,
    batch_handler: BatchHandler,
    outputs: Sequence[str],
    checkpoint: str,
    trigger: str | None = None,
    final: bool = False,
) -> StreamingQuery:
    """Pass each donation with a positive amount to `batch_handler` once, when its rate is final.

    Rows include `blue` and `quote_time`, which are null if there is no valid quote in the preceding
    hour. `outputs` lists the directories that `batch_handler` writes to; see `start_batch_sink`.

    Late donations are never dropped, so a batch limit on their topic doesn't change the result. The
    quote topic must not have a batch limit. `final` signals end of input: the job reads all
    remaining messages, flushes the pending donations, and stops. Any subsequent quotes are late.
    """
    require_no_batch_limit(quotes)
    sentinel_dir = Location(spark, checkpoint) / "end-of-input"
    sentinel_dir.make_folder()
    if final:
        # A sentinel row with no amount or rate advances both watermarks past all real event times.
        trigger = AVAILABLE_NOW
        sentinel_time = F.timestamp_micros(F.lit(END_OF_TIME_MICROS + micros("1 day")))
        sentinel = spark.range(0, 1, 1, 1).select(sentinel_time, sentinel_time)
        sentinel.toDF("timestamp", "quote_time").write.parquet(
            sentinel_dir.path, mode="append"
        )
    events = _union_streams(
        *read_decoded_streams(spark, donations, quotes, checkpoint, skip_backlog=False),
        read_parquet_stream(
            spark, sentinel_dir.path, "timestamp TIMESTAMP, quote_time TIMESTAMP"
        ),
    )
    rates_table = VersionedTable(spark, f"{checkpoint}/rates", partition_by="week")
    pending_table = VersionedTable(spark, f"{checkpoint}/waiting")

    def match_batch(batch: DataFrame, batch_id: int) -> None:
        if pending_table.has_reached(batch_id):
            return
        with cached(batch):
            pending = pending_table.read(batch.schema)
            prev_watermark = (
                0
                if pending_table.version is None
                else _compute_watermark(pending, rates_table.read(_RATES_SCHEMA))
            )
            rates_table.accumulate(
                _get_rates_since(batch, prev_watermark), {"best": F.max}, batch_id
            )
            rates = rates_table.read().select("quote_time", "best.blue")
            candidates = batch.unionByName(pending)
            is_final = F.unix_micros("timestamp") < _compute_watermark(
                candidates, rates
            )
            finalized = candidates.where(is_final).select(_DONATION_COLUMNS)
            batch_handler(asof_join(finalized, rates, how="left"), batch_id)
            pending_table.replace(candidates.where(~is_final), batch_id)

    return start_batch_sink(events, match_batch, checkpoint, trigger, outputs)


def _union_streams(
    donations: DataFrame, quotes: DataFrame, sentinels: DataFrame
) -> DataFrame:
    """Union valid donations, valid quotes and sentinels. Query progress reports their watermark."""
    donations, quotes = watermark_inputs(
        donations.where("amount_ars > 0"), valid_quotes(quotes)
    )
    return (
        donations.select(_DONATION_COLUMNS)
        .unionByName(
            quotes.select("quote_time", "provider", "blue"), allowMissingColumns=True
        )
        .unionByName(sentinels, allowMissingColumns=True)
    )


def _compute_watermark(donations: DataFrame, rates: DataFrame) -> int:
    """Return the lower of the two topic watermarks, in epoch microseconds.

    Each is the topic's maximum event time minus its delay. Spark would only expose this value to
    the next batch. The latest donation is always still pending.
    """
    event_times = donations.unionByName(
        rates.select("quote_time"), allowMissingColumns=True
    )
    delays = {"timestamp": DONATION_DELAY, "quote_time": QUOTE_DELAY}
    watermarks = (
        F.max(F.unix_micros(column)) - micros(delay) for column, delay in delays.items()
    )
    return min(
        watermark or 0 for watermark in event_times.agg(*watermarks).collect()[0]
    )


def _get_rates_since(events: DataFrame, watermark: int) -> DataFrame:
    """Deduplicate quotes at or after `watermark` by time, keeping the max provider, then rate."""
    return (
        events.where(
            F.col("blue").isNotNull() & (F.unix_micros("quote_time") >= watermark)
        )
        .groupBy("quote_time")
        .agg(F.max(F.struct("provider", "blue")).alias("best"))
        .withColumn("week", utc_week("quote_time"))
    )


def start_asof_conversion(
    spark: SparkSession,
    donations: Topic,
    quotes: Topic,
    checkpoint: str,
    output: str | None = None,
    unquoted_output: str | None = None,
    trigger: str | None = None,
    final: bool = False,
) -> StreamingQuery:
    """Convert streamed donations under the ``asof`` policy.

    Converted donations are appended to `output`. Those with a finite amount and no valid quote in
    the preceding hour go to `unquoted_output`. See `start_asof_matching` for `final`.
    """
    transforms: dict[str | None, Callable[[DataFrame], DataFrame]] = {
        output: _select_converted,
        unquoted_output: _select_unmatched,
    }
    transforms.pop(None, None)
    if output == unquoted_output:
        raise ValueError(
            "name a folder for valued or unquoted donations, or one for each"
        )

    def write_batch(matched: DataFrame, batch_id: int) -> None:
        for path, transform in transforms.items():
            append_batch(transform(matched), path, batch_id)

    return start_asof_matching(
        spark,
        donations,
        quotes,
        write_batch,
        list(transforms),
        checkpoint,
        trigger,
        final,
    )


def _select_converted(matched: DataFrame) -> DataFrame:
    return project_asof_output(
        matched.where(F.col("blue").isNotNull()), keep=["message_id"]
    )


def _select_unmatched(matched: DataFrame) -> DataFrame:
    return matched.where(
        F.col("blue").isNull() & is_finite_positive("amount_ars")
    ).select(_DONATION_COLUMNS)


def convert_asof_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each streamed donation once, using the latest valid quote in the preceding hour."""
    work_dir = new_work_folder(spark, "asof")
    start_asof_conversion(
        spark,
        *get_stored_topics(data_dir),
        f"{work_dir}/checkpoint",
        output=f"{work_dir}/table",
        final=True,
    ).awaitTermination()
    return read_batches(spark, f"{work_dir}/table", ASOF_OUTPUT_SCHEMA)


def unquoted_donations_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streamed donations with no valid quote, which are quarantined rather than dropped."""
    work_dir = new_work_folder(spark, "unquoted")
    output = f"{work_dir}/table"
    start_asof_conversion(
        spark,
        *get_stored_topics(data_dir),
        f"{work_dir}/checkpoint",
        unquoted_output=output,
        final=True,
    ).awaitTermination()
    return read_batches(spark, output, UNMATCHED_SCHEMA)
