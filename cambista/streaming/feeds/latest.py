"""Maintain a table of each provider's latest rates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cambista import schemas
from cambista.functions.money import is_finite_positive
from cambista.sources.sinks import start_batch_sink
from cambista.sources.tables import landed_rows, table_path
from cambista.sources.versioned import VersionedTable
from cambista.streaming.backlog import run_backlog

_QUOTE_STRUCT = "STRUCT<event_time: TIMESTAMP, quote_id: BIGINT, rate: DOUBLE>"
LATEST_QUOTES_SCHEMA = f"provider STRING, blue {_QUOTE_STRUCT}, mep {_QUOTE_STRUCT}"


def get_latest_quotes(market_quotes: DataFrame) -> DataFrame:
    """Return each provider's latest valid `blue` and `mep` quotes, by event time then quote ID."""

    def latest_valid_quote(rate_name: str) -> Column:
        quote = F.struct(
            "event_time", "quote_id", F.col(f"rates.{rate_name}").alias("rate")
        )
        return F.max(F.when(is_finite_positive(f"rates.{rate_name}"), quote)).alias(
            rate_name
        )

    has_valid_rate = is_finite_positive("rates.blue") | is_finite_positive("rates.mep")
    return (
        market_quotes.where(
            F.col("provider").isNotNull()
            & F.col("event_time").isNotNull()
            & has_valid_rate
        )
        .groupBy("provider")
        .agg(latest_valid_quote("blue"), latest_valid_quote("mep"))
    )


def start_latest_rates(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    trigger: str | None = None,
) -> StreamingQuery:
    """Upsert each provider's latest rates from the quotes landing in `source`.

    A stored rate is replaced only by a valid one with a later event time (ties go to the higher
    quote ID), regardless of arrival order.
    """
    table = VersionedTable(spark, output)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.accumulate(
            get_latest_quotes(batch), {"blue": F.max, "mep": F.max}, batch_id
        )

    quote_stream = landed_rows(spark, source, schemas.MARKET_QUOTES_SCHEMA)
    return start_batch_sink(quote_stream, upsert, checkpoint, trigger, [output])


def read_latest_rates(spark: SparkSession, output: str) -> DataFrame:
    """Read the stored rates and their event times as flat columns."""
    stored = VersionedTable(spark, output).read(LATEST_QUOTES_SCHEMA)
    flattened = stored.select(
        "provider", "blue.rate", "blue.event_time", "mep.rate", "mep.event_time"
    )
    return flattened.toDF("provider", "blue", "blue_time", "mep", "mep_time")


def latest_rates_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all market quotes and return each provider's latest rates."""
    output = run_backlog(
        spark, start_latest_rates, table_path(data_dir, "market_quotes")
    )
    return read_latest_rates(spark, output)
