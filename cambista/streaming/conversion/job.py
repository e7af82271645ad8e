"""Main conversion job: join donations to quotes on event time and append USD amounts to a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cambista import schemas
from cambista.operators.conversion import convert_donations
from cambista.operators.matching import estimate_salt_count
from cambista.operators.messages import decode_donations, decode_quotes
from cambista.sources.files import Location
from cambista.sources.sinks import AVAILABLE_NOW, start_parquet_sink, start_table_sink
from cambista.sources.state import use_rocksdb_state_store
from cambista.sources.tables import parquet_scan
from cambista.sources.topics import Topic, require_no_batch_limit, get_stored_topics
from cambista.sources.workspace import new_work_folder
from cambista.streaming.supervision import count_invalid

MESSAGE_ID_COLUMNS = ("message_id", "quote_message_id")


def read_decoded_streams(
    spark: SparkSession,
    donations: Topic,
    quotes: Topic,
    checkpoint: str,
    skip_backlog: bool,
) -> tuple[DataFrame, DataFrame]:
    """Read both topics as typed streams with `message_id`, from the earliest or latest offset."""

    def subscribe(topic: Topic, name: str) -> DataFrame:
        return (
            topic.tail(spark, f"{checkpoint}/{name}")
            if skip_backlog
            else topic.replay(spark)
        )

    return (
        decode_donations(subscribe(donations, "donations"), keep=["message_id"]),
        decode_quotes(subscribe(quotes, "quotes"), keep=["message_id"]),
    )


def start_conversion(
    spark: SparkSession,
    donations: Topic,
    quotes: Topic,
    output: str,
    checkpoint: str,
    trigger: str | None = None,
    policy: str = "same_minute",
    rate: str = "blue",
    table: str | None = schemas.CONVERTED_TABLE,
    keep_ids: bool = False,
    skip_backlog: bool = False,
) -> StreamingQuery:
    """Convert streamed donations under the ``same_minute`` or the ``interval`` policy.

    Valid rows are appended to the Parquet directory `output`, which is registered as `table` unless
    that is empty; invalid messages are counted in the query's progress. When restarted from the
    same checkpoint, the job restores its offsets and join state without losing or duplicating rows.
    `keep_ids` adds the donation and quote message IDs to each row, and `skip_backlog` starts from
    the latest offsets. Neither topic may have a batch limit.
    """
    require_no_batch_limit(donations, quotes)
    n_salts = (Location(spark, checkpoint) / "salts.json").remember(
        lambda: estimate_salt_count(donations.read(spark), policy)
    )
    donation_stream, quote_stream = read_decoded_streams(
        spark, donations, quotes, checkpoint, skip_backlog
    )
    converted = convert_donations(
        count_invalid(donation_stream, "invalid_donations", "amount_ars"),
        count_invalid(quote_stream, "invalid_quotes", rate),
        policy,
        rate,
        keep=MESSAGE_ID_COLUMNS if keep_ids else (),
        salts=n_salts,
    )
    with use_rocksdb_state_store(spark):
        if table:
            return start_table_sink(converted, table, output, checkpoint, trigger)
        return start_parquet_sink(converted, output, checkpoint, trigger)


def read_converted(
    spark: SparkSession, output: str, ids: Sequence[str] = ()
) -> DataFrame:
    """Read the job's committed output, which may be empty, using the `blue` rate schema."""
    columns = [*(f"{name} BIGINT" for name in ids), schemas.CONVERTED_SCHEMA]
    return parquet_scan(spark, output, ", ".join(columns))


def convert_stored_topics(spark: SparkSession, data_dir: str, **options) -> str:
    """Run the job over the backlog of the topics in `data_dir` and return its output path."""
    work_dir = new_work_folder(spark, "conversion")
    paths = f"{work_dir}/table", f"{work_dir}/checkpoint"
    query = start_conversion(
        spark, *get_stored_topics(data_dir), *paths, AVAILABLE_NOW, **options
    )
    query.awaitTermination()
    return f"{work_dir}/table"


def convert_donations_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each streamed donation using every earlier quote in the same clock minute."""
    return read_converted(spark, convert_stored_topics(spark, data_dir))


def convert_interval_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each streamed donation using every quote in the prior hour, to tolerate outages."""
    output = convert_stored_topics(
        spark, data_dir, policy="interval", table=None, keep_ids=True
    )
    return read_converted(spark, output, MESSAGE_ID_COLUMNS)
