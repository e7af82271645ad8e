"""Streaming sinks. Each sink starts a query that resumes from its checkpoint.

Set `trigger` to `AVAILABLE_NOW` to process the available input and stop, to a processing-time
interval such as ``"1 minute"``, or to None to run micro-batches back to back.
"""

import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cambista import settings
from cambista.sources.files import Location
from cambista.sources.tables import parquet_scan, write_table
from cambista.sources.topics import Topic

AVAILABLE_NOW = "available-now"

BatchHandler = Callable[[DataFrame, int], None]

# On local disk, Spark's default checkpoint file manager spawns a shell process for every rename.
_LOCAL_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}


@contextmanager
def _writer(
    stream: DataFrame, checkpoint: str, trigger: str | None
) -> Iterator[DataStreamWriter]:
    """Yield a stream writer. Start it inside the block so the query picks up session defaults."""
    spark = stream.sparkSession
    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    if trigger == AVAILABLE_NOW:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    # Unlike batch shuffle partitions, streaming state partitions can't be coalesced later.
    defaults = {
        settings.SHUFFLE_PARTITIONS: str(settings.get_shuffle_partitions(spark))
    }
    if Location(spark, checkpoint).is_on_local_disk():
        defaults |= _LOCAL_DISK_DEFAULTS
    with settings.session_defaults(spark, defaults):
        yield writer


def start_parquet_sink(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    trigger: str | None = None,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append to a Parquet directory with exactly-once semantics across failures and restarts."""
    with _writer(stream, checkpoint, trigger) as writer:
        return writer.format("parquet").partitionBy(*partition_by).start(path)


def start_table_sink(
    stream: DataFrame, name: str, path: str, checkpoint: str, trigger: str | None = None
) -> StreamingQuery:
    """Write like `start_parquet_sink` and register `path` as the external table `name`.

    An existing external table at another location is repointed to `path`, leaving its old files
    in place. Any other table type raises ValueError, because dropping it would lose data.
    """
    spark = stream.sparkSession
    table_dir = Location(spark, path)
    if (
        spark.catalog.tableExists(name)
        and _get_external_location(spark, name) != table_dir.uri()
    ):
        spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": name})
    table_dir.make_folder()
    with _writer(stream, checkpoint, trigger) as writer:
        return writer.format("parquet").option("path", table_dir.uri()).toTable(name)


def _get_external_location(spark: SparkSession, name: str) -> str:
    describe_df = spark.sql(
        "DESCRIBE EXTENDED IDENTIFIER(:name) AS JSON", {"name": name}
    )
    metadata = json.loads(describe_df.first()[0])
    if metadata.get("type") != "EXTERNAL":
        raise ValueError(f"{name} exists and is not an external table")
    return Location(spark, metadata["location"]).uri()


def start_batch_sink(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    trigger: str | None = None,
    outputs: Sequence[str] = (),
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `handler` with each micro-batch and its ID. A batch may be replayed after a failure.

    `outputs` lists the directories where `handler` detects replays by batch ID. IDs restart at zero
    with a new checkpoint, so each directory is bound to the checkpoint that first wrote to it.
    """
    for output in outputs:
        _bind_output_to_checkpoint(stream.sparkSession, output, checkpoint)
    with _writer(stream, checkpoint, trigger) as writer:
        return writer.outputMode(output_mode).foreachBatch(handler).start()


def _bind_output_to_checkpoint(
    spark: SparkSession, output: str, checkpoint: str
) -> None:
    writer_id = (Location(spark, checkpoint) / "writer.json").remember(
        lambda: uuid.uuid4().hex
    )
    if (Location(spark, output) / "_writer.json").remember(
        lambda: writer_id
    ) != writer_id:
        raise ValueError(
            f"{output} was written from another checkpoint than {checkpoint}"
        )


def append_batch(df: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Write a micro-batch to the ``batch=N`` partition of a Parquet directory and read it back.

    The write is idempotent: a replayed batch overwrites its own partition.
    """
    return write_table(df, f"{path}/batch={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read all batches written by `append_batch`, returning the columns in `schema`."""
    return parquet_scan(spark, path, f"{schema}, batch BIGINT").drop("batch")


def start_console_sink(
    stream: DataFrame,
    checkpoint: str,
    trigger: str | None = None,
    copy_to: str | None = None,
    n_rows: int = 20,
) -> StreamingQuery:
    """Print the schema and each micro-batch's first rows. Write all rows to `copy_to` if set.

    Spark's built-in console sink collects the whole batch to the driver just to print a few rows.
    """

    def show_batch(batch_df: DataFrame, batch_id: int) -> None:
        if copy_to:
            batch_df = append_batch(batch_df, copy_to, batch_id)
        print(f"Batch: {batch_id}")
        batch_df.show(n_rows)

    stream.printSchema()
    return start_batch_sink(
        stream, show_batch, checkpoint, trigger, outputs=[copy_to] if copy_to else []
    )


def start_topic_sink(
    messages: DataFrame, topic: Topic, checkpoint: str, trigger: str | None = None
) -> StreamingQuery:
    """Publish a stream of encoded messages with at-least-once delivery."""
    return start_batch_sink(
        messages, lambda batch_df, _: topic.publish(batch_df), checkpoint, trigger
    )
