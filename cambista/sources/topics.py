"""Message topics backed by Kafka or by a directory of Parquet files.

Both produce streams with `cambista.schemas.MESSAGE_SCHEMA`, so jobs can run on either.
"""

import json
from dataclasses import dataclass, replace
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cambista import schemas
from cambista.sources.files import Location
from cambista.sources.tables import parquet_scan, read_parquet_stream, table_path

CONNECTOR = "kafka"

_OFFSET_BITS = 48


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. The session requires the ``spark-sql-kafka-0-10`` package."""

    servers: str
    name: str
    batch_limit: int | None = None
    """Maximum number of messages per micro-batch."""
    options: tuple[tuple[str, str], ...] = ()
    """Additional connector options, such as ``kafka.security.protocol``."""

    @property
    def limits_batches(self) -> bool:
        """Whether the number of messages per micro-batch is capped."""
        return "maxoffsetspertrigger" in map(str.lower, self.source_options("earliest"))

    def source_options(self, starting_offsets: str) -> dict[str, str]:
        """Return the connector options for reading from ``earliest`` or ``latest``."""
        options = {
            **dict(self.options),
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
        }
        if self.batch_limit:
            options["maxOffsetsPerTrigger"] = str(self.batch_limit)
        return options

    def sink_options(self) -> dict[str, str]:
        """Return the connector options for publishing."""
        return {
            **dict(self.options),
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
        }

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the topic's current messages as a batch DataFrame."""
        options = replace(self, batch_limit=None).source_options("earliest")
        return from_kafka_records(
            spark.read.format(CONNECTOR).options(**options).load()
        )

    def replay(self, spark: SparkSession) -> DataFrame:
        """Stream the topic from its earliest retained message."""
        return self._stream(spark, "earliest")

    def tail(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        """Stream the messages that arrive after the query first starts on this checkpoint."""
        return self._stream(spark, "latest")

    def publish(self, messages: DataFrame) -> None:
        """Publish a batch of `message_key` and `message_value` rows with at-least-once delivery."""
        writer = to_kafka_records(messages).write.format(CONNECTOR)
        writer.options(**self.sink_options()).save(mode="append")

    def _stream(self, spark: SparkSession, starting_offsets: str) -> DataFrame:
        reader = spark.readStream.format(CONNECTOR).options(
            **self.source_options(starting_offsets)
        )
        return from_kafka_records(reader.load())


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map Kafka records to the message schema, packing partition and offset into the message ID."""
    partition_base_id = F.shiftleft(F.col("partition").cast("long"), _OFFSET_BITS)
    return records.select(
        (partition_base_id + F.col("offset")).alias("message_id"),
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        F.col("timestamp").alias("received_at"),
        F.col("key").alias("message_key"),
        F.col("value").alias("message_value"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Map messages to the `key` and `value` columns expected by the Kafka sink."""
    return messages.select(
        F.col("message_key").alias("key"), F.col("message_value").alias("value")
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a Parquet file or an append-only directory of Parquet files."""

    path: str
    batch_limit: int | None = None
    """Maximum number of files per micro-batch."""

    @property
    def limits_batches(self) -> bool:
        """Whether the number of files per micro-batch is capped."""
        return bool(self.batch_limit)

    def create(self, spark: SparkSession) -> "FolderTopic":
        """Create the directory so that consumers can start before the first message arrives."""
        Location(spark, self.path).make_folder()
        return self

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the topic's current messages as a batch DataFrame."""
        return parquet_scan(spark, self.path, schemas.MESSAGE_SCHEMA)

    def replay(self, spark: SparkSession) -> DataFrame:
        """Stream the topic from its first message."""
        return read_parquet_stream(
            spark, self.path, schemas.MESSAGE_SCHEMA, self.batch_limit
        )

    def tail(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        """Stream the messages that arrive after the query first starts on this checkpoint.

        Each partition's start position is saved as the arrival time and ID of its latest message.
        """
        partition = F.col("topic_partition")
        arrival_key = F.array(F.unix_micros("received_at"), "message_id")
        last_arrivals = (Location(spark, checkpoint) / "start.json").remember(
            lambda: self.read(spark)
            .groupBy(partition)
            .agg(F.max(arrival_key))
            .collect()
        )
        start_json = F.lit(
            json.dumps(
                [{"key": part_id, "value": pos} for part_id, pos in last_arrivals]
            )
        )
        start_positions = F.from_json(
            start_json, "ARRAY<STRUCT<key: INT, value: ARRAY<BIGINT>>>"
        )
        start_position = F.try_element_at(
            F.map_from_entries(start_positions), partition
        )
        return self.replay(spark).where(
            F.coalesce(arrival_key > start_position, F.lit(True))
        )

    def publish(self, messages: DataFrame) -> None:
        """Append a batch of `message_key` and `message_value` rows as new Parquet files.

        Messages from another topic keep their ID, partition, offset and arrival time. New messages
        get a random ID and the current timestamp; a directory has no real partitions or offsets.
        """
        metadata_cols = {
            "message_id": F.xxhash64(F.uuid()),
            "topic_partition": F.lit(0),
            "topic_offset": F.lit(None).cast("long"),
            "received_at": F.current_timestamp(),
        }
        missing = {
            name: col
            for name, col in metadata_cols.items()
            if name not in messages.columns
        }
        output_df = messages.withColumns(missing).select(
            *metadata_cols, "message_key", "message_value"
        )
        output_df.write.mode("append").parquet(self.path)


Topic = KafkaTopic | FolderTopic


def open_topic(address: str) -> Topic:
    """Return a KafkaTopic for ``kafka://host:9092,other:9092/name``, otherwise a FolderTopic.

    ``?batch_limit=N`` limits the micro-batch size; see `require_no_batch_limit` for the jobs
    that reject it. For Kafka, other query parameters are passed to the connector.
    """
    location, _, query = address.partition("?")
    options = dict(parse_qsl(query, strict_parsing=bool(query)))
    batch_limit = int(options.pop("batch_limit", 0)) or None
    if not location.startswith("kafka://"):
        if options:
            raise ValueError(f"a folder topic has no option {', '.join(options)}")
        return FolderTopic(location, batch_limit)
    parts = urlsplit(location)
    if not parts.netloc or not parts.path.strip("/"):
        raise ValueError(f"expected kafka://servers/topic, not {location}")
    return KafkaTopic(
        parts.netloc, parts.path.strip("/"), batch_limit, tuple(options.items())
    )


def require_no_batch_limit(*topics: Topic) -> None:
    """Raise if any topic has a batch limit. Used by jobs that drop late data with a watermark.

    Limited batches don't read files and partitions in event-time order. The first batch could
    advance the watermark to the end of the backlog, so the rest would be dropped as late.
    """
    for topic in topics:
        if topic.limits_batches:
            name = topic.name if isinstance(topic, KafkaTopic) else topic.path
            raise ValueError(
                f"a batch limit on {name} would make this job drop messages as late"
            )


def get_stored_topics(data_dir: str) -> tuple[FolderTopic, FolderTopic]:
    """Return the donation and quote topics stored in `data_dir`."""
    return (
        FolderTopic(table_path(data_dir, schemas.DONATION_TOPIC)),
        FolderTopic(table_path(data_dir, schemas.QUOTE_TOPIC)),
    )
