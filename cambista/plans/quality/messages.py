"""Quarantine malformed or invalid raw messages and detect payload schema drift."""

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from cambista import schemas
from cambista.functions.money import is_finite
from cambista.functions.payloads import (
    field_types,
    field_value,
    parse_object_fields,
    object_value,
    outline,
)
from cambista.operators.messages import (
    union_topics,
    decode_donations,
    decode_quotes,
    payload_text,
    with_parsed,
)
from cambista.plans.inputs import read_raw_messages
from cambista.sources.tables import write_table
from cambista.sources.topics import Topic, get_stored_topics
from cambista.sources.workspace import cached, new_work_folder


def rejection_reason(value_col: str) -> Column:
    """Return a decoded message's rejection reason, or null if it is valid.

    `value_col` names the column that holds the amount or rate.
    """
    return (
        F.when(~F.col("readable"), "unreadable")
        .when(F.col("timestamp").isNull(), "no_time")
        .when(F.col(value_col).isNull(), "no_number")
        .when(~is_finite(value_col), "not_finite")
        .when(F.col(value_col) <= 0, "not_positive")
    )


def run_quarantine(
    spark: SparkSession, donations: Topic, quotes: Topic, output: str
) -> DataFrame:
    """Route both topics to the ``donations``, ``quotes`` and ``quarantine`` tables in `output`.

    The first two hold valid messages as typed rows. The quarantine table, which is returned, holds
    invalid messages with their raw bytes and rejection reason so they can be repaired and replayed.
    """
    metadata_cols = ["message_id", "received_at"]
    raw_cols = ["message_key", "message_value"]
    is_rejected = F.col("reason").isNotNull()

    def validate(topic: Topic, decode: Callable, value_col: str) -> DataFrame:
        decoded = decode(
            topic.read(spark), keep=[*metadata_cols, *raw_cols, "readable"]
        )
        checked = decoded.withColumn("reason", rejection_reason(value_col)).drop(
            "readable"
        )
        return checked.withColumns(
            {name: F.when(is_rejected, F.col(name)) for name in raw_cols}
        )

    with (
        cached(
            validate(donations, decode_donations, "amount_ars")
        ) as checked_donations,
        cached(validate(quotes, decode_quotes, "blue")) as checked_quotes,
    ):
        rejects = []
        for name, checked in (
            ("donations", checked_donations),
            ("quotes", checked_quotes),
        ):
            write_table(
                checked.where(~is_rejected).drop("reason", *raw_cols),
                f"{output}/{name}",
            )
            rejects.append(
                checked.where(is_rejected).select(*metadata_cols, *raw_cols, "reason")
            )
        return write_table(
            union_topics(*rejects).hint("rebalance"), f"{output}/quarantine"
        )


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid messages from both topics and return each one's rejection reason."""
    rejects = run_quarantine(
        spark, *get_stored_topics(data_dir), new_work_folder(spark, "quarantine")
    )
    return rejects.select("topic", "message_id", "reason")


def profile_payload_fields(messages: DataFrame, declared_schema: str) -> DataFrame:
    """Profile each field name and JSON type found at the payload's top level or under `rates`.

    Producers use few distinct payload structures, so messages are grouped by structure and each
    structure is parsed only once.
    """
    structures = messages.groupBy(outline(payload_text()).alias("outline")).agg(
        F.count("*").alias("n_messages"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
    )
    parsed = with_parsed(structures, "fields", parse_object_fields("outline"))
    parsed = with_parsed(
        parsed, "rate_fields", object_value(field_value("fields", "rates"))
    )
    rate_types = F.coalesce(field_types("rate_fields", prefix="rates."), F.array())
    declared_fields = list(_iter_declared_fields(StructType.fromDDL(declared_schema)))
    return (
        parsed.select("*", F.inline(F.array_union(field_types("fields"), rate_types)))
        .groupBy("field_name", "json_type")
        .agg(
            F.sum("n_messages").alias("n_messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn(
            "declared",
            F.concat_ws(" ", "json_type", "field_name").isin(declared_fields),
        )
    )


def _iter_declared_fields(schema: StructType, prefix: str = "") -> Iterator[str]:
    for field in schema:
        name = prefix + field.name
        if isinstance(field.dataType, StructType):
            yield f"object {name}"
            yield from _iter_declared_fields(field.dataType, f"{name}.")
        else:
            yield (
                f"string {name}"
                if isinstance(field.dataType, StringType)
                else f"number {name}"
            )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report observed payload fields and types, and whether they match the declared schemas."""
    donations, quotes = read_raw_messages(spark, data_dir)
    return union_topics(
        profile_payload_fields(donations, schemas.DONATION_PAYLOAD_SCHEMA),
        profile_payload_fields(quotes, schemas.QUOTE_PAYLOAD_SCHEMA),
    )
