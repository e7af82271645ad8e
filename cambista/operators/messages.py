"""Message serialization and deserialization. All operators accept batch or streaming DataFrames."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cambista import schemas
from cambista.functions.payloads import format_json, parse_json
from cambista.functions.times import epoch_seconds, event_time


def union_topics(donations: DataFrame, quotes: DataFrame) -> DataFrame:
    """Union donation and quote rows that share a schema, adding the source `topic` column."""
    donations = donations.select(F.lit(schemas.DONATION_TOPIC).alias("topic"), "*")
    return donations.unionByName(quotes.withColumn("topic", F.lit(schemas.QUOTE_TOPIC)))


def message_text(messages: DataFrame) -> DataFrame:
    """Select each message's id, with its key and value as strings. Invalid UTF-8 becomes U+FFFD."""
    return messages.select(
        "message_id",
        F.make_valid_utf8(F.col("message_key").cast("string")).alias("key_text"),
        F.make_valid_utf8(F.col("message_value").cast("string")).alias("value_text"),
    )


def payload_text() -> Column:
    """Return the message value as a string, or null if it isn't valid UTF-8."""
    return F.try_validate_utf8(F.col("message_value").cast("string"))


def with_parsed(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column from an expensive expression, evaluating it only once per row.

    Spark inlines a projected expression into each downstream filter on it, but doesn't inline the
    output of a generator such as `explode`.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def parse_messages(messages: DataFrame, schema: str) -> DataFrame:
    """Add the `payload` struct and a `readable` flag, true if the value is one complete JSON object."""
    parsed = with_parsed(messages, "payload", parse_json(payload_text(), schema))
    return parsed.withColumn("readable", F.col("payload").isNotNull())


def flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Replace a struct column with its top-level fields."""
    return df.select(
        *(name for name in df.columns if name != struct_col), f"{struct_col}.*"
    )


def flatten_nested(df: DataFrame, struct_col: str) -> DataFrame:
    """Recursively flatten a struct column, naming each output column after its leaf field."""
    leaf_cols = _leaf_columns(F.col(struct_col), df.schema[struct_col].dataType)
    return df.select(*(name for name in df.columns if name != struct_col), *leaf_cols)


def _leaf_columns(struct: Column, schema: StructType) -> Iterator[Column]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _leaf_columns(struct[field.name], field.dataType)
        else:
            yield struct[field.name].alias(field.name)


def decode_donations(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Decode each message into a typed donation row. Malformed messages produce nulls.

    `keep` lists message columns, or `readable`, to include before the payload columns.
    """
    parsed = parse_messages(messages, schemas.DONATION_PAYLOAD_SCHEMA).select(
        *keep, "payload"
    )
    return flatten_struct(parsed, "payload").withColumn(
        "timestamp", event_time("timestamp")
    )


def decode_quotes(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Decode each message into a typed quote with `blue` and `mep` columns. See `decode_donations`."""
    parsed = parse_messages(messages, schemas.QUOTE_PAYLOAD_SCHEMA).select(
        *keep, "payload"
    )
    return flatten_nested(parsed, "payload").withColumn(
        "timestamp", event_time("timestamp")
    )


def encode_messages(payloads: DataFrame) -> DataFrame:
    """Serialize each row as a message with a null key and a JSON object of all columns as its value."""
    return payloads.select(
        F.lit(None).cast("binary").alias("message_key"),
        format_json(F.struct("*")).cast("binary").alias("message_value"),
    )


def donation_payloads(donations: DataFrame) -> DataFrame:
    """Convert archived donations to the message payload schema."""
    return donations.select(
        "donation_id",
        "campaign_id",
        "amount_ars",
        "donor_type",
        epoch_seconds("event_time").alias("timestamp"),
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add the `blue` and `mep` prices and a `failure` reason to each raw provider response.

    `failure` is `no_answer`, `http_error`, `unreadable` or null. A price that is missing or isn't
    a JSON number becomes null and doesn't mark the poll as failed.
    """
    prices = parse_json("body", schemas.RESPONSE_BODY_SCHEMA, quoted_non_finite=False)
    parsed = with_parsed(responses, "prices", prices)
    status = F.col("http_status")
    failure_reason = (
        F.when(status.isNull(), "no_answer")
        .when(status.between(400, 599), "http_error")
        .when(F.col("prices").isNull(), "unreadable")
    )
    return parsed.select(
        *responses.columns,
        F.col("prices.blue.ask").alias("blue"),
        F.col("prices.mep.al30.`24hs`.price").alias("mep"),
        failure_reason.alias("failure"),
    )


def normalize_responses(responses: DataFrame) -> DataFrame:
    """Convert each successful poll response to a quote in the message payload schema."""
    return (
        parse_responses(responses)
        .where(F.col("failure").isNull())
        .select(
            F.col("fetched_at").alias("timestamp"),
            "provider",
            F.struct("blue", "mep").alias("rates"),
        )
    )
