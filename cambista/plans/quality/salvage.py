"""Repair quarantined messages that were rejected only because of their format.

An array of one object is unwrapped. Missing fields fall back to a case-insensitive match, and rates
are read from the top level when there is no `rates` object. Numeric strings are cast to numbers,
and timestamps may be given as ``2024-05-01T12:00:00Z`` or as 13-digit epoch milliseconds.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cambista import schemas
from cambista.functions.money import is_finite_positive
from cambista.functions.payloads import (
    field_value,
    number_value,
    parse_object_fields,
    object_value,
    text_value,
)
from cambista.functions.times import event_time
from cambista.operators.messages import payload_text, with_parsed
from cambista.plans.quality.messages import run_quarantine
from cambista.sources.tables import parquet_scan, write_table
from cambista.sources.topics import get_stored_topics
from cambista.sources.workspace import materialize, new_work_folder

_JSON_ARRAY_PATTERN = r"(?s)\A[ \t\r\n]*+\[(.*)\][ \t\r\n]*+\z"
_DECIMAL_PATTERN = r"\A[0-9]++(\.[0-9]++)?\z"
_UTC_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"
_ACCEPTED_TABLES = {schemas.DONATION_TOPIC: "donations", schemas.QUOTE_TOPIC: "quotes"}


def repair_messages(rejects: DataFrame) -> DataFrame:
    """Return rejects that are valid after repair, typed, with the other topic's fields null."""
    fields = parse_object_fields(
        F.regexp_replace(payload_text(), _JSON_ARRAY_PATTERN, "$1")
    )
    is_donation = F.col("topic") == schemas.DONATION_TOPIC

    def get_field(name: str) -> Column:
        return field_value("fields", name, any_case=True)

    rates = F.coalesce(object_value(get_field("rates")), "fields")
    donation_fields = {
        "donation_id": text_value(get_field("donation_id")),
        "campaign_id": text_value(get_field("campaign_id")),
        "amount_ars": _number(get_field("amount_ars")),
        "donor_type": text_value(get_field("donor_type")),
    }
    quote_fields = {
        "provider": text_value(get_field("provider")),
        "blue": _number(field_value("rates", "blue")),
        "mep": _number(field_value("rates", "mep")),
    }
    repaired = F.struct(
        _parse_timestamp(get_field("timestamp")).alias("timestamp"),
        *(
            F.when(is_donation, column).alias(name)
            for name, column in donation_fields.items()
        ),
        *(
            F.when(~is_donation, column).alias(name)
            for name, column in quote_fields.items()
        ),
    )
    for name, parsed in (("fields", fields), ("rates", rates), ("repaired", repaired)):
        rejects = with_parsed(rejects, name, parsed)
    return rejects.select(
        "topic", "message_id", "reason", "repaired.*", "received_at"
    ).where(
        F.col("timestamp").isNotNull()
        & is_finite_positive(F.coalesce("amount_ars", "blue"))
    )


def _number(value: Column) -> Column:
    text = text_value(value)
    return F.when(text.rlike(_DECIMAL_PATTERN), text.cast("double")).otherwise(
        number_value(value)
    )


def _parse_timestamp(value: Column) -> Column:
    text, number = text_value(value), _number(value)
    is_millis = (number >= 1e12) & (number < 1e13) & (number == F.rint(number))
    iso_seconds = F.unix_seconds(
        F.when(text.rlike(_UTC_TIMESTAMP_PATTERN), text).try_cast("timestamp")
    )
    return F.when(is_millis, F.timestamp_millis(number.cast("long"))).otherwise(
        F.when(iso_seconds >= 0, F.timestamp_seconds(iso_seconds)).otherwise(
            event_time(number)
        )
    )


def run_salvage(spark: SparkSession, folder: str) -> DataFrame:
    """Move the repairable rejects in a ``quarantine`` job's `folder` to its accepted tables.

    Returns the moved messages. An interrupted run is safe to retry: messages are removed from
    quarantine only after they are appended, and the append is idempotent.
    """
    rejects = parquet_scan(spark, f"{folder}/quarantine")
    repaired = materialize(repair_messages(rejects))
    for topic, name in _ACCEPTED_TABLES.items():
        accepted = parquet_scan(spark, f"{folder}/{name}")
        new_rows = repaired.where(F.col("topic") == topic).join(
            accepted, "message_id", "anti"
        )
        new_rows.select(accepted.columns).write.parquet(
            f"{folder}/{name}", mode="append"
        )
    remaining = rejects.join(repaired, ["topic", "message_id"], "anti")
    write_table(remaining, f"{folder}/quarantine")
    return repaired.drop("received_at")


def salvage_quarantined_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected messages from both topics that are valid once their format is repaired."""
    folder = new_work_folder(spark, "salvage")
    run_quarantine(spark, *get_stored_topics(data_dir), folder)
    return run_salvage(spark, folder)
