"""Builders for small test tables, messages and landing directories. All data is synthetic."""

import json
import os
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cambista import schemas, settings
from cambista.sources.tables import table_path

# Midnight UTC on a Monday. Tests express times as offsets in seconds from this origin.
ORIGIN = datetime(2024, 1, 1)
ORIGIN_EPOCH = 1_704_067_200
MINUTE, HOUR, DAY = 60, 3_600, 86_400
NAN, INF = float("nan"), float("inf")

# Force the large-scale code paths: disable broadcast joins and slice any frequent key.
LARGE_SCALE_CONF = {
    settings.BROADCAST_BYTES: "0",
    settings.MIN_SLICE_ROWS: "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def at(seconds: float | None) -> datetime | None:
    return None if seconds is None else ORIGIN + timedelta(seconds=seconds)


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def write_tables(data_dir: Path, **rows_by_table: Iterable[Sequence]) -> str:
    """Write every table to `data_dir` as Parquet. Unspecified tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in schemas.TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(name, ())),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def append_stream_file(source_dir: Path, table: pa.Table) -> None:
    """Atomically add a Parquet file to a streaming source directory."""
    source_dir.mkdir(exist_ok=True)
    temp_path = source_dir / ".draft"
    file_index = len(list(source_dir.iterdir()))
    pq.write_table(table, temp_path)
    # File sources order by modification time, which could tie for files written back to back.
    os.utime(temp_path, (ORIGIN_EPOCH + file_index, ORIGIN_EPOCH + file_index))
    temp_path.rename(source_dir / f"{file_index:04}.parquet")


def make_donation_row(
    record_id: int,
    seconds: float | None,
    amount: float | None = 1000.0,
    campaign: str | None = "soup",
    donor_type: str | None = "individual",
    received: float | None = None,
    donation_id: str | None = None,
) -> tuple:
    """Build a donation archive row. The arrival time defaults to the event time."""
    received_at = at((seconds or 0) if received is None else received)
    donation_id = f"d{record_id}" if donation_id is None else donation_id
    return (
        record_id,
        donation_id,
        campaign,
        amount,
        donor_type,
        at(seconds),
        received_at,
    )


def make_quote_row(
    quote_id: int, seconds: float, blue: float | None, received: float | None = None
) -> tuple:
    """Build a quote archive row. The arrival time defaults to the event time."""
    return (
        quote_id,
        at(seconds),
        "feed",
        blue,
        900.0,
        at(seconds if received is None else received),
    )


def make_donation_json(
    donation_id: str | None, seconds: float, amount: float | None = 1000.0
) -> str:
    return json.dumps(
        {
            "donation_id": donation_id,
            "campaign_id": "soup",
            "amount_ars": amount,
            "donor_type": "individual",
            "timestamp": ORIGIN_EPOCH + seconds,
        }
    )


def make_quote_json(
    seconds: float, blue: float | None, mep: float | None = 500.0
) -> str:
    rates = {"blue": blue, "mep": mep}
    return json.dumps(
        {"timestamp": ORIGIN_EPOCH + seconds, "provider": "feed", "rates": rates}
    )


def make_message_rows(
    values: Iterable[str | bytes | None], first_id: int = 0
) -> list[tuple]:
    """Build a topic row for each message value, with arrival times one second apart."""
    return [
        (
            message_id,
            0,
            message_id,
            at(message_id),
            None,
            value.encode() if isinstance(value, str) else value,
        )
        for message_id, value in enumerate(values, first_id)
    ]


def publish_messages(topic_dir: Path, *values: str | bytes | None) -> None:
    """Publish messages to a folder topic as a single file, assigning previously unused IDs."""
    first_id = 1000 * len(list(topic_dir.glob("*.parquet")))
    append_stream_file(
        topic_dir,
        make_arrow_table(schemas.MESSAGE_SCHEMA, make_message_rows(values, first_id)),
    )
