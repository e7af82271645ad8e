"""Test repair of quarantined messages against a Python reference. All messages are synthetic."""

import json
import math
import re
from datetime import datetime, timedelta

import pytest

from cambista import schemas
from cambista.plans.quality import salvage
from cambista.plans.quality.messages import run_quarantine
from cambista.plans.quality.salvage import run_salvage, salvage_quarantined_messages
from cambista.sources.tables import parquet_scan
from cambista.sources.topics import get_stored_topics
from tests.builders import make_donation_json, make_message_rows, write_tables
from tests.comparison import (
    assert_rows_equal,
    collect_sorted_rows,
    run_sql,
    read_input_table,
)

EPOCH = datetime(1970, 1, 1)
DONATION_PAYLOADS = [
    ' [{"amount_ars": "12.5", "timestamp": 1714352505782, "donation_id": 7}]\n',
    '{"Amount_ars": 1, "AMOUNT_ARS": 2, "timestamp": "2024-05-01T12:00:00Z", "Donor_Type": "s"}',
    '{"amount_ars": 3, "timestamp": "1714352505782", "campaign_id": "{\\"a\\"}"}',
    '{"amount_ars": null, "AMOUNT_ARS": 2, "timestamp": 5}',
    '{"amount_ars": "1.", "timestamp": 5}',
    '{"amount_ars": "12\\n", "timestamp": 5}',
    '{"amount_ars": 1, "timestamp": "2024-02-30T12:00:00Z"}',
    '{"amount_ars": 1, "timestamp": "1969-12-31T23:59:59Z"}',
    '{"amount_ars": 1, "timestamp": 1714352505782.5}',
    '[{"amount_ars": 1, "timestamp": 5}, {}]',
    '[[{"amount_ars": 1, "timestamp": 5}]]',
]
QUOTE_PAYLOADS = [
    '{"timestamp": 5, "rates": "closed", "blue": "1000", "mep": NaN}',
    '{"timestamp": 5, "Rates": {"blue": 1000, "mep": -Infinity}, "blue": 1, "Provider": "p"}',
    '{"timestamp": 5, "rates": {}, "blue": 1000}',
    '{"timestamp": 5, "Blue": 1000}',
]


def number(value):
    if isinstance(value, str):
        return (
            float(value)
            if re.fullmatch(r"[0-9]+(\.[0-9]+)?|NaN|-?Infinity", value)
            else None
        )
    return float(value) if type(value) in (int, float) else None


def parse_timestamp(value):
    if re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", str(value)):
        return datetime.fromisoformat(value[:-1])
    epoch_time = number(value)
    is_millis = 1e12 <= epoch_time < 1e13 and epoch_time.is_integer()
    return EPOCH + timedelta(
        microseconds=int(epoch_time) * 1000 if is_millis else int(epoch_time * 1e6)
    )


def repaired(topic, raw_json):
    """Return the typed values of a repaired message, or None if it is still invalid."""
    try:
        payload = json.loads(raw_json)
        (payload,) = payload if isinstance(payload, list) else [payload]
        get_field = (
            {name.lower(): value for name, value in payload.items()} | payload
        ).get
        event_time = parse_timestamp(get_field("timestamp"))
    except (AttributeError, OverflowError, TypeError, ValueError):
        return None
    string_fields = "donation_id", "campaign_id", "donor_type", "provider"
    *ids, donor_type, provider = (
        None if get_field(name) is None else str(get_field(name))
        for name in string_fields
    )
    if topic == schemas.DONATION_TOPIC:
        required_value = number(get_field("amount_ars"))
        values = *ids, required_value, donor_type, None, None, None
    else:
        rates = get_field("rates") if isinstance(get_field("rates"), dict) else payload
        required_value = number(rates.get("blue"))
        values = (
            None,
            None,
            None,
            None,
            provider,
            required_value,
            number(rates.get("mep")),
        )
    return (
        (event_time, *values)
        if event_time >= EPOCH and 0 < (required_value or 0) < math.inf
        else None
    )


@pytest.fixture
def quarantined(spark, tmp_path):
    donations = make_message_rows([*DONATION_PAYLOADS, make_donation_json("sound", 0)])
    data_dir = write_tables(
        tmp_path,
        raw_donations=donations,
        raw_currency=make_message_rows(QUOTE_PAYLOADS),
    )
    run_quarantine(spark, *get_stored_topics(data_dir), f"{tmp_path}/sorted")
    return f"{tmp_path}/sorted"


@pytest.mark.parametrize("folder", ["large_sample_dir", "awkward_dir"])
def test_salvaged_messages_match_reference_implementation(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = []
    payloads_by_topic = {
        topic: dict(
            collect_sorted_rows(
                read_input_table(data_dir, topic), "message_id", "message_value"
            )
        )
        for topic in (schemas.DONATION_TOPIC, schemas.QUOTE_TOPIC)
    }
    for topic, message_id, reason in collect_sorted_rows(
        run_sql(data_dir, "quarantine_messages")
    ):
        if values := repaired(topic, payloads_by_topic[topic][message_id]):
            expected.append((topic, message_id, reason, *values))
    assert expected
    assert_rows_equal(
        collect_sorted_rows(salvage_quarantined_messages(spark, data_dir)), expected
    )


def test_repair_rules_apply_only_to_repairable_payloads(spark, quarantined):
    repairable = {
        schemas.DONATION_TOPIC: DONATION_PAYLOADS[:3],
        schemas.QUOTE_TOPIC: QUOTE_PAYLOADS[:2],
    }
    expected = [
        repaired(topic, payload)
        for topic, payloads in repairable.items()
        for payload in payloads
    ]
    assert_rows_equal(
        [row[3:] for row in collect_sorted_rows(run_salvage(spark, quarantined))],
        expected,
    )


def test_interrupted_or_repeated_run_moves_each_message_exactly_once(
    spark, quarantined, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(salvage, "write_table", lambda *_: None)
        run_salvage(spark, quarantined)
    assert [run_salvage(spark, quarantined).count() for _ in range(2)] == [5, 0]
    accepted_ids = parquet_scan(spark, f"{quarantined}/donations").toArrow()[
        "message_id"
    ]
    assert sorted(accepted_ids.to_pylist()) == [0, 1, 2, len(DONATION_PAYLOADS)]
    remaining_payloads = parquet_scan(spark, f"{quarantined}/quarantine").toArrow()[
        "message_value"
    ]
    assert sorted(map(bytes.decode, remaining_payloads.to_pylist())) == sorted(
        DONATION_PAYLOADS[3:] + QUOTE_PAYLOADS[2:]
    )
