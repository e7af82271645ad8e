"""Tests for message decoding and encoding. All messages, including corrupt ones, are synthetic."""

import json
from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from cambista import schemas
from cambista.functions.payloads import outline
from cambista.functions.times import (
    event_time,
    time_bucket,
    utc_date,
    utc_week,
    within_age,
)
from cambista.operators.messages import (
    decode_donations,
    decode_quotes,
    donation_payloads,
    encode_messages,
    flatten_nested,
    message_text,
    normalize_responses,
)
from cambista.plans.quality.messages import profile_payload_fields
from tests.builders import (
    HOUR,
    INF,
    NAN,
    ORIGIN_EPOCH,
    at,
    make_df,
    make_donation_row,
    make_message_rows,
)
from tests.comparison import assert_rows_equal, get_physical_plan, collect_sorted_rows

INVALID_PAYLOADS = [
    None,
    "",
    "busy",
    "null",
    "7",
    '{"donation_id": "d", "provider": "p"',
    '[{"donation_id": "d", "provider": "p"}]',
    '{"donation_id": "d", "provider": "p"} and more',
    '{"donation_id": "d"}, {"provider": "p"}',
    "{'donation_id': 'd', 'provider': 'p'}",
    '{"amount_ars": 5}],"closed":true} junk',
    '{"amount_ars": 5}],"seal":1} junk',
    '{"amount_ars": +INF, "timestamp": +INF}',
    '{"amount_ars": 5, "timestamp": -INF}',
    '{"note": +Infinity}',
    '{"donation_id": "\\q", "provider": "\\q"}',
    b'{"donation_id": "\xff", "provider": "\xff"}',
]


def assert_decodes(spark, decode, columns, cases):
    decoded_df = decode(
        make_df(spark, schemas.MESSAGE_SCHEMA, make_message_rows(cases)),
        ["message_id", "readable"],
    )
    expected = [
        (message_id, *values) for message_id, values in enumerate(cases.values())
    ]
    assert_rows_equal(collect_sorted_rows(decoded_df, "message_id", *columns), expected)


@pytest.mark.parametrize("decode", [decode_donations, decode_quotes])
def test_invalid_payloads_decode_to_nulls(spark, decode):
    decoded_df = decode(
        make_df(spark, schemas.MESSAGE_SCHEMA, make_message_rows(INVALID_PAYLOADS)),
        keep=["readable"],
    )
    nulls = [None] * (len(decoded_df.columns) - 1)
    assert collect_sorted_rows(decoded_df) == [(False, *nulls)] * len(INVALID_PAYLOADS)


def test_invalid_donation_field_does_not_affect_other_fields(spark):
    cases = {
        '{"amount_ars": 1.5, "donation_id": " Ñ "}': (1.5, " Ñ "),
        '{"amount_ars": 2, "donation_id": 7}': (2.0, "7"),
        '{"amount_ars": "1.5", "donation_id": "d"}': (None, "d"),
        '{"amount_ars": "", "donation_id": ""}': (None, ""),
        '{"amount_ars": {"donation_id": "inner"}, "donation_id": "d"}': (None, "d"),
        '{"amount_ars": NaN}': (NAN, None),
        '{"amount_ars": "Infinity"}': (INF, None),
        '{"amount_ars": -Infinity}': (-INF, None),
        '{"AMOUNT_ARS": 1.5, "extra": [{"amount_ars": 3}], "donation_id": "d"}': (
            None,
            "d",
        ),
        '{"amount_ars": 1, "donation_id": "d", "amount_ars": 2, "donation_id": null}': (
            2.0,
            None,
        ),
        '{"amount_ars": 5, "amount_ars": "1.5"}': (None, None),
        '{"amount_ars": 5, "amount\\u005Fars" : true}': (None, None),
        '{"amount_ars": [1], "amount_ars": 5}': (5.0, None),
        '{"amount_ars": "+INF", "donation_id": "+INF -INF"}': (None, "+INF -INF"),
        json.dumps({"donation_id": '"amount_ars": "x"'}): (None, '"amount_ars": "x"'),
        '\n {\n  "amount_ars" : 1e3\n }\n': (1000.0, None),
        json.dumps({"note": "x" * 100_000, "donation_id": "d"}): (None, "d"),
    }
    assert_decodes(spark, decode_donations, ["amount_ars", "donation_id"], cases)


def test_rates_are_read_only_from_a_nested_object(spark):
    cases = {
        '{"rates": {"blue": 1000, "mep": -1.5}, "provider": "p"}': (1000.0, -1.5, "p"),
        '{"rates": {"blue": "1000", "mep": 900}, "provider": "p"}': (None, 900.0, "p"),
        '{"rates": "closed", "provider": "p"}': (None, None, "p"),
        '{"rates": [{"blue": 1000}], "provider": "p"}': (None, None, "p"),
        '{"blue": 1000, "provider": "p"}': (None, None, "p"),
        '{"rates": {"blue": 1000}, "rates": "closed"}': (None, None, None),
        '{"rates": {"blue": 1000}, "rates": {"mep": 900}}': (None, 900.0, None),
        '{"rates": {"blue": 1000, "blue": "1000", "mep": 900}}': (None, 900.0, None),
    }
    assert_decodes(spark, decode_quotes, ["blue", "mep", "provider"], cases)


def test_decoding_corrupted_quotes_matches_reference_parser(spark):
    def parse_number(value):
        is_number = isinstance(value, float) or value in (
            "NaN",
            "Infinity",
            "-Infinity",
        )
        return float(value) if is_number else None

    def parse_quote(text):
        try:
            rates = json.loads(text, parse_int=float).get("rates")
        except (AttributeError, ValueError):
            return False, None, None
        rates = rates if isinstance(rates, dict) else {}
        return True, parse_number(rates.get("blue")), parse_number(rates.get("mep"))

    rng, cases = Random(0), {}
    valid_json = '{"rates": {"blue": 1}, "provider": "p", "rates":{"blue":10.5, "mep":"NaN", "blue":-2}}'
    tokens = [
        *'"\\:,.-+e01 {}[]\n',
        "INF",
        "NaN",
        "Infinity",
        "null",
        "true",
        '"blue":',
        '"x"',
    ]
    for _ in range(8000):
        start = rng.randrange(len(valid_json))
        noise = "".join(rng.choices(tokens, k=rng.randrange(3)))
        text = valid_json[:start] + noise + valid_json[start + rng.randrange(5) :]
        cases[text] = parse_quote(text)
    assert_decodes(spark, decode_quotes, ["readable", "blue", "mep"], cases)


def test_filter_does_not_duplicate_json_parsing(spark):
    decoded_df = decode_donations(
        make_df(spark, schemas.MESSAGE_SCHEMA, make_message_rows(["{}"]))
    )
    plan = get_physical_plan(
        decoded_df.where("amount_ars > 0 AND timestamp IS NOT NULL")
    )
    assert plan.count("from_json") == 1


def test_event_time_truncates_to_microseconds_and_rejects_invalid_values(spark):
    epoch = datetime(1970, 1, 1)
    cases = [(0.0, epoch), (1.0000019, epoch + timedelta(microseconds=1_000_001))]
    cases += [
        (invalid, None) for invalid in (None, NAN, INF, -1.0, ORIGIN_EPOCH * 1e3, 1e300)
    ]
    seconds_df = make_df(spark, "seconds DOUBLE", [case[:1] for case in cases])
    assert_rows_equal(
        collect_sorted_rows(seconds_df.withColumn("time", event_time("seconds"))), cases
    )


def test_time_buckets_use_utc_before_and_after_epoch(spark):
    times = [at(0), at(-1e-6), at(-ORIGIN_EPOCH - 1), datetime(2024, 11, 3, 4, 45, 59)]
    calendar_df = make_df(spark, "time TIMESTAMP", zip(times)).withColumns(
        {
            "minute": time_bucket("time"),
            "date": utc_date("time"),
            "week": utc_week("time"),
        }
    )
    expected = [
        (
            t,
            t.replace(second=0, microsecond=0),
            t.date(),
            t.date() - timedelta(t.weekday()),
        )
        for t in times
    ]
    assert_rows_equal(collect_sorted_rows(calendar_df), expected)


def test_both_age_bounds_are_inclusive(spark):
    cases = [
        (at(-1e-6), False),
        (at(0), True),
        (at(HOUR), True),
        (at(HOUR + 1e-6), False),
    ]
    times_df = make_df(spark, "time TIMESTAMP", [case[:1] for case in cases])
    is_fresh = within_age("time", F.timestamp_seconds(F.lit(ORIGIN_EPOCH)))
    assert_rows_equal(
        collect_sorted_rows(times_df.withColumn("fresh", is_fresh)), cases
    )


def test_message_text_replaces_each_invalid_utf8_sequence_once(spark):
    rng = Random(0)
    alphabet = b"a\x80\x9f\xa0\xbf\xc0\xc3\xe0\xe2\xed\xf0\xf4\xff"
    values = [
        b"",
        " ñ🙂\n".encode(),
        *(bytes(rng.choices(alphabet, k=5)) for _ in range(500)),
    ]
    # Spark counts an encoded surrogate as one invalid sequence, and Python as one per byte.
    values = [
        value
        for value in values
        if b"\xed\xa0" not in value and b"\xed\xbf" not in value
    ]
    text_df = message_text(
        make_df(spark, schemas.MESSAGE_SCHEMA, make_message_rows(values))
    )
    expected = [
        (n, None, value.decode(errors="replace")) for n, value in enumerate(values)
    ]
    assert_rows_equal(collect_sorted_rows(text_df), expected)


def test_encode_decode_round_trip(spark):
    donations = [
        make_donation_row(0, 0.25, 0.1 + 0.2, ' "Año"\n\\🙂'),
        make_donation_row(1, None, None, None, None),
        *(make_donation_row(2, 1, amount) for amount in (NAN, INF, -INF, 0.0, 1e-300)),
    ]
    encoded_df = encode_messages(
        donation_payloads(make_df(spark, schemas.DONATION_HISTORY_SCHEMA, donations))
    )
    assert_rows_equal(
        collect_sorted_rows(decode_donations(encoded_df)),
        [row[1:6] for row in donations],
    )


def test_normalize_responses_drops_only_failed_polls(spark):
    def make_body(blue, mep='{"al30": {"24hs": {"price": 900}}}'):
        return f'{{"other": 1, "blue": {{"ask": {blue}}}, "mep": {mep}}}'

    polls = {
        "sound": (200, make_body(1000)),
        "redirected": (399, make_body(0)),
        "null price": (200, make_body("null")),
        "quoted price": (200, make_body('"1000"')),
        "quoted NaN": (200, make_body('"NaN"')),
        "missing path": (200, make_body(1000, mep="{}")),
        "quoted INF": (200, make_body('"+INF"')),
        "withdrawn": (200, make_body('1000, "ask": "closed"')),
        "bare INF": (200, make_body("+INF")),
        "trailing junk": (200, make_body(1000) + '],"closed":true} junk'),
        "no answer": (None, make_body(1000)),
        "error status": (503, make_body(1000)),
        "web page": (200, "<html></html>"),
        "cut off": (200, make_body(1000)[:-1]),
    }
    rows = [(0, name, 5.0, *poll) for name, poll in polls.items()]
    quotes_df = normalize_responses(make_df(spark, schemas.RATE_RESPONSES_SCHEMA, rows))
    assert_rows_equal(
        collect_sorted_rows(flatten_nested(quotes_df, "rates")),
        [
            (5.0, "sound", 1000.0, 900.0),
            (5.0, "redirected", 0.0, 900.0),
            (5.0, "null price", None, 900.0),
            (5.0, "quoted price", None, 900.0),
            (5.0, "quoted NaN", None, 900.0),
            (5.0, "quoted INF", None, 900.0),
            (5.0, "withdrawn", None, 900.0),
            (5.0, "missing path", 1000.0, None),
        ],
    )


def infer_json_shape(text):
    def infer_shape(value):
        if isinstance(value, dict):
            return {name: infer_shape(child) for name, child in value.items()}
        return list(map(infer_shape, value)) if isinstance(value, list) else type(value)

    try:
        return infer_shape(json.loads(text, parse_int=float))
    except ValueError:
        return None


def test_outline_preserves_field_names_types_and_validity(spark):
    rng = Random(0)
    valid_json = '{"a1": "x: 12,", "b" : [10.25, 0, -31, 2e10, "\\"q\\u00e9"], "c 22 ": {"d":77}}'
    texts = [valid_json]
    for _ in range(3000):
        start = rng.randrange(len(valid_json))
        noise = "".join(rng.choices('"\\:,.-e019 {}[]\n', k=rng.randrange(3)))
        texts.append(
            valid_json[:start] + noise + valid_json[start + rng.randrange(3) :]
        )
    outlines = make_df(spark, "text STRING", zip(texts)).withColumn(
        "outline", outline("text")
    )
    outlines = dict(collect_sorted_rows(outlines))
    assert (
        outlines[valid_json]
        == '{"a1": "", "b" : [1, 0, -31, 2e10, "\\"q\\u00e9"], "c 22 ": {"d":7}}'
    )
    assert not [
        text
        for text in texts
        if infer_json_shape(text) != infer_json_shape(outlines[text])
    ]


def test_duplicate_field_is_counted_once_with_last_type(spark):
    texts = [
        '{"provider": "p", "provider": 1, "rates": {"blue": 1, "blue": "1", "mep": NaN}}'
    ]
    profile_df = profile_payload_fields(
        make_df(spark, schemas.MESSAGE_SCHEMA, make_message_rows(texts)),
        schemas.QUOTE_PAYLOAD_SCHEMA,
    )
    assert_rows_equal(
        collect_sorted_rows(
            profile_df, "field_name", "json_type", "n_messages", "declared"
        ),
        [
            ("provider", "number", 1, False),
            ("rates", "object", 1, True),
            ("rates.blue", "string", 1, False),
            ("rates.mep", "number", 1, True),
        ],
    )
