"""Generate a small dataset with far more ties, edge cases, hot keys and bad values than real data.

All test data is synthetic, including the corrupted messages and responses.
"""

import json
from pathlib import Path
from random import Random

from tests.builders import (
    DAY,
    HOUR,
    INF,
    NAN,
    ORIGIN_EPOCH,
    at,
    make_donation_row,
    make_quote_row,
    write_tables,
)

_BAD_NUMBERS = [None, 0.0, -0.0, -250.0, NAN, INF, -INF]
_CAMPAIGNS = ["soup", "soap", "school", "clinic", "año-nuevo", "🐕-shelter", "a" * 300]
_UNREGISTERED_CAMPAIGN_IDS = [
    None,
    "",
    " ",
    " SOUP ",
    "sop",
    "schoool",
    "🐈-shelter",
    "a" * 299,
    "nobody",
]
_DONOR_TYPES = ["individual", "corporate", "anonymous"]
# The last two values sort in opposite orders by code point and by UTF-16 code unit.
_PROVIDERS = ["desk", "DESK", "desk ", "", "\uffee", "🏦"]
_MIDNIGHTS = [day * DAY for day in (0, 1, 2, 7, 8, 9, 14, 31)]
_HOT_KEY_TIME = DAY + 630


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> str:
    rng = _RandomDataGenerator(seed)
    donations = [_make_donation(rng, record_id) for record_id in range(1500)]
    # The only donation for its campaign and day converts to 0 USD, and one rate return underflows.
    isolated_time = 20 * DAY
    donations.append(make_donation_row(1500, isolated_time, 5e-324, "dust"))
    underflow_quotes = [
        (
            900 + i,
            at(isolated_time + i),
            "crash",
            {"blue": blue, "mep": None},
            at(isolated_time + i),
        )
        for i, blue in enumerate([1e100, 1e-250])
    ]
    responses = [_make_response(rng, response_id) for response_id in range(300)]
    return write_tables(
        data_dir,
        donation_history=donations,
        quote_history=[
            *(_quote(rng, quote_id) for quote_id in range(200)),
            make_quote_row(200, isolated_time, 1003.0),
        ],
        market_quotes=[
            _make_market_quote(rng, quote_id) for quote_id in range(-100, 900)
        ]
        + underflow_quotes,
        campaigns=[_make_campaign(rng, name) for name in [*_CAMPAIGNS, "unloved"]],
        raw_donations=[
            _make_message(rng, message_id, _make_donation_payload(rng))
            for message_id in range(600)
        ],
        raw_currency=[
            _make_message(rng, message_id, _make_quote_payload(rng))
            for message_id in range(250)
        ],
        rate_responses=responses + rng.choices(responses[:5], k=100),
    )


class _RandomDataGenerator(Random):
    def mostly(self, default, alternatives, alternative_prob: float = 0.12):
        return (
            self.choice(alternatives) if self.random() < alternative_prob else default
        )

    def seconds(self) -> float:
        """Return a time on or close to a five-minute boundary near midnight, or the hot-key time."""
        boundary = self.choice(_MIDNIGHTS) + 300 * self.randrange(-20, 20)
        jittered = boundary + self.choice([0, 0, 0, 1e-6, -1e-6, 30, 60])
        return self.mostly(jittered, [_HOT_KEY_TIME], 1 / 3)

    def times(self) -> tuple:
        """Return an event time, which may be null or implausible, and an arrival time."""
        seconds = self.seconds()
        event_seconds = self.mostly(
            seconds, [None, -ORIGIN_EPOCH, -ORIGIN_EPOCH - 30], 0.05
        )
        return at(event_seconds), at(
            seconds + self.choice([0, 0, 1, 300, 600, 601, -HOUR, 8 * DAY])
        )

    def epoch(self):
        seconds = ORIGIN_EPOCH + self.seconds()
        return self.mostly(
            seconds, [None, 0, seconds * 1000, str(seconds), "noon", NAN, -5.0]
        )

    def amount(self) -> float | None:
        typical_amount = self.mostly(
            round(self.lognormvariate(9, 0.7), 2), [5000.0], 1 / 3
        )
        return self.mostly(typical_amount, [*_BAD_NUMBERS, 0.01, 3e6])

    def rate(self, base_rate: float) -> float | None:
        return self.mostly(
            base_rate + self.choice([0, 0, 7.5, 23, 61]),
            [*_BAD_NUMBERS, base_rate * 10],
        )

    def donation_id(self) -> str | None:
        return self.mostly(
            self.mostly(f"d{self.randrange(1500)}", ["hot"], 1 / 3), [None, ""]
        )

    def campaign_id(self) -> str | None:
        return self.mostly(
            self.mostly(self.choice(_CAMPAIGNS), ["soup"], 1 / 3),
            _UNREGISTERED_CAMPAIGN_IDS,
        )

    def donor_type(self) -> str | None:
        return self.mostly(
            self.choices(_DONOR_TYPES, [6, 1, 1])[0], [None, "", "Corporate"]
        )

    def provider(self) -> str | None:
        return self.mostly(_PROVIDERS[0], [None, *_PROVIDERS], 0.6)


def _make_donation(rng: _RandomDataGenerator, record_id: int) -> tuple:
    fields = rng.donation_id(), rng.campaign_id(), rng.amount(), rng.donor_type()
    return record_id, *fields, *rng.times()


def _quote(rng: _RandomDataGenerator, quote_id: int) -> tuple:
    event_time, received_at = rng.times()
    return (
        quote_id,
        event_time,
        rng.provider(),
        rng.rate(1003),
        rng.rate(951),
        received_at,
    )


def _make_market_quote(rng: _RandomDataGenerator, quote_id: int) -> tuple:
    *metadata, blue, mep, received_at = _quote(rng, quote_id)
    return *metadata, rng.mostly({"blue": blue, "mep": mep}, [None], 0.03), received_at


def _make_campaign(rng: _RandomDataGenerator, name: str) -> tuple:
    goal = (
        1500.0
        if name == "soup"
        else rng.mostly(rng.uniform(100, 3000), _BAD_NUMBERS, 0.3)
    )
    start = rng.choice([None, -DAY, 0, DAY])
    end = rng.choice([None, 0, 8 * DAY, 31 * DAY])
    return (
        name,
        name.title(),
        rng.choice(["food", "health", None]),
        goal,
        at(start),
        at(end),
    )


def _make_donation_payload(rng: _RandomDataGenerator) -> dict:
    return {
        "donation_id": rng.mostly(rng.donation_id(), [17]),
        "campaign_id": rng.campaign_id(),
        "amount_ars": rng.mostly(
            rng.amount(), [2500, "2500.5", "NaN", True, [1], {"ars": 1}]
        ),
        "donor_type": rng.donor_type(),
        "timestamp": rng.epoch(),
    }


def _make_quote_payload(rng: _RandomDataGenerator) -> dict:
    rates = {"blue": rng.mostly(rng.rate(1003), ["1003", 1003]), "mep": rng.rate(951)}
    return {
        "timestamp": rng.epoch(),
        "provider": rng.provider(),
        "rates": rng.mostly(rates, [None, "closed", [1003, 951], {}, {"Blue": 1003}]),
    }


def _serialize_with_corruption(rng: _RandomDataGenerator, payload: dict) -> str | None:
    fields = [
        (rng.mostly(name, [name.upper()], 0.02), value)
        for name, value in payload.items()
    ]
    extra_fields = [("note", 'a "quoted": 1.5, \\ {')], [("meta", {"tags": [1, None]})]
    fields += rng.mostly([], extra_fields)
    rng.shuffle(fields)
    text = json.dumps(
        dict(fields), indent=rng.mostly(None, [2]), ensure_ascii=rng.random() < 0.5
    )
    return rng.mostly(
        text, [None, "", "{}", "null", "busy", text[:-1], f"[{text}]", text + text]
    )


def _make_message(rng: _RandomDataGenerator, message_id: int, payload: dict) -> tuple:
    text = _serialize_with_corruption(rng, payload)
    value = rng.mostly(
        None if text is None else text.encode(), [b'{"note": "\xff\xc3"}'], 0.02
    )
    key = rng.mostly(None, [b"", b"key", b"\xe2\x82"])
    return message_id, message_id % 3, message_id // 3, rng.times()[1], key, value


def _make_response(rng: _RandomDataGenerator, response_id: int) -> tuple:
    bond = rng.mostly(
        {"al30": {"24hs": {"price": rng.rate(951)}}}, [None, {}, {"al30": "n/a"}]
    )
    body = {
        "blue": {"bid": 990, "ask": rng.mostly(rng.rate(1003), ["1003", "NaN"])},
        "mep": bond,
    }
    status = rng.mostly(200, [None, 304, 399, 400, 599, 600], 0.25)
    provider = rng.provider() or "nameless"
    return (
        response_id,
        provider,
        ORIGIN_EPOCH + rng.seconds(),
        status,
        _serialize_with_corruption(rng, body),
    )
