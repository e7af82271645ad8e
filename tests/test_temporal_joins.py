"""Test temporal joins against brute-force reference implementations."""

from random import Random

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from cambista.operators.bitemporal import known_asof_join
from cambista.operators.envelope import lower_envelope
from cambista.operators.periods import (
    END,
    START,
    choose_broadcast_cell_width,
    period_join,
)
from cambista.operators.temporal import asof_join, interval_join, same_bucket_join
from tests.builders import HOUR, MINUTE, at, make_df
from tests.comparison import assert_rows_equal, get_physical_plan, collect_sorted_rows

PERIODS_SCHEMA = f"{START} BIGINT, {END} BIGINT"

boundary_times = st.builds(
    lambda half_hours, offset_seconds: 1800 * half_hours + offset_seconds,
    st.integers(-3, 3),
    st.sampled_from([-1, 0, 1, 59, 60]),
)
times = st.lists(st.none() | boundary_times, min_size=12, max_size=30)


def make_join_inputs(spark, fact_times, quote_times):
    return (
        make_df(
            spark,
            "record_id BIGINT, timestamp TIMESTAMP",
            enumerate(map(at, fact_times)),
        ),
        make_df(
            spark,
            "quote_id BIGINT, quote_time TIMESTAMP",
            enumerate(map(at, quote_times)),
        ),
    )


def find_quotes_in_lookback(fact_time, quote_times):
    return [
        (quote_time, quote_id)
        for quote_id, quote_time in enumerate(quote_times)
        if None not in (quote_time, fact_time) and 0 <= fact_time - quote_time <= HOUR
    ]


@given(times, times)
def test_interval_and_bucket_joins_emit_each_pair_once(
    spark, either_size, fact_times, quote_times
):
    pairs = [
        (record_id, quote_id)
        for record_id, time in enumerate(fact_times)
        for _, quote_id in find_quotes_in_lookback(time, quote_times)
    ]
    same_minute_pairs = [
        (record_id, quote_id)
        for record_id, quote_id in pairs
        if fact_times[record_id] // MINUTE == quote_times[quote_id] // MINUTE
    ]
    for join_fn, expected in (
        (interval_join, pairs),
        (same_bucket_join, same_minute_pairs),
    ):
        joined_df = join_fn(*make_join_inputs(spark, fact_times, quote_times))
        assert_rows_equal(
            collect_sorted_rows(joined_df, "record_id", "quote_id"), expected
        )


@given(times, times)
@example([0] * 200 + [HOUR, HOUR + 1, None], [0] * 300)
def test_asof_join_selects_latest_quote(spark, either_size, fact_times, quote_times):
    latest_quote_ids = [
        max(find_quotes_in_lookback(time, quote_times), default=(None, None))[1]
        for time in fact_times
    ]
    joined_df = asof_join(*make_join_inputs(spark, fact_times, quote_times), how="left")
    assert_rows_equal(
        collect_sorted_rows(joined_df, "record_id", "quote_id"),
        list(enumerate(latest_quote_ids)),
    )


def test_cell_width_shrinks_for_dense_periods_within_broadcast_limit(spark):
    def get_cell_width(periods):
        return choose_broadcast_cell_width(make_df(spark, PERIODS_SCHEMA, periods))

    dense_periods = [(n, n + 1) for n in range(300)]
    assert get_cell_width(dense_periods[:200]) == 5 * MINUTE * 10**6
    assert get_cell_width(dense_periods) == 256
    assert get_cell_width([*dense_periods, (300, HOUR * 10**6)]) is None
    assert get_cell_width([(0, 10**17)]) is None


@pytest.mark.parametrize(
    "quote_times", [[0] * 10_000, range(1000)], ids=["copies", "crowd"]
)
def test_asof_join_with_dense_quotes_does_not_shuffle_facts(spark, quote_times):
    joined_df = asof_join(*make_join_inputs(spark, [-1, 500.5], quote_times))
    # The fact table is the first scan in the plan, so any Exchange above it is printed earlier.
    assert "Exchange" not in get_physical_plan(joined_df).partition("Scan")[0]
    assert collect_sorted_rows(joined_df, "record_id", "quote_id") == [
        (1, max(find_quotes_in_lookback(500, quote_times))[1])
    ]


def test_known_asof_join_ignores_quotes_that_arrived_later(spark, either_size):
    rng = Random(0)

    def generate_events(n_rows, max_delay_minutes):
        indexed_times = enumerate([MINUTE * rng.randrange(180) for _ in range(n_rows)])
        return [
            (n, event_time, event_time + MINUTE * rng.randrange(max_delay_minutes))
            for n, event_time in indexed_times
        ]

    def make_events_df(schema_prefix, rows):
        schema = f"{schema_prefix} TIMESTAMP, received_at TIMESTAMP"
        return make_df(
            spark,
            schema,
            [
                (n, at(event_time), at(received_at))
                for n, event_time, received_at in rows
            ],
        )

    facts = generate_events(300, 20)
    quotes = generate_events(200, 400)
    expected = []
    for record_id, fact_time, fact_arrival in facts:
        known_quotes = find_quotes_in_lookback(
            fact_time,
            [
                quote_time if quote_arrival <= fact_arrival else None
                for _, quote_time, quote_arrival in quotes
            ],
        )
        expected += [(record_id, max(known_quotes)[1])] if known_quotes else []
    joined_df = known_asof_join(
        make_events_df("record_id BIGINT, timestamp", facts),
        make_events_df("quote_id BIGINT, quote_time", quotes),
    )
    assert_rows_equal(collect_sorted_rows(joined_df, "record_id", "quote_id"), expected)


def test_lower_envelope_selects_cheapest_offer_at_every_boundary(spark, either_size):
    rng = Random(0)
    offers = []
    for offer_id in range(300):
        step_micros = rng.choice([1, 4096, 10**6, 60 * 10**6])
        start = step_micros * rng.randrange(-20, 20)
        offer = {"price": float(rng.randrange(12)), "id": offer_id}
        offers.append((start, start + step_micros * rng.randrange(1, 9), offer))
    probe_times = {
        boundary + offset
        for *boundaries, _ in offers
        for boundary in boundaries
        for offset in (-1, 0)
    }
    expected = []
    for probe_time in probe_times:
        active_offers = [
            (o["price"], o["id"])
            for start, end, o in offers
            if start <= probe_time < end
        ]
        expected += (
            [(probe_time, min(active_offers)[1], len(active_offers))]
            if active_offers
            else []
        )
    schema = f"{PERIODS_SCHEMA}, offer STRUCT<price: DOUBLE, id: INT>"
    probes_df = make_df(spark, "at BIGINT", zip(probe_times)).selectExpr(
        "at", "timestamp_micros(at) time"
    )
    joined_df = period_join(
        probes_df, lower_envelope(make_df(spark, schema, offers)), "time"
    )
    assert_rows_equal(
        collect_sorted_rows(joined_df.select("at", "offer.id", "n_offers")), expected
    )
