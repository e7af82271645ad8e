"""Tests for currency conversion, covering the cases where quote-matching policies differ."""

import pytest

from cambista import schemas
from cambista.operators.conversion import (
    POLICIES,
    archive_to_decoded,
    convert_donations,
)
from cambista.plans.campaigns.progress import campaign_running_totals
from cambista.plans.valuation.policies import convert_asof, convert_interval
from tests.builders import INF, NAN, at, make_df, make_donation_row, make_quote_row
from tests.comparison import assert_rows_equal, get_physical_plan, collect_sorted_rows

QUOTES = [
    (10, 1000.0),
    (40, 1250.0),
    (300, 0.0),
    (600, None),
    (900, -5.0),
    (10800, 2000.0),
]

# Donation time and ARS amount, then the expected USD amounts for same_minute, interval and asof.
CASES = {
    "before the quote of its minute": (5, 10000.0, [], [], []),
    "at a quote's instant": (10, 10000.0, [10], [10], [10]),
    "after two quotes": (50, 10000.0, [8, 10], [8, 10], [8]),
    "at the end of the minute": (59.999, 5000.0, [4, 5], [4, 5], [4]),
    "in the next minute": (60, 5000.0, [], [4, 5], [4]),
    "after a zero rate": (310, 5000.0, [], [4, 5], [4]),
    "after a null rate": (610, 5000.0, [], [4, 5], [4]),
    "negative at a negative rate": (910, -5000.0, [], [], []),
    "exactly an hour after": (3640, 2500.0, [], [2], [2]),
    "just over an hour after": (3640.000001, 2500.0, [], [], []),
    "zero": (10810, 0.0, [], [], []),
    "without an amount": (10811, None, [], [], []),
    "not a number": (10813, NAN, [NAN], [NAN], [NAN]),
    "without a time": (None, 4000.0, [], [], []),
}


def convert(spark, donations, quotes, *args, **kwargs):
    return convert_donations(
        archive_to_decoded(make_df(spark, schemas.DONATION_HISTORY_SCHEMA, donations)),
        archive_to_decoded(make_df(spark, schemas.QUOTE_HISTORY_SCHEMA, quotes)),
        *args,
        **kwargs,
    )


@pytest.mark.parametrize("policy", POLICIES)
def test_policy_returns_expected_usd_amounts(spark, either_size, policy):
    donations = [
        make_donation_row(n, *case[:2], donation_id=name)
        for n, (name, case) in enumerate(CASES.items())
    ]
    converted = convert(
        spark,
        donations,
        [make_quote_row(n, *row) for n, row in enumerate(QUOTES)],
        policy,
    )
    expected_index = 2 + POLICIES.index(policy)
    expected = [
        (name, float(usd))
        for name, case in CASES.items()
        for usd in case[expected_index]
    ]
    assert_rows_equal(
        collect_sorted_rows(converted, "donation_id", "amount_usd"), expected
    )


@pytest.mark.parametrize("policy", POLICIES)
def test_duplicates_and_null_ids_are_preserved(spark, policy):
    null_id_row = (0, None, None, 4000.0, None, at(20), at(20))
    converted = convert(
        spark, [null_id_row, null_id_row], [make_quote_row(0, 10, 2000.0)], policy
    )
    assert (
        collect_sorted_rows(converted.drop("quote_time"))
        == [(at(20), None, None, 4000.0, 2000.0, 2.0)] * 2
    )


@pytest.mark.parametrize(
    "policy, dollars", [("same_minute", [0.0, 2.0]), ("asof", [2.0])]
)
def test_only_asof_skips_infinite_rates(spark, policy, dollars):
    converted = convert(
        spark,
        [make_donation_row(0, 20)],
        [make_quote_row(0, 5, 500.0), make_quote_row(1, 10, INF)],
        policy,
    )
    assert collect_sorted_rows(converted, "amount_usd") == list(zip(dollars))


def test_rate_column_and_max_age_are_configurable(spark):
    donations = [make_donation_row(0, 7000, 1800.0)]
    quotes = [make_quote_row(0, 0, None)]
    converted = convert(spark, donations, quotes, "asof", "mep", max_age="2 hours")
    assert collect_sorted_rows(converted, "mep", "amount_usd") == [(900.0, 2.0)]


def test_asof_breaks_ties_by_max_provider_then_max_rate(spark, either_size):
    provider_rates = [(None, 9.0), ("Z", 8.0), ("a", 2.0), ("a", 4.0), ("b", NAN)]
    quotes = [
        (n, at(0), *provider_rate, None, at(0))
        for n, provider_rate in enumerate(reversed(provider_rates))
    ]
    assert collect_sorted_rows(
        convert(spark, [make_donation_row(0, 1)], quotes, "asof"), "blue"
    ) == [(4.0,)]


def test_unknown_policy_is_rejected(spark):
    with pytest.raises(ValueError, match="nearest"):
        convert(spark, [], [], "nearest")


@pytest.mark.parametrize("query", [convert_asof, convert_interval])
def test_small_quote_table_is_broadcast_without_shuffling_donations(
    spark, sample_dir, query
):
    plan_above_donation_scan = get_physical_plan(query(spark, sample_dir)).partition(
        "FileScan"
    )[0]
    assert (
        "BroadcastHashJoin" in plan_above_donation_scan
        and "Exchange" not in plan_above_donation_scan
    )


def test_large_quote_table_is_not_broadcast(spark, as_if_huge, sample_dir):
    assert "Broadcast" not in get_physical_plan(convert_interval(spark, sample_dir))


def test_report_uses_column_pruning_and_predicate_pushdown(spark, sample_dir, capsys):
    campaign_running_totals(spark, sample_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "ReadSchema: struct<campaign_id:string,amount_ars:double,event_time:timestamp>"
        in plan
    )
    assert "GreaterThan(amount_ars,0.0)" in plan
