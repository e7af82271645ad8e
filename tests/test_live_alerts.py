"""Tests for the contents of streaming output tables between micro-batches."""

from collections import Counter
from random import Random

import pytest

from cambista import schemas, settings
from cambista.sources.sinks import AVAILABLE_NOW
from cambista.sources.tables import parquet_scan
from cambista.sources.versioned import VersionedTable
from cambista.streaming.campaigns.bursts import read_bursts, start_bursts
from cambista.streaming.campaigns.heavy import (
    NUM_COUNTERS,
    read_heavy_campaigns,
    start_heavy_campaigns,
)
from cambista.streaming.feeds.alerts import start_jump_alerts, start_silence_alerts
from tests.builders import make_arrow_table, at, make_donation_row, append_stream_file
from tests.comparison import collect_sorted_rows


@pytest.fixture
def deliver(spark, tmp_path):
    def append_and_run(start_job, schema, rows):
        append_stream_file(tmp_path / "source", make_arrow_table(schema, rows))
        paths = (f"{tmp_path}/{name}" for name in ("source", "output", "checkpoint"))
        start_job(spark, *paths, AVAILABLE_NOW).awaitTermination()
        return f"{tmp_path}/output"

    return append_and_run


def test_silence_alert_opens_after_timeout_and_closes_on_valid_quote(spark, deliver):
    def process_batch(*quotes):
        rows = [
            (0, None, provider, {"blue": blue}, at(seconds))
            for provider, seconds, blue in quotes
        ]
        output = deliver(start_silence_alerts, schemas.MARKET_QUOTES_SCHEMA, rows)
        return collect_sorted_rows(VersionedTable(spark, output).read().drop("week"))

    assert process_batch(("quiet", 0, 1.0), ("busy", 600, 1.0)) == []
    assert process_batch(("quiet", 601, 0.0)) == [("quiet", at(0), None)]
    assert process_batch(("quiet", 900, 1.0)) == [("quiet", at(0), at(900))]


def test_jump_alerts_track_latest_rate_across_backlog_batches(spark, tmp_path, deliver):
    def make_quote_batch(seconds, blue, received):
        return [(seconds, at(seconds), "desk", {"blue": blue}, at(received))]

    for quote in ((10, 100.0, 97), (5, 500.0, 98)):
        append_stream_file(
            tmp_path / "source",
            make_arrow_table(schemas.MARKET_QUOTES_SCHEMA, make_quote_batch(*quote)),
        )
    with settings.session_defaults(spark, {settings.FILES_PER_BATCH: "1"}):
        output = deliver(
            start_jump_alerts,
            schemas.MARKET_QUOTES_SCHEMA,
            make_quote_batch(20, 102.0, 99),
        )
    assert collect_sorted_rows(
        parquet_scan(spark, output), "batch", "previous_blue"
    ) == [(2, 100.0)]


def test_late_donation_merges_bursts_across_midnight(spark, deliver):
    def process_batch(*seconds):
        output = deliver(
            start_bursts,
            schemas.DONATION_HISTORY_SCHEMA,
            [make_donation_row(0, s) for s in seconds],
        )
        return collect_sorted_rows(
            read_bursts(spark, output), "started_at", "ended_at", "n_donations"
        )

    assert process_batch(*[-600, 600] * 5) == [
        (at(-600), at(-600), 5),
        (at(600), at(600), 5),
    ]
    assert process_batch(0) == [(at(-600), at(600), 11)]


def test_finds_heavy_hitters_with_more_campaigns_than_counters(spark, deliver):
    rng, counts = Random(0), Counter()
    for frequent_names in (["early"] * 330, ["near miss"] * 230, ["late"] * 900):
        names = [f"small-{rng.randrange(5 * NUM_COUNTERS)}" for _ in range(9000)]
        names += [*frequent_names, *["steady"] * 100, *[None] * 500]
        counts.update(filter(None, names))
        rows = [make_donation_row(0, 0, campaign=name) for name in names]
        output = deliver(start_heavy_campaigns, schemas.DONATION_HISTORY_SCHEMA, rows)
    actual = collect_sorted_rows(read_heavy_campaigns(spark, output))
    assert [name for name, _, _ in actual] == ["early", "late", "steady"]
    for name, estimate, n_rows in actual:
        assert (
            n_rows == counts.total()
            and 0 <= counts[name] - estimate <= n_rows / NUM_COUNTERS
        )
    assert VersionedTable(spark, output).read().count() <= NUM_COUNTERS
