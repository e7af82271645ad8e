"""Test the streaming conversion jobs: buffering, late data, state eviction and restarts."""

import shutil
from datetime import timedelta

import pyarrow.compute as pc
import pytest

from cambista import schemas, settings
from cambista.operators.matching import estimate_salt_count
from cambista.sources.sinks import AVAILABLE_NOW, read_batches
from cambista.sources.tables import parquet_scan
from cambista.sources.topics import FolderTopic, open_topic, get_stored_topics
from cambista.sources.versioned import VersionedTable
from cambista.streaming.campaigns.totals import start_campaign_totals
from cambista.streaming.conversion.asof import (
    UNMATCHED_SCHEMA,
    ASOF_OUTPUT_SCHEMA,
    start_asof_conversion,
)
from cambista.streaming.conversion.inspection import inspect_output
from cambista.streaming.conversion.job import read_converted, start_conversion
from cambista.streaming.conversion.recovery import recovered_late_rows, run_recovery
from cambista.streaming.conversion.replays import convert_with_late_messages
from tests.builders import (
    DAY,
    HOUR,
    MINUTE,
    NAN,
    at,
    make_donation_json,
    make_df,
    append_stream_file,
    make_message_rows,
    make_quote_json,
    publish_messages,
    write_tables,
)
from tests.comparison import (
    assert_rows_equal,
    assert_results_equal,
    collect_sorted_rows,
    run_sql,
    read_input_table,
)


@pytest.fixture(autouse=True)
def few_partitions(spark):
    """Use two shuffle partitions, as per-partition state commits in each batch dominate runtime."""
    original_partitions = spark.conf.get(settings.SHUFFLE_PARTITIONS)
    spark.conf.set(settings.SHUFFLE_PARTITIONS, "2")
    yield
    spark.conf.set(settings.SHUFFLE_PARTITIONS, original_partitions)


class ConversionJobHarness:
    """Run a conversion job on two fresh topics, restarting it on each call to `deliver`."""

    def __init__(self, spark, folder, start=start_conversion, **options):
        self.spark = spark
        self.folder = folder
        self.start = start
        self.output = f"{folder}/output"
        self.options = {
            "output": self.output,
            "checkpoint": f"{folder}/checkpoint",
            **options,
        }

    def deliver(self, donations=None, quotes=None, **options):
        """Publish messages, run the job to completion and return its state operator metrics.

        Pass donations as {donation ID: seconds} and quotes as {seconds: blue rate}.
        """
        publish_messages(
            self.folder / "donations",
            *(make_donation_json(*d) for d in (donations or {}).items()),
        )
        publish_messages(
            self.folder / "quotes",
            *(make_quote_json(*q) for q in (quotes or {}).items()),
        )
        topics = (
            FolderTopic(f"{self.folder}/{name}") for name in ("donations", "quotes")
        )
        query = self.start(
            self.spark, *topics, trigger=AVAILABLE_NOW, **self.options, **options
        )
        query.awaitTermination()
        self.progress = query.recentProgress
        return [
            metrics for progress in self.progress for metrics in progress.stateOperators
        ]

    def pairs(self, rate_col="blue"):
        return collect_sorted_rows(
            parquet_scan(self.spark, self.output), "donation_id", rate_col
        )


@pytest.mark.parametrize(
    "policy, more_pairs",
    [("same_minute", []), ("interval", [("c", 1.0), ("c", 2.0), ("d", 2.0)])],
)
def test_evicts_expired_state_and_drops_late_donations(
    spark, tmp_path, policy, more_pairs
):
    job = ConversionJobHarness(spark, tmp_path, policy=policy, table=None)
    initial_metrics = job.deliver(
        {"a": 10, "b": 50, "c": 130, "d": 3640, "e": 3641}, {10: 1.0, 40: 2.0}
    )
    eviction_metrics = job.deliver({"f": 20_000}, {20_001: 3.0})
    late_metrics = job.deliver({"late": 55})
    assert job.pairs() == [("a", 1.0), ("b", 1.0), ("b", 2.0), *more_pairs]
    assert eviction_metrics[-1].numRowsTotal < initial_metrics[0].numRowsTotal / 2
    assert late_metrics[0].numRowsDroppedByWatermark == 1


def test_join_state_on_both_sides_survives_restart_with_new_settings(spark, tmp_path):
    job = ConversionJobHarness(spark, tmp_path, table=None)
    pending_donations = {f"waits-{n}": 20 for n in range(9)}
    job.deliver(pending_donations, {70: 2.0})
    with settings.session_defaults(spark, {settings.STREAM_SALTS: "3"}):
        job.deliver({"follows": 80}, {10: 1.0})
    assert job.pairs() == [
        ("follows", 2.0),
        *((donation_id, 1.0) for donation_id in pending_donations),
    ]


def test_idle_quote_stream_stalls_watermark(spark, tmp_path):
    job = ConversionJobHarness(spark, tmp_path, table=None)
    job.deliver({"far ahead": 10 * HOUR}, {10: 1.0})
    job.deliver({"hours behind": 20})
    assert job.pairs() == [("hours behind", 1.0)]


@pytest.mark.parametrize(
    "donated, quoted, watermark",
    [(HOUR, 9 * HOUR, "T00:55:00"), (9 * HOUR, HOUR, "T00:50:00")],
)
def test_global_watermark_uses_event_time_and_delay_of_lagging_topic(
    spark, tmp_path, donated, quoted, watermark
):
    job = ConversionJobHarness(spark, tmp_path, table=None)
    job.deliver({"a": donated}, {quoted: 1.0})
    assert watermark in job.progress[-1].eventTime["watermark"]


@pytest.mark.parametrize(
    "start, options, limited",
    [
        (start_conversion, {}, "donations"),
        (start_conversion, {"policy": "interval"}, "quotes"),
        (start_asof_conversion, {}, "quotes"),
    ],
)
@pytest.mark.parametrize(
    "address", ["topic?batch_limit=1", "kafka://one/t?MaxOffsetsPerTrigger=9"]
)
def test_rejects_batch_limit_that_would_lose_rows(
    spark, tmp_path, start, options, limited, address
):
    topics = dict.fromkeys(["donations", "quotes"], FolderTopic(str(tmp_path)))
    paths = {"output": f"{tmp_path}/output", "checkpoint": f"{tmp_path}/checkpoint"}
    with pytest.raises(ValueError, match="batch limit"):
        start(spark, **topics | {limited: open_topic(address)}, **paths, **options)


def test_salt_count_scales_with_largest_bucket(spark):
    def get_salt_count(event_times, policy="same_minute"):
        payloads = [make_donation_json("d", event_time) for event_time in event_times]
        return estimate_salt_count(
            make_df(spark, schemas.MESSAGE_SCHEMA, make_message_rows(payloads)), policy
        )

    spark.conf.set(settings.SHUFFLE_PARTITIONS, "2000")
    with settings.session_defaults(spark, {settings.MIN_SLICE_ROWS: "20"}):
        uniform = range(0, HOUR, 6)
        assert [
            get_salt_count(uniform),
            get_salt_count([*uniform, *[5] * 90]),
            get_salt_count(uniform, "interval"),
        ] == [1, 5, 30]
        assert get_salt_count([]) == 8


def test_small_local_run_uses_rocksdb_state_store(spark, tmp_path):
    job = ConversionJobHarness(spark, tmp_path, table=None)
    job.deliver({"a": 20})
    state_metrics = job.deliver(quotes={10: 1.0})
    assert any(name.startswith("rocksdb") for name in state_metrics[0].customMetrics)
    assert job.pairs() == [("a", 1.0)]


def test_restart_preserves_catalog_table(spark, tmp_path):
    job = ConversionJobHarness(spark, tmp_path, rate="mep")
    job.deliver({"a": 20}, {10: None})
    spark.sql(f"COMMENT ON TABLE {schemas.CONVERTED_TABLE} IS 'for the treasurer'")
    job.deliver({"b": 30})
    converted_df = spark.table(schemas.CONVERTED_TABLE)
    assert collect_sorted_rows(converted_df, "donation_id", "amount_usd") == [
        ("a", 2.0),
        ("b", 2.0),
    ]
    assert (
        spark.catalog.getTable(schemas.CONVERTED_TABLE).description
        == "for the treasurer"
    )


def test_does_not_overwrite_managed_table_with_same_name(spark, tmp_path):
    spark.range(1).write.saveAsTable("precious")
    with pytest.raises(ValueError, match="not an external table"):
        ConversionJobHarness(spark, tmp_path, table="precious").deliver()
    assert spark.table("precious").count() == 1


def test_asof_emits_donation_once_rate_is_final(spark, tmp_path):
    unmatched_path = f"{tmp_path}/unquoted"
    job = ConversionJobHarness(
        spark, tmp_path, start_asof_conversion, unquoted_output=unmatched_path
    )

    def read_outputs():
        converted_rows = collect_sorted_rows(
            read_batches(spark, job.output, ASOF_OUTPUT_SCHEMA), "donation_id", "blue"
        )
        return converted_rows, collect_sorted_rows(
            read_batches(spark, unmatched_path, UNMATCHED_SCHEMA), "donation_id"
        )

    job.deliver({"too early": 5, "a": 100}, {10: 1.0})
    assert read_outputs() == ([], [])
    job.deliver({"b": 2000}, {90: 2.0, 2500: 3.0})
    assert read_outputs() == ([("a", 2.0)], [("too early",)])
    job.deliver({"c": 2600, "too late": 2501 + HOUR}, {2550: 0.0}, final=True)
    assert read_outputs() == (
        [("a", 2.0), ("b", 2.0), ("c", 3.0)],
        [("too early",), ("too late",)],
    )


@pytest.mark.parametrize(
    "quoted, watermark", [(9 * HOUR, 55 * MINUTE), (HOUR, 50 * MINUTE)]
)
def test_asof_finalizes_rates_by_watermark_of_lagging_topic(
    spark, tmp_path, quoted, watermark
):
    job = ConversionJobHarness(spark, tmp_path, start_asof_conversion)
    job.deliver(
        {"final": watermark - 1, "waits": watermark, "new": HOUR}, {0: 1.0, quoted: 2.0}
    )
    job.deliver({"old": 20}, {10: 3.0})
    converted_rows = collect_sorted_rows(
        read_batches(spark, job.output, ASOF_OUTPUT_SCHEMA), "donation_id", "blue"
    )
    assert converted_rows == [("final", 1.0), ("old", 1.0)]


@pytest.mark.parametrize("n_donations", [10, 3000])
def test_asof_backlog_keeps_only_pending_donations_in_state(
    spark, tmp_path, n_donations
):
    job = ConversionJobHarness(spark, tmp_path, start_asof_conversion)
    backlog = {f"d{n}": n for n in range(n_donations)}
    assert job.deliver(backlog | {"newest": DAY}, {0: 1.0, DAY: 2.0}) == []
    pending_df = VersionedTable(spark, f"{tmp_path}/checkpoint/waiting").read()
    assert collect_sorted_rows(pending_df, "donation_id") == [("newest",)]
    assert read_batches(spark, job.output, ASOF_OUTPUT_SCHEMA).count() == n_donations


def test_asof_processes_rate_limited_backlog_without_data_loss(
    spark, awkward_dir, tmp_path
):
    backlog = read_input_table(awkward_dir, schemas.DONATION_TOPIC)
    for partition in range(3):
        append_stream_file(
            tmp_path / "topic", backlog.filter(pc.field("topic_partition") == partition)
        )
    topics = (
        FolderTopic(f"{tmp_path}/topic", batch_limit=1),
        get_stored_topics(awkward_dir)[1],
    )
    output_path = f"{tmp_path}/output"
    query = start_asof_conversion(
        spark, *topics, f"{tmp_path}/state", output_path, final=True
    )
    query.awaitTermination()
    assert len(query.recentProgress) == 3
    assert_results_equal(
        read_batches(spark, output_path, ASOF_OUTPUT_SCHEMA),
        run_sql(awkward_dir, "convert_asof_stream"),
    )


def test_campaign_totals_rewrite_only_changed_bucket(spark, tmp_path):
    job = ConversionJobHarness(spark, tmp_path, start_campaign_totals)
    other_campaign_payloads = (
        make_donation_json("d", 5).replace("soup", f"campaign {n}") for n in range(99)
    )
    publish_messages(tmp_path / "donations", *other_campaign_payloads)
    job.deliver({"a": 5, "newest": DAY}, {0: 1.0, DAY: 2.0})
    files_before = set(VersionedTable(spark, job.output).read().inputFiles())
    job.deliver({"b": 6})
    totals_df = VersionedTable(spark, job.output).read()
    assert (
        len(files_before) == 16 and len(files_before - set(totals_df.inputFiles())) == 1
    )
    assert collect_sorted_rows(
        totals_df.where("campaign_id = 'soup'"), "n_donations"
    ) == [(2,)]


def test_inspection_counts_committed_files_only(spark, tmp_path, capsys):
    job = ConversionJobHarness(spark, tmp_path, table=None)
    job.deliver({f"d{n}": 20 for n in range(25)}, {10: 1.0})
    for part_file in list((tmp_path / "output").glob("part-*")):
        shutil.copy(part_file, part_file.with_name(f"abandoned-{part_file.name}"))
    files_before = sorted((tmp_path / "output").rglob("*"))
    assert (
        collect_sorted_rows(inspect_output(spark, job.output), "total_rows")
        == [(25,)] * 20
    )
    assert "Rows in the table: 25" in capsys.readouterr().out
    assert sorted((tmp_path / "output").rglob("*")) == files_before


def test_recovery_finds_dropped_duplicate_of_converted_row(spark, tmp_path):
    def make_daily_messages(*payloads_by_day):
        rows = [
            (day, payload)
            for day, payloads in enumerate(payloads_by_day)
            for payload in payloads
        ]
        return [
            (n, 0, n, at(day * DAY), None, payload.encode())
            for n, (day, payload) in enumerate(rows)
        ]

    duplicate = make_donation_json(None, 20, NAN)
    data_dir = write_tables(
        tmp_path,
        raw_donations=make_daily_messages(
            [duplicate, make_donation_json("noon", 12 * HOUR)],
            ["not json"],
            [duplicate],
        ),
        raw_currency=make_daily_messages(
            [make_quote_json(10, 1.0), make_quote_json(12 * HOUR, 2.0)]
        ),
    )
    recovered_rows = collect_sorted_rows(recovered_late_rows(spark, data_dir))
    assert_rows_equal(recovered_rows, [(at(20), None, "soup", NAN, 1.0, NAN)])


def test_recovery_counts_duplicates_in_table_without_message_ids(
    spark, either_size, tmp_path
):
    job = ConversionJobHarness(spark, tmp_path, table=None)
    job.deliver({"copy": 20, "once": 20}, {10: 1.0})
    publish_messages(
        tmp_path / "donations",
        *[make_donation_json("copy", 20)] * 200,
        make_donation_json("new", 20),
    )
    topics = (FolderTopic(f"{tmp_path}/{name}") for name in ("donations", "quotes"))
    recovered_df = run_recovery(spark, *topics, job.output, f"{tmp_path}/recovered")
    assert collect_sorted_rows(recovered_df, "donation_id") == [("copy",)] * 200 + [
        ("new",)
    ]


def test_daily_replay_drops_only_rows_behind_watermark(spark, awkward_dir):
    def get_valid_messages(query_name, value_col):
        rows = collect_sorted_rows(
            run_sql(awkward_dir, query_name),
            "message_id",
            "timestamp",
            "received_at",
            value_col,
        )
        return {
            message_id: (event_time, received_at.date())
            for message_id, event_time, received_at, value in rows
            if event_time and value is not None and not value <= 0
        }

    def compute_watermark(messages, batch_date, delay_minutes):
        event_times = [
            event_time
            for event_time, arrival_date in messages.values()
            if arrival_date < batch_date
        ]
        return (
            max(event_times) - timedelta(minutes=delay_minutes) if event_times else None
        )

    donations = get_valid_messages("decoded_donations", "amount_ars")
    quotes = get_valid_messages("decoded_quotes", "blue")
    dates = sorted({date for _, date in [*donations.values(), *quotes.values()]})
    topic_watermarks = [
        (compute_watermark(donations, date, 5), compute_watermark(quotes, date, 10))
        for date in dates
    ]
    watermarks = [min(pair) if all(pair) else None for pair in topic_watermarks]
    current_watermarks = dict(zip(dates, watermarks))
    previous_watermarks = dict(zip(dates, [None, *watermarks]))
    required_pairs = set()
    allowed_pairs = set()
    all_pairs = set()
    reference_pairs = run_sql(awkward_dir, "pairs_across_restart")
    for pair in collect_sorted_rows(reference_pairs, "message_id", "quote_message_id"):
        pair_times = donations[pair[0]], quotes[pair[1]]
        all_pairs.add(pair)
        if all(
            not current_watermarks[date] or event_time > current_watermarks[date]
            for event_time, date in pair_times
        ):
            required_pairs.add(pair)
        if all(
            not previous_watermarks[date] or event_time >= previous_watermarks[date]
            for event_time, date in pair_times
        ):
            allowed_pairs.add(pair)
    actual_pairs = collect_sorted_rows(
        convert_with_late_messages(spark, awkward_dir), *reference_pairs.column_names
    )
    assert len(actual_pairs) == len(set(actual_pairs))
    assert required_pairs <= set(actual_pairs) <= allowed_pairs < all_pairs
