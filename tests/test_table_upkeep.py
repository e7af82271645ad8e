"""Test the output and rerun behavior of the batch table maintenance jobs."""

from datetime import date

import pytest

from cambista import schemas
from cambista.plans.maintenance.books import run_weekly_close
from cambista.plans.maintenance.compaction import build_partition_report, run_compaction
from cambista.plans.maintenance.daily_totals import run_daily_totals
from cambista.plans.maintenance.layers import run_layers
from cambista.plans.maintenance.ledger import run_ledger
from cambista.plans.maintenance.restatement import run_restatement
from cambista.plans.quality.messages import run_quarantine
from cambista.sources.tables import parquet_scan, table_path
from cambista.sources.topics import FolderTopic, get_stored_topics
from cambista.sources.versioned import VersionedTable
from tests.builders import (
    DAY,
    NAN,
    at,
    make_donation_json,
    make_df,
    make_donation_row,
    make_message_rows,
    make_quote_row,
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


def test_all_layers_are_written_idempotently(spark, awkward_dir, tmp_path):
    inputs = (
        table_path(awkward_dir, "rate_responses"),
        get_stored_topics(awkward_dir)[0],
    )
    layers = ["quotes", "donations", "valued_donations", "campaign_totals"]
    runs = []
    for _ in range(2):
        run_layers(spark, *inputs, str(tmp_path))
        runs.append(
            [parquet_scan(spark, f"{tmp_path}/{layer}").toArrow() for layer in layers]
        )
    for first_result, second_result in zip(*runs):
        assert first_result.num_rows > 0
        assert_results_equal(second_result, first_result)


def test_quarantine_routes_each_message_once_and_preserves_rejected_payloads(
    spark, awkward_dir, tmp_path
):
    rejected_df = run_quarantine(spark, *get_stored_topics(awkward_dir), str(tmp_path))
    columns = "message_id", "message_value"
    for topic, table in (
        (schemas.DONATION_TOPIC, "donations"),
        (schemas.QUOTE_TOPIC, "quotes"),
    ):
        input_payloads = dict(
            collect_sorted_rows(read_input_table(awkward_dir, topic), *columns)
        )
        rejected_payloads = dict(
            collect_sorted_rows(rejected_df.where(rejected_df.topic == topic), *columns)
        )
        accepted_ids = (
            parquet_scan(spark, f"{tmp_path}/{table}")
            .toArrow()["message_id"]
            .to_pylist()
        )
        assert sorted([*accepted_ids, *rejected_payloads]) == sorted(input_payloads)
        assert rejected_payloads.items() < input_payloads.items()


def test_quarantine_validates_entire_payload(spark, tmp_path):
    # These malformed payloads are synthetic.
    expected_reasons = {
        '{"timestamp": 5, "amount_ars": 5, "amount_ars": "1.5"}': "no_number",
        '{"timestamp": 5, "amount_ars": "+INF"}': "no_number",
        '{"timestamp": 5, "amount_ars": +INF}': "unreadable",
        '{"timestamp": 5, "amount_ars": 5}],"closed":true} junk': "unreadable",
    }
    data_dir = write_tables(tmp_path, raw_donations=make_message_rows(expected_reasons))
    rejected_df = run_quarantine(
        spark, *get_stored_topics(data_dir), f"{tmp_path}/sorted"
    )
    assert collect_sorted_rows(rejected_df, "message_id", "reason") == list(
        enumerate(expected_reasons.values())
    )


def test_ledger_rewrites_only_changed_week_partitions(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        donation_history=[make_donation_row(0, 10), make_donation_row(1, 30 * DAY)],
    )
    publish_messages(tmp_path / "topic", make_donation_json("d0", 10, 5.0))
    inputs = table_path(data_dir, "donation_history"), FolderTopic(f"{tmp_path}/topic")
    files = run_ledger(spark, *inputs, f"{tmp_path}/ledger").inputFiles()
    assert sorted(("write=0" in path, "2024-01-29" in path) for path in files) == [
        (0, 0),
        (1, 1),
    ]


def test_ledger_merge_applies_corrections_and_is_idempotent(spark, tmp_path):
    history_rows = [
        make_donation_row(n, 10, donation_id=donation_id)
        for n, donation_id in enumerate(["old", "same", "moved"])
    ]
    history_path = table_path(
        write_tables(tmp_path, donation_history=history_rows), "donation_history"
    )

    def merge_donations(*donations):
        publish_messages(
            tmp_path / "topic",
            *(make_donation_json(*donation) for donation in donations),
        )
        ledger_df = run_ledger(
            spark, history_path, FolderTopic(f"{tmp_path}/topic"), f"{tmp_path}/ledger"
        )
        return collect_sorted_rows(
            ledger_df, "donation_id", "amount_ars", "event_time", "outcome"
        )

    expected = [
        ("moved", 1000.0, at(30 * DAY), "updated"),
        ("new", 1000.0, at(20), "inserted"),
        ("old", 1000.0, at(10), "kept"),
        ("same", 1000.0, at(10), "confirmed"),
    ]
    assert (
        merge_donations(
            ("old", 10, -1.0), ("same", 10), ("moved", 30 * DAY), ("new", 20)
        )
        == expected
    )
    assert merge_donations() == expected
    assert merge_donations(("same", 10, 5.0)) == [
        *expected[:3],
        ("same", 5.0, at(10), "updated"),
    ]


def test_restatement_upsert_is_idempotent(spark, tmp_path):
    quotes = [
        make_quote_row(0, 0, 100.0, received=99),
        make_quote_row(1, 10, 200.0),
        make_quote_row(2, 30, 250.0, 99),
    ]
    donations = [
        make_donation_row(0, 5),
        make_donation_row(1, 20),
        make_donation_row(2, 40),
    ]
    data_dir = write_tables(tmp_path, donation_history=donations, quote_history=quotes)
    restated_rows = collect_sorted_rows(
        run_restatement(spark, data_dir, data_dir), "record_id", "booked_usd"
    )
    assert restated_rows == [(0, None), (2, 5.0)]
    assert collect_sorted_rows(run_restatement(spark, data_dir, data_dir)) == []
    values_df = VersionedTable(spark, f"{data_dir}/values").read()
    assert collect_sorted_rows(values_df, "record_id", "amount_usd") == [
        (0, 10.0),
        (1, 5.0),
        (2, 4.0),
    ]


def test_daily_totals_resume_and_rewrite_only_dates_with_late_data(spark, tmp_path):
    donations = [
        make_donation_row(0, 0, 1.0),
        make_donation_row(1, DAY, 2.0),
        make_donation_row(2, DAY, 4.0, received=8 * DAY),
    ]
    history_path = table_path(
        write_tables(tmp_path, donation_history=donations), "donation_history"
    )
    output_path = f"{tmp_path}/totals"
    columns = ("total_ars", "n_loads", "last_load")
    first_week_df = run_daily_totals(
        spark, history_path, output_path, until="2024-01-10"
    )
    assert collect_sorted_rows(first_week_df, "total_ars") == [(1.0,), (2.0,)]
    for _ in range(2):
        totals_df = run_daily_totals(spark, history_path, output_path)
        assert collect_sorted_rows(totals_df, *columns) == [
            (1.0, 1, date(2024, 1, 1)),
            (6.0, 2, date(2024, 1, 8)),
        ]
    (unchanged_file,) = set(first_week_df.inputFiles()) & set(totals_df.inputFiles())
    assert "event_date=2024-01-01" in unchanged_file


def test_daily_totals_include_new_rows_in_partially_loaded_week(spark, tmp_path):
    days = [(0, 0), (0, 7), (7, 7), (7, 8), (0, 9), (9, 9), (0, 8), (7, 15)]
    donations = [
        make_donation_row(n, event_day * DAY, 2.0**n, received=arrival_day * DAY)
        for n, (event_day, arrival_day) in enumerate(days)
    ]
    for n_arrived in (3, 6, 6, 8):
        data_dir = write_tables(
            tmp_path / str(n_arrived), donation_history=donations[:n_arrived]
        )
        history_path = table_path(data_dir, "donation_history")
        totals_df = run_daily_totals(spark, history_path, f"{tmp_path}/totals")
        assert_results_equal(totals_df, run_sql(data_dir, "refresh_daily_totals"))


def test_late_corrections_do_not_rewrite_closed_weeks(spark, tmp_path):
    donations = [
        make_donation_row(0, 20),
        make_donation_row(1, 30, received=8 * DAY),
        make_donation_row(2, 40, received=9 * DAY),
    ]
    donations.append(
        make_donation_row(3, 20, campaign="school", received=22 * DAY, donation_id="d0")
    )
    quotes = [
        make_quote_row(0, 0, 100.0),
        make_quote_row(1, 10, 200.0, received=15 * DAY),
    ]
    first_week_files = []
    for n_arrived in (2, 4, 4):
        data_dir = write_tables(
            tmp_path / str(n_arrived),
            donation_history=donations[:n_arrived],
            quote_history=quotes,
        )
        balances_df = run_weekly_close(spark, data_dir, f"{tmp_path}/books")
        assert_results_equal(balances_df, run_sql(data_dir, "close_weekly_books"))
        first_week_files.append(
            {path for path in balances_df.inputFiles() if "2024-01-01" in path}
        )
    assert first_week_files[0] == first_week_files[-1] != set()
    campaign_balances = collect_sorted_rows(
        balances_df.where("campaign_id = 'soup'"), "week_start", "closing_usd"
    )
    assert [closing_usd for _, closing_usd in sorted(campaign_balances)] == [
        10.0,
        30.0,
        15.0,
        10.0,
    ]


def test_compaction_preserves_rows_and_splits_partition_of_duplicates(
    spark, either_size, tmp_path
):
    rows = [(at(0), "copy", "soup", 2.0, 1.0, 2.0)] * 390
    rows += [
        (at(DAY), None, None, NAN, 1.0, NAN),
        (None, "timeless", "", 1.0, 1.0, 1.0),
    ] * 10
    make_df(spark, schemas.CONVERTED_SCHEMA, rows).repartition(16).write.parquet(
        f"{tmp_path}/small"
    )
    compacted_df = run_compaction(
        spark, f"{tmp_path}/small", f"{tmp_path}/large", rows_per_file=100
    )
    assert_rows_equal(collect_sorted_rows(compacted_df.drop("event_date")), rows)
    assert_rows_equal(
        collect_sorted_rows(parquet_scan(spark, f"{tmp_path}/small")), rows
    )
    file_counts = dict(
        collect_sorted_rows(
            build_partition_report(compacted_df), "event_date", "n_files"
        )
    )
    assert 1 < file_counts.pop(date(2024, 1, 1)) <= 4
    assert file_counts == {date(2024, 1, 2): 1, None: 1}


def test_compaction_rejects_output_inside_source_table(spark, tmp_path):
    with pytest.raises(ValueError, match="own folder"):
        run_compaction(spark, str(tmp_path), f"{tmp_path}/inner")
