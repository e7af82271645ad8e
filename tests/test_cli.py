"""Tests for the CLI, run in-process with the shared test SparkSession."""

import json

import pytest

from cambista import cli
from cambista.catalog import all_queries
from cambista.sources.tables import parquet_scan, table_path
from cambista.sources.versioned import VersionedTable
from tests.builders import (
    ORIGIN_EPOCH,
    make_donation_json,
    make_df,
    make_donation_row,
    make_quote_json,
    publish_messages,
    write_tables,
)
from tests.comparison import assert_results_equal, collect_sorted_rows, run_sql


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    return lambda command: cli.main(command.split())


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_has_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert f"usage: cambista {command}" in capsys.readouterr().out


def test_list_prints_all_query_names(run, capsys):
    run("list")
    query_names = [line.split(":")[0] for line in capsys.readouterr().out.splitlines()]
    assert query_names == sorted(all_queries())


def test_unknown_query_is_rejected(run, capsys):
    with pytest.raises(SystemExit, match="2"):
        run("query --name nonsense --data-dir nowhere")
    assert "no query is named nonsense" in capsys.readouterr().err


def test_query_writes_parquet_output(spark, run, awkward_dir, tmp_path):
    run(
        f"query --name rate_candles --data-dir {awkward_dir} --output {tmp_path}/candles"
    )
    assert_results_equal(
        parquet_scan(spark, f"{tmp_path}/candles"), run_sql(awkward_dir, "rate_candles")
    )


def test_publish_convert_and_inspect(spark, run, tmp_path, capsys):
    data_dir = write_tables(
        tmp_path,
        rate_responses=[
            (0, "desk", ORIGIN_EPOCH + 10.0, 200, '{"blue": {"ask": 1250}}')
        ],
        donation_history=[
            make_donation_row(0, 20, 5000.0),
            make_donation_row(1, 70, 5000.0),
        ],
    )
    for topic, table in (
        ("quotes", "rate_responses"),
        ("donations", "donation_history"),
    ):
        run(
            f"publish-{topic} --source {table_path(data_dir, table)} --topic {tmp_path}/{topic}"
        )
    run(
        f"convert --donations {tmp_path}/donations --quotes {tmp_path}/quotes "
        f"--output {tmp_path}/usd --checkpoint {tmp_path}/state --trigger available-now"
    )
    run(f"inspect --output {tmp_path}/usd")
    assert "Rows in the table: 1" in capsys.readouterr().out
    assert collect_sorted_rows(
        parquet_scan(spark, f"{tmp_path}/usd"), "amount_usd"
    ) == [(4.0,)]


def test_command_waits_for_all_streaming_queries(spark, run, tmp_path, capsys):
    publish_messages(tmp_path / "donation-inbox", make_donation_json("a", 20))
    publish_messages(tmp_path / "quote-inbox", make_quote_json(10, 500.0))
    for topic in ("donations", "quotes"):
        (tmp_path / topic).mkdir()
    path_options = (
        "donation-inbox",
        "quote-inbox",
        "donations",
        "quotes",
        "output",
        "checkpoint",
    )
    run(
        "live --trigger available-now "
        + " ".join(f"--{name} {tmp_path}/{name}" for name in path_options)
    )
    assert collect_sorted_rows(
        parquet_scan(spark, f"{tmp_path}/output"), "amount_usd"
    ) == [(2.0,)]
    reports = map(json.loads, capsys.readouterr().out.splitlines())
    assert len({report["query"] for report in reports}) == 3


def test_show_prints_current_version_and_unused_lists_stale_directories(
    spark, run, tmp_path, capsys
):
    table = VersionedTable(spark, str(tmp_path))
    for version, name in enumerate(["outdated", "current"]):
        table.replace(make_df(spark, "name STRING", [(name,)]), version)
    run(f"show --path {tmp_path}")
    assert "current" in capsys.readouterr().out
    run(f"unused --path {tmp_path}")
    assert capsys.readouterr().out.split() == [str(*tmp_path.glob("write=0-*"))]
