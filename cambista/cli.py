"""Command-line interface: one subcommand per job, with options derived from its signature."""

import argparse
import inspect
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cambista.catalog import all_queries
from cambista.plans.maintenance.books import run_weekly_close
from cambista.plans.maintenance.compaction import run_compaction
from cambista.plans.maintenance.daily_totals import run_daily_totals
from cambista.plans.maintenance.layers import run_layers
from cambista.plans.maintenance.ledger import run_ledger
from cambista.plans.maintenance.restatement import run_restatement
from cambista.plans.quality.messages import run_quarantine
from cambista.plans.quality.salvage import run_salvage
from cambista.plans.rates.anomalies import run_rate_versions
from cambista.plans.valuation.policies import run_backfill
from cambista.session import build_session
from cambista.sources.tables import write_table
from cambista.sources.topics import Topic, open_topic
from cambista.sources.versioned import VersionedTable
from cambista.streaming.campaigns.bursts import start_bursts
from cambista.streaming.campaigns.heavy import start_heavy_campaigns
from cambista.streaming.campaigns.milestones import start_milestones
from cambista.streaming.campaigns.totals import (
    start_campaign_totals,
    start_hourly_totals,
    start_velocity,
)
from cambista.streaming.conversion.asof import start_asof_conversion
from cambista.streaming.conversion.inspection import inspect_output
from cambista.streaming.conversion.job import start_conversion
from cambista.streaming.conversion.live import start_live
from cambista.streaming.conversion.recovery import run_recovery
from cambista.streaming.feeds.alerts import start_jump_alerts, start_silence_alerts
from cambista.streaming.feeds.latest import start_latest_rates
from cambista.streaming.supervision import supervise
from cambista.streaming.topics.archive import start_archive
from cambista.streaming.topics.dedupe import start_dedupe
from cambista.streaming.topics.follow import start_following
from cambista.streaming.topics.journal import start_journal
from cambista.streaming.topics.publish import (
    run_donation_publisher,
    run_quote_publisher,
)


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> None:
    """Run a named query (see ``list``) on a data directory, and print or write the result."""
    result_df = all_queries()[name](spark, data_dir)
    if output:
        write_table(result_df, output)
    else:
        result_df.show(truncate=40)


def show_table(spark: SparkSession, path: str, n_rows: int = 20) -> None:
    """Preview rows from the current version of a versioned table."""
    VersionedTable(spark, path).read().show(n_rows, truncate=40)


def list_unused(spark: SparkSession, path: str) -> None:
    """Print the folders that a versioned table no longer needs, so that you can remove them."""
    for folder in VersionedTable(spark, path).unused_folders():
        print(folder)


COMMANDS: dict[str, Callable] = {
    "publish-quotes": run_quote_publisher,
    "publish-donations": run_donation_publisher,
    "follow": start_following,
    "convert": start_conversion,
    "convert-asof": start_asof_conversion,
    "live": start_live,
    "inspect": inspect_output,
    "recover": run_recovery,
    "backfill": run_backfill,
    "archive": start_archive,
    "dedupe": start_dedupe,
    "quarantine": run_quarantine,
    "salvage": run_salvage,
    "ledger": run_ledger,
    "journal": start_journal,
    "close-books": run_weekly_close,
    "restate": run_restatement,
    "daily-totals": run_daily_totals,
    "compact": run_compaction,
    "layers": run_layers,
    "rate-versions": run_rate_versions,
    "campaign-totals": start_campaign_totals,
    "hourly-totals": start_hourly_totals,
    "velocity": start_velocity,
    "bursts": start_bursts,
    "milestones": start_milestones,
    "heavy-campaigns": start_heavy_campaigns,
    "latest-rates": start_latest_rates,
    "jump-alerts": start_jump_alerts,
    "silence-alerts": start_silence_alerts,
    "show": show_table,
    "unused": list_unused,
    "query": run_query,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all `COMMANDS`, using their docstrings as help text."""
    parser = argparse.ArgumentParser(
        "cambista", description="Value peso donations in dollars."
    )
    parser.add_argument("--master", help="where to run, unless spark-submit says so")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_setting,
        help="a Spark setting, as KEY=VALUE",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=_docstring_summary(job).replace("%", "%%"),
            description=inspect.getdoc(job),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}", **_argument_kwargs(parameter)
            )
    subparsers.add_parser("list", help="Name the queries and say what each returns.")
    return parser


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _argument_kwargs(parameter: inspect.Parameter) -> dict[str, typing.Any]:
    if parameter.annotation is bool:
        return {"action": "store_true"}
    kwargs = {"type": {Topic: open_topic, int: int}.get(parameter.annotation, str)}
    if parameter.annotation == Topic:
        kwargs["help"] = "kafka://servers/topic, or a folder of messages"
    elif parameter.name == "trigger":
        kwargs["help"] = (
            "time between batches, or available-now to stop at the end of the input"
        )
    if parameter.default is parameter.empty:
        return kwargs | {"required": True}
    if parameter.default is not None:
        kwargs["help"] = "default: %(default)s"
    return kwargs | {"default": parameter.default}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. Streams run until they end, one of them fails, or the process is stopped."""
    parser = build_parser()
    arguments = vars(parser.parse_args(argv))
    command, master, conf = (
        arguments.pop(name) for name in ("command", "master", "conf")
    )
    if command == "list":
        for name, query in sorted(all_queries().items()):
            print(f"{name}: {_docstring_summary(query)}")
        return
    if command == "query" and arguments["name"] not in all_queries():
        parser.error(f"no query is named {arguments['name']}; see `cambista list`")
    spark = build_session(f"cambista {command}", master, dict(conf))
    result = COMMANDS[command](spark, **arguments)
    if result is not None and not isinstance(result, DataFrame):
        supervise(result if isinstance(result, list) else [result])
