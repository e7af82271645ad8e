"""Tests that streaming job results are independent of batch boundaries and restarts.

Each job receives the edge-case tables in three batches and is restarted for each. After the
second, the last commit is deleted from its checkpoint to simulate a crash just after the write,
which forces the job to replay that batch.
"""

from collections.abc import Callable
from functools import partial
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from cambista import schemas, settings
from cambista.sources.sinks import AVAILABLE_NOW, read_batches
from cambista.sources.tables import parquet_scan, table_path
from cambista.sources.topics import FolderTopic
from cambista.sources.versioned import VersionedTable
from cambista.streaming.campaigns import bursts, milestones, totals
from cambista.streaming.conversion import asof, job
from cambista.streaming.feeds import alerts, latest
from cambista.streaming.topics import archive, dedupe, journal
from tests.ahead import submit_selected_cases
from tests.builders import append_stream_file
from tests.comparison import run_sql, read_input_table

TOPICS = {
    schemas.DONATION_TOPIC: "decoded_donations",
    schemas.QUOTE_TOPIC: "decoded_quotes",
}
DONATIONS = ["donation_history"]
MARKET = ["market_quotes"]


class JobSpec(NamedTuple):
    start: Callable
    read: Callable
    streamed: list[str]
    stored: tuple[str, ...] = ()
    has_final_run: bool = False


def make_batch_reader(schema):
    return partial(read_batches, schema=schema)


def merged(spark, output):
    return VersionedTable(spark, output).read().drop("event_date", "week", "bucket")


JOBS = {
    "convert_donations_stream": JobSpec(
        partial(job.start_conversion, table=None), job.read_converted, [*TOPICS]
    ),
    "convert_asof_stream": JobSpec(
        asof.start_asof_conversion,
        make_batch_reader(asof.ASOF_OUTPUT_SCHEMA),
        [*TOPICS],
        has_final_run=True,
    ),
    "campaign_totals_stream": JobSpec(
        totals.start_campaign_totals, merged, [*TOPICS], has_final_run=True
    ),
    "archive_topics_stream": JobSpec(
        archive.start_archive,
        lambda spark, output: archive.build_archive_manifest(
            parquet_scan(spark, output)
        ),
        [*TOPICS],
    ),
    "campaign_velocity_stream": JobSpec(
        totals.start_velocity, merged, [schemas.DONATION_TOPIC]
    ),
    "campaign_hourly_usd_stream": JobSpec(
        totals.start_hourly_totals, merged, DONATIONS, ("quote_history",)
    ),
    "giving_bursts_stream": JobSpec(bursts.start_bursts, bursts.read_bursts, DONATIONS),
    "dedupe_donations_stream": JobSpec(
        dedupe.start_dedupe,
        make_batch_reader(schemas.DONATION_HISTORY_SCHEMA),
        DONATIONS,
    ),
    "goal_milestones_stream": JobSpec(
        milestones.start_milestones,
        make_batch_reader(milestones.MILESTONES_SCHEMA),
        DONATIONS,
        ("quote_history", "campaigns"),
    ),
    "donation_journal_stream": JobSpec(
        journal.start_journal,
        make_batch_reader(journal.JOURNAL_SCHEMA),
        DONATIONS,
        ("quote_history",),
    ),
    "latest_rates_stream": JobSpec(
        latest.start_latest_rates, latest.read_latest_rates, MARKET
    ),
    "rate_jump_alerts_stream": JobSpec(
        alerts.start_jump_alerts, make_batch_reader(alerts.JUMPS_SCHEMA), MARKET
    ),
    "feed_silence_stream": JobSpec(alerts.start_silence_alerts, merged, MARKET),
}


def split_into_three_batches(data_dir: str, name: str) -> list[pa.Table]:
    """Split an archive in arrival order, or a topic in event-time order to avoid late data."""
    table = read_input_table(data_dir, name)
    if name in TOPICS:
        decoded = run_sql(data_dir, TOPICS[name]).sort_by("timestamp")
        table = table.take(decoded["message_id"])
    else:
        table = table.sort_by(
            [("received_at", "ascending"), (table.column_names[0], "ascending")]
        )
    batch_size = len(table) // 3 + 1
    return [
        table.slice(batch_index * batch_size, batch_size) for batch_index in range(3)
    ]


def delete_last_commit(checkpoint: Path) -> None:
    commits_dir = checkpoint / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in commits_dir.iterdir():
        if path.name.strip(".").split(".")[0] == str(last_batch_id):
            path.unlink()


def make_job_starter(spark, spec: JobSpec, work_dir: Path, data_dir: str) -> Callable:
    return partial(
        spec.start,
        spark,
        *(
            (FolderTopic if name in TOPICS else str)(f"{work_dir}/{name}")
            for name in spec.streamed
        ),
        *(table_path(data_dir, name) for name in spec.stored),
        output=f"{work_dir}/output",
        checkpoint=f"{work_dir}/checkpoint",
        trigger=AVAILABLE_NOW,
    )


@pytest.fixture(scope="module")
def results(request, spark, awkward_dir, tmp_path_factory):
    def run_job(case):
        session = spark.newSession()
        work_dir = tmp_path_factory.mktemp(case)
        spec = JOBS[case]
        batches_by_source = {
            name: split_into_three_batches(awkward_dir, name) for name in spec.streamed
        }
        start_job = make_job_starter(session, spec, work_dir, awkward_dir)
        for batch_index in range(3):
            for name, batches in batches_by_source.items():
                append_stream_file(work_dir / name, batches[batch_index])
            options = {"final": batch_index == 2} if spec.has_final_run else {}
            start_job(**options).awaitTermination()
            if batch_index == 1:
                delete_last_commit(work_dir / "checkpoint")
        return spec.read(session, f"{work_dir}/output").toArrow()

    return submit_selected_cases(request, run_job)


@pytest.mark.parametrize(
    "name",
    [
        "dedupe_donations_stream",
        "goal_milestones_stream",
        "donation_journal_stream",
        "rate_jump_alerts_stream",
        "feed_silence_stream",
    ],
)
def test_job_fails_on_out_of_order_batches(spark, awkward_dir, tmp_path, name):
    (source,) = JOBS[name].streamed
    for batch in reversed(split_into_three_batches(awkward_dir, source)):
        append_stream_file(tmp_path / source, batch)
    with settings.session_defaults(spark, {settings.FILES_PER_BATCH: "1"}):
        query = make_job_starter(spark, JOBS[name], tmp_path, awkward_dir)()
    with pytest.raises(StreamingQueryException, match="arrival order"):
        query.awaitTermination()
