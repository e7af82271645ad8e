"""Emit milestone events when a campaign reaches a percentage of its USD goal."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cambista import schemas
from cambista.functions.money import is_finite_positive
from cambista.operators.conversion import archive_to_decoded, value_donations
from cambista.operators.ordered import SlicedWindow, running_max, running_sum
from cambista.sources.sinks import append_batch, start_batch_sink, read_batches
from cambista.sources.tables import landed_rows, parquet_scan, table_path
from cambista.sources.versioned import VersionedTable
from cambista.sources.workspace import cached
from cambista.streaming.arrival import enforce_arrival_order
from cambista.streaming.backlog import run_backlog

MILESTONE_PERCENTS = (25, 50, 75, 100)

MILESTONES_SCHEMA = "campaign_id STRING, milestone INT, record_id BIGINT, received_at TIMESTAMP, raised_usd DOUBLE"
_CAMPAIGN_STATE_SCHEMA = "campaign_id STRING, amount_usd DOUBLE, announced INT"


def start_milestones(
    spark: SparkSession,
    source: str,
    quote_table: str,
    campaign_table: str,
    output: str,
    checkpoint: str,
    trigger: str | None = None,
) -> StreamingQuery:
    """Append each campaign's milestones once, with the donation that reached them.

    Files must land in `source` in arrival order, or the job fails. Each campaign's running total
    and last emitted milestone are stored under the checkpoint directory.
    """
    state_table = VersionedTable(spark, f"{checkpoint}/standings")

    def emit_milestones(batch: DataFrame, batch_id: int) -> None:
        if state_table.has_reached(batch_id):
            return
        quotes = archive_to_decoded(
            parquet_scan(spark, quote_table, schemas.QUOTE_HISTORY_SCHEMA)
        )
        goals = (
            parquet_scan(spark, campaign_table, schemas.CAMPAIGNS_SCHEMA)
            .where(is_finite_positive("goal_usd"))
            .select("campaign_id", "goal_usd")
        )
        prior_state = goals.unionByName(
            state_table.read(_CAMPAIGN_STATE_SCHEMA), allowMissingColumns=True
        )
        with cached(
            _compute_milestone_progress(archive_to_decoded(batch), quotes, prior_state)
        ) as progress:
            append_batch(
                progress.select("campaign_id", F.inline("reached")), output, batch_id
            )
            state_table.replace(
                progress.drop("reached").dropna(subset="amount_usd"), batch_id
            )

    donations = landed_rows(spark, source, schemas.DONATION_HISTORY_SCHEMA)
    batch_handler = enforce_arrival_order(emit_milestones, checkpoint, "record_id")
    return start_batch_sink(donations, batch_handler, checkpoint, trigger, [output])


def _compute_milestone_progress(
    donations: DataFrame, quotes: DataFrame, prior_state: DataFrame
) -> DataFrame:
    """Return each campaign's state after `donations`, with its new milestones in `reached`.

    The `prior_state` rows hold each campaign's goal and previous state. Their arrival time is null,
    so they sort before the campaign's donations.
    """
    order_by = ["received_at", "record_id"]
    converted = value_donations(donations, quotes).select(
        "campaign_id", *order_by, "amount_usd"
    )
    running_totals = SlicedWindow(donations, ["campaign_id"], order_by).scan(
        converted.unionByName(prior_state, allowMissingColumns=True),
        raised_usd=running_sum("amount_usd"),
        goal=running_max("goal_usd"),
        known=running_max("announced"),
    )

    def find_milestone_event(percent: int) -> Column:
        is_reached = F.col("raised_usd") >= F.col("goal") * percent / 100
        is_new = (
            is_reached
            & F.col("record_id").isNotNull()
            & (F.zeroifnull("known") < percent)
        )
        milestone = F.lit(percent).alias("milestone")
        event = F.struct(milestone, "record_id", "received_at", "raised_usd")
        return F.min_by(event, F.when(is_new, F.struct(*order_by)))

    return (
        running_totals.groupBy("campaign_id")
        .agg(
            F.sum("amount_usd").alias("amount_usd"),
            F.max("announced").alias("announced"),
            F.array_compact(
                F.array(*map(find_milestone_event, MILESTONE_PERCENTS))
            ).alias("reached"),
        )
        .withColumn(
            "announced", F.greatest("announced", F.array_max("reached.milestone"))
        )
    )


def goal_milestones_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streamed donations that bring campaigns to 25, 50, 75 and 100% of their goals."""
    tables = "donation_history", "quote_history", "campaigns"
    output = run_backlog(
        spark, start_milestones, *(table_path(data_dir, name) for name in tables)
    )
    return read_batches(spark, output, MILESTONES_SCHEMA)
