"""Weekly point-in-time USD statements per campaign, using the data received by each close.

Revaluing the full archive for each close would require one scan per week. Instead, each donation
is reduced to a few validity intervals over which its campaign and value are constant, and only the
interval totals are exploded into weeks. A week is identified by its Monday, in days since the epoch.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cambista.functions.columns import has_text, sum_or_zero
from cambista.functions.money import convert_amount, is_finite_positive
from cambista.functions.times import interval, utc_week
from cambista.operators.conversion import valid_donations
from cambista.operators.temporal import MAX_QUOTE_AGE, asof_join, interval_join
from cambista.plans.inputs import read_archives
from cambista.sources.versioned import VersionedTable
from cambista.sources.workspace import cached, materialize, new_work_folder


def _arrival_week() -> Column:
    return F.unix_date(utc_week("received_at"))


def build_rate_histories(quotes: DataFrame) -> DataFrame:
    """Build a `history` of the latest unexpired quote per arrival week, as of each `quote_time`."""
    candidates = materialize(
        quotes.where(F.col("timestamp").isNotNull() & is_finite_positive("blue"))
        .groupBy(
            F.col("timestamp").alias("quote_time"), _arrival_week().alias("known_in")
        )
        .agg(F.max(F.struct("timestamp", "provider", "blue")).alias("best"))
    )
    expiry = F.col("quote_time") + interval(MAX_QUOTE_AGE) + interval("1 microsecond")
    change_times = candidates.select(
        F.explode(F.array("quote_time", expiry)).alias("timestamp")
    ).distinct()
    by_week = interval_join(change_times, candidates).groupBy("timestamp", "known_in")
    histories = (
        by_week.agg(F.max("best").alias("best"))
        .groupBy("timestamp")
        .agg(F.collect_list(F.struct("best", "known_in")).alias("history"))
    )
    return materialize(
        change_times.join(histories, "timestamp", "left").toDF("quote_time", "history")
    )


def build_entry_intervals(
    donations: DataFrame, quotes: DataFrame, end: int
) -> DataFrame:
    """Return each entry's `usd` over the weekly closes in [`since`, `until`), capped at `end`.

    `usd_before` and `usd_after` are the values for the same donation and campaign in the adjacent
    intervals, or null if there are none.
    """
    latest = F.max(
        F.struct("received_at", "record_id", "campaign_id", "amount_ars", "timestamp")
    )
    donation_window = Window.partitionBy("donation_id").orderBy("since")
    until = F.lead("since", default=end).over(donation_window)
    versions = (
        valid_donations(donations)
        .where(has_text("donation_id"))
        .groupBy("donation_id", _arrival_week().alias("since"))
        .agg(latest.alias("last"))
        .select("donation_id", "since", "last.*", until.alias("until"))
    )
    with_history = asof_join(
        versions, build_rate_histories(quotes), tie_break=[], how="left"
    )
    since = F.col("since")
    update_weeks = F.filter(
        "history.known_in", lambda week: (week > since) & (week < F.col("until"))
    )
    known_quotes = F.filter("history", lambda quote: quote.known_in <= since)
    intervals = with_history.withColumn(
        "since",
        F.explode(F.array_union(F.array("since"), F.coalesce(update_weeks, F.array()))),
    ).withColumn(
        "usd", convert_amount("amount_ars", F.array_max(known_quotes).best.blue)
    )

    def get_adjacent_usd(offset_fn: Callable[[Column], Column]) -> Column:
        adjacent = offset_fn(F.struct("campaign_id", "usd")).over(donation_window)
        return F.when(
            adjacent.campaign_id.eqNullSafe(F.col("campaign_id")), adjacent.usd
        )

    adjacent_cols = {
        "usd_before": get_adjacent_usd(F.lag),
        "usd_after": get_adjacent_usd(F.lead),
    }
    return intervals.withColumns({"until": until, **adjacent_cols}).where(
        F.col("usd").isNotNull()
    )


def build_weekly_statements(donations: DataFrame, quotes: DataFrame) -> DataFrame:
    """Reconcile opening and closing USD balances per arrival week and campaign."""
    last_week = donations.agg(F.max(_arrival_week())).collect()[0][0] or 0
    interval_totals = (
        build_entry_intervals(donations, quotes, end=last_week + 7)
        .groupBy("campaign_id", "since", "until")
        .agg(
            F.count("*").alias("n"),
            F.sum("usd").alias("usd"),
            sum_or_zero("usd", F.col("usd_before").isNull()).alias("added"),
            sum_or_zero("usd", F.col("usd_after").isNull()).alias("removed"),
            sum_or_zero(F.col("usd") - F.col("usd_before")).alias("restated"),
        )
    )
    weeks = F.sequence("since", F.least("until", F.lit(last_week)), F.lit(7))
    is_first_week = F.col("week") == F.col("since")
    has_ended = F.col("week") == F.col("until")
    return (
        interval_totals.withColumn("week", F.explode(weeks))
        .groupBy(F.date_from_unix_date("week").alias("week_start"), "campaign_id")
        .agg(
            F.sum(F.when(has_ended, 0).otherwise(F.col("n"))).alias("n_donations"),
            sum_or_zero("usd", ~is_first_week).alias("opening_usd"),
            sum_or_zero("added", is_first_week).alias("added_usd"),
            sum_or_zero("removed", has_ended).alias("removed_usd"),
            sum_or_zero("restated", is_first_week).alias("restated_usd"),
            sum_or_zero("usd", ~has_ended).alias("closing_usd"),
        )
    )


def run_weekly_close(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Add statements for new weeks in the archives to the table at `output`.

    The latest stored week is overwritten because it may have been incomplete. Earlier weeks are
    left unchanged.
    """
    table = VersionedTable(spark, output, partition_by="week_start")
    statements = build_weekly_statements(*read_archives(spark, data_dir))
    if table.version and (
        latest_week := table.read().agg(F.max("week_start")).collect()[0][0]
    ):
        statements = statements.where(F.col("week_start") >= latest_week)
    with cached(statements):
        table.replace(statements, (table.version or 0) + 1, within=statements)
    return table.read()


def close_weekly_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build weekly USD statements per campaign, booking corrections in the week they arrive."""
    return run_weekly_close(spark, data_dir, new_work_folder(spark, "books"))
