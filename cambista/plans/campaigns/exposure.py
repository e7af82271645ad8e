"""Campaigns' exchange rate exposure from holding ARS."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cambista.functions.money import convert_amount
from cambista.functions.times import micros, utc_date
from cambista.operators.conversion import valid_quotes, value_donations
from cambista.operators.lookup import fits_broadcast, lookup_join
from cambista.operators.ordered import SlicedWindow, row_number
from cambista.operators.periods import END, START, period_join
from cambista.operators.timeline import pair_consecutive_quotes
from cambista.plans.inputs import read_archives
from cambista.sources.workspace import materialize

SETTLEMENT_DELAYS_DAYS = (1, 7, 30)


def get_closing_rates(quotes: DataFrame) -> DataFrame:
    """Return the last valid `blue` rate per quoted UTC date, with a 1-based date index `number`."""
    closing_rates = materialize(
        valid_quotes(quotes)
        .groupBy(utc_date("quote_time").alias("rate_date"))
        .agg(
            F.max(F.struct("quote_time", "provider", "blue"))["blue"].alias(
                "closing_blue"
            )
        )
    )
    numbered = SlicedWindow(closing_rates, [], ["rate_date"]).scan(
        closing_rates, number=row_number()
    )
    return materialize(numbered.select(*closing_rates.columns, "number"))


def revalue_holdings(donations: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute the booked and current USD value of each campaign's ARS balance per quoted date.

    Each series starts at the campaign's first donation. Balances change only on donation dates
    and are forward-filled over the quoted dates in between.
    """
    closing_rates = get_closing_rates(quotes)
    can_broadcast = fits_broadcast(closing_rates)
    converted = value_donations(donations, quotes).withColumn(
        "rate_date", utc_date("quote_time")
    )
    # A donation just after midnight may use the previous date's quote; count it from the next close.
    first_close = F.col("number") + (utc_date("timestamp") > F.col("rate_date")).cast(
        "int"
    )
    inflows = (
        lookup_join(converted, closing_rates, ["rate_date"], fits=can_broadcast)
        .groupBy("campaign_id", first_close.alias("first_close"))
        .agg(F.sum("amount_ars").alias("ars"), F.sum("amount_usd").alias("usd"))
    )
    campaign_window = Window.partitionBy("campaign_id").orderBy("first_close")
    holdings = (
        inflows.select(
            "campaign_id",
            "first_close",
            F.lead("first_close", default=closing_rates.count() + 1)
            .over(campaign_window)
            .alias("next_change"),
            F.sum("ars").over(campaign_window).alias("held_ars"),
            F.sum("usd").over(campaign_window).alias("booked_usd"),
        )
        .where(F.col("first_close") < F.col("next_change"))
        .withColumn(
            "number", F.explode(F.sequence("first_close", F.col("next_change") - 1))
        )
    )
    current_usd = convert_amount("held_ars", "closing_blue")
    return lookup_join(holdings, closing_rates, ["number"], fits=can_broadcast).select(
        "campaign_id",
        "rate_date",
        "closing_blue",
        "held_ars",
        "booked_usd",
        current_usd.alias("current_usd"),
        F.try_divide(current_usd, "booked_usd").alias("kept_share"),
    )


def campaign_daily_revaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily USD value of each campaign's ARS balance against its booked value."""
    return revalue_holdings(*read_archives(spark, data_dir))


def simulate_delayed_settlement(
    donations: DataFrame,
    quotes: DataFrame,
    delays_days: tuple[int, ...] = SETTLEMENT_DELAYS_DAYS,
) -> DataFrame:
    """Compute USD totals per campaign and delay, using the first quote at or after the due time."""
    # A converted donation is always due after some quote, so intervals between quotes are enough.
    rate_intervals = pair_consecutive_quotes(quotes).select(
        (F.unix_micros("before_time") + 1).alias(START),
        (F.unix_micros("after_time") + 1).alias(END),
        F.col("after_blue").alias("settlement_blue"),
    )
    due_at = F.unix_micros("timestamp") + F.col("delay_days") * micros("1 day")
    settlements = (
        value_donations(donations, quotes)
        .withColumn("delay_days", F.explode(F.lit(list(delays_days))))
        .withColumn("due_at", F.timestamp_micros(due_at))
    )
    return (
        period_join(
            settlements, rate_intervals.where(F.col(START) < F.col(END)), "due_at"
        )
        .groupBy("campaign_id", "delay_days")
        .agg(
            F.count("*").alias("n_settled"),
            F.sum("amount_usd").alias("booked_usd"),
            F.sum(convert_amount("amount_ars", "settlement_blue")).alias("settled_usd"),
        )
        .withColumn("kept_share", F.try_divide("settled_usd", "booked_usd"))
    )


def settlement_delay_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the USD value each campaign retains if donations settle after 1, 7 or 30 days."""
    return simulate_delayed_settlement(*read_archives(spark, data_dir))
