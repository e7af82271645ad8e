"""Conversion of donation amounts from ARS to USD.

Donations and quotes are expected in the decoded message schema, with event time in `timestamp`.
Use `archive_to_decoded` to convert archives to that schema.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cambista import schemas
from cambista.functions.money import convert_amount, is_finite_positive
from cambista.functions.times import Duration
from cambista.operators.matching import stateful_match
from cambista.operators.temporal import (
    MAX_QUOTE_AGE,
    asof_join,
    interval_join,
    same_bucket_join,
)

POLICIES = ("same_minute", "interval", "asof")


def archive_to_decoded(archive: DataFrame) -> DataFrame:
    """Rename `event_time` to `timestamp` so a donation or quote archive matches decoded data."""
    return archive.withColumnRenamed("event_time", "timestamp")


def select_rate_quotes(quotes: DataFrame, rate: str = "blue") -> DataFrame:
    """Select the columns the temporal joins expect: `quote_time`, `provider`, the rate and ids."""
    id_cols = [name for name in schemas.DELIVERY_ID_COLUMNS if name in quotes.columns]
    return quotes.select(
        F.col("timestamp").alias("quote_time"), "provider", rate, *id_cols
    ).withColumnRenamed("message_id", "quote_message_id")


def valid_quotes(quotes: DataFrame, rate: str = "blue") -> DataFrame:
    """Return the `select_rate_quotes` rows with a non-null time and a finite positive rate."""
    return select_rate_quotes(quotes, rate).where(
        F.col("quote_time").isNotNull() & is_finite_positive(rate)
    )


def valid_donations(donations: DataFrame) -> DataFrame:
    """Return the donations with a non-null timestamp and a finite positive amount."""
    return donations.where(
        F.col("timestamp").isNotNull() & is_finite_positive("amount_ars")
    )


def project_output(
    matched: DataFrame, rate: str = "blue", keep: Sequence[str] = ()
) -> DataFrame:
    """Select the `keep` columns, followed by the columns of the converted table."""
    return matched.select(
        *keep,
        "timestamp",
        "donation_id",
        "campaign_id",
        "amount_ars",
        rate,
        convert_amount("amount_ars", rate).alias("amount_usd"),
    )


def quality_filter(
    df: DataFrame,
    positive: Sequence[str] = ("amount_ars", "blue"),
    not_null: Sequence[str] = ("amount_usd",),
) -> DataFrame:
    """Keep rows that pass the `positive` and `not_null` column checks. NaN counts as positive."""
    for name in positive:
        df = df.where(F.col(name) > 0)
    for name in not_null:
        df = df.where(F.col(name).isNotNull())
    return df


def convert_donations(
    donations: DataFrame,
    quotes: DataFrame,
    policy: str = "same_minute",
    rate: str = "blue",
    keep: Sequence[str] = (),
    max_age: Duration = MAX_QUOTE_AGE,
    salts: int = 8,
) -> DataFrame:
    """Convert donations to USD, returning one row per donation-quote pair matched by `policy`.

    ``same_minute`` matches every earlier quote in the donation's clock minute, which covers about
    a tenth of donations when quotes arrive every five minutes. ``interval`` matches every quote up
    to `max_age` old, so a donation can appear many times. ``asof`` matches only the latest finite
    quote and adds its `quote_time`; it is the only policy whose USD amounts can be summed.

    `keep` lists extra columns to pass through, such as the ids from both sides. The first two
    policies also accept a pair of streams (see `stateful_match` for `salts`); the streaming version
    of ``asof`` is `cambista.streaming.conversion.asof`.
    """
    if policy not in POLICIES:
        raise ValueError(
            f"unknown policy {policy!r}; choose from {', '.join(POLICIES)}"
        )
    # Drop invalid rows before the join so that they neither take up state nor advance a watermark.
    donations = quality_filter(
        donations, positive=["amount_ars"], not_null=["timestamp"]
    )
    quotes = quality_filter(
        select_rate_quotes(quotes, rate), positive=[rate], not_null=["quote_time"]
    )
    if donations.isStreaming:
        return project_output(
            stateful_match(donations, quotes, policy, max_age, salts), rate, keep
        )
    if policy == "asof":
        matched = asof_join(donations, quotes.where(is_finite_positive(rate)), max_age)
        return project_asof_output(matched, rate, keep)
    join_fn = same_bucket_join if policy == "same_minute" else interval_join
    return project_output(join_fn(donations, quotes, max_age=max_age), rate, keep)


def project_asof_output(
    matched: DataFrame, rate: str = "blue", keep: Sequence[str] = ()
) -> DataFrame:
    """Select the `project_output` columns, followed by the matched quote's `quote_time`."""
    converted = project_output(matched, rate, ["quote_time", *keep])
    return converted.select(*converted.columns[1:], "quote_time")


def with_latest_rate(
    donations: DataFrame,
    quotes: DataFrame,
    rate: str = "blue",
    max_age: Duration = MAX_QUOTE_AGE,
    how: str = "inner",
) -> DataFrame:
    """Add the latest valid rate and its `quote_time`. An invalid quote never masks a valid one.

    Timestamp ties are broken by the greatest provider (nulls lowest), then by the greatest rate.
    """
    matched = asof_join(
        donations, valid_quotes(quotes, rate), max_age, ["provider", rate], how
    )
    return matched.select(*donations.columns, "quote_time", rate)


def value_donations(
    donations: DataFrame, quotes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Return valid donations with `quote_time`, `blue` and `amount_usd`, used for all USD totals.

    With ``how="left"``, donations without a quote in the preceding hour are kept with nulls.
    """
    matched = with_latest_rate(valid_donations(donations), quotes, how=how)
    return matched.withColumn("amount_usd", convert_amount("amount_ars", "blue"))
