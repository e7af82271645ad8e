"""Convert archived donations to USD under each rate matching policy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cambista.functions.money import convert_amount, is_finite_positive
from cambista.functions.times import micros_between
from cambista.operators.conversion import (
    convert_donations,
    valid_donations,
    with_latest_rate,
)
from cambista.operators.periods import period_join
from cambista.operators.timeline import pair_consecutive_quotes
from cambista.plans.inputs import read_archives
from cambista.sources.tables import write_table
from cambista.sources.workspace import new_work_folder


def run_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str,
    policy: str = "same_minute",
    rate: str = "blue",
) -> DataFrame:
    """Rebuild the converted table from the archives, overwriting any previous output."""
    return write_table(
        convert_donations(*read_archives(spark, data_dir), policy, rate), output
    )


def convert_donations_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the converted table from the archives using the main job's same-minute policy."""
    return run_backfill(spark, data_dir, new_work_folder(spark, "backfill"))


def convert_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each archived donation at every quote in the preceding hour."""
    return convert_donations(
        *read_archives(spark, data_dir), "interval", keep=["record_id", "quote_id"]
    )


def convert_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each archived donation once, at the latest valid quote in the preceding hour."""
    return convert_donations(
        *read_archives(spark, data_dir), "asof", keep=["record_id"]
    )


def convert_at_both_rates(donations: DataFrame, quotes: DataFrame) -> DataFrame:
    """Convert valid amounts at both `blue` and `mep`, using the latest valid quote for each."""
    with_rates = donations.where(is_finite_positive("amount_ars")).select(
        "record_id", "amount_ars", "timestamp"
    )
    for rate in ("blue", "mep"):
        with_rates = with_latest_rate(with_rates, quotes, rate, how="left").drop(
            "quote_time"
        )
    return with_rates.drop("timestamp").withColumns(
        {f"usd_{rate}": convert_amount("amount_ars", rate) for rate in ("blue", "mep")}
    )


def convert_both_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert archived donations at the informal and bond-implied rates; null where unavailable."""
    return convert_at_both_rates(*read_archives(spark, data_dir))


def convert_at_interpolated_rate(donations: DataFrame, quotes: DataFrame) -> DataFrame:
    """Convert donations at a rate linearly interpolated between the surrounding valid quotes."""
    matched = period_join(
        valid_donations(donations), pair_consecutive_quotes(quotes), "timestamp"
    )
    is_exact_match = F.col("timestamp") == F.col("before_time")
    weight = micros_between("before_time", "timestamp") / micros_between(
        "before_time", "after_time"
    )
    before = F.col("before_blue")
    after = F.col("after_blue")
    return matched.select(
        "record_id",
        "before_time",
        F.when(is_exact_match, F.col("before_time"))
        .otherwise(F.col("after_time"))
        .alias("after_time"),
        F.when(is_exact_match, before)
        .otherwise(before + (after - before) * weight)
        .alias("blue"),
        convert_amount("amount_ars", "blue").alias("amount_usd"),
    )


def convert_interpolated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert archived donations at retrospectively interpolated rates to cover feed outages."""
    return convert_at_interpolated_rate(*read_archives(spark, data_dir))
