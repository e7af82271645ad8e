"""Polling reliability metrics for the rate providers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cambista.functions.money import is_finite_positive
from cambista.operators.messages import parse_responses
from cambista.operators.ordered import SlicedWindow, running_sum
from cambista.sources.tables import read_table

OUTCOMES = ("no_answer", "http_error", "unreadable", "bad_rate", "good")


def summarize_poll_health(responses: DataFrame) -> DataFrame:
    """Return poll counts by outcome and the longest failure streak for each provider."""
    order_cols = ["fetched_at", "response_id"]
    rate_outcome = F.when(
        is_finite_positive("blue") & is_finite_positive("mep"), "good"
    ).otherwise("bad_rate")
    polls = (
        parse_responses(responses)
        .select(
            "provider",
            *order_cols,
            F.coalesce("failure", rate_outcome).alias("outcome"),
        )
        .distinct()
    )
    # Gaps and islands: consecutive failures share the same running count of successful polls.
    polls_with_run_id = SlicedWindow(responses, ["provider"], order_cols).scan(
        polls, run=running_sum((F.col("outcome") == "good").cast("int"))
    )
    counts = {"n_polls": F.count("*")} | {
        f"n_{outcome}": F.count_if(F.col("outcome") == outcome) for outcome in OUTCOMES
    }
    return (
        polls_with_run_id.groupBy("provider", "run")
        .agg(*(count.alias(name) for name, count in counts.items()))
        .groupBy("provider")
        .agg(
            *(F.sum(name).alias(name) for name in counts),
            F.max(F.col("n_polls") - F.col("n_good")).alias("longest_bad_run"),
        )
    )


def provider_poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each rate provider's failure counts by type and its longest failure streak."""
    return summarize_poll_health(read_table(spark, data_dir, "rate_responses"))
