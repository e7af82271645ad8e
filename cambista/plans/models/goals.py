"""Predict whether a campaign will reach its goal from its first days of donations."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cambista.functions.columns import repeatable_mean, deterministic_sum
from cambista.functions.money import is_finite_positive
from cambista.functions.times import micros, micros_between
from cambista.operators.conversion import value_donations
from cambista.operators.lookup import lookup_join
from cambista.plans.inputs import read_archives, read_campaigns
from cambista.sources.workspace import materialize

EARLY_WINDOW = "72 hours"
HOLDOUT_PERIOD = "14 days"
# The prior is two synthetic campaigns, one successful and one not, whose log ratio of projected
# total to goal is plus and minus this value. They ensure the training data has both classes.
_PRIOR_PACE = 1.0


def label_campaign_outcomes(
    converted_donations: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Add early donation metrics and whether each campaign `reached` its goal while open."""
    is_open = (F.col("timestamp") >= F.col("opens_at")) & (
        F.col("timestamp") < F.col("closes_at")
    )
    early_usd = F.when(
        micros_between("opens_at", "timestamp") < micros(EARLY_WINDOW),
        F.col("amount_usd"),
    )
    campaign_dates = campaigns.select("campaign_id", "opens_at", "closes_at")
    campaign_stats = (
        lookup_join(
            converted_donations, campaign_dates, ["campaign_id"], condition=is_open
        )
        .groupBy("campaign_id")
        .agg(
            deterministic_sum("amount_usd").alias("raised_usd"),
            deterministic_sum(early_usd).alias("early_usd"),
            F.count(early_usd).alias("n_early"),
            F.exp(repeatable_mean(F.ln(early_usd))).alias("typical_early_usd"),
        )
    )
    return (
        campaigns.join(campaign_stats, "campaign_id", "left")
        .fillna(0, campaign_stats.columns[1:])
        .withColumn("reached", F.col("raised_usd") >= F.col("goal_usd"))
        .drop("raised_usd")
    )


def predict_goals(
    donations: DataFrame, quotes: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Train on campaigns that closed over 14 days before the archive ends, and predict the rest.

    Only includes campaigns with a valid goal that open and close within the archive's time range.
    """
    received_micros = F.unix_micros("received_at")
    archive_start, archive_end = (
        donations.agg(F.min(received_micros), F.max(received_micros))
        .fillna(0)
        .collect()[0]
    )
    opens = F.unix_micros("opens_at")
    closes = F.unix_micros("closes_at")
    eligible_campaigns = campaigns.select(
        "campaign_id", "goal_usd", "opens_at", "closes_at"
    ).where(
        is_finite_positive("goal_usd")
        & (opens >= archive_start)
        & (opens < closes)
        & (closes <= archive_end)
    )
    outcomes = materialize(
        label_campaign_outcomes(value_donations(donations, quotes), eligible_campaigns)
    )
    is_training = closes < archive_end - micros(HOLDOUT_PERIOD)
    probability = 1 / (1 + F.exp(-_fit_log_odds(outcomes.where(is_training))))
    return outcomes.where(~is_training).select(
        "campaign_id", "early_usd", "reached", probability.alias("probability")
    )


def _build_features() -> list[Column]:
    """Build the features. The first and main one is the log ratio of projected total to goal."""
    duration_ratio = F.greatest(
        micros_between("opens_at", "closes_at") / micros(EARLY_WINDOW), F.lit(1.0)
    )
    robust_early_usd = F.col("n_early") * F.col("typical_early_usd")
    return [
        F.log1p(F.col("early_usd") * duration_ratio) - F.log1p("goal_usd"),
        F.log1p(robust_early_usd * duration_ratio) - F.log1p("goal_usd"),
        F.log1p("n_early"),
        F.ln(duration_ratio),
    ]


def _fit_log_odds(training: DataFrame) -> Column:
    features = _build_features()
    examples = training.select(
        F.array(*features).alias("point"), F.col("reached").cast("double")
    )
    log_goal_ratio = (2 * F.col("id") - 1) * _PRIOR_PACE
    synthetic_features = F.array(log_goal_ratio, log_goal_ratio, F.lit(0.0), F.lit(0.0))
    prior_examples = training.sparkSession.range(0, 2, 1, 1).select(
        synthetic_features, "id"
    )
    model = LogisticRegression(
        labelCol="reached", regParam=0.01, maxIter=30, tol=1e-4
    ).fit(
        examples.union(prior_examples).withColumn(
            "features", array_to_vector(F.col("point"))
        )
    )
    # Round the coefficients because their last digits depend on task completion order.
    weights = [round(float(weight), 4) for weight in model.coefficients]
    terms = (feature * weight for feature, weight in zip(features, weights))
    return sum(terms, round(model.intercept, 4))


def goal_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recent campaign's probability of reaching its goal from its first three days."""
    return predict_goals(
        *read_archives(spark, data_dir), read_campaigns(spark, data_dir)
    )
