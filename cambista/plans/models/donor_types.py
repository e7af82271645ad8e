"""Naive Bayes classification of donor type from donation amount, campaign and hour of day."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cambista.functions.money import is_finite_positive
from cambista.functions.times import bucket_index, micros
from cambista.operators.lookup import fits_broadcast, lookup_join
from cambista.plans.inputs import read_archived_donations
from cambista.schemas import DONOR_TYPES
from cambista.sources.workspace import materialize

HOLDOUT_PERIOD = "14 days"

# Smoothing pseudo-counts added to each feature value, distributed by the class priors. They keep
# sampling noise in a small campaign from counting as evidence.
_PRIOR_COUNTS = {"size_band": 1, "campaign_id": 50, "hour_of_day": 500}
_BINS_PER_DECADE = 10


def predict_donor_types(donations: DataFrame) -> DataFrame:
    """Train on labelled donations received over 14 days before the latest, and predict the rest.

    The model is a table of counts, so training takes one pass and predictions are deterministic.
    """
    max_received_micros = (
        donations.agg(F.max(F.unix_micros("received_at"))).collect()[0][0] or 0
    )
    known_type = F.when(F.col("donor_type").isin(*DONOR_TYPES), F.col("donor_type"))
    is_before_holdout = F.unix_micros("received_at") < max_received_micros - micros(
        HOLDOUT_PERIOD
    )
    features = donations.where(is_finite_positive("amount_ars")).select(
        "record_id",
        known_type.alias("known_type"),
        (known_type.isNotNull() & is_before_holdout).alias("is_training"),
        F.floor(F.log10("amount_ars") * _BINS_PER_DECADE).alias("size_band"),
        "campaign_id",
        F.pmod(bucket_index("timestamp", "1 hour"), 24).alias("hour_of_day"),
    )
    counts = materialize(_count_donor_types(features.where("is_training")))
    totals = (
        counts.where(F.col("feature") == "size_band")
        .groupBy()
        .sum(*DONOR_TYPES)
        .collect()[0]
    )
    priors = {label: n / sum(totals) for label, n in zip(DONOR_TYPES, totals) if n}

    can_broadcast = fits_broadcast(counts)
    scored = features.where(~F.col("is_training") & F.lit(bool(priors)))
    for feature in _PRIOR_COUNTS:
        feature_counts = counts.where(F.col("feature") == feature).select(
            feature, F.struct(*DONOR_TYPES).alias(f"by_{feature}")
        )
        scored = lookup_join(
            scored, feature_counts, [feature], "left", fits=can_broadcast
        )
    return scored.select(
        "record_id", "known_type", _most_likely_class(priors).alias("predicted_type")
    )


def _count_donor_types(training: DataFrame) -> DataFrame:
    """Count donations of each donor type per `feature` and feature value."""
    feature = F.coalesce(
        *(F.when(F.grouping(name) == 0, name) for name in _PRIOR_COUNTS)
    )
    return training.groupingSets(
        [[name] for name in _PRIOR_COUNTS], *_PRIOR_COUNTS
    ).agg(
        feature.alias("feature"),
        *(
            F.count_if(F.col("known_type") == label).alias(label)
            for label in DONOR_TYPES
        ),
    )


def _most_likely_class(priors: dict[str, float]) -> Column:
    def log_lift(feature: str, label: str) -> Column:
        counts = F.col(f"by_{feature}")
        pseudo_count = _PRIOR_COUNTS[feature]
        n_donations = sum(counts[donor_type] for donor_type in DONOR_TYPES)
        lift = (counts[label] / priors[label] + pseudo_count) / (
            n_donations + pseudo_count
        )
        return F.coalesce(F.ln(lift), F.lit(0.0))

    def score_class(label: str) -> Column:
        return sum(
            (log_lift(feature, label) for feature in _PRIOR_COUNTS),
            math.log(priors[label]),
        )

    candidates = [
        F.struct(score_class(label).alias("score"), F.lit(label).alias("name"))
        for label in priors
    ]
    return (
        F.array_max(F.array(*candidates))["name"]
        if candidates
        else F.lit(None).cast("string")
    )


def donor_type_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the donor type of archived donations that are recent or have no valid type."""
    return predict_donor_types(read_archived_donations(spark, data_dir))
