"""Donation size tiers from a Gaussian mixture model of log amounts."""

import math
from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cambista.functions.money import is_finite_positive
from cambista.plans.inputs import read_archived_donations
from cambista.sources.workspace import cached

INITIAL_MEANS_ARS = (3_000, 30_000, 300_000)
ITERATIONS = 20
# Without a variance floor, a tier can collapse onto a single frequent amount.
MIN_VARIANCE = 0.01


class Tier(NamedTuple):
    weight: float
    mean: float
    variance: float


def fit_tiers(donations: DataFrame, iterations: int = ITERATIONS) -> list[Tier]:
    """Fit the tiers by expectation-maximisation from fixed initial parameters.

    Each iteration is one aggregation over the distinct amounts, which yields three sufficient
    statistics per tier. Returns an empty list if there are no valid amounts.
    """
    amount_counts = (
        donations.where(is_finite_positive("amount_ars"))
        .groupBy("amount_ars")
        .agg(F.count("*").alias("n"))
        .select(F.ln("amount_ars").alias("x"), "n")
    )
    tiers = [
        Tier(1 / len(INITIAL_MEANS_ARS), math.log(mean_ars), 1.0)
        for mean_ars in INITIAL_MEANS_ARS
    ]
    with cached(amount_counts):
        if amount_counts.isEmpty():
            return []
        expectation_step = _make_expectation_step(len(tiers))
        for _ in range(iterations):
            stats = expectation_step(_explode_tier_parameters(amount_counts, tiers))
            total_count = sum(soft_count for soft_count, _, _ in stats)
            tiers = [
                _update_tier(tier, *tier_stats, total_count)
                for tier, tier_stats in zip(tiers, stats)
            ]
    return tiers


def _explode_tier_parameters(amount_counts: DataFrame, tiers: list[Tier]) -> DataFrame:
    # Spark embeds plain literals in generated code, forcing a recompile on every iteration.
    # Generator output is treated as data, so the compiled code can be reused.
    parameters = F.struct(
        F.lit([_log_peak_density(tier) for tier in tiers]).alias("log_heights"),
        F.lit([tier.mean for tier in tiers]).alias("means"),
        F.lit([tier.variance for tier in tiers]).alias("variances"),
    )
    return amount_counts.select("*", F.inline(F.array(parameters)))


def _make_expectation_step(n_tiers: int) -> Callable[[DataFrame], Row]:
    """Build the E-step, which computes responsibilities and each tier's sufficient statistics."""
    tier_cols = [f"tier_{index}" for index in range(n_tiers)]
    log_densities = {}
    densities = {}
    soft_counts = {}
    moments = []
    for index, name in enumerate(tier_cols):
        tier_col = F.col(name)
        deviation = F.col("x") - F.col("means")[index]
        log_peak = F.col("log_heights")[index]
        variance = F.col("variances")[index]
        log_densities[name] = log_peak - deviation * deviation / (2 * variance)
        # Subtract the maximum log density so that extreme amounts don't underflow to 0/0.
        densities[name] = F.exp(tier_col - F.greatest(*tier_cols))
        soft_counts[name] = F.col("n") * tier_col / sum(map(F.col, tier_cols))
        moments.append(
            F.array(
                F.sum(tier_col),
                F.sum(tier_col * deviation),
                F.sum(tier_col * deviation * deviation),
            )
        )

    def expectation_step(amount_counts: DataFrame) -> Row:
        weighted = (
            amount_counts.withColumns(log_densities)
            .withColumns(densities)
            .withColumns(soft_counts)
        )
        return weighted.agg(*moments).collect()[0]

    return expectation_step


def _log_peak_density(tier: Tier) -> float:
    return (
        math.log(tier.weight) - math.log(tier.variance) / 2
        if tier.weight
        else -math.inf
    )


def _update_tier(
    tier: Tier,
    soft_count: float,
    sum_deviations: float,
    sum_squares: float,
    total_count: float,
) -> Tier:
    if soft_count == 0:
        return tier._replace(weight=0.0)
    shift = sum_deviations / soft_count
    return Tier(
        soft_count / total_count,
        tier.mean + shift,
        max(sum_squares / soft_count - shift**2, MIN_VARIANCE),
    )


def gift_size_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit small, medium and large tiers to use as suggested amounts on a donation form."""
    tiers = fit_tiers(read_archived_donations(spark, data_dir))
    columns = {
        "tier": pa.array(range(1, len(tiers) + 1), pa.int32()),
        "weight": pa.array([tier.weight for tier in tiers], pa.float64()),
        "typical_ars": pa.array([math.exp(tier.mean) for tier in tiers], pa.float64()),
        "log_sd": pa.array([math.sqrt(tier.variance) for tier in tiers], pa.float64()),
    }
    return spark.createDataFrame(pa.table(columns))
