"""K-means clustering of campaigns by donation size and donor mix."""

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cambista.functions.columns import repeatable_mean
from cambista.functions.money import is_finite_positive
from cambista.operators.ordered import SlicedWindow, row_number
from cambista.plans.inputs import read_archived_donations
from cambista.sources.workspace import materialize

FEATURES = ("mean_log_ars", "corporate_share", "anonymous_share")
MIN_DONATIONS = 10

_MAX_ITERATIONS = 200
_CONVERGENCE_THRESHOLD = 0.01
_SQUARED_DISTANCE_TOLERANCE = 1e-24

Centroids = dict[int, list[float]]


def build_campaign_features(donations: DataFrame) -> DataFrame:
    """Compute `FEATURES` for each campaign with at least `MIN_DONATIONS` valid amounts."""
    donor_type = F.col("donor_type")
    return (
        donations.where(
            F.col("campaign_id").isNotNull() & is_finite_positive("amount_ars")
        )
        .groupBy("campaign_id")
        .agg(
            F.count("*").alias("n"),
            repeatable_mean(F.log10("amount_ars")).alias("mean_log_ars"),
            (F.count_if(donor_type == "corporate") / F.count("*")).alias(
                "corporate_share"
            ),
            (F.count_if(donor_type == "anonymous") / F.count("*")).alias(
                "anonymous_share"
            ),
        )
        .where(F.col("n") >= MIN_DONATIONS)
        .drop("n")
    )


def assign_segments(features: DataFrame, n_segments: int = 4) -> DataFrame:
    """Add `segment` by running Lloyd's algorithm until at most 1% of campaigns would be reassigned.

    Centroids are initialised from equal-frequency bins of donation size, so results are
    deterministic. No iteration worsens the fit, so the result is never worse than those bins.
    Warns if the iteration limit is reached before convergence.
    """
    features = materialize(features)
    centroids = _compute_centroids(_init_segments_by_size(features, n_segments))
    if not centroids:
        return features.withColumn("segment", F.lit(0))
    prev_centroids = None
    for _ in range(_MAX_ITERATIONS):
        nearest = _nearest_centroid(centroids)
        is_reassigned = (
            nearest["segment"]
            != _nearest_centroid(prev_centroids or centroids)["segment"]
        )
        segment_stats = (
            features.groupBy(nearest["segment"].alias("segment"))
            .agg(
                _centroid_expr().alias("mean"),
                F.count("*").alias("n"),
                F.count_if(is_reassigned).alias("n_moved"),
                F.max(F.struct(nearest["distance"], F.array(*FEATURES))).alias(
                    "farthest"
                ),
            )
            .collect()
        )
        n_moved, n_campaigns = (
            sum(row[name] for row in segment_stats) for name in ("n_moved", "n")
        )
        if prev_centroids and n_moved <= _CONVERGENCE_THRESHOLD * n_campaigns:
            break
        prev_centroids = centroids
        centroids = {row.segment: row.mean for row in segment_stats}
        squared_distance, farthest_point = max(row.farthest for row in segment_stats)
        if (
            len(centroids) < n_segments
            and squared_distance > _SQUARED_DISTANCE_TOLERANCE
        ):
            centroids[min(set(range(n_segments)) - set(centroids))] = farthest_point
            prev_centroids = None
    else:
        warnings.warn(
            f"segments haven't settled after {_MAX_ITERATIONS} iterations", stacklevel=2
        )
    return features.withColumn(
        "segment", _nearest_centroid(prev_centroids or centroids)["segment"]
    )


def _init_segments_by_size(features: DataFrame, n_bins: int) -> DataFrame:
    window = SlicedWindow(features, [], ["mean_log_ars", "campaign_id"])
    bin_size, remainder = divmod(window.n_rows, n_bins)
    upper_bounds = [
        bin_index * bin_size + min(bin_index, remainder)
        for bin_index in range(1, n_bins)
    ]
    bin_index = sum(
        ((F.col("place") > bound).cast("int") for bound in upper_bounds), F.lit(0)
    )
    return window.scan(features, place=row_number()).withColumn("segment", bin_index)


def _centroid_expr() -> Column:
    return F.array(*map(repeatable_mean, FEATURES))


def _compute_centroids(assignments: DataFrame) -> Centroids:
    return dict(assignments.groupBy("segment").agg(_centroid_expr()).collect())


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return a struct of the squared `distance` to the nearest centroid and its `segment`."""
    candidates = (
        F.struct(
            sum(
                (F.col(name) - coord) ** 2 for name, coord in zip(FEATURES, centroid)
            ).alias("distance"),
            F.lit(segment).alias("segment"),
        )
        for segment, centroid in centroids.items()
    )
    return F.array_min(F.array(*candidates))


def campaign_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster campaigns into four segments by donation size and donor mix, for peer comparison."""
    return assign_segments(
        build_campaign_features(read_archived_donations(spark, data_dir))
    )
