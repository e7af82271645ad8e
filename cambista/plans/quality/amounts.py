"""Data quality checks for archived donation amounts."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cambista.functions.money import is_finite_positive
from cambista.functions.times import bucket_index
from cambista.operators.lookup import fits_broadcast, lookup_join
from cambista.operators.ordered import SLICE, SlicedWindow
from cambista.operators.quantiles import GROUP_SIZE, compute_group_medians
from cambista.plans.inputs import read_archived_donations
from cambista.sources.workspace import materialize

# Scale factor and recommended threshold for Iglewicz and Hoaglin's modified z-score.
_MAD_TO_SIGMA = 0.6745
OUTLIER_THRESHOLD = 3.5
MIN_PEER_GROUP_SIZE = 20

_SAMPLE_SCHEMA = "record_id BIGINT, campaign_id STRING, amount_ars DOUBLE, n_hits INT"


def find_donation_outliers(donations: DataFrame) -> DataFrame:
    """Find donations whose log amount is an outlier for their campaign and donor type.

    The score uses the median absolute deviation (MAD), so outliers don't inflate the normal range.
    """
    group_keys = ["campaign_id", "donor_type"]
    amounts = donations.where(is_finite_positive("amount_ars")).select(
        "record_id", *group_keys, "amount_ars", F.ln("amount_ars").alias("size")
    )
    group_medians = materialize(
        compute_group_medians(amounts, group_keys, "size")
        .where(F.col(GROUP_SIZE) >= MIN_PEER_GROUP_SIZE)
        .select(*group_keys, F.col("median").alias("centre"))
    )
    deviation = F.col("size") - F.col("centre")
    can_broadcast = fits_broadcast(group_medians)
    abs_deviations = lookup_join(
        amounts, group_medians, group_keys, fits=can_broadcast
    ).withColumn("distance", F.abs(deviation))
    if not can_broadcast:
        # Ranking reads its input several times, which would repeat the join's shuffle.
        abs_deviations = materialize(
            abs_deviations.select("record_id", *group_keys, "centre", "distance")
        )
    group_mads = (
        compute_group_medians(abs_deviations, [*group_keys, "centre"], "distance")
        .where(F.col("median") > 0)
        .select(*group_keys, "centre", F.col("median").alias("spread"))
    )
    score = _MAD_TO_SIGMA * deviation / F.col("spread")
    return (
        lookup_join(amounts, materialize(group_mads), group_keys)
        .where(F.abs(score) > OUTLIER_THRESHOLD)
        .select(
            "record_id",
            *group_keys,
            "amount_ars",
            F.exp("centre").alias("typical_ars"),
            score.alias("score"),
        )
    )


def gift_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers in archived amounts by campaign and donor type, such as cents sent as pesos."""
    return find_donation_outliers(read_archived_donations(spark, data_dir))


def monetary_unit_sample(donations: DataFrame, n_points: int = 500) -> DataFrame:
    """Lay all pesos end to end in arrival order, and pick the gifts at evenly spaced points.

    The arithmetic is exact for any amounts, so the same archive always gives the same sample.
    Totals per minute show where the points lie, and only the gifts of those minutes are sorted, in
    slices, and counted off.
    """
    sort_keys = ["received_at", "record_id"]
    partition_keys = ["minute", SLICE]
    amounts = donations.where(is_finite_positive("amount_ars")).select(
        *sort_keys,
        "campaign_id",
        "amount_ars",
        bucket_index("received_at", "1 minute").alias("minute"),
        *_to_mantissa_exponent(F.col("amount_ars")),
    )
    minute_totals = _totals(amounts, ["minute"])
    total = sum(minute_totals.values())
    sampling_points = [(2 * k + 1) * total // (2 * n_points) for k in range(n_points)]

    def count_hits(start: int, pesos: int) -> int:
        return bisect_left(sampling_points, start + pesos) - bisect_left(
            sampling_points, start
        )

    # The offsets stay small: at most `n_points` minutes are selected, and a SlicedWindow has a
    # bounded number of slices.
    minute_offsets, running_total = {}, 0
    for (minute,), pesos in minute_totals.items():
        if count_hits(running_total, pesos):
            minute_offsets[minute] = running_total
        running_total += pesos
    candidates = materialize(amounts.where(F.col("minute").isin(list(minute_offsets))))
    candidates = SlicedWindow(candidates, ["minute"], sort_keys).with_slices(candidates)
    slice_offsets = {}
    for (minute, slice_id), pesos in _totals(candidates, partition_keys).items():
        slice_offsets[minute, slice_id] = minute_offsets[minute]
        minute_offsets[minute] += pesos

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offsets = dict(slice_offsets)
        for batch in batches:
            hits = []
            columns = (
                batch.select([*partition_keys, "digits", "shift"]).to_pydict().values()
            )
            for minute, slice_id, mantissa, exponent in zip(*columns):
                hits.append(count_hits(offsets[minute, slice_id], mantissa << exponent))
                offsets[minute, slice_id] += mantissa << exponent
            hits = pa.array(hits, pa.int32())
            output_batch = batch.select(["record_id", "campaign_id", "amount_ars"])
            yield output_batch.append_column("n_hits", hits).filter(
                hits.cast(pa.bool_())
            )

    sorted_candidates = candidates.repartition(*partition_keys).sortWithinPartitions(
        sort_keys
    )
    return sorted_candidates.mapInArrow(sample_partition, _SAMPLE_SCHEMA)


def _to_mantissa_exponent(amount: Column) -> tuple[Column, Column]:
    """Express ``ceil(amount)`` exactly as ``digits * 2 ** shift``. Large doubles are already whole."""
    exponent = F.greatest(F.floor(F.log2(amount)) - 56, F.lit(0))
    return F.ceil(amount / F.pow(2.0, exponent)).alias("digits"), exponent.alias(
        "shift"
    )


def _totals(amounts: DataFrame, group_keys: list[str]) -> dict[tuple, int]:
    """Return integer peso totals per group, sorted by key. Spark sums mantissas per exponent."""
    mantissa_sum = F.sum(F.col("digits").cast("decimal(38, 0)"))
    partial_sums = (
        amounts.groupBy(*group_keys, "shift").agg(mantissa_sum).toArrow().to_pydict()
    )
    totals = Counter()
    for *key, exponent, mantissa_sum in sorted(zip(*partial_sums.values())):
        totals[tuple(key)] += int(mantissa_sum) << exponent
    return totals


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic audit sample of archived donations, weighted by amount."""
    return monetary_unit_sample(read_archived_donations(spark, data_dir))
