"""Equi-joins of a large, skewed table with a smaller one whose size is not known in advance."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from cambista import schemas, settings

_ROW_OVERHEAD_BYTES = 16
_SAMPLES_PER_TASK = 100


def row_hash(df: DataFrame) -> Column:
    """Return a deterministic row hash for salting, so retried tasks partition rows identically.

    Uses the delivery id when available, which also spreads out rows with duplicate content.
    """
    id_cols = [name for name in schemas.DELIVERY_ID_COLUMNS if name in df.columns]
    return F.xxhash64(*(id_cols or df.columns))


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate each row's in-memory size in bytes, including variable-length values."""
    sizes = (
        _estimate_value_bytes(F.col(field.name), field.dataType) for field in df.schema
    )
    return sum(sizes, F.lit(_ROW_OVERHEAD_BYTES).cast("long"))


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column | int:
    if isinstance(data_type, StructType):
        return 16 + sum(
            _estimate_value_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    if isinstance(data_type, StringType | BinaryType):
        return 8 + F.coalesce(F.octet_length(value), F.lit(0))
    if isinstance(data_type, ArrayType | MapType):
        return 8 + 4 * F.coalesce(F.octet_length(value.cast("string")), F.lit(0))
    return 8


def fits_broadcast(df: DataFrame) -> bool:
    """Scan `df` and return whether its estimated size is within the broadcast threshold."""
    size_bytes = df.agg(F.sum(estimate_row_bytes(df))).collect()[0][0] or 0
    return size_bytes <= settings.get_broadcast_bytes(df.sparkSession)


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join on `keys` with null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    predicates = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    if condition is not None:
        predicates.append(condition)
    joined = left.join(
        right.withColumnsRenamed(right_keys), reduce(and_, predicates), how
    )
    return joined.drop(*right_keys.values())


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    n_salts: Column,
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join by salting each key's facts into `n_salts` buckets and replicating lookup rows to each.

    `n_salts` must be a constant or an expression of the join keys. Supports batch and streaming.
    """
    salted = facts.withColumn("_salt", F.pmod(row_hash(facts), n_salts).cast("int"))
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return null_safe_join(salted, replicated, [*keys, "_salt"], how, condition).drop(
        "_salt"
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
    fits: bool | None = None,
) -> DataFrame:
    """Run an inner or left join without sending all the facts of a skewed key to one task.

    If the lookup table is small enough, it is broadcast to avoid shuffling the facts. Otherwise
    both sides are shuffled, with the skewed keys salted. `lookup` is evaluated twice, so
    materialize it first if it is expensive, or set `fits` to the result of `fits_broadcast` for a
    table of the same size.
    """
    if fits is None:
        fits = fits_broadcast(lookup)
    if fits:
        return null_safe_join(facts, F.broadcast(lookup), keys, how, condition)
    n_partitions = settings.get_shuffle_partitions(facts.sparkSession)
    key_hash = F.xxhash64(*keys)
    n_salts = F.when(
        key_hash.isin(_find_skewed_values(facts, key_hash, n_partitions)), n_partitions
    ).otherwise(1)
    return salted_join(facts, lookup.hint("merge"), keys, n_salts, how, condition)


def _find_skewed_values(df: DataFrame, value: Column, n_partitions: int) -> list[int]:
    """Sample `df` for values that fill at least half a partition (at most 2 per partition)."""
    n_rows = df.count()
    n_sampled = min(n_rows, _SAMPLES_PER_TASK * n_partitions)
    counts = (
        df.select(value.alias("value"))
        .sample(n_sampled / max(n_rows, 1), seed=0)
        .groupBy("value")
        .count()
    )
    return [
        row.value
        for row in counts.where(
            F.col("count") >= n_sampled / n_partitions / 2
        ).collect()
    ]
