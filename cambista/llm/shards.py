"""Search a sharded index by running each query block against each shard and merging the top hits.

Each shard or block is stored as one row holding a size-bounded bundle of arrays. A task reads one
shard and one block at a time from shared storage, so neither is reshuffled or broadcast.
"""

import dataclasses
import io
from collections.abc import Callable, Iterable, Iterator
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cambista.llm.arrays import concat_ranges, run_offsets
from cambista.llm.corpus import Columns, map_batches, stored
from cambista.llm.parcels import shuffle_and_map

Bundle = TypeVar("Bundle")


def store_bundles(
    df: DataFrame,
    id_column: str,
    n_partitions: int,
    build_fn: Callable[[pa.Table], Iterable[Any]],
) -> DataFrame:
    """Hash-partition rows by id, then serialise and store the dataclasses built per partition."""

    def serialise(partition: pa.Table) -> Columns:
        return [
            [_to_bytes(bundle) for bundle in build_fn(partition.sort_by(id_column))]
        ]

    partition_id = F.pmod(F.xxhash64(id_column), F.lit(n_partitions)).cast("int")
    bundles = shuffle_and_map(
        df.withColumn("lane", partition_id), n_partitions, serialise, "bundle binary"
    )
    return stored(bundles, "bundles", is_bulky=True)


def load_bundle(bundle_type: type[Bundle], bundle: bytes) -> Bundle:
    """Deserialise a dataclass written by `store_bundles`."""
    return bundle_type(**np.load(io.BytesIO(zstandard.decompress(bundle))))


def search_shards(
    shards: DataFrame,
    blocks: DataFrame,
    search_fn: Callable[[bytes, bytes], Iterable[Columns]],
    id_column: str,
    k: int,
) -> DataFrame:
    """Return each query's top `k` hits across shards, ranked by descending score, then smaller id.

    Given a shard and a query block, `search_fn` yields query ids, hit ids and scores.
    """

    def search_pairs(pairs: Iterator[tuple[bytes, bytes]]) -> Iterator[Columns]:
        for shard, block in pairs:
            yield from search_fn(shard, block)

    return search_shard_partitions(shards, blocks, search_pairs, id_column, k)


def search_shard_partitions(
    shards: DataFrame,
    blocks: DataFrame,
    search_fn: Callable[[Iterator[tuple[bytes, bytes]]], Iterable[Columns]],
    id_column: str,
    k: int,
) -> DataFrame:
    """Like `search_shards`, but pass `search_fn` an iterator over a task's (shard, block) pairs.

    Each task processes one partition of `shards`.
    """

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterable[Columns]:
        rows = (row for batch in batches for row in zip(batch["shard"], batch["block"]))
        return search_fn((shard.as_py(), block.as_py()) for shard, block in rows)

    pairs = shards.toDF("shard").join(blocks.toDF("block").hint("shuffle_replicate_nl"))
    hits = map_batches(
        pairs, search_partition, f"query_id long, {id_column} long, score double"
    )
    return ranked_hits(hits, id_column, k)


def ranked_hits(hits: DataFrame, id_column: str, k: int) -> DataFrame:
    """Return each query's top `k` hits with their ``rank``, breaking ties by the smaller id."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), id_column)
    )
    return hits.select("query_id", rank.alias("rank"), id_column, "score").where(
        F.col("rank") <= k
    )


def best_hits(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> Columns:
    """Return each query's top `k` hits, breaking ties by the smaller id."""
    order = np.lexsort((ids, -scores, query_ids))
    order = order[concat_ranges(0, np.diff(run_offsets(query_ids[order]))) < k]
    return [query_ids[order], ids[order], scores[order]]


def _to_bytes(bundle: Any) -> bytes:
    buffer = io.BytesIO()
    np.savez(
        buffer,
        **{
            field.name: getattr(bundle, field.name)
            for field in dataclasses.fields(bundle)
        },
    )
    return zstandard.compress(buffer.getbuffer(), level=1)
