"""Approximate nearest neighbour search by cosine similarity, with a robust-pruned graph per shard.

Vectors are hash-partitioned into shards by id, so clusters and duplicate vectors cause no skew.
Input rows have a ``vec_id``, handled as in `deduplicate_by_id`, and an ``embedding``. Vectors that
are null, empty or zero, or contain a null or non-finite component, are ignored. Vectors of
different dimensions are never compared.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cambista.llm.arrays import lengths_to_offsets, concat_ranges
from cambista.llm.corpus import Columns, deduplicate_by_id
from cambista.llm.graph import GraphConfig, beam_search, build_graph
from cambista.llm.parcels import num_partitions_for
from cambista.llm.shards import best_hits, load_bundle, search_shards, store_bundles

_QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class Vectors:
    """Vectors of the same dimension, with their ids."""

    ids: np.ndarray
    vectors: np.ndarray


@dataclass(frozen=True)
class GraphShard:
    """A graph over distinct vectors, with a ragged array of the ids that share each vector."""

    vectors: np.ndarray
    graph: np.ndarray
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, rows: Vectors, config: GraphConfig) -> "GraphShard":
        """Build a shard from rows, which must be sorted by id."""
        vectors, row_to_node = np.unique(rows.vectors, axis=0, return_inverse=True)
        order = np.random.default_rng(0).permutation(len(vectors))
        vectors = vectors[order]
        row_to_node = np.argsort(order)[row_to_node]
        ids = rows.ids[np.argsort(row_to_node, kind="stable")]
        graph = build_graph(_l2_normalise(vectors).astype(np.float32), config)
        return cls(vectors, graph, ids, lengths_to_offsets(np.bincount(row_to_node)))

    def search(
        self, block: Vectors, k: int, beam_width: int, skip_own_id: bool
    ) -> Iterator[Columns]:
        """Yield query ids, vector ids and exact cosine scores for each query's top `k` hits."""
        if block.vectors.shape[1] != self.vectors.shape[1]:
            return
        unit_vectors = _l2_normalise(self.vectors)
        for start in range(0, len(block.ids), _QUERY_BATCH_SIZE):
            queries = block.vectors[start : start + _QUERY_BATCH_SIZE]
            candidates = beam_search(
                unit_vectors, self.graph, _l2_normalise(queries), max(beam_width, k + 1)
            )
            query_indices = np.nonzero(candidates >= 0)[0]
            nodes = candidates[candidates >= 0]
            scores = _cosine_similarity(queries[query_indices], self.vectors[nodes])
            # Duplicates tie, so only the first k can rank; take one extra for the query's own id.
            n_copies = np.minimum(np.diff(self.offsets)[nodes], k + 1)
            ids = self.ids[concat_ranges(self.offsets[nodes], n_copies)]
            query_ids = block.ids[start + query_indices].repeat(n_copies)
            is_eligible = (ids != query_ids) | (not skip_own_id)
            yield best_hits(
                query_ids[is_eligible],
                ids[is_eligible],
                scores.repeat(n_copies)[is_eligible],
                k,
            )


def build_vector_index(
    vectors: DataFrame, config: GraphConfig = GraphConfig(), shard_rows: int = 4096
) -> DataFrame:
    """Build and store a sharded graph index over all valid vectors."""
    valid_df = _valid_vectors(vectors)
    return store_bundles(
        valid_df,
        "vec_id",
        num_partitions_for(valid_df.count(), shard_rows),
        lambda part: (
            GraphShard.of(group, config) for group in _group_by_dimension(part)
        ),
    )


def nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int = 5,
    beam_width: int = 64,
    skip_own_id: bool = False,
    block_rows: int = 4096,
) -> DataFrame:
    """Return ``query_id``, rank, ``vec_id`` and score for each query's `k` approximate neighbours.

    The score is the double-precision cosine similarity of the original vectors, with ties broken by
    the smaller id. A larger `beam_width` improves recall. With `skip_own_id`, the vector with the
    query's id is excluded, but duplicates of it with other ids remain eligible.
    """
    valid_df = _valid_vectors(queries)
    blocks = store_bundles(
        valid_df,
        "vec_id",
        num_partitions_for(valid_df.count(), block_rows),
        _group_by_dimension,
    )

    def search_shard(shard: bytes, block: bytes) -> Iterator[Columns]:
        query_block = load_bundle(Vectors, block)
        return load_bundle(GraphShard, shard).search(
            query_block, k, beam_width, skip_own_id
        )

    return search_shards(index, blocks, search_shard, "vec_id", k)


def _valid_vectors(vectors: DataFrame) -> DataFrame:
    embedding = F.col("embedding").cast("array<double>")
    is_finite = F.forall(embedding, lambda value: F.abs(value) < float("inf"))
    valid_df = vectors.where(is_finite & F.exists(embedding, lambda value: value != 0))
    return deduplicate_by_id(valid_df, embedding, id_column="vec_id")


def _group_by_dimension(part: pa.Table) -> Iterator[Vectors]:
    dimensions = pc.list_value_length(part["embedding"]).to_numpy()
    for dimension in np.unique(dimensions):
        group = part.filter(dimensions == dimension)
        values = pc.list_flatten(group["embedding"]).to_numpy()
        yield Vectors(group["vec_id"].to_numpy(), values.reshape(-1, dimension))


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, which is exact, so that squaring cannot overflow."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _cosine_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    left, right = _rescale(left), _rescale(right)
    norm_products = np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1)
    return (left * right).sum(axis=1) / norm_products
