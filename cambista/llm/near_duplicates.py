"""Near-duplicate document clustering with DartMinHash signatures and exact verification.

1. Documents with the same weighted shingles are exact duplicates, represented by the smallest id.
2. Signatures are split into LSH bands, and documents that agree in a band share a bucket.
3. Within buckets, signatures near or above the threshold are linked into candidate clusters.
4. Within candidate clusters, texts are compared exactly, and each connected component is a cluster.

A text is therefore shuffled only if it has a likely duplicate, and no step materializes all pairs.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cambista.llm.arrays import to_list_array, combine, lengths_to_offsets
from cambista.llm.corpus import (
    Columns,
    annotate_documents,
    broadcast_if_small,
    deduplicate_by_id,
    stored,
    row_struct,
    text_or_empty,
)
from cambista.llm.darts import WeightedSets, minhash_signatures, weighted_shingles
from cambista.llm.linking import Matcher, connected_components, link_within_groups

_FINGERPRINT_SCHEMA = (
    "digest binary, sketch binary, darts array<int>, buckets array<long>"
)
# Pairs are still verified if their estimate is up to this many standard errors below the threshold.
_ESTIMATE_SLACK = 4.5
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH parameters for near-duplicate detection.

    A pair shares a bucket with probability ``1 - (1 - similarity ** band_length) ** n_bands``.
    The defaults miss about 1 in 100,000 pairs right at the threshold, and far fewer above it.
    """

    threshold: float = 0.8
    """Minimum weighted Jaccard similarity between the shingles of two near duplicates."""
    shingle_words: int = 5
    n_bands: int = 32
    band_length: int = 5

    @property
    def min_agreement(self) -> float:
        """Minimum number of matching signature coordinates for two texts to be compared."""
        expected = self.threshold * self.n_bands * self.band_length
        return expected - _ESTIMATE_SLACK * math.sqrt(expected * (1 - self.threshold))

    def fingerprints(self, texts: pa.Array) -> Columns:
        """Compute each text's digest, 8-bit and 32-bit MinHash signatures, and LSH buckets."""
        shingles = weighted_shingles(texts, self.shingle_words)
        darts = minhash_signatures(shingles, self.n_bands * self.band_length)
        buckets = np.tile(np.arange(self.n_bands), len(texts))
        for coordinate in darts.reshape(-1, self.band_length).T:
            buckets = combine(buckets, coordinate)
        hashes = combine(shingles.elements, np.rint(np.exp(shingles.weights - 1)))
        return [
            [
                xxhash.xxh3_128_digest(row)
                for row in np.split(hashes, shingles.offsets[1:-1])
            ],
            [row.tobytes() for row in darts.astype(np.uint8)],
            to_list_array(
                darts.astype(np.int32).ravel(),
                np.arange(len(texts) + 1) * darts.shape[1],
            ),
            to_list_array(
                buckets.view(np.int64), np.arange(len(texts) + 1) * self.n_bands
            ),
        ]

    def sketch_matcher(self, sketches: pa.Array) -> Matcher:
        """Build a matcher for signatures that agree in at least `min_agreement` coordinates."""
        rows = np.frombuffer(
            b"".join(sketches.to_numpy(zero_copy_only=False)), np.uint8
        )
        rows, cutoff = rows.reshape(len(sketches), -1), self.min_agreement
        return (
            lambda idx, candidates: (rows[candidates] == rows[idx]).sum(1, np.uint16)
            >= cutoff
        )

    def text_matcher(self, texts: pa.Array) -> Matcher:
        """Build a matcher for texts whose weighted Jaccard similarity meets the threshold."""
        shingles = weighted_shingles(texts, self.shingle_words)
        _, codes, doc_freq = np.unique(
            shingles.elements, return_inverse=True, return_counts=True
        )
        is_shared = doc_freq[codes] > 1
        offsets = lengths_to_offsets(is_shared)[shingles.offsets]
        shared = WeightedSets(codes[is_shared], shingles.weights[is_shared], offsets)
        totals = shingles.totals()
        max_overlap = shared.totals()
        query_weights = np.zeros(len(doc_freq))

        def meets_threshold(
            idx: int, candidates: np.ndarray, overlap: np.ndarray
        ) -> np.ndarray:
            return overlap >= (self.threshold - _ROUNDING_TOLERANCE) * (
                totals[idx] + totals[candidates] - overlap
            )

        def match_candidates(idx: int, candidates: np.ndarray) -> np.ndarray:
            is_similar = meets_threshold(
                idx, candidates, np.minimum(max_overlap[idx], max_overlap[candidates])
            )
            if is_similar.any():
                entries = slice(*offsets[idx : idx + 2])
                candidate_sets = shared.take(candidates[is_similar])
                query_weights[shared.elements[entries]] = shared.weights[entries]
                overlap = candidate_sets.totals(
                    np.minimum(
                        candidate_sets.weights, query_weights[candidate_sets.elements]
                    )
                )
                query_weights[shared.elements[entries]] = 0
                is_similar[is_similar] = meets_threshold(
                    idx, candidates[is_similar], overlap
                )
            return is_similar

        return match_candidates


def cluster_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    sketch_block_bytes: int = 128 << 10,
    text_block_bytes: int = 1 << 20,
) -> DataFrame:
    """Map each ``doc_id`` to ``class_id``, the smallest id in its transitive near-duplicate cluster.

    Case and whitespace are ignored. Texts shorter than a shingle match only exact duplicates, and
    null, empty and blank texts are duplicates of each other. Ids are handled by `deduplicate_by_id`.
    The block sizes bound a task's work on one large group and don't change the result.
    """
    texts = deduplicate_by_id(docs, text_or_empty())
    fingerprints = annotate_documents(
        texts, config.fingerprints, _FINGERPRINT_SCHEMA, ["doc_id"]
    )
    fingerprints = stored(fingerprints, "fingerprints", is_bulky=True)
    duplicates = broadcast_if_small(_find_exact_duplicates(fingerprints))
    distinct = fingerprints.join(duplicates, "doc_id", "anti").withColumnRenamed(
        "doc_id", "node"
    )

    candidates = _find_lsh_candidates(distinct, config, sketch_block_bytes)
    members = candidates.join(
        distinct.select("node", F.col("sketch").alias("payload")), "node"
    )
    members = members.withColumn(
        "group_bytes", F.col("count") * F.octet_length("payload")
    )
    candidate_edges = link_within_groups(
        members, config.sketch_matcher, sketch_block_bytes
    )

    candidate_texts = _with_texts(connected_components(candidate_edges), texts)
    verified_edges = link_within_groups(
        candidate_texts, config.text_matcher, text_block_bytes
    )
    nodes = fingerprints.join(duplicates, "doc_id", "left").withColumn(
        "node", F.coalesce("first", "doc_id")
    )
    clusters = nodes.join(
        broadcast_if_small(connected_components(verified_edges)), "node", "left"
    )
    return clusters.select("doc_id", F.coalesce("root", "node").alias("class_id"))


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the full row with the smallest id in each cluster from `cluster_near_duplicates`."""
    clusters = cluster_near_duplicates(docs, config)
    duplicates = stored(
        clusters.where("doc_id != class_id").select("doc_id"), "later-copies"
    )
    rows = deduplicate_by_id(docs, text_or_empty(), row_struct())
    return rows.join(broadcast_if_small(duplicates), "doc_id", "anti").select("row.*")


def _find_exact_duplicates(fingerprints: DataFrame) -> DataFrame:
    """Map each duplicate ``doc_id`` to ``first``, the smallest id with the same digest."""
    groups = fingerprints.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n")
    )
    repeated = broadcast_if_small(stored(groups.where("n > 1"), "repeated-digests"))
    duplicates = fingerprints.join(repeated, "digest").where(
        F.col("doc_id") != F.col("first")
    )
    return stored(duplicates.select("doc_id", "first"), "copies")


def _find_lsh_candidates(
    fingerprints: DataFrame, config: SimilarityConfig, block_bytes: int
) -> DataFrame:
    """Return each ``node`` and bucket (``group``) where it may match, with the member ``count``.

    Shared boilerplate creates oversized buckets of otherwise unrelated texts, and comparing those
    would be quadratic. A signature can only match if enough of its hash values recur in its bucket,
    so a single counting pass filters out the rest.
    """
    members = fingerprints.select("node", F.explode("buckets").alias("group"))
    bucket_sizes = stored(
        members.groupBy("group").count().where("count > 1"), "shared-buckets"
    )
    members = members.join(broadcast_if_small(bucket_sizes), "group")
    is_oversized = (
        F.col("count") * config.n_bands * config.band_length > 2 * block_bytes
    )
    if bucket_sizes.where(is_oversized).isEmpty():
        return members
    signatures = stored(
        members.where(is_oversized).join(fingerprints.select("node", "darts"), "node"),
        "crowds",
    )
    darts = signatures.select(
        "group", "node", F.posexplode("darts").alias("coordinate", "dart")
    )
    recurring = darts.groupBy("group", "coordinate", "dart").count().where("count > 1")
    shared = darts.join(
        stored(recurring, "recurring-darts"), recurring.columns[:-1], "semi"
    )
    candidates = shared.groupBy("group", "node").count()
    candidates = stored(
        candidates.where(F.col("count") >= config.min_agreement), "hopeful-members"
    )
    counts = stored(candidates.groupBy("group").count(), "hopeful-counts")
    return members.where(~is_oversized).unionByName(
        candidates.drop("count").join(counts, "group")
    )


def _with_texts(components: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each component's members, including its root, as a group with text payloads."""
    roots = components.select(F.col("root").alias("node"), "root").distinct()
    members = broadcast_if_small(components.union(roots).toDF("node", "group"))
    members = texts.toDF("node", "payload").join(members, "node")
    members = stored(members, "neighbourhoods", is_bulky=True)
    sizes = members.groupBy("group").agg(
        F.sum(F.octet_length("payload")).alias("group_bytes")
    )
    return members.join(stored(sizes, "neighbourhood-sizes"), "group")
