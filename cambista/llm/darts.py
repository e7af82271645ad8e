"""Weighted word shingles and their DartMinHash signatures.

DartMinHash assigns each shingle pseudorandom points (*darts*) in a weight-rank plane. A dart hits a
text if it lies below the text's weight for that shingle. Each dart hashes to one signature
coordinate, which keeps the hit with the lowest rank. Two texts match in a coordinate with
probability equal to their weighted Jaccard similarity. The plane is divided into regions whose
darts are derived from the region's hash, so only the few low-rank regions are evaluated. A
signature of k coordinates costs ``k log k`` plus the size of the text, rather than their product.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cambista.llm.arrays import (
    hash_to_bucket,
    combine,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from cambista.llm.words import hash_strings, split_words

# Each region has unit area, so its dart count is Poisson(1), sampled using 16 bits of its hash.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(n) for n in range(12)])
_DARTS_BY_HASH = np.searchsorted(
    _POISSON_CDF * 2**16, np.arange(2**16) + 0.5
).astype(np.uint8)
_REGION_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class WeightedSets:
    """A ragged array of sets, each holding distinct 64-bit elements with positive weights."""

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def take(self, indices: np.ndarray) -> "WeightedSets":
        """Return the sets at the given indices."""
        lengths = self.offsets[indices + 1] - self.offsets[indices]
        entries = concat_ranges(self.offsets[indices], lengths)
        return WeightedSets(
            self.elements[entries], self.weights[entries], lengths_to_offsets(lengths)
        )

    def totals(self, values: np.ndarray | None = None) -> np.ndarray:
        """Sum the per-element `values` within each set, defaulting to the weights."""
        lengths = np.diff(self.offsets)
        values = self.weights if values is None else values
        return np.bincount(parent_indices(lengths), values, len(lengths))


def weighted_shingles(texts: pa.Array, width: int) -> WeightedSets:
    """Return each text's shingles of `width` lowercase words, weighted by ``1 + ln(count)``.

    A text with fewer than `width` words, including an empty text, produces a single shingle.
    """
    words = split_words(texts)
    padded_offsets = lengths_to_offsets(np.maximum(words.lengths, width))
    padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
    hashes = hash_strings(pc.utf8_lower(words.vocabulary))
    padded_hashes[concat_ranges(padded_offsets[:-1], words.lengths)] = hashes[
        words.codes
    ]
    ngrams = padded_hashes
    for shift in range(1, width):
        ngrams = combine(ngrams[:-1], padded_hashes[shift:])
    n_shingles = np.diff(padded_offsets) - width + 1
    shingles = ngrams[concat_ranges(padded_offsets[:-1], n_shingles)]
    offsets = lengths_to_offsets(n_shingles)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    runs = run_offsets(parent_indices(n_shingles), shingles)
    weights = 1 + np.log(np.diff(runs))
    return WeightedSets(shingles[runs[:-1]], weights, np.searchsorted(runs, offsets))


def minhash_signatures(sets: WeightedSets, length: int) -> np.ndarray:
    """Compute a signature of `length` hashes for each set. All sets must be non-empty.

    Darts are generated up to a rank limit that fills nearly every coordinate. Sets with an empty
    coordinate are retried with double the limit, so the result does not depend on the cutoff.
    """
    signatures = np.zeros((len(sets.offsets) - 1, length), np.uint64)
    pending = np.arange(len(signatures))
    n_darts = length * (math.log(length) + 3)
    while len(pending):
        region_offsets = lengths_to_offsets(
            np.diff(sets.offsets)[pending] + int(n_darts)
        )[:-1]
        for batch in np.split(
            pending, run_offsets(region_offsets // _REGION_BATCH_SIZE)[1:-1]
        ):
            signatures[batch] = _earliest_darts(sets.take(batch), length, n_darts)
        pending = pending[~signatures[pending].all(axis=1)]
        n_darts = 2 * n_darts
    return signatures


def _earliest_darts(sets: WeightedSets, length: int, n_darts: float) -> np.ndarray:
    """Build signatures from about `n_darts` lowest-rank darts per set. Empty coordinates are 0."""
    set_idx = parent_indices(np.diff(sets.offsets))
    n_strips = np.ceil(sets.weights).astype(np.int64)
    element_idx = parent_indices(n_strips)
    weight_floors = concat_ranges(0, n_strips)
    strip_hashes = combine(sets.elements[element_idx], weight_floors)
    hit_thresholds = (sets.weights[element_idx] - weight_floors) * 2.0**32

    n_ranks = np.ceil(n_darts / sets.totals()).astype(np.int64)[set_idx[element_idx]]
    strip_idx = parent_indices(n_ranks)
    rank_floors = concat_ranges(0, n_ranks)
    region_hashes = combine(strip_hashes[strip_idx], rank_floors)

    dart_counts = _DARTS_BY_HASH[
        hash_to_bucket(region_hashes, len(_DARTS_BY_HASH))
    ].astype(np.int64)
    region_idx = parent_indices(dart_counts)
    darts = combine(region_hashes[region_idx], concat_ranges(0, dart_counts))
    hits = np.flatnonzero(
        darts.astype(np.uint32) < hit_thresholds[strip_idx[region_idx]]
    )
    darts, region_idx = darts[hits], region_idx[hits]
    ranks = rank_floors[region_idx] << 32 | hash_to_bucket(darts, 1 << 32)
    slots = set_idx[element_idx][strip_idx[region_idx]] * length + hash_to_bucket(
        combine(darts, 0), length
    )

    min_ranks = np.full((len(sets.offsets) - 1) * length, np.iinfo(np.int64).max)
    np.minimum.at(min_ranks, slots, ranks)
    signatures = np.zeros(len(min_ranks), np.uint64)
    min_idx = np.flatnonzero(ranks == min_ranks[slots])
    signatures[slots[min_idx]] = combine(darts[min_idx], 1)
    return signatures.reshape(-1, length)
