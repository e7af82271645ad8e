"""A minimal perfect hash function built with the hash-and-displace algorithm."""

from dataclasses import dataclass

import numpy as np

from cambista.llm.arrays import hash_to_bucket, combine


@dataclass(frozen=True)
class PerfectHash:
    """Maps n known 64-bit keys to unique slots in [0, n), and unknown keys to arbitrary slots."""

    displacements: np.ndarray
    """Per bucket, the seed that maps its keys to free slots, or ``~slot`` for a singleton."""

    @classmethod
    def of(cls, keys: np.ndarray) -> "PerfectHash":
        """Build the hash, placing large buckets while most slots are free and singletons last."""
        n = len(keys)
        if len(np.unique(keys)) < n:
            raise ValueError("the keys of a perfect hash must be distinct")
        buckets = hash_to_bucket(keys, n)
        bucket_sizes = np.bincount(buckets, minlength=n)
        displacements = np.zeros(n, np.int32)
        is_occupied = np.zeros(n, bool)
        for size in range(bucket_sizes.max(initial=0), 1, -1):
            pending = np.flatnonzero(bucket_sizes[buckets] == size)
            seed = 0
            while len(pending):
                slots = hash_to_bucket(combine(keys[pending], seed), n)
                has_collision = is_occupied[slots] | (np.bincount(slots)[slots] > 1)
                can_place = ~np.isin(buckets[pending], buckets[pending[has_collision]])
                is_occupied[slots[can_place]] = True
                displacements[buckets[pending[can_place]]] = seed
                pending, seed = pending[~can_place], seed + 1
        displacements[bucket_sizes == 1] = ~np.flatnonzero(~is_occupied)
        return cls(displacements)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot for each key."""
        n = len(self.displacements)
        displacements = self.displacements[hash_to_bucket(keys, n)]
        return np.where(
            displacements < 0,
            ~displacements,
            hash_to_bucket(combine(keys, displacements), n),
        )
