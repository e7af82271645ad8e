"""Vectorized array helpers for processing batches of texts within a task.

A ragged list is one flat array and its *offsets*: item ``i`` is ``flat[offsets[i]:offsets[i+1]]``.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
# Small enough for a batch to stay in the CPU cache through all mixing steps.
_HASH_BATCH_SIZE = 1 << 14


def combine(hashes: np.ndarray, values: np.ndarray | int) -> np.ndarray:
    """Combine each pair of integers into a well-mixed, order-sensitive 64-bit hash."""
    mixed = hashes.astype(np.uint64, copy=False) * _GOLDEN_RATIO_64
    mixed += np.asarray(values).astype(np.uint64, copy=False)
    if mixed.ndim != 1:
        return _mix(mixed)
    for start in range(0, len(mixed), _HASH_BATCH_SIZE):
        _mix(mixed[start : start + _HASH_BATCH_SIZE])
    return mixed


def _mix(mixed: np.ndarray) -> np.ndarray:
    for shift, multiplier in ((30, _MIX_1), (27, _MIX_2)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def unmix(hashes: np.ndarray) -> np.ndarray:
    """Invert the hash mixing, recovering ``values`` from ``combine(zeros, values)``."""
    values = hashes.copy()
    for shift, multiplier in ((31, _MIX_2), (27, _MIX_1), (30, 1)):
        values ^= values >> np.uint64(shift) ^ values >> np.uint64(2 * shift)
        values *= np.uint64(pow(int(multiplier), -1, 2**64))
    return values


def hash_to_bucket(hashes: np.ndarray, n_buckets: np.ndarray | int) -> np.ndarray:
    """Map each hash to a bucket index below `n_buckets`, which must be at most 2**32."""
    scaled = (hashes >> np.uint64(32)) * np.asarray(n_buckets).astype(np.uint64)
    return (scaled >> np.uint64(32)).view(np.int64)


def downcast(values: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest dtype that holds them."""
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the item lengths of a ragged list to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent item's index for each element of a ragged list."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    values = np.repeat(starts - offsets[:-1], lengths)
    values += np.arange(offsets[-1])
    return values


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def value_counts(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and their counts."""
    keys = np.sort(keys)
    offsets = run_offsets(keys)
    return keys[offsets[:-1]], np.diff(offsets)


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort integer keys and return them with their original indices.

    Packing each key's high bits and index into one sort key is several times faster than argsort.
    """
    if not len(keys):
        return keys, np.arange(0)
    min_key = int(keys.min())
    max_key = int(keys.max())
    n_bits = len(keys).bit_length()
    index_mask = np.uint64((1 << n_bits) - 1)
    keys_fit = min_key >= 0 and max_key < 1 << 64 - n_bits
    if keys_fit:
        packed = keys.astype(np.uint64)
        packed <<= np.uint64(n_bits)
    else:
        packed = keys.astype(np.uint64, copy=False) - np.uint64(min_key % 2**64)
        if n_unused_bits := 64 - max((max_key - min_key).bit_length(), 1):
            packed <<= np.uint64(n_unused_bits)
        packed &= ~index_mask
    packed |= np.arange(len(keys), dtype=np.min_scalar_type(len(keys)))
    packed.sort()
    if keys_fit:
        order = (packed & index_mask).view(np.int64)
        packed >>= np.uint64(n_bits)
        return packed.view(np.int64).astype(keys.dtype, copy=False), order
    packed &= index_mask
    order = packed.view(np.int64)
    keys = keys.take(order)
    if (keys[1:] < keys[:-1]).any():
        full_key_order = np.argsort(keys, kind="stable")
        return keys[full_key_order], order[full_key_order]
    return keys, order


def factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and each input key's index into them."""
    keys, order = sort_with_indices(keys)
    is_new = np.ones(len(keys), bool)
    np.not_equal(keys[1:], keys[:-1], out=is_new[1:])
    codes = np.empty(len(keys), np.int64)
    ranks = is_new.astype(np.int64)
    ranks[:1] = 0
    codes[order] = np.cumsum(ranks, out=ranks)
    return keys.compress(is_new), codes


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the integer sum of each segment of `values` delimited by `offsets`."""
    return np.diff(
        lengths_to_offsets(values.astype(np.int64, copy=False)).take(offsets)
    )


def sum_by_key(keys: np.ndarray, *columns: np.ndarray) -> list[np.ndarray]:
    """Return the sorted distinct keys and each column's integer sums grouped by key."""
    keys, order = sort_with_indices(keys)
    offsets = run_offsets(keys)
    return [
        keys.take(offsets[:-1]),
        *(segment_sums(column.take(order), offsets) for column in columns),
    ]


def find_indices(keys: np.ndarray, lookup_keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in `lookup_keys`, or -1 if it is missing."""
    return (
        pc.index_in(pa.array(keys), pa.array(lookup_keys))
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )


def find_sorted_hashes(hashes: np.ndarray, sorted_hashes: np.ndarray) -> np.ndarray:
    """Look up indices like `find_indices`, optimized for sorted, well-mixed 64-bit hashes.

    A hash's high bits select the start of a linear probe, and few lookups need more than one step.
    """
    if not len(sorted_hashes):
        return np.full(len(hashes), -1)
    n_bits = min(
        4 * len(sorted_hashes), max(len(hashes), len(sorted_hashes))
    ).bit_length()

    def get_slots(keys: np.ndarray) -> np.ndarray:
        high_bits = (keys >> 64 - n_bits).view(np.int64)
        return high_bits + (1 << n_bits - 1) if keys.dtype == np.int64 else high_bits

    padded = np.append(
        sorted_hashes, sorted_hashes.dtype.type(np.iinfo(sorted_hashes.dtype).max)
    )
    indices = lengths_to_offsets(
        np.bincount(get_slots(sorted_hashes), minlength=1 << n_bits)
    ).take(get_slots(hashes))
    candidates = padded.take(indices)
    pending = np.flatnonzero(candidates < hashes)
    while len(pending):
        indices[pending] = next_indices = indices.take(pending) + 1
        candidates[pending] = next_candidates = padded.take(next_indices)
        pending = pending.compress(next_candidates < hashes.take(pending))
    is_found = (candidates == hashes) & (indices < len(sorted_hashes))
    indices += 1
    indices *= is_found
    indices -= 1
    return indices


def lookup_values(
    keys: np.ndarray, lookup_keys: np.ndarray, values: np.ndarray, default: float
) -> np.ndarray:
    """Return the value for each key, or `default` if the key is not in `lookup_keys`."""
    return np.append(values, values.dtype.type(default))[
        find_indices(keys, lookup_keys)
    ]


def to_list_array(flat: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged list to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat)
