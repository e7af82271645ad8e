"""Shuffle numpy records as compressed packets to avoid the overhead of one Spark row per word.

Each task packs its records into one row per target partition, with the partition id in ``lane`` and
the packet in ``parcel``. Spark shuffles those rows, and each receiving task unpacks its packets.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from cambista.llm.arrays import downcast, lengths_to_offsets, run_offsets
from cambista.llm.corpus import Columns, map_batches

PACKET_SCHEMA = "lane int, parcel binary"
LABELLED_PACKET_SCHEMA = f"{PACKET_SCHEMA}, label string"

_HASH, _SAME_HASH = 0xFFFE, 0xFFFF


@dataclass(frozen=True)
class Records:
    """Records of a structured dtype, stored by column so each field can be scanned on its own.

    The last axis of each column indexes the records.
    """

    dtype: np.dtype
    columns: dict[str, np.ndarray]

    def __len__(self) -> int:
        return self.columns[self.dtype.names[0]].shape[-1]

    def __getitem__(self, key: str | slice | np.ndarray) -> "np.ndarray | Records":
        return (
            self.columns[key]
            if isinstance(key, str)
            else self.take(np.arange(len(self))[key])
        )

    def take(self, indices: np.ndarray) -> "Records":
        """Return the records at the given indices."""
        return records(
            self.dtype,
            *(column.take(indices, axis=-1) for column in self.columns.values()),
        )

    def compress(self, mask: np.ndarray) -> "Records":
        """Return the records where `mask` is true."""
        return self.take(np.flatnonzero(mask))

    def having(self, **columns: np.ndarray) -> "Records":
        """Return the records with the given columns replaced."""
        return records(self.dtype, *(self.columns | columns).values())

    def tolist(self) -> list[tuple]:
        """Return the records as a list of tuples."""
        return list(zip(*(column.T.tolist() for column in self.columns.values())))

    def flat_columns(self) -> list[np.ndarray]:
        """Return a 1-D view of each scalar field and each component of an array field."""
        return [
            flat for column in self.columns.values() for flat in np.atleast_2d(column)
        ]


def records(dtype: np.dtype, *columns: np.ndarray) -> Records:
    """Build `Records` from columns, copying only those that need a cast."""
    named_columns = zip(dtype.names, columns, strict=True)
    return Records(
        dtype,
        {
            name: column.astype(dtype[name].base, copy=False)
            for name, column in named_columns
        },
    )


def pack(rows: Records) -> bytes:
    """Compress records into a single packet."""
    return _compress_runs(rows, np.array([0, len(rows)]))[0]


def unpack(packet: bytes, dtype: np.dtype) -> Records:
    """Decompress a packet produced by `pack`."""
    return _decompress_packets([packet], dtype)


def unpack_all(packets: pa.ChunkedArray | pa.Array, dtype: np.dtype) -> Records:
    """Decompress a column of packets and concatenate their records in order."""
    return _decompress_packets([packet.as_buffer() for packet in packets], dtype)


def pack_by_partition(
    rows: Records, partition_ids: np.ndarray, indices: np.ndarray | None = None
) -> Columns:
    """Pack records into `PACKET_SCHEMA` columns, with one packet per non-empty partition.

    If `indices` is given, only those records are packed and `partition_ids` is aligned with it.
    """
    partition_ids = downcast(partition_ids)
    order = np.argsort(partition_ids, kind="stable")
    partition_ids = partition_ids.take(order)
    offsets = run_offsets(partition_ids)
    packets = _compress_runs(
        rows, offsets, order if indices is None else indices.take(order)
    )
    return [partition_ids[offsets[:-1]].astype(np.int64), packets]


def _is_dictionary_encoded(column: np.ndarray) -> bool:
    return column.dtype in (np.uint64, np.float64)


def _compress_runs(
    rows: Records, offsets: np.ndarray, order: np.ndarray | None = None
) -> list[bytes]:
    """Compress each run of records into a packet, splitting every column into byte planes.

    Unsigned 64-bit values and the bit patterns of doubles are encoded as two-byte codes. Values too
    large to fit are treated as incompressible hashes and stored separately, with consecutive
    repeats stored once. The header holds the record count and each column's plane and hash counts.
    """
    planes, hashes, header = [], [], [np.diff(offsets)]
    for column in rows.flat_columns():
        column, hash_offsets = (
            column if order is None else column.take(order)
        ), np.zeros_like(offsets)
        values = column.view(f"u{column.itemsize}")
        if _is_dictionary_encoded(column):
            values, column_hashes, hash_offsets = _dictionary_encode(values, offsets)
            hashes.append(
                [
                    column_hashes[start:end]
                    for start, end in pairwise(hash_offsets.tolist())
                ]
            )
        shifts = range(0, int(values.max(initial=0)).bit_length(), 8)
        planes += [
            (values >> shift if shift else values).astype(np.uint8) for shift in shifts
        ]
        header += [np.full(len(offsets) - 1, len(shifts)), np.diff(hash_offsets)]
    planes = np.array(planes, np.uint8).reshape(len(planes), offsets[-1])
    compress = zstandard.ZstdCompressor(level=1).compress
    return [
        b"".join([sizes, *run_hashes, compress(planes[:, start:end].copy().ravel())])
        for sizes, (start, end), *run_hashes in zip(
            np.column_stack(header), pairwise(offsets), *hashes
        )
    ]


def _dictionary_encode(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return two-byte codes, the separately stored hashes and each run's offset into the hashes."""
    codes = values.astype(np.uint16)
    hash_indices = np.flatnonzero(values >= _HASH)
    hashes = values.take(hash_indices)
    hash_offsets = np.searchsorted(hash_indices, offsets)
    is_repeat = np.zeros(len(hashes) + 1, bool)
    np.equal(hashes[1:], hashes[:-1], out=is_repeat[1:-1])
    is_repeat[hash_offsets] = False
    codes[hash_indices] = is_repeat[:-1] + np.uint16(_HASH)
    new_indices = np.flatnonzero(~is_repeat[:-1])
    return codes, hashes.take(new_indices), np.searchsorted(new_indices, hash_offsets)


def _decompress_packets(
    packets: Sequence[bytes | pa.Buffer], dtype: np.dtype
) -> Records:
    n_columns = sum(math.prod(dtype[name].shape) for name in dtype.names)
    header = [np.frombuffer(packet, np.int64, 1 + 2 * n_columns) for packet in packets]
    header = np.array(header, np.int64).reshape(-1, 1 + 2 * n_columns)
    widths = header[:, 1::2].max(axis=0, initial=1)
    offsets = lengths_to_offsets(header[:, 0]).tolist()
    planes = [np.zeros((width, offsets[-1]), np.uint8) for width in widths]
    hashes = [[np.zeros(1, np.uint64)] for _ in widths]
    decompress = zstandard.ZstdDecompressor().decompress
    for packet, sizes, (start, end) in zip(packets, header.tolist(), pairwise(offsets)):
        raw_words = np.frombuffer(packet, np.uint64, len(sizes) + sum(sizes[2::2]))
        source_planes = np.frombuffer(
            decompress(memoryview(packet)[raw_words.nbytes :]), np.uint8
        )
        source_planes = source_planes.reshape(sum(sizes[1::2]), end - start)
        raw_words = raw_words[len(sizes) :]
        for target_planes, column_hashes, width, n_hashes in zip(
            planes, hashes, sizes[1::2], sizes[2::2]
        ):
            target_planes[:width, start:end] = source_planes[:width]
            column_hashes.append(raw_words[:n_hashes])
            source_planes = source_planes[width:]
            raw_words = raw_words[n_hashes:]
    fields = map(dtype.__getitem__, dtype.names)
    rows = records(
        dtype, *(np.empty((*field.shape, offsets[-1]), field.base) for field in fields)
    )
    for column, source_planes, column_hashes in zip(
        rows.flat_columns(), planes, hashes
    ):
        codes = source_planes[-1].astype(
            np.min_scalar_type((1 << 8 * len(source_planes)) - 1)
        )
        for plane in source_planes[-2::-1]:
            codes <<= 8
            codes |= plane
        values = column.view(f"u{column.itemsize}")
        values[:] = codes
        if len(column_hashes := np.concatenate(column_hashes)) > 1:
            hash_indices = np.flatnonzero(codes >= _HASH)
            is_new = codes.take(hash_indices) != _SAME_HASH
            values[hash_indices] = column_hashes.take(is_new.astype(np.int64).cumsum())
    return rows


def label_packets(**packets_by_label: Columns) -> Columns:
    """Combine packets into `LABELLED_PACKET_SCHEMA` columns so several kinds share one shuffle."""
    partition_ids, packet_groups = zip(*packets_by_label.values())
    labels = [
        label for label, group in zip(packets_by_label, packet_groups) for _ in group
    ]
    return [
        np.concatenate(partition_ids),
        [packet for group in packet_groups for packet in group],
        labels,
    ]


def unpack_by_label(partition: pa.Table, label: str, dtype: np.dtype) -> Records:
    """Unpack the records from a partition's packets with the given label."""
    return unpack_all(
        partition["parcel"].filter(pc.equal(partition["label"], label)), dtype
    )


def forward_packets(partition: pa.Table, label: str) -> Columns:
    """Select packets with the given label to forward to the same partition of the next shuffle."""
    rows = partition.filter(pc.equal(partition["label"], label))
    return [rows["lane"].to_numpy(), rows["parcel"].to_pylist()]


def num_partitions_for(total: int | None, partition_size: int) -> int:
    """Return the number of partitions, shards or blocks needed to hold `total`, at least one."""
    return max(1, math.ceil((total or 0) / partition_size))


def shuffle_and_map(
    df: DataFrame, n_partitions: int, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Repartition by ``lane`` and apply `func` to each partition, which must fit in memory."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if partition_batches := list(batches):
            yield func(pa.Table.from_batches(partition_batches))

    return map_batches(df.repartitionById(n_partitions, "lane"), map_partition, schema)
