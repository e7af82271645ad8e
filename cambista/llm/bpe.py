"""Byte-level byte-pair encoding (BPE) and decoding of documents.

A regex splits each text into pre-tokens. Those that match a vocabulary entry exactly are resolved
with a minimal perfect hash, one chunk at a time. The rest are merged from single bytes using a
heap over a linked list, so even a long pre-token of n bytes takes O(n log n) time.
"""

import base64
import heapq
import os
from array import array
from collections.abc import Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

from cambista.llm.arrays import to_list_array, lengths_to_offsets, concat_ranges
from cambista.llm.corpus import Columns, annotate_documents, iter_chunks, map_batches
from cambista.llm.perfect_hash import PerfectHash
from cambista.llm.words import Words, hash_strings

# Pre-tokenization pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
DEFAULT_RANKS = "byte_bpe_50k.tiktoken"

# Code points that became letters or digits after Unicode 16. Public encoders use that version and
# treat them as unassigned, so we mask them to get the same splits from newer `regex` releases.
_NEWER_CHARACTERS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F
    12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2
    18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF
    1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
    2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_CLASS = (
    "[" + "".join(regex.sub(r"\w+", r"\\x{\g<0>}", _NEWER_CHARACTERS).split()) + "]"
)
_UNASSIGNED = "\uffff"

_CHUNK_BYTES, _CHUNK_IDS = 1 << 20, 1 << 19
# Limits for the per-task merge cache: number of entries and pre-token size.
_CACHE_MAX_ENTRIES = 300_000
_CACHE_MAX_KEY_BYTES = 32


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read a file with one base64 token and its rank per line, by default from TOKENIZER_DIR."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)
    lines = (line.split() for line in file.read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def merge_bytes(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply BPE merges to a pre-token, lowest rank first then leftmost, and return token ids."""
    n, get_rank = len(piece), ranks.get
    # Each part is indexed by its start offset. An end of 0 marks one merged into its predecessor.
    ends = list(range(1, n + 2))
    prev_starts = list(range(-1, n))
    heap = [
        (rank, start, start + 1, start + 2)
        for start in range(n - 1)
        if (rank := get_rank(piece[start : start + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(piece[prev_starts[start] : end])) is not None:
            heapq.heappush(heap, (rank, prev_starts[start], start, end))
        if end < n and (rank := get_rank(piece[start : ends[end]])) is not None:
            heapq.heappush(heap, (rank, start, end, ends[end]))
    return [ranks[piece[start : ends[start]]] for start in range(n) if ends[start]]


class Tokenizer:
    """Byte-level BPE tokenizer with regex pre-tokenization. All 256 bytes must have a rank."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for every single byte"
            )
        self._ranks = dict(ranks)
        self._pattern = regex.compile(pattern)
        tokens = pa.array(self._ranks.keys(), pa.binary())
        hashes = hash_strings(tokens)
        self._hash = PerfectHash.of(hashes)
        slot_order = np.argsort(self._hash.slots(hashes))
        self._tokens = tokens.take(slot_order)
        self._ids = np.fromiter(self._ranks.values(), np.int32)[slot_order]
        self._memo: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts to token ids, splitting per Unicode 16. Special tokens are plain text."""
        masked = pc.replace_substring_regex(texts, _NEWER_CLASS, _UNASSIGNED)
        pre_tokens = list(map(self._split, texts.to_pylist(), masked.to_pylist()))
        pieces = Words.of(pa.array(pre_tokens, pa.list_(pa.binary())))
        return to_list_array(*pieces.expand(*self._encode_pieces(pieces.vocabulary)))

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes; null for a null list or any null or unknown id."""
        slots = pc.index_in(
            ids.flatten().cast(pa.int64()), pa.array(self._ids, pa.int64())
        )
        offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        joined = pc.binary_join(to_list_array(self._tokens.take(slots), offsets), b"")
        return pc.if_else(ids.is_valid(), joined, None)

    def _split(self, text: str, masked: str) -> list[str]:
        """Split `text` into pre-tokens using the pattern's match spans in `masked`."""
        if masked == text:
            return self._pattern.findall(text)
        return [text[slice(*match.span())] for match in self._pattern.finditer(masked)]

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        slots = self._hash.slots(hash_strings(pieces))
        needs_merge = pc.not_equal(self._tokens.take(slots), pieces).to_numpy(
            zero_copy_only=False
        )
        merged = list(
            map(self._merged, pieces.filter(needs_merge).to_numpy(zero_copy_only=False))
        )
        lengths = np.ones(len(pieces), np.int64)
        lengths[needs_merge] = (
            np.fromiter(map(len, merged), np.int64) // self._ids.itemsize
        )
        offsets = lengths_to_offsets(lengths)
        ids = np.repeat(self._ids[slots], lengths)
        merged_indices = concat_ranges(offsets[:-1][needs_merge], lengths[needs_merge])
        ids[merged_indices] = np.frombuffer(b"".join(merged), np.int32)
        return ids, offsets

    def _merged(self, piece: bytes) -> bytes:
        ids = self._memo.get(piece)
        if ids is None:
            ids = array("i", merge_bytes(piece, self._ranks)).tobytes()
            if len(self._memo) >= _CACHE_MAX_ENTRIES:
                self._memo.clear()
            if len(piece) <= _CACHE_MAX_KEY_BYTES:
                self._memo[piece] = ids
        return ids


def encode_documents(
    docs: DataFrame, tokenizer: Tokenizer, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Tokenize each full text without a shuffle, returning the `keep` columns and ``token_ids``.

    Preserves every row, including duplicates and null ids. Null or empty text produces no tokens.
    """
    return annotate_documents(
        docs,
        lambda texts: [tokenizer.encode(texts)],
        "token_ids array<int>",
        keep,
        _CHUNK_BYTES,
    )


def decode_documents(
    encoded_docs: DataFrame, tokenizer: Tokenizer, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's ``token_ids``, returning the `keep` columns and ``decoded``.

    The output is binary because a slice of ids may end mid-character. It is null if the list is
    null or contains a null or out-of-vocabulary id.
    """
    passthrough_cols = [name for name in keep if name.lower() != "decoded"]

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for chunk in iter_chunks(
                batch, pc.list_value_length(batch["token_ids"]), _CHUNK_IDS
            ):
                yield [
                    *(chunk[name] for name in passthrough_cols),
                    tokenizer.decode(chunk["token_ids"]),
                ]

    schema = StructType(
        [
            *encoded_docs.select(*passthrough_cols).schema,
            StructField("decoded", BinaryType()),
        ]
    )
    return map_batches(
        encoded_docs.select(*dict.fromkeys([*passthrough_cols, "token_ids"])),
        decode_batches,
        schema,
    )
