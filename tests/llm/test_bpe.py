"""Tests for byte-pair encoding: parity with tiktoken and encode/decode round trips."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from cambista.llm.bpe import (
    SPLIT_PATTERN,
    Tokenizer,
    decode_documents,
    encode_documents,
    merge_bytes,
    read_ranks,
)
from cambista.llm.perfect_hash import PerfectHash
from cambista.llm.queries import token_digests
from tests.builders import make_df
from tests.comparison import collect_sorted_rows, read_input_table

BYTE_VOCAB = {bytes([value]): value for value in range(256)}


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer(read_ranks())


@pytest.fixture(scope="module")
def expected_ids():
    options = {
        "pat_str": SPLIT_PATTERN,
        "mergeable_ranks": read_ranks(),
        "special_tokens": {},
    }
    return tiktoken.Encoding("plain", **options).encode_ordinary


@pytest.mark.parametrize("n", [1, 2, 3, 7, 1000, 50_000])
def test_perfect_hash_is_minimal_and_collision_free(n):
    keys = np.random.default_rng(n).integers(2**64, size=n, dtype=np.uint64)
    table = PerfectHash.of(keys)
    assert sorted(table.slots(keys)) == list(range(n))
    assert set(table.slots(~keys)) <= set(range(n))


def test_rejects_duplicate_keys_and_incomplete_vocabulary():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.of(np.array([5, 5], np.uint64))
    with pytest.raises(ValueError, match="every single byte"):
        Tokenizer({b"a": 0})


def test_merges_apply_by_rank_then_left_to_right():
    ranks = BYTE_VOCAB | {b"bc": 300, b"ab": 301, b"aa": 302}
    assert merge_bytes(b"abc", ranks) == [ord("a"), 300]
    assert merge_bytes(b"aaa", ranks) == [302, ord("a")]


def test_pre_token_in_vocabulary_bypasses_merges():
    token_ids = Tokenizer(BYTE_VOCAB | {b"xyz": 999}).encode(pa.array(["xyz", "xyzx"]))
    assert token_ids.to_pylist() == [[999], list(b"xyzx")]


@settings(max_examples=300)
@given(texts=st.lists(st.text() | st.text("'stdl a1.\n\t\r\x1c\x85 é語🙂"), max_size=4))
def test_encoding_matches_tiktoken_and_round_trips(tokenizer, expected_ids, texts):
    token_ids = tokenizer.encode(pa.array([*texts, "<|endoftext|>"]))
    assert token_ids.to_pylist() == [
        *map(expected_ids, texts),
        expected_ids("<|endoftext|>"),
    ]
    assert tokenizer.decode(token_ids[:-1]).to_pylist() == [
        text.encode() for text in texts
    ]


def test_pre_tokenization_matches_tiktoken_for_every_code_point():
    # "a" and "1" merge with the next byte if and only if both bytes are in the same pre-token.
    pairs = [bytes([first, second]) for first in b"a1" for second in range(256)]
    ranks = BYTE_VOCAB | {pair: 256 + n for n, pair in enumerate(pairs)}
    reference = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    tokenizer = Tokenizer(ranks)
    code_points = np.r_[:0xD800, 0xE000:0x110000]
    for batch in np.array_split(code_points, 16):
        text = "".join(
            f"a{character}1{character}" for character in map(chr, batch.tolist())
        )
        token_ids = tokenizer.encode(pa.array([text])).values
        assert np.array_equal(token_ids, reference.encode_ordinary(text))


def test_very_long_pre_token_is_merged_without_splitting(tokenizer, expected_ids):
    text = "".join(random.Random(0).choices("etaoinsh", k=20_000))
    assert tokenizer.encode(pa.array([text])).to_pylist() == [expected_ids(text)]


@pytest.mark.parametrize("folder", ["sample_dir", "odd_corpus"])
def test_token_digests_match_reference(spark, request, expected_ids, folder):
    data_dir = request.getfixturevalue(folder)
    expected = []
    for doc_id, text in collect_sorted_rows(
        read_input_table(data_dir, "documents"), "doc_id", "text"
    ):
        token_ids = expected_ids(text or "")
        hash_inputs = " ".join(map(str, token_ids)), text or ""
        digests = (hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs)
        expected.append((doc_id, len(token_ids), *digests))
    assert collect_sorted_rows(token_digests(spark, data_dir)) == expected


def test_round_trip_handles_nulls_and_duplicate_ids(tokenizer, untidy_documents):
    decoded = decode_documents(encode_documents(untidy_documents, tokenizer), tokenizer)
    input_rows = collect_sorted_rows(untidy_documents.select("doc_id", "text"))
    assert collect_sorted_rows(decoded) == [
        (doc_id, (text or "").encode()) for doc_id, text in input_rows
    ]


def test_null_and_unknown_ids_decode_to_null(spark, tokenizer):
    token_id_lists = [[64], [], None, [64, None], [64, 10**6], [-1]]
    encoded = make_df(
        spark, "doc_id BIGINT, token_ids ARRAY<INT>", enumerate(token_id_lists)
    )
    decoded = [
        text for _, text in collect_sorted_rows(decode_documents(encoded, tokenizer))
    ]
    assert decoded == [b"a", b"", None, None, None, None]
