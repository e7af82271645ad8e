"""Tests for the corpus helpers: tokenization, record packing, chunking and sampling."""

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from cambista.llm.corpus import (
    annotate_documents,
    map_chunks,
    deduplicate_by_id,
    collect_training_sample,
    text_or_empty,
)
from cambista.llm.parcels import pack_by_partition, pack, records, unpack, unpack_all
from cambista.llm.words import Words, split_terms, split_words
from tests.builders import make_df
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import documents

TEXTS = st.lists(st.text("aB é́ .,7語\t\n\x0b\x1c"), max_size=5)


def to_word_lists(words: Words) -> list[list[str]]:
    flat_words = words.vocabulary.take(words.codes).to_pylist()
    return [
        flat_words[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ]


@settings(max_examples=200)
@given(TEXTS)
def test_split_words_and_terms_match_reference_regexes(texts):
    column = pa.array(["sliced off", *texts], pa.string())[1:]
    assert to_word_lists(split_words(column)) == [
        regex.findall(r"[^ \t-\r]+", text) for text in texts
    ]
    expected_terms = [
        regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower()) for text in texts
    ]
    assert to_word_lists(split_terms(column)) == expected_terms


def test_pack_by_partition_groups_records_and_preserves_order():
    dtype = np.dtype([("key", "u8"), ("n", "i4")])
    numbers = np.arange(1000)
    rows = records(dtype, numbers << 50, -numbers)
    partition_ids = numbers % 7 * 100
    payload_by_partition = dict(zip(*pack_by_partition(rows, partition_ids)))
    assert sorted(payload_by_partition) == list(range(0, 700, 100))
    for partition_id, payload in payload_by_partition.items():
        assert (
            unpack(payload, dtype).tolist()
            == rows[partition_ids == partition_id].tolist()
        )
    assert [
        len(column) for column in pack_by_partition(rows[:0], partition_ids[:0])
    ] == [0, 0]


def test_mixed_width_payloads_unpack_into_contiguous_columns():
    dtype = np.dtype([("names", "u8", (2,)), ("id", "i8"), ("weight", "f8")])
    names = np.array(
        [0, 7, 0xFFFD, 0xFFFE, 0xFFFF, 2**64 - 1, 2**64 - 1, 2**64 - 1], np.uint64
    )
    ids = np.array([0, 0, 255, 256, 2**40, -1, -(2**63), 2**63 - 1])
    rows = records(dtype, np.stack([names, names[::-1]]), ids, np.arange(8) // 3 / 7)
    _, payloads = pack_by_partition(rows, np.arange(8) // 2)
    unpacked = unpack_all(pa.array([pack(rows[:0]), *payloads]), dtype)
    assert unpacked.tolist() == rows.tolist()
    assert all(unpacked[name].flags.c_contiguous for name in dtype.names)


def test_deduplicate_by_id_keeps_one_row_per_id(untidy_documents):
    rows = collect_sorted_rows(deduplicate_by_id(untidy_documents, text_or_empty()))
    assert rows == [(1, "kaki tana kuti naka kita tiku"), (2, "kuku nana"), (3, "")]


def test_invalid_utf8_is_read_as_replacement_characters(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    docs = make_df(spark, "text BINARY", [(b"a\xffb",)]).selectExpr(
        "CAST(text AS STRING) AS text"
    )
    assert collect_sorted_rows(docs.select(text_or_empty())) == [("a�b",)]


def test_map_chunks_bounds_chunk_size_without_splitting_texts(spark):
    docs = documents(spark, ["x" * 40] * 9 + ["y" * 500]).coalesce(1)
    chunk_sizes = map_chunks(
        docs, lambda chunk: [[sum(map(len, chunk["text"].tolist()))]], "n long", 100
    )
    assert [row.n for row in chunk_sizes.collect()] == [120, 80, 120, 540]


def test_annotation_replaces_passthrough_column_with_same_name(untidy_documents):
    result = annotate_documents(
        untidy_documents, lambda texts: [texts], "score string", ["score", "doc_id"]
    )
    assert result.columns == ["doc_id", "score"]
    assert result.count() == 6


def test_training_sample_is_bounded_stratified_and_deterministic(spark):
    rows = [("common", f"text {n:04}") for n in range(900)] + [
        ("rare", "the only one")
    ] * 300
    docs = make_df(spark, "lang STRING, text STRING", rows)
    sample = collect_training_sample(docs, ["lang"], 50, 10_000)
    assert len(sample) == 50
    assert sample["lang"].to_pylist().count("rare") == 1
    assert collect_training_sample(docs.repartition(5), ["lang"], 50, 10_000).equals(
        sample
    )
    assert (
        90
        < len(
            "".join(
                collect_training_sample(docs, ["lang"], 50, 100)["text"].to_pylist()
            )
        )
        <= 100
    )
