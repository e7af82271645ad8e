"""Tests comparing pruned BM25 search with exhaustive scoring."""

import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from cambista.llm.bm25 import build_index, search
from cambista.llm.queries import read_corpus_table, similar_documents
from cambista.llm.shards import ranked_hits
from cambista.llm.wand import (
    BLOCK_DOCS,
    SCORE_UNIT,
    Bm25,
    InvertedIndex,
    QueryBlock,
    Searcher,
)
from cambista.llm.words import hash_strings, split_terms
from tests.builders import make_df
from tests.comparison import assert_results_equal, collect_sorted_rows
from tests.llm.corpora import SYLLABLES, documents, generate_text, run_corpus_sql


@pytest.mark.parametrize("folder", ["sample_dir", "odd_corpus"])
def test_similar_documents_matches_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_results_equal(
        similar_documents(spark, data_dir),
        run_corpus_sql(data_dir, "similar_documents"),
    )


def test_results_merge_exactly_across_shards_and_query_blocks(spark, sample_dir):
    docs = read_corpus_table(spark, sample_dir)
    queries = docs.where("doc_id % 20 = 0").withColumnRenamed("doc_id", "query_id")
    index = build_index(docs, shard_bytes=100_000)
    assert index.shards.count() > 4
    result = search(index, queries, block_terms=1000)
    assert_results_equal(result, run_corpus_sql(sample_dir, "similar_documents"))


@pytest.mark.parametrize("n_query_words", [2, 40])
def test_pruning_skips_most_blocks_without_losing_hits(n_query_words):
    rng, langs = random.Random(0), list(SYLLABLES)
    texts = [
        generate_text(rng, rng.randrange(1, 80), rng.choice(langs))
        for _ in range(20 * BLOCK_DOCS)
    ]
    queries = [generate_text(rng, n_query_words, rng.choice(langs)) for _ in range(12)]
    terms = split_terms(pa.array(queries))
    query_indices, term_ids, _ = terms.counts()
    idfs = np.linspace(0.5, 3, len(terms.vocabulary))
    bm25 = Bm25(40, 1.2, 0.75)
    hashes = hash_strings(terms.vocabulary).view(np.int64)
    block = QueryBlock(
        np.arange(12), np.bincount(query_indices), term_ids, hashes, idfs
    )
    searcher = Searcher(
        InvertedIndex.of(np.arange(len(texts)), pa.array(texts)), block, bm25
    )
    ((query_ids, doc_ids, _),) = searcher.top_k(5, skip_own_id=False)

    doc_words = [text.split() for text in texts]
    frequencies = np.array(
        [
            [words.count(term) for words in doc_words]
            for term in terms.vocabulary.tolist()
        ]
    )
    term_scores = bm25.scores(
        idfs[:, None], frequencies, np.array([len(words) for words in doc_words])
    )
    for query_id in range(12):
        doc_scores = term_scores[term_ids[query_indices == query_id]].sum(axis=0)
        top_doc_ids = np.argsort(-doc_scores, kind="stable")[:5]
        assert (
            doc_ids[query_ids == query_id].tolist()
            == top_doc_ids[doc_scores[top_doc_ids] > 0].tolist()
        )
    assert searcher.n_blocks_read < 12 * 20 / 2


def make_searcher(texts: list[str], query: str, bm25: Bm25) -> Searcher:
    hashes = hash_strings(pa.array(query.split())).view(np.int64)
    n_terms = len(hashes)
    block = QueryBlock(
        np.array([-1]),
        np.array([n_terms]),
        np.arange(n_terms),
        hashes,
        np.ones(n_terms),
    )
    return Searcher(
        InvertedIndex.of(np.arange(len(texts)), pa.array(texts)), block, bm25
    )


def test_long_query_prunes_blocks_with_terms_spread_across_short_documents():
    query = "a b c d e f g h"
    texts = [query] * BLOCK_DOCS + query.split() * BLOCK_DOCS
    searcher = make_searcher(texts[: 2 * BLOCK_DOCS] * 4, query, Bm25(4, 1.2, 0.75))
    ((_, doc_ids, _),) = searcher.top_k(3, skip_own_id=False)
    assert doc_ids.tolist() == [0, 1, 2]
    assert searcher.n_blocks_read == 4


def make_query_block(queries: list[str]) -> QueryBlock:
    terms = split_terms(pa.array(queries))
    query_indices, term_ids, _ = terms.counts()
    hashes = hash_strings(terms.vocabulary).view(np.int64)
    query_ids = np.arange(len(queries))
    idfs = np.ones(len(hashes))
    return QueryBlock(query_ids, np.bincount(query_indices), term_ids, hashes, idfs)


def test_score_thresholds_from_other_shards_prune_blocks_and_preserve_ties():
    texts = ["a b c"] * 2 + ["a"] * 4 * BLOCK_DOCS
    index = InvertedIndex.of(np.arange(len(texts)), pa.array(texts))
    block = make_query_block(["a b c"])
    baseline_searcher = Searcher(index, block, Bm25(2, 1.2, 0.75))
    ((_, doc_ids, scores),) = baseline_searcher.top_k(3, skip_own_id=False)
    assert (doc_ids.tolist(), baseline_searcher.n_blocks_read) == ([0, 1, 2], 5)
    thresholded_searcher = Searcher(
        index, replace(block, floors=scores[:1]), Bm25(2, 1.2, 0.75)
    )
    ((_, doc_ids, _),) = thresholded_searcher.top_k(3, skip_own_id=False)
    assert (doc_ids.tolist(), thresholded_searcher.n_blocks_read) == ([0, 1], 1)


@pytest.mark.parametrize(
    "n_distinct, k", [(10, 4), (16_000, 4), (70_000, 2 * BLOCK_DOCS)]
)
def test_near_duplicate_ranking_is_exact_for_any_vocabulary_size(n_distinct, k):
    rng, bm25 = random.Random(1), Bm25(100, 1.2, 0.75)
    base_text = generate_text(rng, 80)
    texts = [f"{base_text} {generate_text(rng, n % 4)}" for n in range(3 * BLOCK_DOCS)]
    texts.insert(0, " ".join(f"w{n}" for n in range(n_distinct)))
    index = InvertedIndex.of(np.arange(len(texts)), pa.array(texts))
    ((query_ids, doc_ids, scores),) = Searcher(
        index, make_query_block(texts[:40]), bm25
    ).top_k(k, False)

    terms = split_terms(pa.array(texts))
    doc_indices, term_ids, frequencies = terms.counts()
    term_scores = bm25.scores(1.0, frequencies, terms.lengths[doc_indices])
    for query_id in range(40):
        doc_scores = np.bincount(
            doc_indices,
            term_scores * np.isin(term_ids, term_ids[doc_indices == query_id]),
        )
        top_doc_ids = np.argsort(-doc_scores, kind="stable")[
            : min(k, np.count_nonzero(doc_scores))
        ]
        assert doc_ids[query_ids == query_id].tolist() == top_doc_ids.tolist()
        assert (
            scores[query_ids == query_id].tolist()
            == (doc_scores[top_doc_ids] * SCORE_UNIT).tolist()
        )


def test_breaks_ties_by_lowest_id_across_search_passes(spark):
    index = build_index(
        documents(spark, ["same words"] * 200 + ["other"]), shard_bytes=12_000
    )
    assert index.shards.count() > 6
    result = search(
        index,
        make_df(spark, "query_id BIGINT, text STRING", [(1, "same"), (2, "other")]),
    )
    hits = collect_sorted_rows(result, "query_id", "doc_id")
    assert hits == [*((1, doc_id) for doc_id in range(10)), (2, 200)]


def test_merge_input_stays_small_with_duplicates_across_shards(spark, monkeypatch):
    hit_counts = []

    def ranked_hits_spy(hits, id_column, k):
        hit_counts.append(hits.count())
        return ranked_hits(hits, id_column, k)

    monkeypatch.setattr("cambista.llm.shards.ranked_hits", ranked_hits_spy)
    texts = ["same words"] * 600 + ["rare " * n for n in range(1, 9)]
    index = build_index(documents(spark, texts), shard_bytes=9_000)
    assert index.shards.count() > 30
    result = search(
        index,
        make_df(spark, "query_id BIGINT, text STRING", [(1, "same"), (2, "rare")]),
    )
    expected = [
        *((1, n + 1, n) for n in range(10)),
        *((2, n + 1, 607 - n) for n in range(8)),
    ]
    assert sorted(collect_sorted_rows(result, "query_id", "rank", "doc_id")) == expected
    assert len(hit_counts) > 1
    assert sum(hit_counts) < 60


def test_raises_on_posting_score_overflow():
    with pytest.raises(OverflowError, match="lower k1"):
        make_searcher(["a"], "a", Bm25(1e12, 1e12, 1))


def test_breaks_ties_by_lowest_id_and_returns_no_hits_for_empty_queries(spark):
    index = build_index(
        documents(spark, ["Same words"] * 300 + ["other"]), shard_bytes=60_000
    )
    rows = [
        (1, "same, same"),
        (2, None),
        (3, "?"),
        (4, "unknown"),
        (5, "OTHER"),
        (None, "same"),
    ]
    result = search(
        index, make_df(spark, "query_id BIGINT, text STRING", rows), 3, skip_own_id=True
    )
    hits = collect_sorted_rows(result, "query_id", "rank", "doc_id")
    assert hits == [(1, 1, 0), (1, 2, 2), (1, 3, 3), (5, 1, 300)]


def test_search_handles_nulls_and_duplicate_ids(untidy_documents):
    queries = untidy_documents.withColumnRenamed("doc_id", "query_id")
    result = search(build_index(untidy_documents), queries)
    assert collect_sorted_rows(result, "query_id", "doc_id") == [(1, 1), (2, 2)]
    assert (
        search(build_index(untidy_documents.where("text IS NULL")), queries).count()
        == 0
    )
