"""Tests for the pipeline stages and for queries on edge-case and empty tables.

The email address is fictitious.
"""

import random
from collections import Counter

import pytest

import corpus_pipeline
from cambista.llm import queries
from cambista.llm.bpe import Tokenizer, decode_documents, read_ranks
from cambista.llm.corpus import stored
from tests.comparison import collect_sorted_rows, read_input_table
from tests.llm.corpora import SYLLABLES, documents, generate_text

QUERIES = [
    queries.token_digests,
    queries.suffix_tree_scores,
    queries.duplicate_classes,
    queries.personal_data,
    queries.source_mix,
    queries.similar_documents,
    queries.toxicity_scores,
    queries.nearest_embeddings,
    queries.document_languages,
    corpus_pipeline.run,
]


def test_each_stage_transforms_previous_stage_output(spark):
    rng, langs = random.Random(0), list(SYLLABLES)
    clean_texts = [generate_text(rng, 80, lang) for lang in langs * 10]
    multilingual_text = " ".join(generate_text(rng, 30, lang) for lang in langs)
    dirty_texts = [
        None,
        "123 456",
        multilingual_text,
        f"{clean_texts[0]} kaki",
        f"{generate_text(rng, 40)} ana@example.org",
    ]
    docs = documents(
        spark,
        clean_texts + dirty_texts,
        langs=langs * 10 + [None] * 5,
        sources=("a", "b"),
    )
    input_dtypes, results = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stored(stage(spark, docs, "unused"), name)
        results[name] = docs.orderBy("doc_id").collect()

    assert [row.doc_id for row in results["language_id"]] == [*range(30), 33, 34]
    assert [row.lang for row in results["language_id"]] == langs * 10 + ["ka", "ka"]
    assert [row.doc_id for row in results["near_dedup"]] == [*range(30), 34]
    redacted = dirty_texts[-1].replace("ana@example.org", "[EMAIL]")
    assert [row.text for row in results["pii"]] == [*clean_texts, redacted]
    word_counts = Counter(
        row.source for row in results["source_mixing"] for _ in row.text.split()
    )
    assert word_counts == {"a": 2 * 1241, "b": round(1.5 * 2441) - 2 * 1241}
    assert all(row.n_chars == len(row.text) for row in results["source_mixing"])
    decoded = collect_sorted_rows(decode_documents(docs, Tokenizer(read_ranks())))
    expected = [(row.doc_id, row.text.encode()) for row in results["source_mixing"]]
    assert Counter(decoded) == Counter(expected)


@pytest.mark.parametrize(
    "stage, n_rows", list(zip(corpus_pipeline.STAGES, [5, 3, 3, None, 6]))
)
def test_every_stage_handles_dirty_rows(spark, untidy_documents, stage, n_rows):
    result = stage[1](spark, untidy_documents, "unused")
    rows = result.collect()
    assert (
        len(rows) == n_rows
        if n_rows
        else sum(len(row.text.split()) for row in rows) == 12
    )
    assert (
        result.columns == untidy_documents.columns
        or stage == corpus_pipeline.STAGES[-1]
    )


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_queries_return_no_rows_for_empty_tables(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


@pytest.mark.parametrize("query", [queries.toxicity_scores, queries.document_languages])
def test_classifiers_score_all_edge_case_documents(spark, odd_corpus, query):
    result = query(spark, odd_corpus).toArrow()
    assert collect_sorted_rows(result, "doc_id") == collect_sorted_rows(
        read_input_table(odd_corpus, "documents"), "doc_id"
    )
    assert all(0 <= score <= 1 for score in result["score"].to_pylist())


def test_pipeline_runs_end_to_end_on_edge_case_documents(spark, odd_corpus):
    rows = corpus_pipeline.run(spark, odd_corpus).collect()
    assert rows and all(row.n_tokens == len(row.token_ids) > 0 for row in rows)
