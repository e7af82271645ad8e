"""Tests for the suffix tree against Python and SQL reference implementations and held-out text."""

import math
import random
import re
import string
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cambista import settings
from cambista.llm.arrays import combine
from cambista.llm.contexts import Tokens
from cambista.llm.queries import suffix_tree_scores
from cambista.llm.suffix_tree import fit_suffix_tree, plan_partitions, score_documents
from tests.comparison import assert_results_equal, collect_sorted_rows, read_input_table
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, run_corpus_sql

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def positions(text, max_depth):
    """Yield each token with its preceding contexts, ordered from empty to longest."""
    tokens = [
        "",
        *re.findall(r"[^ \t-\r]+", (text or "").translate(ASCII_LOWERCASE_TABLE)),
        "",
    ]
    for pos in range(1, len(tokens)):
        yield tokens[pos], [
            tuple(tokens[pos - n : pos]) for n in range(min(max_depth, pos) + 1)
        ]


def reference_scores(
    train_texts, eval_texts, max_depth, min_count, min_divergence, discount
):
    next_token_counts = defaultdict(Counter)
    for token, contexts in (
        pair for text in train_texts for pair in positions(text, max_depth)
    ):
        for context in contexts:
            next_token_counts[context][token] += 1
    totals = {context: counts.total() for context, counts in next_token_counts.items()}

    def probability(token, context, n_left_out=0):
        count = next_token_counts[context][token] - n_left_out
        total = totals[context] - n_left_out
        if not context:
            return (count + 0.5) / (total + 0.5 * (len(next_token_counts[()]) + 1))
        n_distinct = len(next_token_counts[context]) - (n_left_out and not count)
        backoff_mass = (
            discount * n_distinct * probability(token, context[1:], n_left_out)
        )
        return (max(count - discount, 0) + backoff_mass) / total

    def divergence(context):
        return sum(
            n
            / totals[context]
            * math.log(probability(t, context, 1) / probability(t, context[1:], 1))
            for t, n in next_token_counts[context].items()
        )

    candidates = [
        context
        for context in next_token_counts
        if context and totals[context] >= min_count
    ]
    retained = [
        context for context in candidates if divergence(context) > min_divergence
    ]
    tree = {(), *(context[n:] for context in retained for n in range(len(context)))}
    assert 1 < len(tree) < len(candidates)
    return [
        sum(
            math.log10(probability(token, max(tree.intersection(contexts), key=len)))
            for token, contexts in positions(text, max_depth)
        )
        for text in eval_texts
    ]


def generate_context_dependent_text(rng, n_phrases):
    """Generate random text mixed with two phrases whose last word depends on their first."""
    phrases = ["red big box opens", "blue big box shuts"]
    return " ".join(
        rng.choice([*phrases, generate_text(rng, 3)]) for _ in range(n_phrases)
    )


def test_scores_match_reference(spark):
    rng = random.Random(0)
    train_texts = [
        generate_context_dependent_text(rng, 20) for _ in range(40)
    ] + EDGE_CASE_TEXTS[:-1]
    eval_texts = [
        *train_texts,
        *(generate_context_dependent_text(rng, 20) for _ in range(5)),
        "never seen",
        EDGE_CASE_TEXTS[-1],
    ]
    tree = fit_suffix_tree(
        documents(spark, train_texts), 3, 1e-5, 3, 0.02, 0.8, tokens_per_lane=500
    )
    result = (
        score_documents(documents(spark, eval_texts), tree).orderBy("doc_id").collect()
    )
    expected = reference_scores(train_texts, eval_texts, 3, 3, 0.02, 0.8)
    assert [row.score for row in result] == pytest.approx(expected, rel=1e-9)


@pytest.mark.parametrize("min_share, sieve_bytes", [(0.02, "1000"), (1.0, "0")])
def test_contexts_below_min_share_are_still_learned(spark, min_share, sieve_bytes):
    rng = random.Random(4)
    train_texts = [
        generate_context_dependent_text(rng, 20) for _ in range(60)
    ] + EDGE_CASE_TEXTS[:-1]
    train_texts += ["old big box creaks", "a seldom seen phrase ends alike"] * 6
    eval_texts = [
        *train_texts,
        *(generate_context_dependent_text(rng, 20) for _ in range(5)),
        "a seldom seen word " * 500,
    ]
    with settings.session_defaults(spark, {settings.BROADCAST_BYTES: sieve_bytes}):
        tree = fit_suffix_tree(
            documents(spark, train_texts), min_share=min_share, tokens_per_lane=900
        )
    result = (
        score_documents(documents(spark, eval_texts), tree, 1500)
        .orderBy("doc_id")
        .collect()
    )
    expected = reference_scores(train_texts, eval_texts, 4, 5, 0.01, 0.9)
    assert [row.score for row in result] == pytest.approx(expected, rel=1e-9)


def test_multi_pass_fit_reads_each_text_once(spark):
    rng = random.Random(5)
    n_read = spark.sparkContext.accumulator(0)

    def count_read(text):
        n_read.add(1)
        return text

    docs = documents(
        spark, [generate_context_dependent_text(rng, 10) for _ in range(30)]
    )
    tree = fit_suffix_tree(
        docs.select(F.udf(count_read)("text").alias("text")), tokens_per_lane=100
    )
    assert tree.n_tokens > 900
    assert n_read.value == 30


def test_multi_pass_scores_match_reference(spark):
    rng = random.Random(6)
    train_texts = [generate_context_dependent_text(rng, 20) for _ in range(30)] + [
        "a seldom seen phrase ends alike"
    ] * 6
    eval_texts = [
        *train_texts,
        generate_context_dependent_text(rng, 20),
        "never seen",
        None,
    ]
    tree = fit_suffix_tree(
        documents(spark, train_texts), min_share=0.05, tokens_per_lane=250
    )
    result = (
        score_documents(documents(spark, eval_texts), tree, 130)
        .orderBy("doc_id")
        .collect()
    )
    expected = reference_scores(train_texts, eval_texts, 4, 5, 0.01, 0.9)
    assert [row.score for row in result] == pytest.approx(expected, rel=1e-9)


def test_long_contexts_are_retained_only_when_informative(spark):
    rng = random.Random(1)
    docs = documents(
        spark, [generate_context_dependent_text(rng, 30) for _ in range(60)]
    )
    eval_docs = documents(spark, ["red big box opens", "red big box shuts"])

    def score_margin(tree):
        correct, incorrect = (
            score_documents(eval_docs, tree).orderBy("doc_id").collect()
        )
        return correct.score - incorrect.score

    assert score_margin(fit_suffix_tree(docs)) > 2
    assert abs(score_margin(fit_suffix_tree(docs, max_depth=2))) < 0.5
    noise = [" ".join(rng.choices("abcd", k=30_000))]
    assert not fit_suffix_tree(documents(spark, noise), max_depth=2).retained.any()


def test_skewed_token_is_spread_across_all_partitions(spark):
    rng = random.Random(2)
    docs = documents(
        spark, [" ".join(f"the {generate_text(rng, 2)}" for _ in range(500))] * 2
    )
    partition_plan = plan_partitions(
        docs, tokens_per_lane=600, depth=1, min_share=0.01, min_count=1
    )
    hashes = Tokens(
        documents(spark, ["the rare"]).toArrow()["text"].combine_chunks()
    ).hashes
    assert partition_plan.spreads(hashes[:2]).tolist() == [6, 1]


def test_scores_are_independent_of_partitioning(spark):
    rng = random.Random(3)
    docs = documents(
        spark, [generate_context_dependent_text(rng, 30) for _ in range(60)]
    )
    single_partition_scores = score_documents(
        docs, fit_suffix_tree(docs.coalesce(1), min_share=0.004)
    )
    repartitioned_scores = score_documents(
        docs, fit_suffix_tree(docs.repartition(7), min_share=0.004), 900
    )
    assert collect_sorted_rows(repartitioned_scores) == collect_sorted_rows(
        single_partition_scores
    )


def test_approximate_context_counts_are_within_error_bound(sample_dir):
    tokens = Tokens(read_input_table(sample_dir, "documents")["text"].combine_chunks())
    keys, _, _, exact_counts = tokens.frequent_contexts(3, 0)
    approx_counts = dict(zip(*tokens.frequent_contexts(3, 1e-3)[::3]))
    undercounts = exact_counts - np.array([approx_counts.get(key, 0) for key in keys])
    assert len(approx_counts) < len(keys) / 100
    assert 0 <= undercounts.min() and undercounts.max() <= 1e-3 * len(tokens.codes)


def test_frequent_contexts_does_not_hash_rare_contexts(monkeypatch):
    n_hashed = []

    def combine_spy(hashes, other_hashes):
        n_hashed.append(len(hashes))
        return combine(hashes, other_hashes)

    # Patch the method's globals, which are no longer the module's once a task has been
    # unpickled in this process.
    monkeypatch.setitem(Tokens.frequent_contexts.__globals__, "combine", combine_spy)
    tokens = Tokens(pa.array([" ".join(f"of the w{n}" for n in range(1000))]))
    _, _, depths, counts = tokens.frequent_contexts(4, 0.01)
    assert (depths.tolist(), counts.tolist()) == ([0, 1, 1, 2], [3001, 970, 970, 970])
    assert sum(n_hashed) == len(tokens.hashes) + 1


@pytest.mark.parametrize("folder", ["sample_dir", "odd_corpus"])
def test_unigram_baseline_matches_sql_and_tree_outperforms_it(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    result = suffix_tree_scores(spark, data_dir).toArrow()
    assert_results_equal(
        result.drop_columns("score"), run_corpus_sql(data_dir, "unigram_scores")
    )
    held_out = result.filter(result["held_out"]).to_pydict()
    assert sum(held_out["base_score"]) < sum(held_out["score"]) < 0


def test_handles_dirty_rows_and_empty_training_set(untidy_documents):
    scored = score_documents(
        untidy_documents, fit_suffix_tree(untidy_documents.limit(0))
    )
    assert collect_sorted_rows(scored) == [
        (1, 7, 0, 0.0, 0.0),
        (2, 3, 0, 0.0, 0.0),
        (3, 1, 0, 0.0, 0.0),
    ]
    assert fit_suffix_tree(untidy_documents).n_tokens == 22
