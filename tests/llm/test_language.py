"""Tests for CRF inference against brute force, and language identification on held-out texts."""

import itertools
import random

import numpy as np
import pytest

from cambista.llm.crf import Posterior
from cambista.llm.language import UNDETERMINED, fit_language_model, identify_languages
from cambista.llm.queries import document_languages
from tests.comparison import collect_sorted_rows, read_input_table
from tests.llm.corpora import SYLLABLES, documents, generate_text


@pytest.fixture(scope="module")
def model(spark):
    rng, langs = random.Random(0), list(SYLLABLES)
    texts = [
        f"{generate_text(rng, 15, lang)} ok {generate_text(rng, 15, lang)}"
        for lang in langs * 20
    ]
    return fit_language_model(documents(spark, texts, langs=langs))


def predict_languages(spark, model, texts):
    return (
        identify_languages(documents(spark, texts), model).orderBy("doc_id").collect()
    )


@pytest.mark.parametrize("lengths", [[2, 0, 5, 1, 5, 3], [1, 1], [0]])
def test_forward_backward_matches_brute_force(lengths):
    rng = np.random.default_rng(0)
    emissions = rng.normal(size=(sum(lengths), 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros_like(emissions)
    transition_counts = np.zeros((3, 3))
    for positions in filter(
        len, np.split(np.arange(len(emissions)), np.cumsum(lengths))
    ):
        paths = np.array(list(itertools.product(range(3), repeat=len(positions))))
        state_pairs = paths[:, :-1], paths[:, 1:]
        weights = np.exp(
            emissions[positions, paths].sum(axis=1)
            + transitions[state_pairs].sum(axis=1)
        )[:, None]
        np.add.at(marginals, (positions, paths), weights / weights.sum())
        np.add.at(transition_counts, state_pairs, weights / weights.sum())
    posterior = Posterior(emissions, np.array(lengths), transitions)
    assert np.allclose(posterior.marginals(), marginals)
    assert np.allclose(posterior.transition_counts(), transition_counts)


def test_detects_language_switch_at_exact_word_offset(spark, model):
    rng = random.Random(1)
    segments = [("ka", 0, 12), ("ру", 12, 3), ("ol", 15, 25)]
    (row,) = predict_languages(
        spark,
        model,
        [
            ", 42 ".join(
                generate_text(rng, n_words, lang) for lang, _, n_words in segments
            )
        ],
    )
    assert list(map(tuple, row.segments)) == segments
    assert (row.lang_pred, row.score) == ("ol", pytest.approx(25 / 40, abs=0.02))


def test_context_disambiguates_word_shared_by_all_languages(spark, model):
    rows = predict_languages(spark, model, ["kaki ok tana", "olor ok vendro"])
    assert [list(map(tuple, row.segments)) for row in rows] == [
        [("ka", 0, 3)],
        [("ol", 0, 3)],
    ]


def test_long_text_is_not_truncated(spark, model):
    rng = random.Random(2)
    (row,) = predict_languages(
        spark,
        model,
        [f"{generate_text(rng, 10_000)} {generate_text(rng, 30_000, 'ol')}"],
    )
    assert (row.lang_pred, row.score) == ("ol", pytest.approx(0.75, abs=0.01))


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = predict_languages(
        spark, model, [None, "", " 12 - 3! 🙂 ́", "語", "7q", "x" * 30_000]
    )
    assert [row[1:] for row in rows[:3]] == [(UNDETERMINED, 0.0, [])] * 3
    assert all(row.lang_pred in SYLLABLES and 0 < row.score <= 1 for row in rows[3:])


def test_accuracy_on_held_out_documents(spark, sample_dir):
    expected_langs = dict(
        collect_sorted_rows(read_input_table(sample_dir, "documents"), "doc_id", "lang")
    )
    rows = document_languages(spark, sample_dir).where("held_out").collect()
    assert np.mean([row.lang_pred == expected_langs[row.doc_id] for row in rows]) > 0.97


@pytest.mark.parametrize("n_learned, lang", [(0, UNDETERMINED), (6, "ka")])
def test_identify_languages_handles_nulls_and_duplicate_ids(
    untidy_documents, n_learned, lang
):
    model = fit_language_model(untidy_documents.limit(n_learned), n_steps=5)
    predictions = collect_sorted_rows(
        identify_languages(untidy_documents, model), "doc_id", "lang_pred"
    )
    assert predictions == [
        (1, lang),
        (1, lang),
        (2, lang),
        (2, lang),
        (3, UNDETERMINED),
        (None, lang),
    ]
