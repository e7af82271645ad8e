"""Tests for toxicity model gradients, thresholds and held-out accuracy. Insults are fictitious."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cambista.llm.convnet import ConvNet, train_convnet
from cambista.llm.queries import toxicity_scores
from cambista.llm.toxicity import calibrate, fit_toxicity_model, score_toxicity
from cambista.llm.words import hash_strings, split_terms
from tests.comparison import collect_sorted_rows, read_input_table
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text

INSULTS = {"ka": "grumbleworm", "ol": "snivelbug"}


def encode_texts(texts):
    words = split_terms(pa.array(texts))
    return words, hash_strings(words.vocabulary)[:, None]


@pytest.fixture(scope="module")
def model(spark):
    rng, langs = random.Random(0), list(INSULTS)
    texts = [
        f"{generate_text(rng, 20, lang)} {INSULTS[lang] * (n % 3 == 0)} {generate_text(rng, 20, lang)}"
        for n, lang in enumerate(langs * 90)
    ]
    docs = documents(spark, texts, langs=langs)
    return fit_toxicity_model(docs.withColumn("toxic", F.col("doc_id") % 3 == 0))


def test_gradients_match_finite_differences():
    words, hashes = encode_texts(["a b c d", "", "d", "c a a e b"])
    labels = np.array([1, 0, 0, 1])
    rng = np.random.default_rng(0)
    filters = [rng.normal(size=(width, 2, 3)) for width in (1, 3)]
    head_params = (rng.normal(size=size) for size in (4, 4, 1))
    network = ConvNet(hashes[:, 0], rng.normal(size=(6, 3)), filters, *head_params)

    def perturbed_loss(weights, index, delta):
        weights[index] += delta
        loss = np.logaddexp(0, network.logits(words, hashes) * (1 - 2 * labels)).sum()
        weights[index] -= delta
        return loss

    bucket_ids, bucket_grads, dense_grads = network.gradients(
        words, network.buckets(hashes), labels
    )
    embedding_grads = np.zeros((6, 3))
    np.add.at(embedding_grads, bucket_ids, bucket_grads)
    for weights, gradient in zip(
        [network.embeddings, *network.dense], [embedding_grads, *dense_grads]
    ):
        for index in np.ndindex(weights.shape):
            numerical_grad = (
                perturbed_loss(weights, index, 1e-6)
                - perturbed_loss(weights, index, -1e-6)
            ) / 2e-6
            assert gradient[index] == pytest.approx(numerical_grad, abs=1e-5)


def test_wide_filters_learn_word_order():
    rng = random.Random(1)
    labels = np.arange(1200) % 2
    phrases = ["worm you", "you worm"]
    words, hashes = encode_texts(
        [
            f"{generate_text(rng, 3)} {phrases[n]} {generate_text(rng, 3)}"
            for n in labels
        ]
    )
    train_words = words.take(np.arange(1000))
    held_out_words = words.take(np.arange(1000, 1200))
    network = train_convnet(
        train_words, hashes, labels[:1000], (1, 2), 400, np.random.default_rng(0)
    )
    assert np.mean((network.logits(held_out_words, hashes) > 0) == labels[1000:]) > 0.95


def test_calibrated_thresholds_separate_classes_per_language():
    labels = np.tile([0, 1], 200)
    languages = np.repeat([0, 1], 200)
    logits = 4.0 * (2 * labels - 1) + np.where(languages == 0, -3, 2)
    thresholds = calibrate(logits, labels, np.ones(400), languages, 3)
    assert thresholds == pytest.approx([-3, 2, 0], abs=0.3)


def test_detects_single_insult_in_long_text(spark, model):
    clean_text = generate_text(random.Random(2), 50_000, "ol")
    texts = [
        clean_text,
        f"{clean_text} Snivelbug!",
        "kaki grumbleworms",
        *EDGE_CASE_TEXTS,
    ]
    rows = score_toxicity(documents(spark, texts), model).orderBy("doc_id").collect()
    assert [row.predicted for row in rows] == [0, 1, 1] + [0] * len(EDGE_CASE_TEXTS)
    assert [row.threshold_lang for row in rows[:3]] == ["ol", "ol", "ka"]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )


def test_scores_are_independent_of_batching(model):
    texts = ["kaki grumbleworm", "", "tana", "grumbleworm"]
    unbatched_margins = [model.margins(pa.array([text]))[1][0] for text in texts]
    assert model.margins(pa.array(texts))[1] == pytest.approx(
        unbatched_margins, abs=1e-5
    )


def test_precision_and_recall_are_high_on_held_out_documents(spark, large_sample_dir):
    labels = dict(
        collect_sorted_rows(
            read_input_table(large_sample_dir, "labels"), "doc_id", "toxic"
        )
    )
    rows = toxicity_scores(spark, large_sample_dir).where("held_out").collect()
    pairs = np.array(
        [(labels[row.doc_id], row.predicted) for row in rows if row.doc_id in labels]
    )
    recall, precision = pairs.all(axis=1).sum() / pairs.sum(axis=0)
    assert recall > 0.88 and precision > 0.88


@pytest.mark.parametrize("label, predicted", [(None, 0), (0, 0), (1, 1)])
def test_handles_dirty_rows_with_single_class_or_null_labels(
    untidy_documents, label, predicted
):
    labelled = untidy_documents.withColumn("toxic", F.lit(label))
    scored = score_toxicity(untidy_documents, fit_toxicity_model(labelled, n_steps=50))
    assert collect_sorted_rows(scored, "predicted") == [(predicted,)] * 6
