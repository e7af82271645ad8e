"""Toxicity scoring with a convolutional classifier and per-language thresholds.

A classifier is more confident in languages that are well represented in its training data. Each
language therefore gets its own threshold, calibrated on all held-out rows, and scores are shifted
so that every threshold maps to the same cutoff. The language is predicted from the text, so scoring
needs no other input.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cambista.llm.arrays import hash_to_bucket, find_indices, parent_indices
from cambista.llm.convnet import ConvNet, sigmoid, train_convnet
from cambista.llm.corpus import Columns, annotate_documents, collect_training_sample
from cambista.llm.language import UNDETERMINED
from cambista.llm.words import Words, hash_strings, split_terms

_LANGUAGE_BUCKETS = 1 << 13
_STEM_LETTERS = 4
_N_FOLDS = 5
# Logits are binned for calibration: the bin width, and the maximum bin index either side of zero.
_STEP, _MAX_STEPS = 0.05, 600
_CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network, with a word frequency profile and a logit threshold for each language."""

    network: ConvNet
    languages: list[str]
    profiles: np.ndarray
    thresholds: np.ndarray

    def margins(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's predicted language, and its logit minus that language's threshold."""
        words = split_terms(texts)
        hashes = _word_hashes(words.vocabulary)
        lang_ids = _predict_languages(words, hashes, self.profiles)
        return lang_ids, self.network.logits(words, hashes) - self.thresholds[lang_ids]


def fit_toxicity_model(
    labelled_docs: DataFrame,
    max_rows: int = 6_000,
    max_bytes: int = 16 << 20,
    widths: Sequence[int] = (1, 2, 3),
    n_steps: int = 400,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on ``text``, ``lang`` and ``toxic``, ignoring rows where ``toxic`` is null.

    The training sample has at most `max_rows` untruncated texts totalling at most `max_bytes`,
    balanced across languages and labels. It is drawn from four fifths of the texts, and all rows
    outside the sample calibrate the thresholds. A null language becomes `UNDETERMINED`. A model
    trained on a single class predicts that class, and one trained on no rows predicts 0.
    """
    examples = labelled_docs.select(
        F.coalesce(F.col("lang").cast("string"), F.lit(UNDETERMINED)).alias("lang"),
        (F.col("toxic").cast("int") != 0).cast("int").alias("toxic"),
        "text",
    ).dropna(subset="toxic")
    in_training_fold = F.pmod(F.xxhash64("text"), F.lit(_N_FOLDS)) != 0
    sample = collect_training_sample(
        examples.where(in_training_fold), ["lang", "toxic"], max_rows, max_bytes
    )
    texts = sample["text"].combine_chunks()
    words = split_terms(texts)
    labels = sample["toxic"].to_numpy()
    hashes = _word_hashes(words.vocabulary)

    languages, lang_ids = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    languages = languages.tolist() or [UNDETERMINED]
    counts = np.full((len(languages), _LANGUAGE_BUCKETS), 0.1)
    buckets = hash_to_bucket(hashes[:, 0], _LANGUAGE_BUCKETS)
    np.add.at(counts, (np.repeat(lang_ids, words.lengths), buckets[words.codes]), 1)
    profiles = np.log(counts / counts.sum(axis=1, keepdims=True))

    network = train_convnet(
        words, hashes, labels, widths, n_steps, np.random.default_rng(seed)
    )
    model = ToxicityModel(network, languages, profiles, np.zeros(len(languages)))
    predicted_lang_ids, labels, bins, counts = _held_out_counts(
        examples, model, hash_strings(texts)
    )
    thresholds = calibrate(
        bins * _STEP, labels, counts, predicted_lang_ids, len(languages)
    )
    return replace(model, thresholds=thresholds)


def calibrate(
    logits: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    lang_ids: np.ndarray,
    n_languages: int,
) -> np.ndarray:
    """Return, per language, the logit at which held-out rows have a 50% probability of being toxic.

    Fits a logistic model with one offset per language, with a prior that shrinks the offset towards
    0 for languages with few rows. Assumes 1% label noise, independent of the text, so that
    mislabelled rows don't bias the threshold.
    """
    candidates = np.linspace(-8, 8, 321)
    likelihoods = 0.01 + 0.98 * sigmoid(
        (logits[:, None] - candidates) * (2 * labels[:, None] - 1)
    )
    losses = np.tile(candidates**2 / 8, (n_languages, 1))
    np.subtract.at(losses, lang_ids, counts[:, None] * np.log(likelihoods))
    return candidates[losses.argmin(axis=1)]


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    cutoff: float = 0.7,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Score each full text without a shuffle, returning one row per input row, duplicates included.

    The output has the `keep` columns, then ``score``, from 0 to 1; ``predicted``, 1 if the score is
    at least `cutoff`; and ``threshold_lang``, the language whose threshold was applied. A null or
    empty text scores the same as one with only out-of-vocabulary words.
    """
    cutoff_logit = math.log(cutoff / (1 - cutoff))

    def score_texts(texts: pa.Array) -> Columns:
        lang_ids, margins = model.margins(texts)
        scores = sigmoid(margins + cutoff_logit)
        return [
            scores,
            (scores >= cutoff).astype(int),
            pa.array(model.languages).take(lang_ids),
        ]

    schema = "score double, predicted int, threshold_lang string"
    return annotate_documents(docs, score_texts, schema, keep, _CHUNK_BYTES)


def _held_out_counts(
    examples: DataFrame, model: ToxicityModel, training_hashes: np.ndarray
) -> Columns:
    """Count held-out texts by predicted language, label and logit bin."""

    def bin_logits(texts: pa.Array) -> Columns:
        lang_ids, logits = model.margins(texts)
        bins = np.rint(logits / _STEP).clip(-_MAX_STEPS, _MAX_STEPS)
        return [lang_ids, bins, find_indices(hash_strings(texts), training_hashes) < 0]

    schema = "guess int, step int, is_held_out boolean"
    held_out = annotate_documents(
        examples, bin_logits, schema, ["toxic"], _CHUNK_BYTES
    ).where("is_held_out")
    counts = held_out.groupBy("guess", "toxic", "step").count().toArrow()
    counts = counts.sort_by([(name, "ascending") for name in counts.column_names])
    return [column.to_numpy() for column in counts.columns]


def _word_hashes(vocabulary: pa.Array) -> np.ndarray:
    """Hash each word and its stem, a fixed-length prefix shared by its inflections."""
    stems = pc.utf8_slice_codeunits(vocabulary, 0, _STEM_LETTERS)
    return np.stack([hash_strings(vocabulary), ~hash_strings(stems)], axis=1)


def _predict_languages(
    words: Words, hashes: np.ndarray, profiles: np.ndarray
) -> np.ndarray:
    text_indices = parent_indices(words.lengths)
    buckets = hash_to_bucket(hashes[:, 0], _LANGUAGE_BUCKETS)[words.codes]
    log_likelihoods = [
        np.bincount(text_indices, profile[buckets], len(words.lengths))
        for profile in profiles
    ]
    return np.argmax(log_likelihoods, axis=0)
