"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's features are its affixes, its character n-grams and its membership in each lexicon. Learned
transitions use context to disambiguate words shared by several languages. Labels exist only for
whole documents, so the CRF is trained on spans of their words spliced into mixed-language sequences.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cambista.llm.arrays import (
    to_list_array,
    hash_to_bucket,
    combine,
    find_indices,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from cambista.llm.corpus import Columns, annotate_documents, collect_training_sample
from cambista.llm.crf import Posterior
from cambista.llm.descent import AdaGrad
from cambista.llm.words import Words, hash_strings, split_terms

UNDETERMINED = "und"
PREDICTION_SCHEMA = (
    "lang_pred string, score double,"
    " segments array<struct<lang: string, first_word: bigint, n_words: bigint>>"
)

_FEATURE_BUCKETS = 1 << 17
_LONGEST_NGRAM, _LONGEST_AFFIX = 3, 4
_MIN_LEXICON_TEXTS = 3
_SEQUENCES_PER_STEP = 48
_RUNS_PER_SEQUENCE = 3
_LONGEST_RUN = 24
# Task memory scales with the words per chunk times the number of languages.
_CHUNK_BYTES_TIMES_LANGUAGES = 8 << 20

Features = tuple[np.ndarray, np.ndarray]
"""Parallel arrays of word indices and hashed feature ids."""


@dataclass(frozen=True)
class LanguageModel:
    """CRF parameters. Each weight matrix has one column per language."""

    languages: list[str]
    lexicon_words: np.ndarray
    in_lexicon: np.ndarray
    """Lexicon membership of `lexicon_words`, plus a final zero row for out-of-vocabulary words."""
    spelling_weights: np.ndarray
    lexicon_weights: np.ndarray
    transitions: np.ndarray

    def lexicon_features(self, vocabulary: pa.Array) -> np.ndarray:
        """Return a word-by-language indicator matrix of lexicon membership."""
        return self.in_lexicon[
            find_indices(hash_strings(vocabulary), self.lexicon_words)
        ]

    def word_scores(
        self, spelling: Iterable[Features], in_lexicon: np.ndarray
    ) -> np.ndarray:
        """Score each word for each language from its spelling and lexicon features."""
        scores = in_lexicon @ self.lexicon_weights
        for word_idx, features in spelling:
            for lang_idx, weights in enumerate(self.spelling_weights.T):
                scores[:, lang_idx] += np.bincount(
                    word_idx, weights[features], len(in_lexicon)
                )
        return scores

    def identify(self, texts: pa.Array) -> Columns:
        """Predict the language of each text and return the `PREDICTION_SCHEMA` columns."""
        words = _words_with_letters(texts)
        if not self.languages or not len(words.codes):
            return [
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                [[]] * len(texts),
            ]
        in_lexicon = self.lexicon_features(words.vocabulary)
        scores = self.word_scores(_spelling_features(words.vocabulary), in_lexicon)
        marginals = Posterior(
            scores[words.codes], words.lengths, self.transitions
        ).marginals()
        text_idx = parent_indices(words.lengths)
        shares = np.stack(
            [np.bincount(text_idx, probs, len(texts)) for probs in marginals.T]
        )
        shares /= np.maximum(shares.sum(axis=0), np.finfo(float).tiny)
        names = pa.array([*self.languages, UNDETERMINED])
        predictions = np.where(
            words.lengths > 0, shares.argmax(axis=0), len(self.languages)
        )

        labels = marginals.argmax(axis=1)
        bounds = run_offsets(text_idx, labels)
        starts = bounds[:-1]
        segments = pa.StructArray.from_arrays(
            [
                names.take(labels[starts]),
                starts - words.offsets[text_idx[starts]],
                np.diff(bounds),
            ],
            ["lang", "first_word", "n_words"],
        )
        segments_by_text = to_list_array(
            segments, np.searchsorted(starts, words.offsets)
        )
        return [names.take(predictions), shares.max(axis=0), segments_by_text]


def fit_language_model(
    docs: DataFrame,
    max_rows: int = 4_000,
    max_bytes: int = 16 << 20,
    n_steps: int = 200,
    seed: int = 0,
) -> LanguageModel:
    """Fit a model on a language-balanced sample of rows with non-null ``text`` and ``lang``.

    The sample has at most `max_rows` whole texts and `max_bytes` in total. Languages with no words
    in the sample are skipped; if none remain, the model predicts `UNDETERMINED` for every text.
    """
    labelled = docs.select(F.col("lang").cast("string"), "text").dropna()
    sample = collect_training_sample(labelled, ["lang"], max_rows, max_bytes)
    words = _words_with_letters(sample["text"].combine_chunks())
    nonempty_idx = np.flatnonzero(words.lengths)
    languages, labels = np.unique(
        sample["lang"].to_numpy()[nonempty_idx], return_inverse=True
    )
    text_idx_by_lang = [
        nonempty_idx[labels == label] for label in range(len(languages))
    ]

    in_lexicon = np.zeros((len(words.vocabulary) + 1, len(languages)), bool)
    for label, text_idx in enumerate(text_idx_by_lang):
        in_lexicon[:-1, label] = (
            words.take(text_idx).text_counts() >= _MIN_LEXICON_TEXTS
        )
    lexicon_codes = np.flatnonzero(in_lexicon.any(axis=1))
    model = LanguageModel(
        languages=languages.tolist(),
        lexicon_words=hash_strings(words.vocabulary.take(lexicon_codes)),
        in_lexicon=in_lexicon[np.append(lexicon_codes, -1)].astype(np.float32),
        spelling_weights=np.zeros((_FEATURE_BUCKETS, len(languages)), np.float32),
        lexicon_weights=np.zeros((len(languages),) * 2, np.float32),
        transitions=np.zeros((len(languages),) * 2, np.float32),
    )
    if text_idx_by_lang:
        _train(model, words, text_idx_by_lang, n_steps, np.random.default_rng(seed))
    return model


def identify_languages(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Predict languages without a shuffle. Returns one row per input row, including duplicates.

    The output has the `keep` columns; ``lang_pred``, the language with the largest expected share
    of the words (ties broken alphabetically); that share as ``score``; and ``segments``, the spans
    of words in one language. A text that is null or has no letters is `UNDETERMINED`, with score 0.
    """
    chunk_bytes = _CHUNK_BYTES_TIMES_LANGUAGES // max(4, len(model.languages))
    return annotate_documents(
        docs, model.identify, PREDICTION_SCHEMA, keep, chunk_bytes
    )


def _words_with_letters(texts: pa.Array) -> Words:
    terms = split_terms(texts)
    return terms.where(pc.match_substring_regex(terms.vocabulary, r"\p{L}"))


def _spelling_features(vocabulary: pa.Array) -> Iterator[Features]:
    """Yield hashed character n-gram, prefix and suffix features, one type and length at a time."""
    lengths = pc.utf8_length(vocabulary).to_numpy().astype(np.int64)
    joined = "".join(vocabulary.to_numpy(zero_copy_only=False))
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    offsets = lengths_to_offsets(lengths)
    word_idx = parent_indices(lengths)
    n_left = offsets[1:][word_idx] - np.arange(len(code_points))
    ngram_hashes = np.zeros(len(code_points), np.uint64)
    for n in range(1, _LONGEST_AFFIX + 1):
        ngram_hashes = combine(ngram_hashes, np.roll(code_points, 1 - n))
        if n <= _LONGEST_NGRAM:
            yield word_idx[n_left >= n], hash_to_bucket(
                ngram_hashes[n_left >= n], _FEATURE_BUCKETS
            )
        long_enough = np.flatnonzero(lengths >= n)
        for side, starts in enumerate(
            (offsets[long_enough], offsets[long_enough + 1] - n)
        ):
            yield long_enough, hash_to_bucket(
                combine(ngram_hashes[starts], side), _FEATURE_BUCKETS
            )


def _train(
    model: LanguageModel,
    words: Words,
    text_idx_by_lang: list[np.ndarray],
    n_steps: int,
    rng: np.random.Generator,
) -> None:
    """Train the model in place, maximizing conditional likelihood on new sequences at each step."""
    spelling_optimizer = AdaGrad(model.spelling_weights, 0.1, damping=1.0)
    lexicon_optimizer = AdaGrad(model.lexicon_weights, 0.3)
    transition_optimizer = AdaGrad(model.transitions, 1.0)
    for _ in range(n_steps):
        codes, labels, lengths = _spliced_sequences(words, text_idx_by_lang, rng)
        vocabulary = words.vocabulary.take(codes)
        word_idx, features = map(np.concatenate, zip(*_spelling_features(vocabulary)))
        in_lexicon = model.lexicon_features(vocabulary)
        scores = model.word_scores([(word_idx, features)], in_lexicon)
        posterior = Posterior(scores, lengths, model.transitions)
        emission_grad = posterior.marginals()
        transition_grad = posterior.transition_counts()
        emission_grad[np.arange(len(labels)), labels] -= 1
        non_initial_idx = np.flatnonzero(concat_ranges(0, lengths))
        np.subtract.at(
            transition_grad, (labels[non_initial_idx - 1], labels[non_initial_idx]), 1
        )
        spelling_optimizer.sparse_step(emission_grad[word_idx], features)
        lexicon_optimizer.step(in_lexicon.T @ emission_grad)
        transition_optimizer.step(transition_grad)


def _spliced_sequences(
    words: Words, text_idx_by_lang: list[np.ndarray], rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Splice word spans from random texts into sequences; return codes, labels and lengths."""
    n_spans = _SEQUENCES_PER_STEP * _RUNS_PER_SEQUENCE
    labels = rng.integers(len(text_idx_by_lang), size=n_spans)
    text_idx = np.array([rng.choice(text_idx_by_lang[label]) for label in labels])
    text_lengths = words.lengths[text_idx]
    lengths = np.minimum(rng.integers(1, _LONGEST_RUN + 1, n_spans), text_lengths)
    starts = words.offsets[text_idx] + rng.integers(text_lengths - lengths + 1)
    sequence_lengths = lengths.reshape(-1, _RUNS_PER_SEQUENCE).sum(axis=1)
    return (
        words.codes[concat_ranges(starts, lengths)],
        np.repeat(labels, lengths),
        sequence_lengths,
    )
