"""Dictionary-encoded tokenization, so that expensive steps run once per distinct word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cambista.llm.arrays import (
    value_counts,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)

TERM_CHARACTERS = r"\p{L}\p{M}\p{N}"


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string's bytes."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


@dataclass(frozen=True)
class Words:
    """Tokenized texts, stored as a ragged array of `codes` into a shared `vocabulary`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, word_lists: pa.Array) -> "Words":
        """Dictionary-encode a column that contains one list of words per text."""
        encoded = word_lists.flatten().dictionary_encode()
        lengths = pc.list_value_length(word_lists).to_numpy()
        codes = encoded.indices.to_numpy().astype(np.int64)
        return cls(encoded.dictionary, codes, lengths_to_offsets(lengths))

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def where(self, mask: pa.Array) -> "Words":
        """Keep only the words whose vocabulary entry is selected by `mask`."""
        vocab_mask = mask.to_numpy(zero_copy_only=False)
        if vocab_mask.all():
            return self
        word_mask = vocab_mask[self.codes]
        codes = lengths_to_offsets(vocab_mask)[self.codes[word_mask]]
        return Words(
            self.vocabulary.filter(mask),
            codes,
            lengths_to_offsets(word_mask)[self.offsets],
        )

    def expand(
        self, values: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand a ragged array with a row per distinct word into one with a row per text."""
        lengths = np.diff(offsets)[self.codes]
        return (
            values[concat_ranges(offsets[self.codes], lengths)],
            lengths_to_offsets(lengths)[self.offsets],
        )

    def take(self, indices: np.ndarray) -> "Words":
        """Return the words of the texts at the given indices."""
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        return Words(
            self.vocabulary,
            self.codes[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths),
        )

    def counts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, word code and frequency of each distinct (text, word) pair."""
        pairs, frequencies = value_counts(
            parent_indices(self.lengths) << 32 | self.codes
        )
        return pairs >> 32, pairs & 0xFFFFFFFF, frequencies

    def text_counts(self) -> np.ndarray:
        """Return the document frequency of each vocabulary entry."""
        return np.bincount(self.counts()[1], minlength=len(self.vocabulary))


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, dropping empty words."""
    return _drop_empty_words(Words.of(pc.ascii_split_whitespace(texts)))


def split_terms(texts: pa.Array) -> Words:
    """Tokenize texts into lowercase runs of Unicode letters, marks and digits."""
    words = Words.of(pc.ascii_split_whitespace(texts))
    parts = pc.split_pattern_regex(
        pc.utf8_lower(words.vocabulary), f"[^{TERM_CHARACTERS}]+"
    )
    terms = _drop_empty_words(Words.of(parts))
    return Words(terms.vocabulary, *words.expand(terms.codes, terms.offsets))


def _drop_empty_words(words: Words) -> Words:
    return words.where(pc.not_equal(words.vocabulary, ""))
