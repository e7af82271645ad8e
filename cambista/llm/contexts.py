"""Probabilistic suffix tree nodes and their smoothed next-token probabilities.

A *state* is a context: the tokens before a position, read backwards. State 0 is the empty context,
and a state's parent is the same context without its oldest token. Tokens are 64-bit hashes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cambista.llm.arrays import (
    combine,
    sort_with_indices,
    find_sorted_hashes,
    factorize,
    parent_indices,
    concat_ranges,
    run_offsets,
    sum_by_key,
    unmix,
)
from cambista.llm.parcels import pack, records, unpack
from cambista.llm.words import hash_strings, split_words

# Words are never empty, so the empty string is a safe end-of-text sentinel.
_END_TOKEN = ""
_CODE_DTYPE = np.dtype([("code", "i8")])


class Tokens:
    """ASCII-lowercased word tokens for a batch of texts, with an end token after each text.

    The end token also precedes a text's first word, and contexts never extend past it.
    """

    def __init__(self, texts: pa.Array):
        words = split_words(pc.ascii_lower(texts))
        self.hashes = np.append(
            hash_strings(words.vocabulary), hash_strings(pa.array([_END_TOKEN]))
        )
        self.codes = np.insert(words.codes, words.offsets[1:], len(words.vocabulary))
        self.lengths = words.lengths + 1

    def packed(self) -> tuple[bytes, bytes]:
        """Serialize the hashes and codes in the format that `StoredTokens` reads."""
        return self.hashes.tobytes(), pack(records(_CODE_DTYPE, self.codes))

    def reaches(self, max_depth: int) -> np.ndarray:
        """Return the maximum context length, in tokens, at each position."""
        max_lengths = np.full(
            len(self.codes) + max_depth, max_depth, np.min_scalar_type(max_depth)
        )
        starts = np.cumsum(self.lengths) - self.lengths
        for n_words in reversed(range(max_depth - 1)):
            max_lengths[starts + n_words] = n_words + 1
        return max_lengths[: len(self.codes)]

    def frequent_contexts(self, max_depth: int, epsilon: float) -> list[np.ndarray]:
        """Return the key, parent key, depth and approximate count of each frequent context.

        Counts are underestimated by at most `epsilon` times the number of tokens. This drops rare
        contexts before the shuffle, and the same relative error bound holds for counts summed
        across chunks. The root count is exact.
        """
        max_error = int(epsilon * len(self.codes))
        levels = [([0], [0], [0], [len(self.codes)])]
        bits = len(self.hashes).bit_length()
        is_word = self.codes != len(self.hashes) - 1
        counts, parents = np.bincount(self.codes), np.zeros_like(self.hashes)
        # Each position represents the context that ends with its token.
        context_ids = self.codes.copy()
        is_frequent = (counts > max_error).take(self.codes)
        keys = combine(parents, self.hashes)
        for depth in range(1, max_depth + 1):
            if depth > 1:
                # Apriori pruning: a context can be frequent only if its prefix and suffix are.
                ends = np.flatnonzero(is_frequent & np.roll(is_frequent, 1) & is_word)
                older = self.codes.take(ends - (depth - 1))
                pairs, order = sort_with_indices(context_ids.take(ends) << bits | older)
                runs = run_offsets(pairs)
                frequent = np.flatnonzero(np.diff(runs) > max_error)
                starts, counts = runs[frequent], runs[frequent + 1] - runs[frequent]
                parents = keys[pairs[starts] >> bits]
                keys = combine(parents, self.hashes[pairs[starts] & (1 << bits) - 1])
                ends = ends[order[concat_ranges(starts, counts)]]
                is_frequent = np.zeros_like(is_word)
                is_frequent[ends], context_ids[ends] = True, parent_indices(counts)
            level = (
                keys.view(np.int64),
                parents.view(np.int64),
                np.full(len(keys), depth),
            )
            frequent = np.flatnonzero(counts > max_error)
            levels.append(
                [column.take(frequent) for column in (*level, counts - max_error)]
            )
        return [np.concatenate(column) for column in zip(*levels)]


class StoredTokens(Tokens):
    """Tokens deserialized from storage, which is much faster than re-tokenizing the texts."""

    def __init__(self, hashes: bytes, codes: bytes):
        self.hashes = np.frombuffer(hashes, np.uint64)
        self.codes = unpack(codes, _CODE_DTYPE)["code"]
        self.lengths = np.diff(
            np.flatnonzero(self.codes == len(self.hashes) - 1), prepend=-1
        )


@dataclass(frozen=True)
class Contexts:
    """A set of contexts that includes all their ancestors, sorted by depth and signed key."""

    keys: np.ndarray
    parents: np.ndarray
    depths: np.ndarray

    def after(self, tokens: np.ndarray) -> np.ndarray:
        """Return the depth-1 state for each token, or the root if it has none."""
        return self._find(combine(np.zeros_like(tokens), tokens), 1) + 1

    def expand(self, token_ids: np.ndarray) -> np.ndarray:
        """Decode token IDs to hashes. An ID is the token's state if it has one, else its hash."""
        hashes = unmix(self.keys[self.depths <= 1])
        # Each XOR mask maps a state to its token hash; the trailing zero leaves hashes unchanged.
        xor_masks = np.append(
            hashes ^ np.arange(len(hashes), dtype=np.uint64), np.uint64(0)
        )
        return (
            xor_masks.take(np.minimum(token_ids, len(hashes)).view(np.int64))
            ^ token_ids
        )

    def _find(self, keys: np.ndarray, depth: int) -> np.ndarray:
        """Return the index of each key among the contexts at `depth`, or -1 if not found."""
        start, end = np.searchsorted(self.depths, [depth, depth + 1])
        return find_sorted_hashes(
            keys.view(np.int64), self.keys[start:end].view(np.int64)
        )

    def newest_tokens(self) -> np.ndarray:
        """Return the most recent token of each state. The value for the root is undefined."""
        states = np.arange(len(self.keys))
        for _ in range(self.depths[-1] - 1):
            states = np.where(self.depths[states] > 1, self.parents[states], states)
        return unmix(self.keys[states])

    def longest_states(
        self, tokens: Tokens, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the longest matching context before each position and each distinct token's ID."""
        unigram_states = self.after(tokens.hashes)
        states = unigram_states.take(tokens.codes.take(positions - 1))
        is_parent = np.zeros(len(self.keys), bool)
        is_parent[self.parents[self.depths > 1]] = True
        rows = np.flatnonzero(is_parent.take(states))
        for depth in range(2, self.depths[-1] + 1):
            older = tokens.hashes.take(tokens.codes.take(positions.take(rows) - depth))
            indices = self._find(
                combine(self.keys.take(states.take(rows)), older), depth
            )
            matches = np.flatnonzero(indices >= 0)
            rows = rows.take(matches)
            children = indices.take(matches) + np.searchsorted(self.depths, depth)
            states[rows] = children
            rows = rows.compress(is_parent.take(children))
        return states, np.where(
            unigram_states > 0, unigram_states.view(np.uint64), tokens.hashes
        )

    def pruned_to(self, is_selected: np.ndarray) -> np.ndarray:
        """Map each state to its longest suffix that is selected or has a selected descendant."""
        keep_mask = is_selected.copy()
        states = np.arange(len(is_selected))
        for depth in range(self.depths[-1], 0, -1):
            keep_mask[self.parents[keep_mask & (self.depths == depth)]] = True
        for _ in range(self.depths[-1]):
            states = np.where(keep_mask[states], states, self.parents[states])
        return states


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters: total and distinct next-token counts per state, and the discount."""

    totals: np.ndarray
    n_distinct: np.ndarray
    discount: float

    def at_root(self, counts: np.ndarray, left_out: int = 0) -> np.ndarray:
        """Apply add-half smoothing, with one extra pseudocount shared by all unknown tokens."""
        denominator = self.totals[0] - left_out + 0.5 * (self.n_distinct[0] + 1)
        return (counts - left_out + 0.5) / denominator

    def below_root(
        self,
        counts: np.ndarray,
        states: np.ndarray,
        parent_probs: np.ndarray,
        left_out: int = 0,
    ) -> np.ndarray:
        """Apply absolute discounting, interpolated with the parent's distribution."""
        totals = self.totals[states] - left_out
        n_distinct = self.n_distinct[states] - left_out * (counts == 1)
        discounted = np.maximum(counts - left_out - self.discount, 0)
        probs = (discounted + self.discount * n_distinct * parent_probs) / np.maximum(
            totals, 1
        )
        return np.where(totals > 0, probs, parent_probs)


class Transitions:
    """Per-context counts for a set of tokens, rolled up from their counts at the longest states."""

    def __init__(
        self, contexts: Contexts, tokens: np.ndarray, states: np.ndarray, n: np.ndarray
    ):
        self._contexts = contexts
        self._bits = len(contexts.keys).bit_length()
        self._mask = (1 << self._bits) - 1
        # Counts for the same token are usually contiguous, so factorize one token per run.
        runs = run_offsets(tokens)
        self._tokens, token_codes = factorize(tokens[runs[:-1]])
        pairs = token_codes.repeat(np.diff(runs)) << self._bits | states
        self._levels = []
        level = (pairs[:0], n[:0])
        depths = contexts.depths[states]
        for depth in range(contexts.depths[-1], -1, -1):
            rows = np.flatnonzero(depths == depth)
            level = sum_by_key(
                np.append(pairs[rows], self._shortened(level[0])),
                np.append(n[rows], level[1]),
            )
            self._levels.insert(0, level)

    def counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and count of every transition."""
        pairs, counts = map(np.concatenate, zip(*self._levels))
        return pairs & self._mask, counts

    def divergences(self, smoothing: Smoothing) -> np.ndarray:
        """Return ``count * log(p_state / p_parent)`` for each transition, ordered as in `counts`.

        Summed over a state and divided by its total, this is the state's Kullback-Leibler
        divergence from its parent. Probabilities are leave-one-out estimates; otherwise
        sparse counts would make every context seem informative.
        """
        parent_pairs, counts = self._levels[0]
        probs = smoothing.at_root(counts, left_out=1)
        terms = [np.zeros(len(counts))]
        for pairs, counts in self._levels[1:]:
            if len(terms) == 1:
                parent_probs = probs.take(pairs >> self._bits)
            else:
                parent_probs = probs[
                    np.searchsorted(parent_pairs, self._shortened(pairs))
                ]
            probs = smoothing.below_root(
                counts, pairs & self._mask, parent_probs, left_out=1
            )
            terms.append(counts * np.log(probs / parent_probs))
            parent_pairs = pairs
        return np.concatenate(terms)

    def predict(
        self,
        smoothing: Smoothing,
        tokens: np.ndarray,
        states: np.ndarray,
        left_out: int = 0,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's unigram count and its probability given the corresponding state."""
        pairs, inverse = factorize(
            (find_sorted_hashes(tokens, self._tokens) + 1) << self._bits | states
        )
        # Unknown tokens get code -1, which indexes the appended zero count.
        pairs -= 1 << self._bits
        unigram_counts = np.append(self._levels[0][1], 0)[pairs >> self._bits]
        depths = self._contexts.depths[pairs & self._mask]
        steps = []
        for depth in range(len(self._levels) - 1, 0, -1):
            rows = np.flatnonzero(depths >= depth)
            query_pairs, (level_pairs, counts) = pairs[rows], self._levels[depth]
            indices, is_known = _search_sorted(query_pairs, level_pairs)
            steps.append(
                (
                    rows,
                    np.append(counts, 0)[indices] * is_known,
                    query_pairs & self._mask,
                )
            )
            pairs[rows] = self._shortened(query_pairs)
        probs = smoothing.at_root(unigram_counts, left_out)
        for rows, counts, states in reversed(steps):
            probs[rows] = smoothing.below_root(counts, states, probs[rows], left_out)
        return unigram_counts[inverse], probs[inverse]

    def _shortened(self, pairs: np.ndarray) -> np.ndarray:
        return pairs & ~self._mask | self._contexts.parents[pairs & self._mask]


def _search_sorted(
    keys: np.ndarray, sorted_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's insertion index in `sorted_keys` and whether the key is present."""
    indices = np.searchsorted(sorted_keys, keys)
    padded = np.append(sorted_keys, sorted_keys.dtype.type(0))
    return indices, (padded[indices] == keys) & (indices < len(sorted_keys))
