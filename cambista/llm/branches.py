"""Suffix tree contexts outside the trunk, which are too numerous to fit in a single task.

A *branch* is the subtree rooted at a context just outside the trunk. A *path* is a record holding a
``token``, the longest trunk ``state`` preceding it, and the ``older`` tokens before that state
(newest first, zero-padded). Tokens are stored as compact IDs; see `Contexts.expand`. Functions that
aggregate counts need all paths of a branch to be co-located, each with its occurrence count ``n``.
"""

from collections.abc import Callable, Iterator

import numpy as np

from cambista.llm.arrays import (
    hash_to_bucket,
    combine,
    sort_with_indices,
    find_sorted_hashes,
    factorize,
    run_offsets,
    segment_sums,
)
from cambista.llm.contexts import Contexts, Smoothing, Tokens
from cambista.llm.parcels import Records


def path_dtype(max_depth: int, **fields: str) -> np.dtype:
    """Return the structured dtype of a path record with the given extra fields."""
    return np.dtype(
        [
            ("token", "u8"),
            ("older", "u8", (max_depth,)),
            *fields.items(),
            ("state", "i4"),
        ]
    )


def extract_branch_paths(
    tokens: Tokens,
    positions: np.ndarray,
    trunk: Contexts,
    max_depth: int,
    key_filter: Callable[[np.ndarray], np.ndarray] | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Extract the path fields for the given token positions.

    Returns the token ID and longest trunk state of each position, the indices of the contexts that
    extend past the trunk, and their ``older`` tokens. Each path is extended as far as possible, or
    until `key_filter` rejects its context key.
    """
    states, vocab_ids = trunk.longest_states(tokens, positions)
    depths = trunk.depths.take(states)
    token_ids = vocab_ids.take(tokens.codes.take(positions))
    remaining = tokens.reaches(max_depth).take(positions) - depths
    branch_rows = np.flatnonzero(remaining > 0)
    remaining, starts = (
        remaining.take(branch_rows),
        (positions - depths).take(branch_rows) - 1,
    )
    if not key_filter:
        older = np.empty((max_depth, len(branch_rows)), np.uint64)
        for step, column in enumerate(older):
            vocab_ids.take(
                tokens.codes.take(starts - step, mode="wrap"), out=column, mode="clip"
            )
            column *= remaining > step
        return token_ids, states, branch_rows, older
    values = vocab_ids.take(tokens.codes.take(starts))
    keys = combine(states.take(branch_rows), values)
    matches = np.flatnonzero(key_filter(keys))
    branch_rows, remaining, starts, keys = (
        arr.take(matches) for arr in (branch_rows, remaining, starts, keys)
    )
    older = np.zeros((max_depth, len(branch_rows)), np.uint64)
    rows = np.arange(len(branch_rows))
    older[:1] = values.take(matches)
    for step, column in enumerate(older[1:], 1):
        active = np.flatnonzero(remaining.take(rows) > step)
        rows = rows.take(active)
        values = vocab_ids.take(tokens.codes.take(starts.take(rows) - step))
        keys = combine(keys.take(active), values)
        matches = np.flatnonzero(key_filter(keys))
        rows, keys = rows.take(matches), keys.take(matches)
        column[rows] = values.take(matches)
    return token_ids, states, branch_rows, older


def context_keys(paths: Records) -> Iterator[np.ndarray]:
    """Yield the distinct context keys of the paths at each level below the trunk."""
    rows, keys = np.arange(len(paths)), paths["state"]
    for older in paths["older"]:
        rows, keys = _extend_contexts(rows, keys, older)
        yield factorize(keys.take(run_offsets(keys)[:-1]))[0]


def bloom_filter_bits(keys: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the Bloom filter word index and two-bit mask for each key."""
    signed = keys.view(np.int64)
    return hash_to_bucket(keys, n_words), 1 << (signed & 63) | 1 << (signed >> 6 & 63)


def branch_keys(paths: Records, trunk: Contexts) -> np.ndarray:
    """Return the key of each path's branch root, hashed the same way as in `Contexts`."""
    return combine(trunk.keys[paths["state"]], trunk.expand(first_branch_token(paths)))


def first_branch_token(paths: Records) -> np.ndarray:
    """Return the first token outside the trunk for each path."""
    return paths["older"][:1].ravel()


def frequent_paths(paths: Records, min_count: int) -> tuple[Records, Records]:
    """Truncate unaggregated paths to the contexts that occur at least `min_count` times.

    Returns the singleton paths (whose token follows its branch only once) sorted by branch, and the
    remaining paths with duplicates aggregated into counts.
    """
    keys, rows = _frequent_keys(
        combine(paths["state"], first_branch_token(paths)), min_count
    )
    tokens = paths["token"].take(rows)
    states = paths["state"].take(rows)
    is_repeated = np.zeros(len(rows), bool)
    is_repeated[_frequent_keys(combine(keys, tokens), 2)[1]] = True
    older = np.zeros((len(paths["older"]), len(rows)), np.uint64)
    indices = np.arange(len(rows))
    older[:1] = first_branch_token(paths).take(rows)
    for column, source_column in zip(older[1:], paths["older"][1:]):
        values = source_column.take(rows.take(indices))
        active = np.flatnonzero(values != 0)
        keys, frequent = _frequent_keys(combine(keys, values).take(active), min_count)
        frequent = active.take(frequent)
        indices = indices.take(frequent)
        column[indices] = values.take(frequent)
    paths = paths.having(
        token=tokens, older=older, n=np.ones_like(states), state=states
    )
    return paths.compress(~is_repeated), _merged(paths.compress(is_repeated))


def divergent_paths(
    paths: Records, probs: np.ndarray, min_divergence: float, discount: float
) -> Records:
    """Prune paths to the contexts that diverge from their parent or have a descendant that does.

    `probs` holds P(token | state) for the leading paths, as in `Transitions.divergences`. The token
    of every remaining path must follow its branch only once, so that its probability cancels out.
    The output is grouped by branch for better compression.
    """
    probs, level_results = probs.copy(), []
    rows, keys = np.arange(len(paths)), paths["state"]
    for older in paths["older"]:
        rows, keys = _extend_contexts(rows, keys, older)
        scored_rows = rows[: np.searchsorted(rows, len(probs))]
        n = paths["n"].take(scored_rows)
        parent_probs = probs.take(scored_rows)
        level = _TreeLevel(keys, paths["token"].take(scored_rows), n, discount)
        nodes = level.nodes[: len(scored_rows)]
        smoothing = level.smoothing
        probs[scored_rows] = child_probs = smoothing.below_root(
            level.path_counts(), nodes, parent_probs, 1
        )
        ratios = smoothing.below_root(
            np.ones(1), np.arange(len(level.contexts)), np.ones(1), 1
        )
        divergences = level.n_lone * np.log(np.where(level.n_lone > 0, ratios, 1))
        divergences += np.bincount(
            nodes, n * np.log(child_probs / parent_probs), len(divergences)
        )
        level_results.append(
            (rows, level.nodes, divergences > min_divergence * smoothing.totals)
        )
    lengths = np.zeros(len(paths), np.min_scalar_type(len(level_results)))
    order = np.arange(0)
    for rows, nodes, keep_mask in reversed(level_results):
        current_lengths = _at(lengths, rows)
        keep_mask[nodes.compress(current_lengths > 0)] = True
        lengths[rows] = current_lengths + keep_mask.take(nodes)
    if level_results:
        nonempty_rows = np.flatnonzero(lengths > 0)
        order = nonempty_rows.take(
            sort_with_indices(level_results[0][1].take(nonempty_rows))[1]
        )
    return _shortened(paths, order, lengths.take(order))


def predict_in_branches(
    paths: Records, queries: Records, discount: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms of ``prob + weight * P(token | state)``, each query token's probability."""
    probs = np.zeros(len(queries))
    weights = np.ones(len(queries))
    rows = np.arange(len(queries))
    keys = queries["state"]
    path_rows = np.arange(len(paths))
    path_keys = paths["state"]
    for path_older, query_older in zip(paths["older"], queries["older"]):
        path_rows, path_keys = _extend_contexts(path_rows, path_keys, path_older)
        rows, keys = _extend_contexts(rows, keys, query_older)
        level = _TreeLevel(
            path_keys,
            _at(paths["token"], path_rows),
            _at(paths["n"], path_rows),
            discount,
        )
        nodes = find_sorted_hashes(keys, level.contexts)
        matches = np.flatnonzero(nodes >= 0)
        rows = rows.take(matches)
        keys = keys.take(matches)
        nodes = nodes.take(matches)
        pairs = find_sorted_hashes(
            combine(keys, queries["token"].take(rows)), level.pairs
        )
        probs[rows] = level.smoothing.below_root(
            np.append(level.counts, 0)[pairs], nodes, probs[rows]
        )
        weights[rows] = level.smoothing.below_root(np.zeros(1), nodes, weights[rows])
    return probs, weights


class _TreeLevel:
    """The `contexts` at one level below the trunk and their (context, next token) `pairs`.

    The leading keys align with `tokens` and the counts `n`. Each remaining key is a singleton: it
    represents a distinct token that occurs once.
    """

    def __init__(
        self, keys: np.ndarray, tokens: np.ndarray, n: np.ndarray, discount: float
    ):
        # Paths that share a context are usually contiguous, so factorize one key per run.
        runs = run_offsets(keys)
        self.contexts, nodes = factorize(keys.take(runs[:-1]))
        self.nodes, n_contexts = nodes.repeat(np.diff(runs)), len(self.contexts)
        pairs, self._order = sort_with_indices(combine(keys[: len(n)], tokens))
        self._runs = run_offsets(pairs)
        starts = self._runs[:-1]
        self.pairs, self.counts = pairs.take(starts), segment_sums(
            n.take(self._order), self._runs
        )
        pair_nodes = self.nodes.take(self._order.take(starts))
        self.n_lone = np.bincount(self.nodes[len(n) :], minlength=n_contexts)
        totals = np.bincount(pair_nodes, self.counts, n_contexts) + self.n_lone
        n_distinct = np.bincount(pair_nodes, minlength=n_contexts) + self.n_lone
        self.smoothing = Smoothing(totals, n_distinct, discount)

    def path_counts(self) -> np.ndarray:
        """Return the (context, token) pair count for each input token, in input order."""
        counts = np.empty(len(self._order), np.int64)
        counts[self._order] = self.counts.repeat(np.diff(self._runs))
        return counts


def _at(column: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Select values by strictly increasing row index, avoiding a copy if all rows are selected."""
    return column if len(rows) == len(column) else column.take(rows)


def _extend_contexts(
    rows: np.ndarray, keys: np.ndarray, older: np.ndarray
) -> tuple[np.ndarray, ...]:
    older = _at(older, rows)
    if not (is_token := older != 0).all():
        active = np.flatnonzero(is_token)
        rows = rows[active]
        keys = keys[active]
        older = older[active]
    return rows, combine(keys, older)


def _frequent_keys(keys: np.ndarray, min_count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys that occur at least `min_count` times and their original indices."""
    keys, order = sort_with_indices(keys)
    span = min(max(min_count - 1, 0), len(keys))
    # Equal keys `span` apart enclose a frequent run; fill in its mask with doubling steps.
    is_frequent = np.zeros(len(keys), bool)
    n_marked = 1
    is_frequent[span:] = keys[span:] == keys[: len(keys) - span]
    while step := min(n_marked, span + 1 - n_marked):
        is_frequent[:-step] |= is_frequent[step:]
        n_marked += step
    frequent = np.flatnonzero(is_frequent)
    return keys.take(frequent), order.take(frequent)


def _shortened(paths: Records, rows: np.ndarray, lengths: np.ndarray) -> Records:
    """Select the paths at `rows` and truncate their older tokens to `lengths`."""
    older = np.zeros((len(paths["older"]), len(rows)), np.uint64)
    for depth, (column, source_column) in enumerate(zip(older, paths["older"])):
        active = np.flatnonzero(lengths > depth)
        column[active] = source_column.take(_at(rows, active))
    other_fields = {
        name: paths[name].take(rows) for name in paths.dtype.names if name != "older"
    }
    return paths.having(older=older, **other_fields)


def _merged(paths: Records) -> Records:
    deepest_keys = np.zeros(len(paths), np.uint64)
    rows = np.arange(len(paths))
    keys = paths["state"]
    for older in paths["older"]:
        rows, keys = _extend_contexts(rows, keys, older)
        deepest_keys[rows] = keys
    keys, order = sort_with_indices(combine(deepest_keys, paths["token"]))
    runs = run_offsets(keys)
    return paths.take(order.take(runs[:-1])).having(n=np.diff(runs))
