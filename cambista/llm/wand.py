"""A per-shard inverted index with exact BM25 search and block-max WAND pruning.

Documents are numbered within the shard and grouped into blocks, and each long posting list stores
its maximum score per block. Search scans the blocks with a per-query threshold: the k-th best score
so far. Short lists advance by document (deep moves), while long lists advance only by block
(shallow moves). A block contains a *pivot* if its short-list postings plus its long-list block
maxima reach the threshold. For a long query, the summed maxima far exceed what a short document can
score, so they are capped at the block's *mass*: the highest total that any of its documents scores
across all long lists. Long lists are read only for blocks that contain a pivot.

Pruning uses *impacts*: scores quantized upward to small integers, which are fast to add. Documents
whose impacts reach the threshold are scored exactly and used to raise it. Each step is vectorized
over a whole block and a batch of queries, since a numpy call per posting would be too slow.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cambista.llm.arrays import (
    find_indices,
    sort_with_indices,
    downcast,
    factorize,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from cambista.llm.corpus import CHUNK_BYTES, Columns, iter_chunks
from cambista.llm.shards import best_hits
from cambista.llm.words import hash_strings, split_terms

BLOCK_DOCS = 128
# Term scores are rounded to this unit so that sums are exact and identical documents tie exactly.
SCORE_UNIT = 2.0**-32

# Batch sizes that keep each step's arrays within the CPU cache.
_QUERIES_AT_ONCE = 1024
_ROWS_AT_ONCE = 4096
_POSTINGS_AT_ONCE = 1 << 16
# Short lists are stored in padded rows of this width: copying rows beats gathering elements.
_ROW_POSTINGS = 8
# A list is long if it covers this fraction of the shard. The longest lists are stored in a dense
# table limited to this many cells.
_LONG_SHARE, _LONG_CELLS = 1 / 40, 16_000_000
# Multiplications a matrix product performs in the time of one lookup, and its operand size limit.
_PRODUCTS_PER_LOOK_UP = 64
_FACTOR_CELLS = 2_000_000
_STACKED_BLOCKS, _TRIAL_STEP = 4, 32
_WIDE_TERMS = 512
_MAX_KINDS = 16
_ALIKE_COSINE = 0.35


@dataclass(frozen=True)
class InvertedIndex:
    """Posting lists of documents and term frequencies, one per hash in the sorted `terms`."""

    doc_ids: np.ndarray
    doc_lengths: np.ndarray
    terms: np.ndarray
    list_lengths: np.ndarray
    docs: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def of(cls, doc_ids: np.ndarray, texts: pa.Array) -> "InvertedIndex":
        """Index whole texts, numbering similar ones consecutively to keep block maxima low."""
        chunks = map(
            _count_terms, iter_chunks(texts, pc.binary_length(texts), CHUNK_BYTES)
        )
        lengths, n_distinct, frequencies, vocabularies, codes = zip(*chunks)
        lengths, n_distinct, frequencies = map(
            np.concatenate, (lengths, n_distinct, frequencies)
        )
        terms, term_ids = factorize(np.concatenate(vocabularies))
        term_ids = np.split(
            downcast(term_ids),
            lengths_to_offsets([len(vocab) for vocab in vocabularies])[1:],
        )
        list_ids = np.concatenate(
            [ids[chunk_codes] for ids, chunk_codes in zip(term_ids, codes)]
        )
        list_lengths = np.bincount(list_ids, minlength=len(terms)).astype(np.int32)
        order = np.lexsort(
            (-n_distinct, _cluster_documents(n_distinct, list_ids, list_lengths))
        )
        docs = downcast(np.argsort(order)).repeat(n_distinct)
        postings = np.arange(len(list_ids))
        postings |= list_ids.astype(np.int64) << 32
        postings.sort()
        postings &= 0xFFFFFFFF
        docs = docs[postings]
        frequencies = frequencies[postings]
        return cls(
            doc_ids[order], lengths[order], terms, list_lengths, docs, frequencies
        )


@dataclass(frozen=True)
class QueryBlock:
    """A batch of queries, stored as a ragged array of `codes` into its distinct `terms`."""

    query_ids: np.ndarray
    lengths: np.ndarray
    codes: np.ndarray
    terms: np.ndarray
    idfs: np.ndarray
    """Each term's inverse document frequency in the whole corpus."""
    floors: np.ndarray | float = 0.0
    """Per-query minimum score for a hit, already reached by enough documents in other shards."""


@dataclass(frozen=True)
class Bm25:
    """The BM25 scoring function, using the corpus-wide average document length."""

    average_length: float
    k1: float
    b: float

    def scores(
        self, idfs: np.ndarray, frequencies: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return each posting's score contribution in multiples of `SCORE_UNIT` (at least one)."""
        length_norm = self.k1 * (1 - self.b + self.b * lengths / self.average_length)
        return np.ceil(
            idfs
            * frequencies
            * (self.k1 + 1)
            / (frequencies + length_norm)
            / SCORE_UNIT
        )


@dataclass(frozen=True)
class _LongPostingLists:
    """One padded row of long-list ids per query, sorted by descending `counts`."""

    numbers: np.ndarray
    counts: np.ndarray

    def sums(self, table: np.ndarray, queries: np.ndarray) -> np.ndarray:
        """Sum the rows of `table` that correspond to each query's long lists."""
        sums = np.zeros((len(queries), table.shape[1]), table.dtype)
        start = 0
        while start < len(queries) and (n := int(self.counts[queries[start]])):
            end = start + max(_ROWS_AT_ONCE // n, 8)
            rows = table.take(
                self.numbers[queries[start:end], :n].T, axis=0, mode="clip"
            )
            np.add.reduce(rows, axis=0, dtype=table.dtype, out=sums[start:end])
            start = end
        return sums


class Searcher:
    """Top-k search over one shard, scoring only the posting lists that a query block needs."""

    def __init__(self, index: InvertedIndex, block: QueryBlock, bm25: Bm25):
        self._doc_ids, self._block = index.doc_ids, block
        self._n_blocks = -(-len(index.doc_ids) // BLOCK_DOCS)
        self._width = self._n_blocks * BLOCK_DOCS
        self._query_starts = lengths_to_offsets(block.lengths)
        list_ids = np.searchsorted(index.terms, block.terms)
        matched = np.flatnonzero(np.append(index.terms, 0)[list_ids] == block.terms)
        matched = matched[list_ids[matched] < len(index.terms)]
        # Number lists by descending length. All missing terms map to a final, empty sentinel list.
        matched = matched[sort_with_indices(-index.list_lengths[list_ids[matched]])[1]]
        term_to_list = np.full(len(block.terms), len(matched), np.int32)
        term_to_list[matched] = np.arange(len(matched))
        self._query_lists = term_to_list[block.codes]
        lengths = np.append(index.list_lengths[list_ids[matched]], 0)
        docs, scores = _scored_postings(
            index, list_ids[matched], block.idfs[matched], bm25
        )
        self._lay_out_documents(lengths, docs, scores)
        impacts = self._as_impacts(scores).astype(self._impact_type)
        n_long = np.count_nonzero(lengths >= _LONG_SHARE * self._width)
        self._n_long = n_long = min(n_long, _LONG_CELLS // self._width)
        split = lengths[:n_long].sum()
        self._lay_out_long_lists(lengths[:n_long], docs[:split], impacts[:split])
        lengths[:n_long] = 0
        self._lay_out_short_lists(lengths, docs[split:], impacts[split:])
        self.n_blocks_read = 0
        """The number of (query, block) pairs for which the long lists were read."""

    def top_k(self, k: int, skip_own_id: bool) -> Iterator[Columns]:
        """Yield query ids, document ids and scores for each query's top `k` hits in this shard."""
        block = self._block
        min_scores = np.broadcast_to(
            np.maximum(block.floors / SCORE_UNIT, 1), len(block.lengths)
        )
        order = np.argsort(block.lengths, kind="stable")
        for start in range(0, len(order), _QUERIES_AT_ONCE):
            queries, long_lists = self._long_lists_of(
                order[start : start + _QUERIES_AT_ONCE]
            )
            self_docs = find_indices(
                block.query_ids[queries], self._doc_ids[: None if skip_own_id else 0]
            )
            top_scores = min_scores[queries, None].astype(np.int64).repeat(k, axis=1)
            hits = self._walk_blocks(queries, long_lists, self_docs, top_scores)
            queries, docs, scores = np.hstack([np.empty((3, 0), np.int64), *hits])
            yield best_hits(
                block.query_ids[queries], self._doc_ids[docs], scores * SCORE_UNIT, k
            )

    def _walk_blocks(
        self,
        queries: np.ndarray,
        long_lists: _LongPostingLists,
        self_docs: np.ndarray,
        top_scores: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Yield each block's hits, updating `top_scores` in place (column 0 is the threshold)."""
        short_sums = self._read_short_lists(queries).reshape(
            len(queries), self._n_blocks, BLOCK_DOCS
        )
        maxima = long_lists.sums(self._block_maxima, np.arange(len(queries)))
        upper_bounds = (
            short_sums.max(axis=2) + np.minimum(maxima, self._masses)
        ).T.copy()
        starts = np.arange(0, self._n_blocks, _STACKED_BLOCKS)
        for start in starts[
            np.argsort(-np.maximum.reduceat(self._masses, starts), kind="stable")
        ]:
            thresholds = self._as_impacts(top_scores[:, 0])
            is_pivot = upper_bounds[start : start + _STACKED_BLOCKS] >= thresholds
            self._rule_out(is_pivot, start, long_lists, short_sums, thresholds)
            for block_id, is_candidate in enumerate(is_pivot, start):
                thresholds = self._as_impacts(top_scores[:, 0])
                pivots = np.flatnonzero(
                    is_candidate & (upper_bounds[block_id] >= thresholds)
                )
                self.n_blocks_read += len(pivots)
                impacts = (
                    long_lists.sums(self._long_impacts[block_id], pivots)
                    + short_sums[pivots, block_id]
                )
                has_self_doc = self_docs[pivots] // BLOCK_DOCS == block_id
                impacts[has_self_doc, self_docs[pivots[has_self_doc]] % BLOCK_DOCS] = 0
                meets_threshold = impacts.max(axis=1) >= thresholds[pivots]
                if len(rows := pivots[meets_threshold]):
                    top_scores[rows], hits = self._settle(
                        queries[rows],
                        block_id,
                        impacts[meets_threshold],
                        top_scores[rows],
                    )
                    yield hits

    def _rule_out(
        self,
        is_pivot: np.ndarray,
        first_block: int,
        long_lists: _LongPostingLists,
        short_sums: np.ndarray,
        thresholds: np.ndarray,
    ) -> None:
        """Prune pivots using the element-wise maxima of adjacent blocks, then recurse on each half.

        Each maximum bounds a few documents, and reading the maxima costs as much as reading one
        block. They are tested on a sample of queries, and applied to the rest only if they save
        more than they cost.
        """
        blocks = slice(first_block, first_block + len(is_pivot))
        rows = np.flatnonzero(is_pivot.sum(axis=0) > 1)
        if len(rows) < _TRIAL_STEP:
            return
        if self._totals[blocks].sum() <= np.iinfo(self._impact_type).max:
            maxima = self._long_impacts[blocks].max(axis=0)
            is_sampled = np.arange(len(rows)) % _TRIAL_STEP == _TRIAL_STEP // 2
            for subset in (rows[is_sampled], rows[~is_sampled]):
                upper_bounds = (
                    short_sums[subset, blocks]
                    + long_lists.sums(maxima, subset)[:, None]
                )
                is_pruned = is_pivot[:, subset] & (
                    upper_bounds.max(axis=2).T < thresholds[subset]
                )
                is_pivot[:, subset] ^= is_pruned
                if is_pruned.sum() < max(len(is_pivot) / 2, 1) * len(subset):
                    break
        half = len(is_pivot) // 2
        self._rule_out(is_pivot[:half], first_block, long_lists, short_sums, thresholds)
        self._rule_out(
            is_pivot[half:], first_block + half, long_lists, short_sums, thresholds
        )

    def _as_impacts(self, scores: np.ndarray) -> np.ndarray:
        return (scores + (self._unit - 1)) // self._unit

    def _lay_out_documents(
        self, lengths: np.ndarray, docs: np.ndarray, scores: np.ndarray
    ) -> None:
        """Build a forward index of exact scores and choose an impact scale that cannot overflow."""
        doc_order = np.argsort(docs, kind="stable")
        self._lists = (
            np.arange(len(lengths), dtype=np.int32).repeat(lengths).take(doc_order)
        )
        self._scores = scores.take(doc_order)
        self._n_postings = np.bincount(docs, minlength=self._width)
        self._doc_starts = lengths_to_offsets(self._n_postings)
        self._by_list = np.zeros(len(lengths), np.int64)
        totals = np.bincount(docs, scores, self._width)
        self._most = totals.max()
        _check_overflow(self._most)
        max_roundoff = int(self._n_postings.max())
        self._impact_type = np.uint16 if max_roundoff < 1 << 14 else np.uint32
        self._unit = (
            int(self._most) // (np.iinfo(self._impact_type).max - max_roundoff - 1) + 1
        )
        self._totals = (
            (totals / self._unit + self._n_postings).reshape(-1, BLOCK_DOCS).max(axis=1)
        )

    def _lay_out_long_lists(
        self, lengths: np.ndarray, docs: np.ndarray, impacts: np.ndarray
    ) -> None:
        """Build a dense impact table per block, with one row per list and a final row of zeros."""
        table = np.zeros((self._n_blocks, len(lengths) + 1, BLOCK_DOCS), impacts.dtype)
        blocks, offsets = np.divmod(np.arange(self._width), BLOCK_DOCS)
        cells = (blocks * table[0].size + offsets)[docs]
        cells += (np.arange(len(lengths), dtype=np.int32) * BLOCK_DOCS).repeat(lengths)
        table.ravel()[cells] = impacts
        maxima = table.max(axis=2)
        fits_int32 = maxima.sum(axis=1).max() < 1 << 31
        self._block_maxima = np.ascontiguousarray(
            maxima.T, np.int32 if fits_int32 else np.int64
        )
        self._masses = table.sum(axis=1, dtype=table.dtype).max(axis=1).astype(np.int64)
        self._long_impacts = table

    def _lay_out_short_lists(
        self, lengths: np.ndarray, docs: np.ndarray, impacts: np.ndarray
    ) -> None:
        self._n_rows = (-(-lengths // _ROW_POSTINGS)).astype(np.int32)
        self._first_rows = lengths_to_offsets(self._n_rows)[:-1]
        cells = concat_ranges(self._first_rows * _ROW_POSTINGS, lengths)
        shape = (-1, _ROW_POSTINGS)
        n_cells = self._n_rows.sum() * _ROW_POSTINGS
        self._short_docs = np.zeros(n_cells, docs.dtype).reshape(shape)
        self._short_impacts = np.zeros(n_cells, impacts.dtype).reshape(shape)
        self._short_docs.ravel()[cells], self._short_impacts.ravel()[cells] = (
            docs,
            impacts,
        )

    def _lists_of(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the queries' concatenated posting list ids and the number of lists per query."""
        starts = self._query_starts[queries]
        ends = self._query_starts[queries + 1]
        list_ids = [
            self._query_lists[a:b] for a, b in zip(starts.tolist(), ends.tolist())
        ]
        return np.concatenate(list_ids, dtype=np.int64), ends - starts

    def _long_lists_of(
        self, queries: np.ndarray
    ) -> tuple[np.ndarray, _LongPostingLists]:
        """Return the queries and their long lists, sorted by descending long-list count."""
        list_ids, lengths = self._lists_of(queries)
        long_indices = np.flatnonzero(list_ids < self._n_long)
        n_long = np.diff(np.searchsorted(long_indices, lengths_to_offsets(lengths)))
        rows = np.full((len(queries), n_long.max()), self._n_long, np.int32)
        rows[np.arange(rows.shape[1]) < n_long[:, None]] = list_ids[long_indices]
        order = np.argsort(-n_long)
        return queries[order], _LongPostingLists(rows[order], n_long[order])

    def _read_short_lists(self, queries: np.ndarray) -> np.ndarray:
        """Sum the short-list impacts for each query and document."""
        sums = np.zeros((len(queries), self._width), self._impact_type)
        batch_ids = lengths_to_offsets(self._block.lengths[queries])[:-1] // (
            4 * _ROWS_AT_ONCE
        )
        for start, end in pairwise(run_offsets(batch_ids)):
            list_ids, lengths = self._lists_of(queries[start:end])
            n_rows = self._n_rows.take(list_ids)
            rows = concat_ranges(self._first_rows.take(list_ids), n_rows)
            docs = self._short_docs.take(rows, axis=0).ravel()
            impacts = self._short_impacts.take(rows, axis=0).ravel()
            offsets = (
                lengths_to_offsets(n_rows)[lengths_to_offsets(lengths)] * _ROW_POSTINGS
            )
            for totals, (a, b) in zip(sums[start:end], pairwise(offsets.tolist())):
                np.add.at(totals, docs[a:b].astype(np.int64), impacts[a:b])
        return sums

    def _settle(
        self,
        queries: np.ndarray,
        block_id: int,
        impacts: np.ndarray,
        top_scores: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the updated top scores and the query, document and score of this block's hits.

        The highest-impact documents are scored first, since raising the threshold may prune others.
        """
        k = top_scores.shape[1]
        first_doc = block_id * BLOCK_DOCS
        scores = np.zeros(impacts.shape, np.int64)
        is_top_k = (
            impacts >= np.sort(impacts.astype(np.uint32))[:, -min(k, BLOCK_DOCS), None]
        )
        new_top_scores = top_scores
        for mask in (is_top_k, ~is_top_k):
            thresholds = self._as_impacts(new_top_scores[:, :1]).astype(impacts.dtype)
            docs, rows = np.divmod(
                np.flatnonzero((mask & (impacts >= thresholds)).T), len(queries)
            )
            if len(rows):
                scores[rows, docs] = self._score_exactly(
                    queries, rows, first_doc + docs
                )
                new_top_scores = np.partition(
                    np.hstack([top_scores, scores[:, scores.any(axis=0)]]), -k
                )[:, -k:]
        rows, docs = np.divmod(
            np.flatnonzero(scores >= new_top_scores[:, :1]), BLOCK_DOCS
        )
        return new_top_scores, np.stack(
            [queries[rows], first_doc + docs, scores[rows, docs]]
        )

    def _score_exactly(
        self, queries: np.ndarray, rows: np.ndarray, docs: np.ndarray
    ) -> np.ndarray:
        """Compute exact scores for (`queries[rows]`, `docs`) pairs. `docs` must be sorted."""
        doc_offsets = run_offsets(docs)
        unique_docs = docs[doc_offsets[:-1]]
        n_lookups = self._block.lengths[queries[rows]].sum()
        if (score_matrix := self._product(queries, unique_docs, n_lookups)) is not None:
            return score_matrix[rows, parent_indices(np.diff(doc_offsets))]
        totals = []
        for doc, (start, end) in zip(unique_docs, pairwise(doc_offsets)):
            postings = slice(self._doc_starts[doc], self._doc_starts[doc + 1])
            doc_lists = self._lists[postings].astype(np.int64)
            list_ids, lengths = self._lists_of(queries[rows[start:end]])
            self._by_list[doc_lists] = self._scores[postings]
            totals.append(
                np.add.reduceat(
                    self._by_list.take(list_ids), lengths.cumsum() - lengths
                )
            )
            self._by_list[doc_lists] = 0
        return np.concatenate(totals)

    def _product(
        self, queries: np.ndarray, docs: np.ndarray, n_lookups: int
    ) -> np.ndarray | None:
        """Return the query-document score matrix, or None to fall back to individual lookups.

        A matrix product is faster for duplicate documents, which share their terms and tie on
        score, so none of them can be pruned.
        """
        n_postings = self._n_postings[docs]
        if n_lookups < 8 * n_postings.sum() or self._most >= 2.0**52:
            return None
        postings = concat_ranges(self._doc_starts[docs], n_postings)
        doc_lists, codes = factorize(self._lists[postings])
        is_slower = (
            len(doc_lists) * len(queries) * BLOCK_DOCS
            > _PRODUCTS_PER_LOOK_UP * n_lookups
        )
        if is_slower or len(doc_lists) * max(len(queries), len(docs)) > _FACTOR_CELLS:
            return None
        query_matrix = np.zeros((len(queries), len(doc_lists) + 1))
        doc_matrix = np.zeros((len(doc_lists) + 1, len(docs)))
        doc_matrix[codes + 1, parent_indices(n_postings)] = self._scores[postings]
        list_ids, lengths = self._lists_of(queries)
        self._by_list[doc_lists] = np.arange(1, len(doc_lists) + 1)
        query_matrix[parent_indices(lengths), self._by_list[list_ids]] = 1
        self._by_list[doc_lists] = 0
        return (query_matrix @ doc_matrix).astype(np.int64)


def _count_terms(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Return total and distinct term counts per text, plus term frequencies, hashes and codes."""
    words = split_terms(texts)
    docs, codes, frequencies = words.counts()
    hashes = hash_strings(words.vocabulary).view(np.int64)
    n_distinct = np.bincount(docs, minlength=len(texts))
    return words.lengths, n_distinct, downcast(frequencies), hashes, downcast(codes)


def _cluster_documents(
    n_distinct: np.ndarray, terms: np.ndarray, doc_freqs: np.ndarray
) -> np.ndarray:
    """Return a cluster label per document, grouping by shared frequent terms (e.g. by language).

    Each cluster is seeded with the document that has the most distinct terms among those dissimilar
    to all earlier seeds. The centroids are then refined with k-means.
    """
    top_terms = np.argsort(-doc_freqs)[:_WIDE_TERMS]
    feature_ids = np.full(len(doc_freqs), len(top_terms), np.int16)
    feature_ids[top_terms] = np.arange(len(top_terms))
    features = np.zeros((len(n_distinct), len(top_terms) + 1), np.float32)
    features[
        downcast(np.arange(len(features))).repeat(n_distinct), feature_ids[terms]
    ] = 1
    features[:, -1] = 0
    n_top_terms = features.sum(axis=1)
    features /= np.sqrt(np.maximum(n_top_terms, 1))[:, None]
    seeds = []
    is_candidate = (n_distinct >= np.median(n_distinct)) & (n_top_terms > 0)
    while is_candidate.sum() >= BLOCK_DOCS // 2 and len(seeds) < _MAX_KINDS:
        seeds.append(np.argmax(n_distinct * is_candidate))
        is_candidate &= features @ features[seeds[-1]] < _ALIKE_COSINE
    if len(seeds) < 2:
        return np.zeros(len(features), np.int64)
    centroids = features[seeds]
    for _ in range(4):
        labels = (features @ centroids.T).argmax(axis=1)
        centroids = (labels == np.arange(len(centroids))[:, None]) @ features
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1)
    return labels


def _scored_postings(
    index: InvertedIndex, list_ids: np.ndarray, idfs: np.ndarray, bm25: Bm25
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document and exact score of each posting in the given lists."""
    starts = lengths_to_offsets(index.list_lengths)[list_ids]
    lengths = index.list_lengths[list_ids]
    offsets = lengths_to_offsets(lengths)
    docs = np.empty(offsets[-1], index.docs.dtype)
    scores = np.empty(offsets[-1], np.int64)
    doc_lengths = index.doc_lengths.astype(np.float64)
    for a, b in pairwise(run_offsets(offsets[:-1] // _POSTINGS_AT_ONCE)):
        postings = concat_ranges(starts[a:b], lengths[a:b])
        batch = slice(offsets[a], offsets[b])
        docs[batch], frequencies = index.docs[postings], index.frequencies[postings]
        batch_scores = bm25.scores(
            idfs[a:b].repeat(lengths[a:b]), frequencies, doc_lengths[docs[batch]]
        )
        _check_overflow(batch_scores.max())
        scores[batch] = batch_scores
    return docs, scores


def _check_overflow(score: float) -> None:
    if score >= 2.0**62:
        raise OverflowError("term scores this large need a lower k1")
