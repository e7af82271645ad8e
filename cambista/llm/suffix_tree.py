"""Score texts with a probabilistic suffix tree trained on a whole corpus.

Every context that occurs a minimum number of times is a candidate. A candidate is retained if its
next-token distribution diverges from its parent's. The most frequent contexts form the *trunk*: its
structure is shipped with each task, and its counts are stored in a table partitioned by token. The
remaining contexts form small subtrees, the *branches*, stored in a table partitioned by branch.
Scoring shuffles each token by branch and then by token, and aggregates partial sums by document.

Texts are tokenised once. A large corpus is then processed in sequential waves to limit peak disk
usage. A wave covers all contexts that end with certain tokens, so it needs only its own part of the
tree.
"""

import gc
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cambista import settings
from cambista.llm.arrays import (
    hash_to_bucket,
    combine,
    value_counts,
    find_indices,
    sort_with_indices,
    find_sorted_hashes,
    downcast,
    factorize,
    concat_ranges,
    run_offsets,
    segment_sums,
    sum_by_key,
    unmix,
)
from cambista.llm.branches import (
    branch_keys,
    context_keys,
    divergent_paths,
    first_branch_token,
    frequent_paths,
    extract_branch_paths,
    path_dtype,
    predict_in_branches,
    bloom_filter_bits,
)
from cambista.llm.contexts import Contexts, Smoothing, StoredTokens, Tokens, Transitions
from cambista.llm.corpus import (
    Columns,
    iter_chunks,
    map_batches,
    deduplicate_by_id,
    stored,
    text_or_empty,
)
from cambista.llm.parcels import (
    LABELLED_PACKET_SCHEMA,
    PACKET_SCHEMA,
    Records,
    pack_by_partition,
    shuffle_and_map,
    label_packets,
    unpack_by_label,
    pack,
    num_partitions_for,
    records,
    forward_packets,
    unpack,
    unpack_all,
)
from cambista.sources.files import Location, UniqueFolder
from cambista.sources.tables import write_table
from cambista.sources.workspace import get_shared_folder

SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)
TOKENS_PER_PARTITION = 1_200_000

_COUNT_DTYPE = np.dtype([("token", "u8"), ("state", "i4"), ("n", "i8")])
_REQUEST_DTYPE = np.dtype([("token", "u8"), ("doc_id", "i8"), ("state", "i4")])
_WEIGHTED_REQUEST_DTYPE = np.dtype(
    [*_REQUEST_DTYPE.descr, ("own", "f8"), ("weight", "f8")]
)
_TOKENS_SCHEMA = "doc_ids binary, hashes binary, codes binary, n_tokens long"
# Log probabilities are summed as fixed-point integers so totals don't depend on summation order.
_PARTIAL_SCORE_DTYPE = np.dtype(
    [(field.split()[0], "i8") for field in SCORES_SCHEMA.split(", ")]
)
_SCORE_UNIT = 2.0**-34
_CHUNK_BYTES = 4 << 20
_SPREAD_FROM_SHARE, _SPREAD_FROM_COUNT = 1e-5, 100
_MAX_LEARNING_WAVES = 4
_MAX_SCORING_WAVES = 5
_MIN_LANES_PER_WAVE = 8
# Contexts are bucketed into slices by their last token; each slice belongs to exactly one wave.
_N_SLICES = 64
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class Partitioner:
    """Assigns tokens and branches to partitions, salting hot keys in proportion to frequency."""

    n: int
    contexts: Contexts
    shares: np.ndarray
    """For each state, the fraction of corpus tokens that it precedes; 0 for the root."""
    n_needed: int
    """The number of partitions required by the token count alone."""

    def spreads(self, tokens: np.ndarray) -> np.ndarray:
        """Return each token's salt count, sized so it fills at most an eighth of a partition."""
        salt_counts = self._needed()
        is_hot = (salt_counts > 1) & (self.contexts.depths == 1)
        return _salt_counts(
            tokens, unmix(self.contexts.keys[is_hot]), salt_counts[is_hot]
        )

    def context_spreads(self, keys: np.ndarray) -> np.ndarray:
        """Return the salt count for each context key; see `spreads`."""
        salt_counts = self._needed()
        return _salt_counts(
            keys, self.contexts.keys[salt_counts > 1], salt_counts[salt_counts > 1]
        )

    def of(self, tokens: np.ndarray, salts: np.ndarray | int = 0) -> np.ndarray:
        """Return each token's partition id, given a salt less than its salt count."""
        return np.tile(downcast(np.arange(self.n)), 2).take(
            hash_to_bucket(tokens, self.n) + salts
        )

    def waves(self, max_waves: int) -> list["Wave"]:
        """Group the slices into waves of roughly equal size, assigning each slice exactly once."""
        n_waves = min(num_partitions_for(self.n_needed, _MIN_LANES_PER_WAVE), max_waves)
        unigram_shares = self.shares * (self.contexts.depths == 1)
        slice_shares = np.bincount(
            _slice_ids(self.contexts.newest_tokens()), unigram_shares, _N_SLICES
        )
        slice_shares += max(1 - unigram_shares.sum(), 1e-9) / _N_SLICES
        wave_shares = np.zeros(n_waves)
        slice_masks = np.zeros((n_waves, _N_SLICES), bool)
        for slice_id in np.argsort(-slice_shares):
            slice_masks[wave_shares.argmin(), slice_id] = True
            wave_shares[wave_shares.argmin()] += slice_shares[slice_id]
        return [
            Wave(
                mask,
                replace(
                    self, n=max(round(self.n * share), 1), shares=self.shares / share
                ),
            )
            for mask, share in zip(slice_masks, wave_shares.tolist())
        ]

    def _needed(self) -> np.ndarray:
        return np.ceil(8 * self.n * self.shares).clip(1, self.n).astype(np.int64)


@dataclass(frozen=True)
class Wave:
    """A batch of contexts, selected by the slice mask `takes` and partitioned by `lanes`."""

    takes: np.ndarray
    lanes: Partitioner

    def positions(self, tokens: Tokens) -> np.ndarray:
        """Return the token positions whose preceding context belongs to this wave."""
        in_wave = self.takes.take(_slice_ids(tokens.hashes)).take(tokens.codes)
        return np.flatnonzero(np.roll(in_wave, 1))

    def states(self, trunk: Contexts) -> np.ndarray:
        """Map each trunk state to itself if it belongs to this wave, and to the root otherwise."""
        return (
            np.arange(len(trunk.keys)) * self.takes[_slice_ids(trunk.newest_tokens())]
        )


@dataclass(frozen=True)
class SuffixTree:
    """A fitted tree: the trunk structure, plus the materialised trunk `counts` and `branches`."""

    contexts: Contexts
    retained: np.ndarray
    """The longest retained suffix of each trunk state."""
    smoothing: Smoothing
    counts: DataFrame
    branches: DataFrame
    sieve: np.ndarray
    """A Bloom filter of branch contexts. False positives cost a lookup but don't affect scores."""
    max_depth: int

    @property
    def n_tokens(self) -> int:
        """The number of tokens in the training corpus."""
        return int(self.smoothing.totals[0])


def fit_suffix_tree(
    docs: DataFrame,
    max_depth: int = 4,
    min_share: float = 1e-5,
    min_count: int = 5,
    min_divergence: float = 0.01,
    discount: float = 0.9,
    tokens_per_lane: int = TOKENS_PER_PARTITION,
) -> SuffixTree:
    """Fit a tree on every row's full ``text``, including duplicates; null text counts as empty.

    A context of up to `max_depth` tokens is a candidate if it precedes at least `min_count` tokens.
    It is retained if it diverges from its parent by `min_divergence` nats. Contexts that precede
    `min_share` of all tokens go in the trunk, which affects storage but not the fitted model.
    Counts are exact. An empty input gives a tree with an empty vocabulary.
    """
    with _materialised_tokens(
        docs.select(F.lit(0).cast("long").alias("doc_id"), text_or_empty())
    ) as tokens:
        partitioner = _plan_partitions(
            tokens, tokens_per_lane, max_depth, min_share, min_count
        )
        counts = stored(
            _count_transitions(tokens, partitioner), "transitions", is_bulky=True
        )
        contexts = partitioner.contexts
        totals, n_distinct = _sum_by_state(counts, contexts, lambda t: t.counts()[1])
        smoothing = Smoothing(totals, n_distinct, discount)
        divergences, _ = _sum_by_state(
            counts, contexts, lambda t: t.divergences(smoothing)
        )
        wave_branches = [
            _grow_branches(
                tokens, wave, counts, smoothing, max_depth, min_count, min_divergence
            )
            for wave in partitioner.waves(_MAX_LEARNING_WAVES)
        ]
        branches = _materialise_sequentially(wave_branches, "branches")
    has_branches, bloom_filter = _build_branch_filters(
        branches, contexts, max_depth, int(totals[0])
    )
    meets_thresholds = (totals >= min_count) & (divergences > min_divergence * totals)
    retained = contexts.pruned_to(meets_thresholds | has_branches)
    return SuffixTree(
        contexts, retained, smoothing, counts, branches, bloom_filter, max_depth
    )


def score_documents(
    docs: DataFrame, tree: SuffixTree, tokens_per_lane: int = TOKENS_PER_PARTITION
) -> DataFrame:
    """Return one `SCORES_SCHEMA` row per document; ids are handled as in `deduplicate_by_id`.

    ``score`` is the log10 probability of the full text and its end token under the tree,
    ``base_score`` is the same under the root (unigram) model, and ``n_known`` counts the tokens
    seen in training. A null or empty text consists of just the end token. The input may be much
    larger than the training corpus and have different frequent tokens.
    """
    with _materialised_tokens(deduplicate_by_id(docs, text_or_empty())) as tokens:
        n_tokens = max(tokens.agg(F.sum("n_tokens")).first()[0] or 0, tree.n_tokens)
        min_partitions = settings.get_shuffle_partitions(docs.sparkSession)
        n_partitions = max(
            num_partitions_for(n_tokens, tokens_per_lane), min_partitions
        )
        # Contexts that fill only a small part of a partition aren't salted, so needn't be tracked.
        min_share = max(1 / (32 * n_partitions), _SPREAD_FROM_SHARE)
        partitioner = _plan_partitions(
            tokens, tokens_per_lane, tree.max_depth, min_share, _SPREAD_FROM_COUNT
        )
        partitioner = replace(partitioner, n=n_partitions)
        wave_scores = [
            _score_wave(tokens, wave, tree)
            for wave in partitioner.waves(_MAX_SCORING_WAVES)
        ]
        partial_scores = _materialise_sequentially(wave_scores, "scores")
    return partial_scores.groupBy("doc_id").agg(
        *(F.sum(name).alias(name) for name in ("n_tokens", "n_known")),
        *((F.sum(name) * _SCORE_UNIT).alias(name) for name in ("base_score", "score")),
    )


def plan_partitions(
    texts: DataFrame, tokens_per_lane: int, depth: int, min_share: float, min_count: int
) -> Partitioner:
    """Size partitions for the texts and find their frequent contexts of up to `depth` tokens.

    The result includes every context that meets both `min_share` and `min_count`, and has at most
    ``2 * depth / min_share`` contexts.
    """
    tokens = _split(texts.select(F.lit(0).cast("long").alias("doc_id"), "text"))
    return _plan_partitions(tokens, tokens_per_lane, depth, min_share, min_count)


def _split(texts: DataFrame) -> DataFrame:
    """Tokenise the texts, returning one row of packed tokens per chunk."""

    def tokenise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            # Size chunks evenly: a small final chunk would report all its contexts as frequent.
            sizes = pc.binary_length(batch["text"])
            total = pc.sum(sizes, min_count=0).as_py()
            for chunk in iter_chunks(
                batch, sizes, total // num_partitions_for(total, _CHUNK_BYTES) + 1
            ):
                tokens, doc_ids = (
                    Tokens(chunk["text"]),
                    chunk["doc_id"].to_numpy().tobytes(),
                )
                yield [
                    [value] for value in (doc_ids, *tokens.packed(), len(tokens.codes))
                ]
        _freeze_gc()

    return map_batches(texts, tokenise_batches, _TOKENS_SCHEMA)


def _freeze_gc() -> None:
    """Exclude imported objects from garbage collection, once per worker.

    Workers run a collection after every task, and scanning libraries costs as much as a short task.
    """
    if gc.get_freeze_count() < len(gc.get_objects()):
        gc.collect()
        gc.freeze()


@contextmanager
def _materialised_tokens(texts: DataFrame) -> Iterator[DataFrame]:
    """Yield a temporary table of tokenised texts, enabling shuffle file cleanup within the block."""
    spark = texts.sparkSession
    folder = UniqueFolder(Location(spark, get_shared_folder(spark)), "tokens")
    try:
        with settings.session_defaults(spark, _SHUFFLE_CLEANUP_CONF):
            yield write_table(_split(texts), folder.path)
    finally:
        folder.remove()


def _map_tokens(
    tokens: DataFrame, func: Callable[[Tokens, np.ndarray], Columns], schema: str
) -> DataFrame:
    """Apply `func` to the tokens and document ids of each chunk."""

    def map_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for row in (row for batch in batches for row in zip(*batch.columns)):
            doc_ids, hashes, codes = (value.as_py() for value in row)
            yield func(StoredTokens(hashes, codes), np.frombuffer(doc_ids, np.int64))

    return map_batches(tokens.drop("n_tokens"), map_chunks, schema)


def _score_wave(tokens: DataFrame, wave: Wave, tree: SuffixTree) -> DataFrame:
    """Compute fixed-point partial scores per document for tokens whose context is in the wave."""
    trunk = tree.contexts
    retained = tree.retained
    smoothing = tree.smoothing
    bloom_filter = tree.sieve
    max_depth = tree.max_depth
    partitioner = wave.lanes
    path_count_dtype = path_dtype(max_depth, n="i4")
    path_request_dtype = path_dtype(max_depth, doc_id="i8")

    def may_be_retained(keys: np.ndarray) -> np.ndarray:
        word_indices, bits = bloom_filter_bits(keys, len(bloom_filter))
        return bloom_filter[word_indices] & bits == bits

    def partition_by_token(requests: Records, indices: np.ndarray) -> Columns:
        hashes = trunk.expand(requests["token"].take(indices))
        salts = _salts(requests["doc_id"].take(indices), 0, partitioner.spreads(hashes))
        return pack_by_partition(requests, partitioner.of(hashes, salts), indices)

    def build_requests(chunk: Tokens, doc_ids: np.ndarray) -> Columns:
        positions = wave.positions(chunk)
        ids = doc_ids.repeat(
            np.diff(np.searchsorted(positions, np.cumsum(chunk.lengths)), prepend=0)
        )
        token_ids, states, branch_indices, history = extract_branch_paths(
            chunk, positions, trunk, max_depth, may_be_retained
        )
        paths = records(
            path_request_dtype,
            token_ids[branch_indices],
            history,
            ids[branch_indices],
            states[branch_indices],
        )
        keys = branch_keys(paths, trunk)
        is_trunk_only = np.ones(len(positions), bool)
        is_trunk_only[branch_indices] = False
        salts = _salts(paths["doc_id"], 2, partitioner.context_spreads(keys))
        direct = partition_by_token(
            records(_REQUEST_DTYPE, token_ids, ids, retained[states]),
            np.flatnonzero(is_trunk_only),
        )
        return label_packets(
            asked=pack_by_partition(paths, partitioner.of(keys, salts)), direct=direct
        )

    def replicate_branches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for chunk in iter_chunks(
                batch, pc.binary_length(batch["parcel"]), _CHUNK_BYTES // 4
            ):
                paths = unpack_all(chunk["parcel"], path_count_dtype)
                keys = branch_keys(paths, trunk)
                yield label_packets(
                    counts=_replicate_records(
                        paths, keys, partitioner.context_spreads(keys), partitioner
                    )
                )

    def look_up_branches(partition: pa.Table) -> Columns:
        paths = unpack_by_label(partition, "counts", path_count_dtype)
        requests = unpack_by_label(partition, "asked", path_request_dtype)
        branch_probs, weights = predict_in_branches(paths, requests, smoothing.discount)
        states = retained[requests["state"]]
        requests = records(
            _WEIGHTED_REQUEST_DTYPE,
            requests["token"],
            requests["doc_id"],
            states,
            branch_probs,
            weights,
        )
        # Requests for the same context share a weight, so sorting creates runs that compress well.
        weight_hashes, prob_hashes = (
            combine(values.view(np.uint64), 0) for values in (weights, branch_probs)
        )
        _, order = sort_with_indices(weight_hashes >> 40 << 12 | prob_hashes >> 52)
        return label_packets(
            weighed=partition_by_token(requests, order),
            direct=forward_packets(partition, "direct"),
        )

    def score_requests(partition: pa.Table) -> Columns:
        weighted = unpack_by_label(partition, "weighed", _WEIGHTED_REQUEST_DTYPE)
        direct = unpack_by_label(partition, "direct", _REQUEST_DTYPE)
        token_ids, doc_ids, states = (
            np.append(weighted[name], direct[name]) for name in _REQUEST_DTYPE.names
        )
        transitions = _build_transitions(
            trunk, unpack_by_label(partition, "counts", _COUNT_DTYPE)
        )
        unigram_counts, probs = transitions.predict(
            smoothing, trunk.expand(token_ids), states
        )
        probs[: len(weighted)] = (
            weighted["own"] + weighted["weight"] * probs[: len(weighted)]
        )
        log_probs = (
            np.rint(np.log10(p) / _SCORE_UNIT)
            for p in (smoothing.at_root(unigram_counts), probs)
        )
        encoded = pa.array(doc_ids).dictionary_encode()
        doc_indices = encoded.indices.to_numpy().astype(np.int64)
        sums = [encoded.dictionary.to_numpy()]
        for column in (np.ones_like(doc_ids), unigram_counts > 0, *log_probs):
            sums.append(np.zeros_like(sums[0]))
            np.add.at(sums[-1], doc_indices, column.astype(np.int64, copy=False))
        return pack_by_partition(
            records(_PARTIAL_SCORE_DTYPE, *sums),
            hash_to_bucket(combine(sums[0], 1), partitioner.n),
        )

    def sum_by_document(partition: pa.Table) -> Columns:
        scores = unpack_all(partition["parcel"], _PARTIAL_SCORE_DTYPE)
        return sum_by_key(*(scores[name] for name in _PARTIAL_SCORE_DTYPE.names))

    branches = tree.branches.where(
        F.col("slice").isin(np.flatnonzero(wave.takes).tolist())
    )
    paths = map_batches(branches, replicate_branches, LABELLED_PACKET_SCHEMA)
    paths = paths.union(_map_tokens(tokens, build_requests, LABELLED_PACKET_SCHEMA))
    request_packets = shuffle_and_map(
        paths, partitioner.n, look_up_branches, LABELLED_PACKET_SCHEMA
    )
    count_packets = _replicate_counts(
        tree.counts, retained[wave.states(trunk)], partitioner
    )
    score_packets = shuffle_and_map(
        count_packets.union(request_packets),
        partitioner.n,
        score_requests,
        PACKET_SCHEMA,
    )
    return shuffle_and_map(
        score_packets,
        partitioner.n,
        sum_by_document,
        SCORES_SCHEMA.replace("double", "long"),
    )


def _plan_partitions(
    tokens: DataFrame,
    tokens_per_lane: int,
    depth: int,
    min_share: float,
    min_count: int,
) -> Partitioner:
    tolerance = min_share / 2
    is_root = F.col("depth") == 0
    estimates = _map_tokens(
        tokens,
        lambda chunk, _: chunk.frequent_contexts(depth, tolerance),
        "key long, parent long, depth int, n long",
    )
    estimates = estimates.groupBy("depth", "key", "parent").agg(F.sum("n").alias("n"))
    estimates = stored(
        estimates.where((F.col("n") >= min_count / 2) | is_root), "contexts"
    )
    n_tokens = sum(row.n for row in estimates.where(is_root).collect())
    frequent = estimates.where(
        (F.col("n") >= tolerance * n_tokens) & ~is_root
    ).toArrow()
    frequent = frequent.sort_by([("depth", "ascending"), ("key", "ascending")])
    depths, keys, parents, counts = (
        np.append(0, column.to_numpy()) for column in frequent.columns
    )
    min_partitions = settings.get_shuffle_partitions(tokens.sparkSession)
    n_needed = num_partitions_for(n_tokens, tokens_per_lane)
    return Partitioner(
        max(n_needed, min_partitions),
        Contexts(keys.view(np.uint64), find_indices(parents, keys), depths),
        counts / max(n_tokens, 1),
        n_needed,
    )


def _count_transitions(tokens: DataFrame, partitioner: Partitioner) -> DataFrame:
    """Count tokens by their longest matching trunk state, returning one packet per partition.

    To avoid skew, counts are pre-aggregated per chunk and per salted partition before the final
    merge by token. That leaves at most one record per token and state, however frequent the token.
    """
    state_bits = len(partitioner.contexts.keys).bit_length()

    def count_chunk(chunk: Tokens, _: np.ndarray) -> Columns:
        states, _ = partitioner.contexts.longest_states(
            chunk, np.arange(len(chunk.codes))
        )
        pairs, n = value_counts(chunk.codes << state_bits | states)
        codes = pairs >> state_bits
        states = pairs & (1 << state_bits) - 1
        salts = states % partitioner.spreads(chunk.hashes)[codes]
        hashes = chunk.hashes[codes]
        return pack_by_partition(
            records(_COUNT_DTYPE, hashes, states, n), partitioner.of(hashes, salts)
        )

    def merge_counts(partition: pa.Table) -> Columns:
        counts = unpack_all(partition["parcel"], _COUNT_DTYPE)
        offsets = run_offsets(counts["token"])
        hashes, codes = factorize(counts["token"][offsets[:-1]])
        pairs, n = sum_by_key(
            codes.repeat(np.diff(offsets)) << state_bits | counts["state"], counts["n"]
        )
        hashes = hashes[pairs >> state_bits]
        return pack_by_partition(
            records(_COUNT_DTYPE, hashes, pairs & (1 << state_bits) - 1, n),
            partitioner.of(hashes),
        )

    partial_counts = shuffle_and_map(
        _map_tokens(tokens, count_chunk, PACKET_SCHEMA),
        partitioner.n,
        merge_counts,
        PACKET_SCHEMA,
    )
    return shuffle_and_map(partial_counts, partitioner.n, merge_counts, PACKET_SCHEMA)


def _grow_branches(
    tokens: DataFrame,
    wave: Wave,
    counts: DataFrame,
    smoothing: Smoothing,
    max_depth: int,
    min_count: int,
    min_divergence: float,
) -> DataFrame:
    """Return path counts for a wave's retained contexts outside the trunk, packed by ``slice``.

    Paths are partitioned by branch and counted. Candidates that need their trunk probability are
    shuffled by token to look it up, then shuffled back by branch for the divergence test.
    """
    partitioner = wave.lanes
    trunk = wave.lanes.contexts
    path_count_dtype = path_dtype(max_depth, n="i4")
    scored_path_dtype = path_dtype(max_depth, chance="f8", n="i4")

    def partition_by_branch(paths: Records) -> Columns:
        return pack_by_partition(
            paths,
            hash_to_bucket(
                combine(paths["state"], ~first_branch_token(paths)), partitioner.n
            ),
        )

    def extract_paths(chunk: Tokens, _: np.ndarray) -> Columns:
        token_ids, states, branch_indices, history = extract_branch_paths(
            chunk, wave.positions(chunk), trunk, max_depth
        )
        ones = np.ones(len(branch_indices), np.int32)
        return partition_by_branch(
            records(
                path_count_dtype,
                token_ids.take(branch_indices),
                history,
                ones,
                states.take(branch_indices),
            )
        )

    def select_candidates(partition: pa.Table) -> Columns:
        local_paths, paths = frequent_paths(
            unpack_all(partition["parcel"], path_count_dtype), min_count
        )
        hashes = trunk.expand(paths["token"])
        salts = hash_to_bucket(branch_keys(paths, trunk), partitioner.spreads(hashes))
        local_packet = [partition["lane"].to_numpy()[:1], [pack(local_paths)]]
        return label_packets(
            asked=pack_by_partition(paths, partitioner.of(hashes, salts)),
            lone=local_packet,
        )

    def add_trunk_probs(partition: pa.Table) -> Columns:
        paths = unpack_by_label(partition, "asked", path_count_dtype)
        token_ids, history, n, states = (paths[name] for name in path_count_dtype.names)
        transitions = _build_transitions(
            trunk, unpack_by_label(partition, "counts", _COUNT_DTYPE)
        )
        _, probs = transitions.predict(smoothing, trunk.expand(token_ids), states, 1)
        paths = records(scored_path_dtype, token_ids, history, probs, n, states)
        return label_packets(
            rated=partition_by_branch(paths), lone=forward_packets(partition, "lone")
        )

    def prune_paths(partition: pa.Table) -> Columns:
        scored_paths, paths = unpack_by_label(
            partition, "rated", scored_path_dtype
        ), unpack_by_label(partition, "lone", path_count_dtype)
        columns = [
            np.append(scored_paths[name], paths[name], axis=-1)
            for name in path_count_dtype.names
        ]
        paths = records(path_count_dtype, *columns)
        paths = divergent_paths(
            paths, scored_paths["chance"], min_divergence, smoothing.discount
        )
        states = paths["state"]
        last_tokens = np.where(
            states > 0, trunk.newest_tokens()[states], first_branch_token(paths)
        )
        return pack_by_partition(paths, _slice_ids(last_tokens))

    paths = shuffle_and_map(
        _map_tokens(tokens, extract_paths, PACKET_SCHEMA),
        partitioner.n,
        select_candidates,
        LABELLED_PACKET_SCHEMA,
    )
    paths = _replicate_counts(
        counts, wave.states(trunk), partitioner, min_total=2
    ).union(paths)
    paths = shuffle_and_map(
        paths, partitioner.n, add_trunk_probs, LABELLED_PACKET_SCHEMA
    )
    return shuffle_and_map(
        paths, partitioner.n, prune_paths, "slice int, parcel binary"
    )


def _build_branch_filters(
    branches: DataFrame, trunk: Contexts, max_depth: int, n_tokens: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of trunk states that have branches, and a Bloom filter of branch contexts."""
    dtype = path_dtype(max_depth, n="i4")
    n_words = num_partitions_for(
        min(n_tokens // 32, settings.get_broadcast_bytes(branches.sparkSession)), 8
    )

    def emit_filter_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for paths in _iter_stored_records(batches, dtype):
            yield from (
                bloom_filter_bits(keys, n_words) for keys in context_keys(paths)
            )
            # Each state gets one flag word, stored after the Bloom filter's words.
            states = np.flatnonzero(np.bincount(paths["state"]))
            yield [n_words + states, np.ones_like(states)]

    filter_bits = map_batches(branches, emit_filter_bits, "word long, bits long")
    word_indices, bits = (
        filter_bits.groupBy("word").agg(F.bit_or("bits")).toArrow().columns
    )
    words = np.zeros(n_words + len(trunk.keys), np.int64)
    words[word_indices.to_numpy()] = bits.to_numpy()
    return words[n_words:] != 0, words[:n_words]


def _materialise_sequentially(wave_results: list[DataFrame], name: str) -> DataFrame:
    """Materialise each wave's result before starting the next, and return their union."""
    return reduce(
        DataFrame.union, [stored(df, name, is_bulky=True) for df in wave_results]
    )


def _slice_ids(tokens: np.ndarray) -> np.ndarray:
    return tokens.view(np.int64) & _N_SLICES - 1


def _salt_counts(
    keys: np.ndarray, hot_keys: np.ndarray, hot_salt_counts: np.ndarray
) -> np.ndarray:
    """Look up each key's salt count, defaulting to 1 for keys not in `hot_keys`."""
    hot_keys, order = sort_with_indices(hot_keys)
    is_hot_prefix = np.zeros(1 << 16, bool)
    salt_counts = np.ones(len(keys), np.int64)
    is_hot_prefix[hot_keys >> 48] = True
    candidates = np.flatnonzero(is_hot_prefix.take((keys >> 48).view(np.int64)))
    salt_counts[candidates] = np.append(hot_salt_counts[order], 1)[
        find_sorted_hashes(keys.take(candidates), hot_keys)
    ]
    return salt_counts


def _salts(doc_ids: np.ndarray, seed: int, salt_counts: np.ndarray) -> np.ndarray:
    """Hash each document id to a salt less than the corresponding salt count."""
    salts = np.zeros_like(salt_counts)
    hot_indices = np.flatnonzero(salt_counts > 1)
    salts[hot_indices] = hash_to_bucket(
        combine(doc_ids.take(hot_indices), seed), salt_counts.take(hot_indices)
    )
    return salts


def _replicate_counts(
    counts: DataFrame,
    state_map: np.ndarray,
    partitioner: Partitioner,
    min_total: int = 1,
) -> DataFrame:
    """Replicate the counts of tokens seen at least `min_total` times to their salted partitions.

    States are remapped through `state_map`, and counts that map to the root are summed per token.
    """

    def replicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for partition in _iter_stored_records(batches, _COUNT_DTYPE):
            mapped_states = state_map.take(partition["state"])
            offsets = run_offsets(partition["token"])
            meets_min_total = segment_sums(partition["n"], offsets) >= min_total
            n = segment_sums(partition["n"] * (mapped_states == 0), offsets)
            root_counts = records(
                _COUNT_DTYPE, partition["token"].take(offsets[:-1]), np.zeros_like(n), n
            )
            for subset in (
                root_counts.compress(meets_min_total & (n > 0)),
                partition.having(state=mapped_states).compress(
                    meets_min_total.repeat(np.diff(offsets)) & (mapped_states > 0)
                ),
            ):
                hashes = subset["token"]
                yield label_packets(
                    counts=_replicate_records(
                        subset, hashes, partitioner.spreads(hashes), partitioner
                    )
                )

    return map_batches(counts, replicate_batches, LABELLED_PACKET_SCHEMA)


def _replicate_records(
    rows: Records, keys: np.ndarray, salt_counts: np.ndarray, partitioner: Partitioner
) -> Columns:
    """Pack a copy of each record for every salted partition of its key."""
    hot_indices = np.flatnonzero(salt_counts > 1)
    indices = np.append(
        np.arange(len(rows)), hot_indices.repeat(salt_counts[hot_indices] - 1)
    )
    salts = np.append(
        np.zeros_like(salt_counts), concat_ranges(1, salt_counts[hot_indices] - 1)
    )
    return pack_by_partition(rows, partitioner.of(keys.take(indices), salts), indices)


def _sum_by_state(
    counts: DataFrame, contexts: Contexts, metric: Callable[[Transitions], np.ndarray]
) -> np.ndarray:
    """Return the sum of `metric` over each state's transitions, and its number of transitions."""

    def aggregate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for partition in _iter_stored_records(batches, _COUNT_DTYPE):
            transitions = _build_transitions(contexts, partition)
            states, _ = transitions.counts()
            n = np.bincount(states)
            seen_states = np.flatnonzero(n)
            yield [
                seen_states,
                np.bincount(states, metric(transitions))[seen_states],
                n[seen_states],
            ]

    partial_sums = map_batches(
        counts, aggregate_batches, "state long, value double, n long"
    )
    states, *columns = partial_sums.groupBy("state").sum("value", "n").toArrow().columns
    sums = np.zeros((len(columns), len(contexts.keys)))
    sums[:, states.to_numpy()] = [column.to_numpy() for column in columns]
    return sums


def _iter_stored_records(
    batches: Iterator[pa.RecordBatch], dtype: np.dtype
) -> Iterator[Records]:
    return (
        unpack(packet.as_py(), dtype) for batch in batches for packet in batch["parcel"]
    )


def _build_transitions(contexts: Contexts, counts: np.ndarray) -> Transitions:
    return Transitions(contexts, counts["token"], counts["state"], counts["n"])
