"""Exact BM25 top-k search over a sharded inverted index.

Every shard is scored with corpus-wide document frequencies and average length, so a document's
score doesn't depend on its shard, and merging the per-shard top hits is exact. Shards are searched
in rounds, each as large as all previous rounds combined. A task updates each query's running top k
across a partition of shards, and emits only the new hits still in the top k at the end. Documents
are hash-partitioned into shards, so a later round emits about k hits per query whatever its size.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cambista import settings
from cambista.llm.arrays import lookup_values, downcast, factorize, run_offsets
from cambista.llm.corpus import (
    Columns,
    map_batches,
    map_chunks,
    deduplicate_by_id,
    stored,
    text_or_empty,
)
from cambista.llm.parcels import num_partitions_for
from cambista.llm.shards import (
    best_hits,
    load_bundle,
    ranked_hits,
    search_shard_partitions,
    store_bundles,
)
from cambista.llm.wand import Bm25, InvertedIndex, QueryBlock, Searcher
from cambista.llm.words import hash_strings, split_terms

# Fixed search overhead per document, expressed in equivalent bytes of text.
_DOCUMENT_BYTES = 512
_SHARDS_PER_RUN = 8
# Bundles are CPU- and memory-intensive, so give each its own partition and Arrow batch.
_SINGLE_BUNDLE_CONF = {
    "spark.sql.files.openCostInBytes": "1g",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1",
}


@dataclass(frozen=True)
class SearchIndex:
    """Materialized index shards and corpus-wide statistics."""

    shards: DataFrame
    frequencies: DataFrame
    """Document frequency (``n_docs``) of each hashed ``term``."""
    n_docs: int
    n_terms: int


@dataclass(frozen=True, kw_only=True)
class _RankedBlock(QueryBlock):
    """A block of queries with their top hits from previous search rounds."""

    hit_queries: np.ndarray
    hit_docs: np.ndarray
    hit_scores: np.ndarray


def build_index(docs: DataFrame, shard_bytes: int = 24 << 20) -> SearchIndex:
    """Index the full text of each document; terms are lowercased runs of letters and digits.

    Null or empty text counts as a document with no terms. Ids are handled by `deduplicate_by_id`.
    """
    texts = deduplicate_by_id(docs, text_or_empty())
    size = F.sum(F.octet_length("text") + _DOCUMENT_BYTES)
    n_docs, n_bytes = texts.agg(F.count("*"), size).first()
    shards = store_bundles(
        texts,
        "doc_id",
        num_partitions_for(n_bytes, shard_bytes),
        lambda part: [
            InvertedIndex.of(part["doc_id"].to_numpy(), part["text"].combine_chunks())
        ],
    )
    counts = map_batches(shards, _term_counts, "term long, n_docs long, n_uses long")
    counts = counts.groupBy("term").sum("n_docs", "n_uses").toDF(*counts.columns)
    counts = stored(counts, "term-counts")
    n_terms = counts.agg(F.sum("n_uses")).first()[0] or 0
    return SearchIndex(shards, counts.drop("n_uses"), n_docs, n_terms)


def search(
    index: SearchIndex,
    queries: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
    skip_own_id: bool = False,
    block_terms: int = 2_000_000,
) -> DataFrame:
    """Return the rank, doc_id and score of the top `k` hits for each ``query_id`` and ``text``.

    Each distinct query term counts once, with IDF ``ln((N + 1) / (n + 0.5))`` if n of N documents
    contain it. A hit must share a term with the query, so null or empty queries return no hits.
    Ties are broken by ascending id. `skip_own_id` excludes the document with the query's id.
    """
    texts = deduplicate_by_id(queries, text_or_empty(), id_column="query_id")
    idf = F.log((index.n_docs + 1) / (F.col("n_docs") + 0.5))
    terms = map_chunks(texts, _query_terms, "query_id long, term long")
    terms = terms.join(index.frequencies, "term").select(
        "query_id", "term", idf.alias("idf")
    )
    terms = terms.groupBy("query_id").agg(
        F.collect_list(F.struct("term", "idf")).alias("terms")
    )
    terms = stored(
        terms.select("query_id", "terms.term", "terms.idf"), "queries", is_bulky=True
    )
    n_queries, n_terms = terms.agg(F.count("*"), F.sum(F.size("idf"))).first()
    n_blocks = num_partitions_for(
        (n_terms or 0) + n_queries * min(k, index.n_docs), block_terms
    )
    bm25 = Bm25(index.n_terms / max(index.n_docs, 1), k1, b)
    spark = queries.sparkSession
    n_tasks = min(
        settings.get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )

    def search_partition(pairs: Iterator[tuple[bytes, bytes]]) -> Iterator[Columns]:
        top_hits, previous_doc_ids = {}, {}
        for shard, bundle in pairs:
            block = load_bundle(_RankedBlock, bundle)
            if (block_id := block.query_ids[0]) not in top_hits:
                top_hits[block_id] = best_hits(
                    block.hit_queries, block.hit_docs, block.hit_scores, k
                )
                previous_doc_ids[block_id] = block.hit_docs
            block = replace(
                block, floors=_kth_scores(block.query_ids, top_hits[block_id], k)
            )
            shard_hits = Searcher(load_bundle(InvertedIndex, shard), block, bm25).top_k(
                k, skip_own_id
            )
            top_hits[block_id] = best_hits(
                *map(np.concatenate, zip(top_hits[block_id], *shard_hits)), k
            )
        for block_id, (query_ids, doc_ids, scores) in top_hits.items():
            is_new = ~np.isin(doc_ids, previous_doc_ids[block_id])
            yield [query_ids[is_new], doc_ids[is_new], scores[is_new]]

    def run_round(shards: DataFrame, queries_with_hits: DataFrame) -> DataFrame:
        blocks = store_bundles(
            queries_with_hits, "query_id", n_blocks, _build_query_block
        )
        with settings.session_defaults(spark, _SINGLE_BUNDLE_CONF):
            return stored(
                search_shard_partitions(shards, blocks, search_partition, "doc_id", k),
                "hits",
            )

    first_round, *later_rounds = _iter_search_rounds(
        index.shards, num_partitions_for(n_tasks, n_blocks)
    )
    no_hits = F.lit(None).cast("array<struct<doc_id: long, score: double>>")
    top_k = run_round(first_round, terms.withColumn("hits", no_hits))
    for shards in later_rounds:
        hits = F.collect_list(F.struct("doc_id", "score")).alias("hits")
        new_hits = run_round(
            shards, terms.join(top_k.groupBy("query_id").agg(hits), "query_id", "left")
        )
        top_k = stored(ranked_hits(top_k.union(new_hits), "doc_id", k), "best-hits")
    return top_k


def _iter_search_rounds(shards: DataFrame, min_partitions: int) -> Iterator[DataFrame]:
    """Yield each round's shards, doubling the total searched; each partition is one task's run."""
    files = sorted(map(unquote, shards.inputFiles()))
    if len(files) <= min_partitions:
        yield shards
        return
    start, end = 0, min_partitions * _SHARDS_PER_RUN
    while round_files := files[start:end]:
        n_partitions = max(
            num_partitions_for(len(round_files), _SHARDS_PER_RUN), min_partitions
        )
        yield shards.sparkSession.read.schema(shards.schema).parquet(
            *round_files
        ).coalesce(n_partitions)
        start, end = end, 2 * end


def _kth_scores(query_ids: np.ndarray, top_hits: Columns, k: int) -> np.ndarray:
    """Return each query's k-th score in a `best_hits` result, or 0 if it has fewer hits."""
    hit_query_ids, _, scores = top_hits
    offsets = run_offsets(hit_query_ids)
    kth_indices = offsets[1:][np.diff(offsets) == k] - 1
    return lookup_values(
        query_ids, hit_query_ids[kth_indices], scores[kth_indices], default=0
    )


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for bundle in (bundle for batch in batches for bundle in batch["bundle"]):
        shard = load_bundle(InvertedIndex, bundle.as_py())
        cum_counts = np.cumsum(shard.frequencies, dtype=np.int64)[
            np.cumsum(shard.list_lengths) - 1
        ]
        yield [shard.terms, shard.list_lengths, np.diff(cum_counts, prepend=0)]


def _query_terms(chunk: pa.RecordBatch) -> Columns:
    words = split_terms(chunk["text"])
    row_indices, codes, _ = words.counts()
    return [
        chunk["query_id"].take(row_indices),
        hash_strings(words.vocabulary).view(np.int64)[codes],
    ]


def _build_query_block(part: pa.Table) -> list[_RankedBlock]:
    terms, codes = factorize(pc.list_flatten(part["term"]).to_numpy())
    idfs = np.empty(len(terms))
    idfs[codes] = pc.list_flatten(part["idf"]).to_numpy()
    lengths = pc.list_value_length(part["term"]).to_numpy()
    query_ids = part["query_id"].to_numpy()
    hits = part["hits"].combine_chunks()
    doc_ids, scores = (column.to_numpy() for column in hits.flatten().flatten())
    hit_query_ids = query_ids.repeat(pc.list_value_length(hits).fill_null(0).to_numpy())
    previous_hits = {
        "hit_queries": hit_query_ids,
        "hit_docs": doc_ids,
        "hit_scores": scores,
    }
    return [
        _RankedBlock(query_ids, lengths, downcast(codes), terms, idfs, **previous_hits)
    ]
